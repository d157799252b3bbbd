"""Scaling, PCA and classifiers on MLlib.

Vectors stay ``array<float|double>`` in tables and become ``VectorUDT`` only
at MLlib boundaries. Fitted models are model-sized (a 1280 x k component
matrix, a forest), so reading their parameters on the driver is fine; data
rows never go there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pomona.operators.forest import RandomForest
from pomona.operators.pca import PrincipalComponents

SEED = 42
ROWS_PER_PARTITION = 4096


def with_vector(rows: DataFrame, array_col: str = "features", out: str = "vec") -> DataFrame:
    """Array column as a dense ``VectorUDT`` column (NULL rows are dropped:
    MLlib estimators reject them)."""
    return (rows.where(F.col(array_col).isNotNull())
            .withColumn(out, array_to_vector(F.col(array_col).cast("array<double>"))))


def fit_scaler(rows: DataFrame, vec: str = "vec", out: str = "scaled_vec"):
    """Divide by the sample standard deviation without centring; a constant
    dimension becomes 0."""
    return StandardScaler(inputCol=vec, outputCol=out, withMean=False, withStd=True).fit(rows)


def vector_length(rows: DataFrame, vec: str = "vec") -> int:
    """Length of the vectors (read from one row)."""
    first = rows.select(F.size(vector_to_array(vec)).alias("n")).first()
    if first is None:
        raise ValueError("no rows to fit on")
    return int(first.n)


def fit_pca(rows: DataFrame, k: int, vec: str = "scaled_vec", out: str = "pca_vec"):
    """Top-k principal components of the covariance of ``vec``; k is clamped
    to the vector length."""
    n = vector_length(rows, vec)
    return PrincipalComponents(k=min(k, n), inputCol=vec, outputCol=out).fit(rows)


def component_signs(pca_model) -> list[float]:
    """+1 or -1 per component so that its loading of largest absolute value
    is positive, which fixes the otherwise arbitrary eigenvector signs."""
    pc = pca_model.pc.toArray()
    idx = np.argmax(np.abs(pc), axis=0)
    return [1.0 if pc[i, j] >= 0 else -1.0 for j, i in enumerate(idx)]


def projected(pca_model, rows: DataFrame, out: str = "pca", fix_signs: bool = True) -> DataFrame:
    """Rows times the component matrix (not centred) as an ``array<double>``."""
    transformed = pca_model.transform(rows)
    arr = vector_to_array(pca_model.getOutputCol())
    if fix_signs:
        signs = F.array(*[F.lit(s) for s in component_signs(pca_model)])
        arr = F.zip_with(arr, signs, lambda a, s: a * s)
    return transformed.withColumn(out, arr)


def explained_variance(spark: SparkSession, pca_model) -> DataFrame:
    """(component 1..k, ratio, cumulative): each component's share of the
    total variance, i.e. of the sum of all eigenvalues."""
    ratios = [float(r) for r in pca_model.explainedVariance.toArray()]
    table = spark.createDataFrame([(i + 1, r) for i, r in enumerate(ratios)],
                                  "component int, ratio double")
    running = Window.orderBy("component").rowsBetween(Window.unboundedPreceding, 0)
    return table.withColumn("cumulative", F.sum("ratio").over(running))


def components_for_threshold(variance: DataFrame, thresholds=(0.95, 0.99)) -> DataFrame:
    """Fewest components whose cumulative share reaches each threshold, NULL
    when all fitted components stay below it, and the share of all of them."""
    firsts = [F.min(F.when(F.col("cumulative") >= float(t), F.col("component")))
              .alias(f"_c{i}") for i, t in enumerate(thresholds)]
    one = variance.agg(*firsts, F.max("cumulative").alias("cumulative_100"))
    per_threshold = F.array(*[F.struct(F.lit(float(t)).alias("threshold"),
                                       F.col(f"_c{i}").cast("int").alias("components"))
                              for i, t in enumerate(thresholds)])
    return (one.select(F.explode(per_threshold).alias("_t"), "cumulative_100")
            .select("_t.threshold", "_t.components", "cumulative_100"))


def label_indexer(rows: DataFrame, label: str = "label", out: str = "label_index"):
    """Labels to 0..n-1 by descending frequency, ties alphabetical, fitted on
    all rows so that no test label is unseen."""
    return StringIndexer(inputCol=label, outputCol=out, stringOrderType="frequencyDesc",
                         handleInvalid="keep").fit(rows)


@dataclass
class ForestParams:
    num_trees: int = 200
    max_depth: int = 20
    min_instances: int = 1
    subsampling: float = 1.0
    max_bins: int = 32


def random_forest(features: str, params: ForestParams | None = None,
                  prediction: str = "prediction") -> RandomForest:
    p = params or ForestParams()
    return RandomForest(
        featuresCol=features, labelCol="label_index", predictionCol=prediction,
        probabilityCol=f"{prediction}_prob", rawPredictionCol=f"{prediction}_raw",
        numTrees=p.num_trees, maxDepth=p.max_depth, minInstancesPerNode=p.min_instances,
        subsamplingRate=p.subsampling, maxBins=p.max_bins, seed=SEED)


class GatheredLogisticRegression(LogisticRegression):
    """MLlib's logistic regression on no more partitions than its rows fill.

    Every iteration is a job of its own, and tasks of a few rows take longer to start than to run.
    """

    def _fit(self, dataset: DataFrame) -> LogisticRegressionModel:
        return super()._fit(dataset.coalesce(1 + dataset.count() // ROWS_PER_PARTITION))


def logistic_regression(features: str, prediction: str = "prediction") -> LogisticRegression:
    return GatheredLogisticRegression(
        featuresCol=features, labelCol="label_index", predictionCol=prediction,
        probabilityCol=f"{prediction}_prob", rawPredictionCol=f"{prediction}_raw",
        family="multinomial", regParam=0.01, elasticNetParam=0.0, maxIter=100)


def decision_tree(features: str, prediction: str = "prediction") -> RandomForest:
    """One tree on all rows that looks at every feature in every node."""
    return RandomForest(
        featuresCol=features, labelCol="label_index", predictionCol=prediction,
        probabilityCol=f"{prediction}_prob", rawPredictionCol=f"{prediction}_raw",
        numTrees=1, maxDepth=10, featureSubsetStrategy="all", rowsPerTask=16_384, seed=SEED)


def top_importances(spark: SparkSession, forest_model, n: int = 20) -> DataFrame:
    """The n largest impurity importances (rank, 0-based component, importance),
    descending, ties by smaller component."""
    imp = forest_model.featureImportances.toArray()
    table = spark.createDataFrame([(i, float(v)) for i, v in enumerate(imp)],
                                  "component int, importance double")
    order = Window.orderBy(F.col("importance").desc(), F.col("component"))
    return (table.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("rank", "component", "importance"))


def prediction_pipeline(indexer_model, k: int, forest: ForestParams | None = None,
                        vec: str = "vec", classifier=None) -> Pipeline:
    """Indexer (already fitted on all labels), scaler, PCA, classifier (by default a
    forest) and the index-to-name decoder as one unit that can be saved and reloaded."""
    return Pipeline(stages=[
        indexer_model,
        StandardScaler(inputCol=vec, outputCol="scaled_vec", withMean=False, withStd=True),
        PrincipalComponents(k=k, inputCol="scaled_vec", outputCol="pca_vec"),
        classifier or random_forest("pca_vec", forest),
        IndexToString(inputCol="prediction", outputCol="prediction_label",
                      labels=indexer_model.labels),
    ])


def save_pipeline(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)
