"""Jobs that reduce the usable deep features with PCA and train classifiers.

Deep features (1280 values) are scaled without centring and projected onto
principal components. Exploration jobs (projection, variance, 2-D points,
similarity in the PCA plane) fit on all usable rows; classifier jobs fit the
scaler and PCA on the training split only, and the label indexer on all rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.functions.columns import majority_vote, split_of, unit_hash
from pomona.operators import models as ml
from pomona.operators import predictions as preds
from pomona.operators import sampling, similarity
from pomona.operators.features import current_feature_rows
from pomona.operators.pca import PrincipalComponents
from pomona.session import new_work_dir, reliable_checkpoint
from pomona.sources.tables import IMAGE_FEATURES, read_table

COMPONENTS = 100
FEWEST_PARTITIONS = 8


def usable_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable current deep vectors with their split: path, label, features, split."""
    rows = current_feature_rows(read_table(spark, tables_dir, IMAGE_FEATURES))
    return rows.select("path", "label", "features", split_of("path").alias("split"))


# Exploration: fitted on all usable rows.

def _scaled_all(spark, tables_dir, fit_on: str = "all"):
    rows = reliable_checkpoint(ml.with_vector(usable_rows(spark, tables_dir)))
    fit_rows = rows if fit_on == "all" else rows.where(F.col("split") == "train")
    scaler = ml.fit_scaler(fit_rows)
    return scaler.transform(rows)


def standard_scale(spark: SparkSession, tables_dir: str, fit_on: str = "all") -> DataFrame:
    scaled = _scaled_all(spark, tables_dir, fit_on)
    return scaled.select("path", "label", vector_to_array("scaled_vec").alias("scaled"))


def _pca_all(spark, tables_dir, k: int = COMPONENTS):
    scaled = _scaled_all(spark, tables_dir)
    model = ml.fit_pca(scaled, k)
    return scaled, model


def pca_project(spark: SparkSession, tables_dir: str, k: int = COMPONENTS) -> DataFrame:
    scaled, model = _pca_all(spark, tables_dir, k)
    return ml.projected(model, scaled).select("path", "label", "pca")


def explained_variance(spark: SparkSession, tables_dir: str, k: int = COMPONENTS) -> DataFrame:
    _, model = _pca_all(spark, tables_dir, k)
    return ml.explained_variance(spark, model).select("component", "ratio")


def cumulative_variance(spark: SparkSession, tables_dir: str, k: int = COMPONENTS) -> DataFrame:
    _, model = _pca_all(spark, tables_dir, k)
    return ml.explained_variance(spark, model)


def components_for_threshold(spark: SparkSession, tables_dir: str,
                             k: int = COMPONENTS) -> DataFrame:
    _, model = _pca_all(spark, tables_dir, k)
    return ml.components_for_threshold(ml.explained_variance(spark, model))


def _plane(spark, tables_dir) -> DataFrame:
    """Usable rows with their coordinates in the plane of the first two
    principal components of the scaled rows."""
    scaled, model = _pca_all(spark, tables_dir, 2)
    return ml.projected(model, scaled).select("path", "label", "pca")


def pca_2d_points(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    plane = _plane(spark, tables_dir)
    sample = sampling.bounded_sample(plane, n)
    return sample.select("path", "label", F.col("pca")[0].alias("pca_1"),
                         F.col("pca")[1].alias("pca_2"))


def similar_fruits_search(spark: SparkSession, tables_dir: str, n_probes: int = 5,
                          k: int = 3) -> DataFrame:
    plane = reliable_checkpoint(_plane(spark, tables_dir))
    probes = similarity.class_representatives(plane, n_probes, columns=("pca",))
    return similarity.nearest_other_class(plane, probes, k, vector="pca")


# Classifiers: scaler and PCA fitted on the training rows.

@dataclass
class Reduced:
    table: DataFrame          # path, label, split, label_index, pca_vec
    indexer: object
    components: int
    pca: object = None


def reduce_for_training(rows: DataFrame, k: int = COMPONENTS, use_pca: bool = True) -> Reduced:
    """Index labels over all rows, fit scaler (and PCA) on training rows, and
    project every row. The input vectors are checkpointed once (three fits
    read them) and so is the projected table, which the iterative estimators
    read many times."""
    vecs = reliable_checkpoint(ml.with_vector(rows))
    indexer = ml.label_indexer(vecs)
    indexed = indexer.transform(vecs)
    train = indexed.where(F.col("split") == "train")
    scaler = ml.fit_scaler(train)
    scaled = scaler.transform(indexed)
    pca = None
    if use_pca:
        pca = ml.fit_pca(scaler.transform(train), k)
        out = pca.transform(scaled)
        components = pca.getK()
    else:
        out = scaled.withColumn("pca_vec", F.col("scaled_vec"))
        components = 0
    table = reliable_checkpoint(training_order(
        out.select("path", "label", "split", "label_index", "pca_vec")))
    return Reduced(table, indexer, components, pca)


def training_order(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows in the partitions and order that estimators iterate over.

    Forests draw their samples partition by partition, so rows are dealt by path
    and sorted: the model then depends on the number of ``partitions`` (by default
    ``spark.sql.shuffle.partitions``), but not on how the input was laid out. Few rows get
    fewer partitions, as estimators run many short jobs over them.
    """
    partitions = partitions or min(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                                   max(FEWEST_PARTITIONS, rows.count() // ml.ROWS_PER_PARTITION))
    return rows.repartition(partitions, "path").sortWithinPartitions("path")


def _train(red: Reduced) -> DataFrame:
    return red.table.where(F.col("split") == "train")


def _test(red: Reduced) -> DataFrame:
    return red.table.where(F.col("split") == "test")


def _predict_one(spark, tables_dir, estimator_fn) -> DataFrame:
    red = reduce_for_training(usable_rows(spark, tables_dir))
    model = estimator_fn("pca_vec").fit(_train(red))
    return model.transform(_test(red)).select("path", "label", "label_index", "prediction")


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _predict_one(spark, tables_dir, ml.random_forest)


def logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _predict_one(spark, tables_dir, ml.logistic_regression)


def decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _predict_one(spark, tables_dir, ml.decision_tree)


def top_feature_importances(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    red = reduce_for_training(usable_rows(spark, tables_dir))
    forest = ml.random_forest("pca_vec").fit(_train(red))
    return ml.top_importances(spark, forest, n)


def ensemble_predictions(red: Reduced, forest: ml.ForestParams | None = None) -> DataFrame:
    """Forest, logistic regression and tree fitted side by side on the training rows and
    applied in sequence to the test rows, then the two-of-three vote; one
    table, no joins."""
    train = _train(red)
    classifiers = [ml.random_forest("pca_vec", forest, prediction="rf_pred"),
                   ml.logistic_regression("pca_vec", prediction="lr_pred"),
                   ml.decision_tree("pca_vec", prediction="dt_pred")]
    with ThreadPool(len(classifiers)) as pool:
        rf, lr, dt = pool.map(inheritable_thread_target(train.sparkSession)(lambda c: c.fit(train)), classifiers, chunksize=1)
    scored = dt.transform(lr.transform(rf.transform(_test(red))))
    return scored.select("path", "label", "label_index", "rf_pred", "lr_pred", "dt_pred",
                         majority_vote("rf_pred", "lr_pred", "dt_pred").alias("vote_pred"))


def model_metrics(scored: DataFrame, models=("rf", "lr", "dt", "vote")) -> DataFrame:
    """Accuracy and weighted precision, recall, F1 per model column, from one
    confusion table."""
    long = None
    for m in models:
        part = scored.select(F.lit(m).alias("model"), "label_index",
                             F.col(f"{m}_pred").alias("prediction"))
        long = part if long is None else long.unionByName(part)
    return preds.classification_metrics(preds.confusion_counts(long))


def classify_image_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    red = reduce_for_training(usable_rows(spark, tables_dir))
    metrics = model_metrics(ensemble_predictions(red))
    return metrics.select("model", "accuracy", "weighted_f1",
                          F.col("rows").alias("test_rows"))


FOREST_SETTINGS = {
    "script": ml.ForestParams(num_trees=200, max_depth=20, min_instances=1, subsampling=1.0),
    "notebook": ml.ForestParams(num_trees=150, max_depth=30, min_instances=2, subsampling=0.8),
}


def choose_forest(rows: DataFrame, settings: dict[str, ml.ForestParams], model_path: str,
                  folds: int = 3, components: int = COMPONENTS) -> DataFrame:
    """Choose between forest settings by cross-validation and test the best one.

    ``rows`` have ``path``, ``label``, ``features`` and ``split``. Only training rows take part in
    the folds and in the fits, class names included. Every fold is predicted by scaler, PCA and
    forest fitted on the others; the settings share its scaler and PCA. The best setting (of equals the first) is fitted again on all
    training rows, saved at ``model_path``, loaded and tested. One row per setting:
    ``setting``, ``cv_accuracy``, ``chosen``, ``test_accuracy``.
    """
    fold = F.floor(unit_hash("fold:", "path") * folds).cast("int")
    vecs = reliable_checkpoint(training_order(ml.with_vector(rows).withColumn("fold", fold)))
    train, test = vecs.where(F.col("split") == "train"), vecs.where(F.col("split") == "test")
    indexer = ml.label_indexer(train)
    k = min(components, ml.vector_length(train))
    reduced = [StandardScaler(inputCol="vec", outputCol="scaled_vec", withMean=False, withStd=True),
               PrincipalComponents(k=k, inputCol="scaled_vec", outputCol="pca_vec")]
    accuracy = MulticlassClassificationEvaluator(labelCol="label_index", metricName="accuracy")
    indexed = indexer.transform(train)

    def score_fold(held: int) -> list[float]:
        known, asked = indexed.where(F.col("fold") != held), indexed.where(F.col("fold") == held)
        if known.isEmpty() or asked.isEmpty():
            raise ValueError(f"fold {held} or the rest of the training rows is empty")
        reducer = Pipeline(stages=reduced).fit(known)
        known, asked = (reliable_checkpoint(reducer.transform(d).select("label_index", "pca_vec")) for d in (known, asked))
        return [accuracy.evaluate(ml.random_forest("pca_vec", p).fit(known).transform(asked)) for p in settings.values()]

    with ThreadPool(folds) as pool:
        by_fold = pool.map(inheritable_thread_target(rows.sparkSession)(score_fold), range(folds))
    scores = [sum(of_setting) / folds for of_setting in zip(*by_fold)]
    best = scores.index(max(scores))
    chosen = Pipeline(stages=[*reduced, ml.random_forest("pca_vec", [*settings.values()][best])]).fit(indexed)
    chosen.write().overwrite().save(model_path)
    scored = ml.load_pipeline(model_path).transform(indexer.transform(test))
    tested = scored.agg(F.avg((F.col("prediction") == F.col("label_index")).cast("double"))).first()[0]
    return rows.sparkSession.createDataFrame(
        [(name, score, i == best, tested if i == best else None)
         for i, (name, score) in enumerate(zip(settings, scores))],
        "setting string, cv_accuracy double, chosen boolean, test_accuracy double")


def cross_validate_forest(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """The better of two forest settings for the deep features, and its test accuracy."""
    return choose_forest(usable_rows(spark, tables_dir), FOREST_SETTINGS, model_path or new_work_dir(spark, "forest"))


def predict_with_saved_model(spark: SparkSession, tables_dir: str,
                             model_path: str | None = None) -> DataFrame:
    """Fit indexer, scaler, PCA and forest as one unit, save it, load it back
    and score every usable row with the loaded unit."""
    model_path = model_path or new_work_dir(spark, "model")
    vecs = ml.with_vector(usable_rows(spark, tables_dir))
    rows = reliable_checkpoint(training_order(vecs))
    indexer = ml.label_indexer(rows)
    n = ml.vector_length(rows)
    pipeline = ml.prediction_pipeline(indexer, min(COMPONENTS, n))
    fitted = pipeline.fit(rows.where(F.col("split") == "train"))
    ml.save_pipeline(fitted, model_path)
    return score_with_saved_model(rows, model_path)


def save_photo_classifier(spark: SparkSession, tables_dir: str, model_path: str) -> None:
    """Fit scaler, PCA and logistic regression on the known (training) paths and save them."""
    known = usable_rows(spark, tables_dir).where(F.col("split") == "train")
    rows = reliable_checkpoint(training_order(ml.with_vector(known)))
    pipeline = ml.prediction_pipeline(ml.label_indexer(rows), min(COMPONENTS, ml.vector_length(rows)),
                                      classifier=ml.logistic_regression("pca_vec"))
    ml.save_pipeline(pipeline.fit(rows), model_path)


def score_with_saved_model(rows: DataFrame, model_path: str) -> DataFrame:
    """Score rows (with a ``vec`` column) with a saved unit, without refitting."""
    loaded = ml.load_pipeline(model_path)
    return loaded.transform(rows).select("path", "label", "split", "prediction_label")


def export_components_csv(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                          k: int = COMPONENTS, single_file: bool = False) -> DataFrame:
    """Write the PCA projection of the usable rows as a headed CSV of
    path, label, PC1..PCk, and return it as read back.

    The CSV is written in parallel, one part per partition; ``single_file``
    funnels it through one task and is meant for small exports only.
    """
    out_path = out_path or new_work_dir(spark, "components-csv")
    projected = pca_project(spark, tables_dir, k)
    width = projected.select(F.size("pca").alias("n")).first()
    width = width.n if width is not None else 0
    flat = projected.select("path", "label",
                            *[F.col("pca")[i].alias(f"PC{i + 1}") for i in range(width)])
    if single_file:
        flat = flat.coalesce(1)
    exact = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    flat.write.mode("overwrite").options(**exact).csv(out_path)
    ddl = ", ".join(["path string", "label string"] +
                    [f"PC{i + 1} double" for i in range(width)])
    return spark.read.schema(ddl).options(**exact).csv(out_path)
