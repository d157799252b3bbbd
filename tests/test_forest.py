"""The forest classifier. All features are made up for the tests."""

import random
import threading
import time

import pytest
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA
from pyspark.ml.linalg import Vectors
from pomona.operators.models import ForestParams, decision_tree, logistic_regression
from pomona.plans.model_jobs import Reduced, choose_forest, ensemble_predictions, training_order


@pytest.fixture(scope="module")
def classes(spark):
    """900 rows of 150 classes, which two of nine features tell apart."""
    draw = random.Random(7)
    rows = [(i, float(i % 150), Vectors.dense([(i % 150) // 12 + draw.gauss(0, 0.1), i % 150 % 12 + draw.gauss(0, 0.1)]
                                              + [draw.gauss(0, 1) for _ in range(7)])) for i in range(900)]
    return spark.createDataFrame(rows, ["id", "label", "features"]).repartition(4, "id").sortWithinPartitions("id").localCheckpoint()


def nodes(model):
    return sorted((r.tree, r.node, r.feature, r.threshold, round(r.gain, 6), sorted(zip(r.classes, r.copies))) for r in model.nodes.collect())


def test_classifiers_of_a_vote_are_fitted_side_by_side(classes, monkeypatch):
    together = threading.Barrier(3)
    fit = Estimator.fit
    monkeypatch.setattr(Estimator, "fit", lambda self, *rest: together.wait(60) >= 0 and fit(self, *rest))
    table = classes.selectExpr("string(id) path", "string(label) label", "if(id % 5 = 0, 'test', 'train') split",
                               "label % 3 label_index", "features pca_vec")
    scored = ensemble_predictions(Reduced(table, None, 9), ForestParams(num_trees=3, max_depth=4))
    assert scored.count() == 180 and not together.broken


def test_fold_reduction_is_shared_by_the_settings(spark, tmp_path, monkeypatch):
    fits = []
    fit = PCA.fit
    monkeypatch.setattr(PCA, "fit", lambda self, *rest: fits.append(1) or fit(self, *rest))
    rows = [(f"p{i}", "abc"[i % 3], [float(i % 3 == j) + i % 7 / 50 for j in range(4)], "test" if i % 5 == 0 else "train") for i in range(90)]
    settings = {name: ForestParams(num_trees=3, max_depth=depth) for name, depth in (("low", 1), ("middle", 2), ("high", 3))}
    choose_forest(spark.createDataFrame(rows, "path string, label string, features array<double>, split string"),
                  settings, f"{tmp_path}/model", folds=2, components=2)
    assert len(fits) == 2 + 1


def test_few_rows_are_trained_on_in_few_partitions(spark, classes, monkeypatch):
    partitions = []
    fit = LogisticRegression._fit
    monkeypatch.setattr(LogisticRegression, "_fit", lambda self, rows: partitions.append(rows.rdd.getNumPartitions()) or fit(self, rows))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        rows = training_order(classes.selectExpr("string(id) path", "label % 3 label_index", "features"))
        assert rows.rdd.getNumPartitions() == 8
        logistic_regression("features").fit(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert partitions == [1]


def test_a_single_tree_looks_at_every_feature(classes):
    rows = classes.selectExpr("features", "double(label >= 72) label_index")
    root = decision_tree("features").fit(rows).nodes.where("node = 1").first()
    assert root.feature == 0 and 5 < root.threshold < 6
