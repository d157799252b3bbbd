"""A saved classifier for wide vectors. All vectors are made up for the test."""

import random
import time

from pomona.operators import models as ml


def test_saved_classifier_of_wide_vectors_is_fitted_in_seconds(spark, tmp_path):
    draw = random.Random(5)
    table = spark.createDataFrame([(f"p{i}", "abc"[i % 3], [draw.gauss(3 * (j % 3 == i % 3), 1) for j in range(1280)]) for i in range(90)],
                                  "path string, label string, features array<double>")
    rows = ml.with_vector(table).repartition(3, "path").localCheckpoint()
    pipeline = ml.prediction_pipeline(ml.label_indexer(rows), 4, ml.ForestParams(num_trees=5, max_depth=4))
    pipeline.fit(rows)
    start = time.monotonic()
    fitted = pipeline.fit(rows)
    assert time.monotonic() - start < 8
    ml.save_pipeline(fitted, f"{tmp_path}/model")
    before, after = ({r.path: (r.pca_vec, r.prediction_label) for r in m.transform(rows).collect()}
                     for m in (fitted, ml.load_pipeline(f"{tmp_path}/model")))
    assert before == after
    assert all(name == "abc"[int(path[1:]) % 3] for path, (_, name) in after.items())
