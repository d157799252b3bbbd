"""The fit of principal components on wide vectors. All vectors are made up for the tests."""

import time

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from pomona.operators import models as ml

WIDTH = 1280


@pytest.fixture(scope="module")
def matrix():
    """600 rows far from zero, of 40 directions that differ in length."""
    draw = np.random.default_rng(3)
    return draw.normal(size=(600, 40)) * np.geomspace(9, 1, 40) @ draw.normal(size=(40, WIDTH)) + draw.normal(50, 1, WIDTH)


@pytest.fixture(scope="module")
def rows(spark, matrix):
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(matrix)], "id int, features array<double>")
    return ml.with_vector(table).repartition(7, "id").localCheckpoint()


def test_components_of_wide_vectors_are_those_of_their_covariance(rows, matrix):
    ml.fit_pca(rows, 2, vec="vec")
    start = time.monotonic()
    model = ml.fit_pca(rows, 20, vec="vec")
    assert time.monotonic() - start < 8
    _, lengths, axes = np.linalg.svd(matrix - matrix.mean(axis=0), full_matrices=False)
    assert np.allclose(model.explainedVariance.toArray(), (lengths ** 2 / (lengths ** 2).sum())[:20])
    assert np.allclose(np.abs((axes[:20] * model.pc.toArray().T).sum(axis=1)), 1)
    found = {r.id: r.p for r in model.transform(rows).select("id", vector_to_array("pca_vec").alias("p")).collect()}
    assert all(np.allclose(found[i], x @ model.pc.toArray()) for i, x in enumerate(matrix))


def test_a_single_row_has_no_variance(rows):
    assert not ml.fit_pca(rows.where("id = 5"), 3, vec="vec").explainedVariance.toArray().any()


def test_no_rows_are_an_error(rows):
    with pytest.raises(ValueError, match="no rows"):
        ml.fit_pca(rows.where("id < 0"), 3, vec="vec")
