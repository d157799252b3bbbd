"""Approximate neighbours against brute force; run reports; storage fallbacks."""

import json
import os

import duckdb
import numpy as np
import pytest

from pomona.operators import neighbours
from pomona.plans import feature_jobs, storage_jobs
from rowcompare import norm


def brute_force(keys, x, k):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    out = {}
    for i, key in enumerate(keys):
        order = sorted(range(len(keys)), key=lambda j: (d[i, j], keys[j]))
        out[key] = [(keys[j], d[i, j]) for j in order[:min(k, len(keys) - 1)]]
    return out


def planted_rows(n=600, dim=48, seed=3):
    """Rows built for the test: clustered vectors, one cluster holding a
    third of the rows, exact copies and an all-equal block."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dim)) * 5
    sizes = [n // 3] + [(n - n // 3) // 11] * 11
    x = np.concatenate([c + rng.normal(size=(s, dim)) for c, s in zip(centres, sizes)])
    x[10:14] = x[9]            # exact copies
    x[-20:] = 1.0              # a block of identical vectors
    keys = [f"row{i:05d}" for i in range(len(x))]
    return keys, x


def test_forest_recall_and_shape(spark):
    keys, x = planted_rows()
    df = spark.createDataFrame([(k, [float(v) for v in row]) for k, row in zip(keys, x)],
                               "path string, features array<double>")
    k = 10
    got = neighbours.approx_nearest_neighbours(df, k=k, leaf_size=32, trees=24).collect()
    truth = brute_force(keys, x, k)
    by_row = {}
    for r in got:
        by_row.setdefault(r.path, []).append(r)
    assert set(by_row) == set(keys)
    recalls = []
    for key, rows in by_row.items():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, k + 1))
        names = [r.neighbour_path for r in rows]
        assert key not in names and len(set(names)) == len(names)
        i = keys.index(key)
        for r in rows:
            exact = float(np.sqrt(((x[i] - x[keys.index(r.neighbour_path)]) ** 2).sum()))
            assert r.distance == pytest.approx(exact, rel=1e-9, abs=1e-9)
        dists = [r.distance for r in rows]
        assert dists == sorted(dists)
        true = {p for p, _ in truth[key]}
        true_kth = truth[key][-1][1]
        # Ties at the k-th distance make several sets equally right.
        recalls.append(sum(1 for r in rows if r.neighbour_path in true or
                           r.distance <= true_kth + 1e-12) / k)
    assert np.mean(recalls) >= 0.9


def test_forest_small_input_is_exact(spark):
    keys, x = planted_rows(n=40, dim=8)
    df = spark.createDataFrame([(k, [float(v) for v in row]) for k, row in zip(keys, x)],
                               "path string, features array<double>")
    got = neighbours.approx_nearest_neighbours(df, k=5, leaf_size=64).collect()
    truth = brute_force(keys, x, 5)
    for r in got:
        assert r.distance == pytest.approx(truth[r.path][r.rank - 1][1], abs=1e-9)


def test_vectors_are_moved_once_for_several_trees(spark, monkeypatch):
    dealt = []
    leaves = neighbours.forest_leaves
    monkeypatch.setattr(neighbours, "forest_leaves", lambda *a: dealt.append(leaves(*a)) or dealt[-1])
    keys, x = planted_rows(n=300, dim=8)
    df = spark.createDataFrame([(k, [float(v) for v in row]) for k, row in zip(keys, x)],
                               "path string, features array<double>")
    got = neighbours.approx_nearest_neighbours(df, k=5, trees=8, leaf_size=8)
    assert got.count() == 5 * len(keys)
    assert dealt[0].count() == 2 * len(keys)


def test_of_many_copies_the_first_are_neighbours(spark):
    df = spark.range(40).selectExpr("format_string('copy%02d', id) path", "array(0.3D, 1.7D, 2.9D) features")
    got = neighbours.approx_nearest_neighbours(df, k=3).where("path = 'copy20'").orderBy("rank").collect()
    assert [r.neighbour_path for r in got] == ["copy00", "copy01", "copy02"]


def test_neighbour_job_on_tables(spark, sf001):
    got = feature_jobs.approx_nearest_neighbours(spark, sf001).collect()
    usable = feature_jobs.usable_features(spark, sf001).count()
    assert len(got) == usable * min(10, usable - 1)


def test_scan_with_fallback(spark, sf001, tmp_path):
    df = storage_jobs.scan_with_fallback(spark, sf001)
    assert df.first().source_location.endswith("image_files.parquet")
    with pytest.raises(FileNotFoundError):
        storage_jobs.scan_with_fallback(spark, sf001, [str(tmp_path / "a"),
                                                       str(tmp_path / "b.parquet")])


def test_round_trip(spark, sf001, tmp_path):
    row = storage_jobs.storage_uri_round_trip(spark, sf001, [f"file:{tmp_path}/store"]).first()
    assert row.same_content and row.rows_read == row.rows_written > 0
