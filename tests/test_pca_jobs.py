"""Scaling and principal components against NumPy's singular value decomposition."""

import hashlib

import duckdb
import numpy as np
import pytest

from pomona.plans import image_jobs, model_jobs


@pytest.fixture(scope="module")
def scaled(sf001):
    """Paths and scaled vectors of the usable newest rows."""
    rows = duckdb.sql(f"""SELECT path, features FROM read_parquet('{sf001}/image_features.parquet')
        WHERE extractor = 'deep_v1' QUALIFY row_number() OVER (PARTITION BY path ORDER BY extracted_at DESC, run_id DESC) = 1
        """).fetchall()
    rows = {p: np.array(v, dtype=float) for p, v in rows if v and len(v) == 1280 and not np.isnan(v).any() and any(v)}
    deviation = np.std(list(rows.values()), axis=0, ddof=1)
    return {p: np.divide(v, deviation, out=np.zeros(1280), where=deviation > 0) for p, v in rows.items()}


@pytest.fixture(scope="module")
def components(scaled):
    """Shares of the variance and signed components, largest first."""
    matrix = np.array(list(scaled.values()))
    _, lengths, axes = np.linalg.svd(matrix - matrix.mean(axis=0), full_matrices=False)
    axes *= np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
    return lengths ** 2 / (lengths ** 2).sum(), axes


def test_scaled_vectors(spark, sf001, scaled):
    found = {r.path: r.scaled for r in model_jobs.standard_scale(spark, sf001).collect()}
    assert set(found) == set(scaled)
    assert all(np.allclose(found[p], v) for p, v in scaled.items())


def test_shares_of_the_variance(spark, sf001, components):
    shares = np.append(components[0], np.zeros(100))[:100]
    found = model_jobs.cumulative_variance(spark, sf001).orderBy("component").collect()
    assert [r.component for r in found] == list(range(1, 101))
    assert np.allclose([r.ratio for r in found], shares, atol=1e-9)
    assert np.allclose([r.cumulative for r in found], np.cumsum(shares), atol=1e-9)
    plain = model_jobs.explained_variance(spark, sf001, k=5).orderBy("component").collect()
    assert np.allclose([r.ratio for r in plain], shares[:5])
    needed = {r.threshold: r.components for r in model_jobs.components_for_threshold(spark, sf001).collect()}
    assert needed == {t: int(np.argmax(np.cumsum(shares) >= t)) + 1 for t in (0.95, 0.99)}


def test_plane_of_a_sample(spark, sf001, scaled, components):
    found = {r.path: (r.pca_1, r.pca_2) for r in model_jobs.pca_2d_points(spark, sf001, n=20).collect()}
    assert set(found) == set(sorted(scaled, key=lambda p: hashlib.md5(f"sample:42:{p}".encode()).hexdigest())[:20])
    assert all(np.allclose(point, components[1][:2] @ scaled[path]) for path, point in found.items())


def test_headline_counts(spark, sf001, scaled):
    counts = image_jobs.dataset_counts(spark, sf001).first()
    test = sum(int(hashlib.md5(f"42:{p}".encode()).hexdigest()[:8], 16) / 2**32 >= 0.8 for p in scaled)
    assert (counts.feature_rows, counts.train_rows, counts.test_rows) == (len(scaled), len(scaled) - test, test)
    name = "regexp_extract(path, '[^/]*$')"
    listed = duckdb.sql(f"""SELECT count(DISTINCT path), count(DISTINCT path) FILTER (ends_with({name}, '.jpg')
        AND {name}[1] NOT IN ('_', '.')) FROM read_parquet('{sf001}/image_files.parquet')""").fetchall()[0]
    assert (counts.listed_files, counts.jpg_files) == listed and 0 < counts.valid_images <= counts.jpg_files
