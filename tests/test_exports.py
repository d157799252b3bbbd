"""The components CSV holds exactly the PCA projection, column by column."""

import numpy as np

from pomona.plans import model_jobs


def test_components_csv_round_trip(spark, sf001, tmp_path):
    out = str(tmp_path / "pcs")
    back = model_jobs.export_components_csv(spark, sf001, out, k=10)
    assert back.columns == ["path", "label"] + [f"PC{i}" for i in range(1, 11)]
    projected = {r.path: r for r in model_jobs.pca_project(spark, sf001, 10).collect()}
    rows = back.collect()
    assert {r.path for r in rows} == set(projected)
    for r in rows:
        assert r.label == projected[r.path].label
        np.testing.assert_allclose([r[f"PC{i}"] for i in range(1, 11)],
                                   projected[r.path].pca, rtol=1e-9, atol=1e-9)
