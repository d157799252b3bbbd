"""Comparison of two featurisation runs on small made-up vectors."""

import math
from datetime import datetime

from pomona.operators.features import compare_runs

DAY = datetime(2026, 1, 1)
ROWS = [("same", 1, [1.0, 2.0]), ("same", 2, [1.0, 2.0]), ("same", 2, [1.0, 2.0]),
        ("moved", 1, [1.0, 0.0]), ("moved", 2, [1.0, 1.0]),
        ("gained", 2, [1.0, 1.0]), ("lost", 1, None),
        ("repaired", 1, None), ("repaired", 2, [3.0, 1.0]),
        ("broken", 1, [3.0, 1.0]), ("broken", 2, [0.0, 0.0]),
        ("unusable", 1, [1.0]), ("unusable", 2, [math.nan, 1.0]),
        (None, 1, [1.0, 2.0]), (None, 2, [1.0, 2.0]), ("other run", 3, [1.0, 2.0])]
SWAPPED = {"gained": "lost", "lost": "gained", "repaired": "broken", "broken": "repaired"}


def test_status_of_every_kind_of_change_and_its_mirror(spark):
    rows = spark.createDataFrame([(p, "x", v, "deep_v1", r, DAY) for p, r, v in ROWS],
                                 "path string, label string, features array<float>, extractor string, "
                                 "run_id long, extracted_at timestamp")
    found = {r.path: (r.status, r.cosine) for r in compare_runs(rows, 1, 2, length=2).collect()}
    assert {p: s for p, (s, _) in found.items()} == {
        **{p: p for p in ("same", "moved", "gained", "lost", "repaired", "broken", "unusable")}, None: "same"}
    assert math.isclose(found["moved"][1], math.sqrt(0.5)) and math.isclose(found["same"][1], 1.0)
    assert all(c is None for p, (s, c) in found.items() if s not in ("same", "moved"))
    mirrored = {r.path: (r.status, r.cosine) for r in compare_runs(rows, 2, 1, length=2).collect()}
    assert mirrored == {p: (SWAPPED.get(s, s), c) for p, (s, c) in found.items()}
    assert compare_runs(rows.limit(0), 1, 2).count() == 0
