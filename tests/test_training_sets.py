"""Clean training sets and the choice of a forest. All files and features are made up."""

import datetime as dt
import hashlib

import numpy as np
import pytest

from pomona.operators.models import ForestParams, load_pipeline
from pomona.operators.sampling import rebalance
from pomona.plans.image_jobs import clean_training_files
from pomona.plans.model_jobs import choose_forest
from pomona.sources.png import encode_png


def split(path: str) -> str:
    return "test" if int(hashlib.md5(f"42:{path}".encode()).hexdigest()[:8], 16) / 2**32 >= 0.8 else "train"


def test_status_of_every_kind_of_file(spark):
    a, b, c = (encode_png(np.full((2, 2, 3), v, dtype=np.uint8)) for v in (1, 2, 3))
    day = dt.datetime(2026, 5, 1)
    rows = [("/t/Red  Apple/1.jpg", day, a, "kept"), ("/t/red apple/2.jpg", day, a, "copy"), ("/t/red apple /3.jpg", day, b, "conflict"),
            ("/t/Pear/4.jpg", day, b, "conflict"), ("/t/Stone/5.jpg", day, c, "unknown_class"), ("/t/Pear/6.jpg", day, c, "kept"),
            ("/t/Pear/7.jpg", day, b"", "unreadable"), ("/t/Pear/8.jpg", day, c[:-20], "unreadable")]
    older = [("/t/Pear/6.jpg", day - dt.timedelta(1), a, None), ("/t/Pear/_9.jpg", day, a, None), ("/t/Pear/10.JPG", day, a, None), rows[0]]
    listing = spark.createDataFrame([r[:3] for r in rows + older], "path string, modificationTime timestamp, content binary")
    classes = spark.createDataFrame([(0, "Red Apple"), (1, "Pear"), (2, "PEAR")], "label_index int, label string")
    found = {r.path: (r["class"], r.status, r.split) for r in clean_training_files(listing, classes).collect()}
    names = {"Pear": "Pear", "Stone": None}
    assert found == {p: (names.get(p.split("/")[2], "Red Apple"), s, split(p) if s == "kept" else None) for p, _, _, s in rows}


def test_better_forest_is_chosen_and_test_rows_influence_nothing(spark, tmp_path):
    draw = np.random.default_rng(6)
    rows = [(f"p{i}", "abc"[i % 3], (draw.normal(0, 0.3, 6) + np.eye(6)[i % 3] * 3).tolist(), "test" if i % 5 == 0 else "train") for i in range(150)]
    settings = {"stump": ForestParams(num_trees=1, max_depth=1), "forest": ForestParams(num_trees=10, max_depth=5)}
    schema = "path string, label string, features array<double>, split string"
    first = {r.setting: r for r in choose_forest(spark.createDataFrame(rows, schema), settings, f"{tmp_path}/1", components=4).collect()}
    assert first["forest"].chosen and not first["stump"].chosen
    assert first["forest"].cv_accuracy > 0.9 > first["stump"].cv_accuracy
    assert first["forest"].test_accuracy > 0.9 and first["stump"].test_accuracy is None
    assert load_pipeline(f"{tmp_path}/1").stages[-1].getNumTrees == 10

    changed = [r if r[3] == "train" else (r[0], "z", [9.0] * 6, "test") for r in rows]
    second = {r.setting: r for r in choose_forest(spark.createDataFrame(changed, schema), settings, f"{tmp_path}/2", components=4).collect()}
    assert [second[s].cv_accuracy for s in settings] == pytest.approx([first[s].cv_accuracy for s in settings])
    assert second["forest"].test_accuracy == 0


def test_rare_rows_get_very_many_copies(spark):
    rows = spark.range(25_001).selectExpr("if(id = 0, 'rare', 'common') AS label", "cast(id AS string) AS path")
    copies = rebalance(rows).where("label = 'rare'").agg({"copy": "max", "*": "count"}).first()
    assert tuple(copies) == (25_000, 25_000)
