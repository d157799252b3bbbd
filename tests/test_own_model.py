"""Embedding with a model given as bytes and a function. All images are drawn here."""

import datetime as dt
import os
import sys

import numpy as np
import pytest
from pyspark import cloudpickle

from pomona.plans.image_jobs import embed_with_model
from pomona.sources.png import encode_png

# workers can't import this file
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pytest.fixture(scope="module")
def listing(spark):
    draw = np.random.default_rng(4)
    images = [draw.integers(0, 256, (9 + i, 20, 3), dtype=np.uint8) for i in range(40)]
    rows = [(f"file:/p/A/{i}.any", dt.datetime(2026, 5, 1), encode_png(im)) for i, im in enumerate(images)]
    rows += [("file:/p/A/0.any", dt.datetime(2026, 4, 1), encode_png(images[1])), rows[3], ("file:/p/A/bad.jpg", dt.datetime(2026, 5, 1), b"no"),
             ("file:/p/A/2.any", dt.datetime(2026, 6, 1), b"\x89PNG\r\n\x1a\n")]
    frame = spark.createDataFrame(rows, "path string, modificationTime timestamp, content binary").repartition(4)
    return frame, {f"file:/p/A/{i}.any": im for i, im in enumerate(images) if i != 2}


def corners(model, images):
    """The corner pixels' red values, times the model's first byte."""
    return images[:, [0, 0, -1], [0, -1, 0], 0] * model[0]


@pytest.mark.parametrize("rows_per_batch", [1, 7, 10000])
def test_any_batching_gives_each_current_image_its_vector(spark, listing, rows_per_batch):
    frame, images = listing
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    try:
        found = {r.path: r.embedding for r in embed_with_model(frame, b"\x03model", corners, size=4).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found.keys() == images.keys()
    for path, image in images.items():
        ys, xs = [int((y + 0.5) * len(image) / 4) for y in range(4)], [int((x + 0.5) * 5) for x in range(4)]
        red = [image[ys[0], xs[0], 0], image[ys[0], xs[-1], 0], image[ys[-1], xs[0], 0]]
        assert found[path] == pytest.approx([3 * (int(v) / 127.5 - 1) for v in red], abs=1e-6)


def test_model_is_loaded_once_per_worker(listing, tmp_path):
    folder = str(tmp_path)

    def load(model):
        with open(f"{folder}/{os.getpid()}", "a") as log:
            log.write("loaded\n")
        return model

    frame = listing[0]
    assert embed_with_model(frame, b"m", corners, load).count() > 0
    embed_with_model(frame, b"m", corners, load).collect()
    logs = [path.read_text().count("loaded") for path in tmp_path.iterdir()]
    assert logs and max(logs) <= 2


@pytest.mark.parametrize("score", [lambda m, x: np.ones((len(x) + 1, 2)), lambda m, x: np.ones((len(x) - 1, 2)), lambda m, x: np.ones(len(x))])
def test_wrong_number_of_vectors_fails(listing, score):
    with pytest.raises(Exception, match="the model returned an array of shape"):
        embed_with_model(listing[0], b"m", score).collect()
