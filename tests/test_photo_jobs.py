"""Photo jobs against loops over single pixels. All photos are made up for the test."""

import datetime as dt
import hashlib
import math

import numpy as np
import pytest

from pomona.plans import image_jobs
from pomona.sources.png import encode_png

DAY = dt.datetime(2026, 5, 1)
DRAW = np.random.default_rng(3)
SIZES = [(20, 30), (33, 21), (1, 5), (6, 1), (16, 16), *[(12, 17)] * 12]
PHOTOS = {f"file:/p/Training/Pear {i % 3}/{i}.jpg": DRAW.integers(0, 256, (*size, 3), dtype=np.uint8)
          for i, size in enumerate(SIZES)}
OTHER_NAME = "file:/p/Test/Plum/a.PNG"
PHOTOS[OTHER_NAME] = DRAW.integers(0, 256, (4, 4, 3), dtype=np.uint8)
BROKEN = {"file:/p/Test/Plum/empty.jpg": (b"", "empty"), "file:/p/Test/Plum/text.jpg": (b"<html>", "not_image"),
          "file:/p/Test/Plum/cut.jpg": (encode_png(PHOTOS[OTHER_NAME])[:-25], "corrupt")}
WEIGHTS = DRAW.normal(size=(768, 32)).astype(np.float32)


def draw(salt: str, path: str) -> float:
    return int(hashlib.md5(f"{salt}:{path}".encode()).hexdigest()[:8], 16) / 2**32


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("photos"))
    rows = [(path, DAY, encode_png(pixels)) for path, pixels in PHOTOS.items()]
    rows += [(path, DAY, content) for path, (content, _) in BROKEN.items()]
    good = encode_png(PHOTOS[OTHER_NAME])
    rows += [rows[0], *((path, DAY - dt.timedelta(1), good) for path in [*BROKEN, rows[1][0]])]
    listing = [(path, time, len(content), content) for path, time, content in rows]
    spark.createDataFrame(listing, "path string, modificationTime timestamp, length long, content binary") \
        .write.parquet(f"{root}/image_files.parquet")
    spark.createDataFrame([(i, w.tolist()) for i, w in enumerate(WEIGHTS)], "in_index int, weights array<float>") \
        .write.parquet(f"{root}/encoder_weights.parquet")
    return root


def stretched(pixels: np.ndarray, size: int) -> np.ndarray:
    height, width, _ = pixels.shape
    return np.array([[pixels[math.floor((y + 0.5) * height / size), math.floor((x + 0.5) * width / size)]
                      for x in range(size)] for y in range(size)])


def mirrored(pixels: np.ndarray) -> np.ndarray:
    return np.array([[row[len(row) - 1 - x] for x in range(len(row))] for row in pixels])


def turned(pixels: np.ndarray, degrees: float) -> np.ndarray:
    height, width, _ = pixels.shape
    out = np.full_like(pixels, 255)
    cos, sin = math.cos(math.radians(degrees)), math.sin(math.radians(degrees))
    for y in range(height):
        for x in range(width):
            right, down = x + 0.5 - width / 2, y + 0.5 - height / 2
            column = math.floor(right * cos - down * sin + width / 2)
            row = math.floor(right * sin + down * cos + height / 2)
            if 0 <= row < height and 0 <= column < width:
                out[y, x] = pixels[row, column]
    return out


def pixels_of(row) -> np.ndarray:
    return np.frombuffer(bytes(row.pixels), dtype=np.uint8).reshape(row.height, row.width, 3)


@pytest.mark.parametrize("job, expected", [
    (image_jobs.load_images_rgb, lambda p: p),
    (lambda *a: image_jobs.resize_images_nearest(*a, size=9), lambda p: stretched(p, 9)),
    (image_jobs.flip_images, mirrored),
    (image_jobs.rotate_images, lambda p: turned(p, 15)),
    (lambda *a: image_jobs.rotate_images(*a, angle=0.0), lambda p: p),
    (lambda *a: image_jobs.adjust_brightness(*a, factor=1.0), lambda p: p),
], ids=["load", "stretch", "mirror", "turn", "turn by nothing", "same brightness"])
def test_pixels_of_every_current_photo(spark, tables, job, expected):
    found = {r.path: pixels_of(r) for r in job(spark, tables).collect()}
    assert set(found) == set(PHOTOS)
    for path, pixels in PHOTOS.items():
        assert np.array_equal(found[path], expected(pixels)), path


def test_brightness_is_clipped(spark, tables):
    for row in image_jobs.adjust_brightness(spark, tables).collect():
        assert np.abs(pixels_of(row) - np.minimum(PHOTOS[row.path] * 1.2, 255)).max() <= 1


def test_dimensions_and_reasons(spark, tables):
    sizes = {r.path: (r.height, r.width, r.channels) for r in image_jobs.image_dimensions(spark, tables).collect()}
    assert sizes == {**{path: p.shape for path, p in PHOTOS.items()}, **dict.fromkeys(BROKEN, (0, 0, 0))}
    rejects = f"{tables}/rejects"
    checked = {r.path: (r.label, r.valid, r.height, r.width, r.reason)
               for r in image_jobs.filter_valid_images(spark, tables, rejects).collect()}
    good = {path: (path.split("/")[-2], True, *p.shape[:2], None) for path, p in PHOTOS.items() if path != OTHER_NAME}
    assert checked == {**good, **{path: ("Plum", False, None, None, reason) for path, (_, reason) in BROKEN.items()}}
    assert {r.path for r in spark.read.parquet(rejects).collect()} == set(BROKEN)


def test_encoder_input_and_embeddings(spark, tables):
    inputs = {path: stretched(p, 16).reshape(-1) / 127.5 - 1 for path, p in PHOTOS.items()}
    tensors = {r.path: r.tensor for r in image_jobs.normalize_pixels(spark, tables).collect()}
    vectors = {r.path: r.embedding for r in image_jobs.embed_images(spark, tables).collect()}
    written = {r.path: (r.label, r.features) for r in
               image_jobs.featurize_images_to_parquet(spark, tables, f"{tables}/features").collect()}
    assert set(tensors) == set(vectors) == set(PHOTOS) and set(written) == set(PHOTOS) - {OTHER_NAME}
    for path, values in inputs.items():
        np.testing.assert_allclose(tensors[path], values, atol=1e-6)
        np.testing.assert_allclose(vectors[path], values @ WEIGHTS.astype(float), rtol=1e-5, atol=1e-4)
        if path in written:
            assert written[path] == (path.split("/")[-2], vectors[path])


def test_texture(spark, tables):
    found = {r.path: r.texture for r in image_jobs.gradient_texture(spark, tables).collect()}
    for path, pixels in PHOTOS.items():
        grey = [[0.2989 * r + 0.5870 * g + 0.1140 * b for r, g, b in row] for row in pixels.tolist()]
        across = [row[x + 1] - row[x] for row in grey for x in range(len(row) - 1)]
        along = [low[x] - high[x] for high, low in zip(grey, grey[1:]) for x in range(len(high))]
        expected = [value for steps in (across, along)
                    for value in ((np.mean(np.abs(steps)), np.std(steps)) if steps else (None, None))]
        assert found[path] == [None if v is None else pytest.approx(v) for v in expected]


def test_augmented_copies_follow_their_draws(spark, tables):
    found = {r.path: r for r in image_jobs.augment_training_images(spark, tables).collect()}
    assert set(found) == {p for p in PHOTOS if p != OTHER_NAME and draw("42", p) < 0.8}
    for path, row in found.items():
        expected = PHOTOS[path]
        one, two, three, four, five = (draw(f"aug{k}", path) for k in range(1, 6))
        angle, factor = (-20 + 40 * two if one < 0.5 else None), (0.8 + 0.4 * five if four < 0.5 else None)
        assert (row.rotation, row.flipped, row.brightness) == (pytest.approx(angle), three < 0.5, pytest.approx(factor))
        expected = expected if angle is None else turned(expected, angle)
        expected = mirrored(expected) if row.flipped else expected
        expected = expected if factor is None else np.minimum(expected * factor, 255)
        assert np.abs(pixels_of(row) - expected.astype(float)).max() <= 1
    assert len({(r.rotation is None, r.flipped, r.brightness is None) for r in found.values()}) > 3
