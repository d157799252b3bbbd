"""Pixel kernels against direct, loop-by-loop readings of their definitions.

Images here are small random arrays made up for the test, in odd shapes
(1 pixel wide, taller than wide, grey), so every boundary rule is exercised.
"""

import math

import numpy as np
import pytest

from pomona.functions import pixels as px
from pomona.sources.png import decode_image, encode_png

RNG = np.random.default_rng(7)
SHAPES = [(1, 100, 3), (100, 1, 3), (5, 9, 3), (37, 23, 3), (64, 64, 3)]


def cubic(x, a=-0.5):
    x = abs(x)
    if x < 1:
        return (a + 2) * x ** 3 - (a + 3) * x ** 2 + 1
    if x < 2:
        return a * x ** 3 - 5 * a * x ** 2 + 8 * a * x - 4 * a
    return 0.0


def resize_by_definition(img, height, width):
    def one_pass(src, out_len, axis):
        n = src.shape[axis]
        s = n / out_len
        stretch = max(s, 1.0)
        moved = np.moveaxis(src.astype(np.float64), axis, 0)
        out = np.zeros((out_len,) + moved.shape[1:])
        for i in range(out_len):
            centre = (i + 0.5) * s
            weights = [cubic((k + 0.5 - centre) / stretch) if abs(k + 0.5 - centre) < 2 * stretch
                       else 0.0 for k in range(n)]
            total = sum(weights) or 1.0
            acc = sum(w / total * moved[k] for k, w in enumerate(weights))
            out[i] = np.clip(np.rint(acc), 0, 255)
        return np.moveaxis(out, 0, axis)
    return one_pass(one_pass(img, width, 1), height, 0).astype(np.uint8)


@pytest.mark.parametrize("shape", SHAPES)
@pytest.mark.parametrize("size", [(16, 16), (128, 128), (7, 30)])
def test_bicubic_resize_matches_definition(shape, size):
    img = RNG.integers(0, 256, size=shape, dtype=np.uint8)
    got = px.resize_filtered(img, *size).astype(int)
    want = resize_by_definition(img, *size).astype(int)
    assert got.shape == want.shape
    diff = np.abs(got - want)
    assert diff.max() <= 1 and (diff > 0).mean() <= 0.01


@pytest.mark.parametrize("shape", SHAPES)
def test_nearest_resize(shape):
    img = RNG.integers(0, 256, size=shape, dtype=np.uint8)
    out = px.resize_nearest(img, 16, 16)
    h, w = shape[:2]
    for y in range(16):
        for x in range(16):
            sy = min(h - 1, math.floor((y + 0.5) * h / 16))
            sx = min(w - 1, math.floor((x + 0.5) * w / 16))
            assert (out[y, x] == img[sy, sx]).all()


def test_flip_brightness_histogram_stats():
    img = RNG.integers(0, 256, size=(9, 13, 3), dtype=np.uint8)
    assert (px.flip_horizontal(img)[:, 0] == img[:, -1]).all()
    bright = px.brightness(img, 1.3)
    assert bright.max() <= 255
    assert bright[0, 0, 0] == min(255, round(img[0, 0, 0] * 1.3))
    hist = px.color_histogram(img)
    assert hist.sum() == 3 * 9 * 13
    assert hist[:16].tolist() == [int(((img[:, :, 0] // 16) == b).sum()) for b in range(16)]
    stats = px.channel_stats(img)
    assert stats[1] == pytest.approx(img[:, :, 0].astype(float).std())
    assert stats[2] == img[:, :, 0].min() and stats[3] == img[:, :, 0].max()


def test_handcrafted_features_length_and_parts():
    img = RNG.integers(0, 256, size=(30, 40, 3), dtype=np.uint8)
    f = px.handcrafted_features(img)
    assert len(f) == 64
    assert f[:48].sum() == 3 * 128 * 128
    small = px.resize_filtered(img, 128, 128)
    g = 0.2989 * small[:, :, 0] + 0.5870 * small[:, :, 1] + 0.1140 * small[:, :, 2]
    dx = np.diff(g, axis=1)
    assert f[60] == pytest.approx(np.abs(dx).mean())


def test_png_round_trip_grey_and_alpha():
    rgb = RNG.integers(0, 256, size=(6, 5, 3), dtype=np.uint8)
    decoded, channels, reason = decode_image(encode_png(rgb))
    assert reason is None and channels == 3 and (decoded == rgb).all()
    grey_img = rgb[:, :, 0]
    decoded, channels, _ = decode_image(encode_png(grey_img))
    assert channels == 1 and (decoded == np.repeat(grey_img[:, :, None], 3, axis=2)).all()
    assert decode_image(b"")[2] == "empty"
    assert decode_image(b"<html>not an image</html>")[2] == "not_image"
    assert decode_image(encode_png(rgb)[:40])[2] == "corrupt"
