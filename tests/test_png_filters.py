"""Filtered PNG rows against a byte-by-byte statement of the filters."""

import struct
import time
import zlib

import numpy as np
import pytest

from pomona.sources.png import PNG_SIGNATURE, decode_png


def filtered_png(pixels: np.ndarray, kinds: list[int]) -> bytes:
    """``pixels`` (H x W x 3 or 4) as a PNG whose row y uses filter ``kinds[y]``."""
    height, width, bpp = pixels.shape
    padded = np.zeros((height + 1, width + 1, bpp), dtype=np.int64)
    padded[1:, 1:] = pixels
    left, up, corner = padded[1:, :-1], padded[:-1, 1:], padded[:-1, :-1]
    near = [np.abs(left + up - corner - x) for x in (left, up, corner)]
    paeth = np.choose(np.argmin(near, axis=0), [left, up, corner])
    guesses = [np.zeros_like(left), left, up, (left + up) // 2, paeth]
    raw = b"".join(bytes([k]) + ((pixels[y] - guesses[k][y]) % 256).astype(np.uint8).tobytes()
                   for y, k in enumerate(kinds))

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    header = struct.pack(">IIBBBBB", width, height, 8, {3: 2, 4: 6}[bpp], 0, 0, 0)
    return (PNG_SIGNATURE + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw, 1))
            + chunk(b"IEND", b""))


@pytest.mark.parametrize("shape", [(1, 1, 3), (1, 9, 3), (9, 1, 4), (7, 12, 3), (12, 7, 4), (40, 40, 3)])
@pytest.mark.parametrize("kind", [0, 1, 2, 3, 4, None])
def test_every_filter_is_reversed(shape, kind):
    draw = np.random.default_rng(3)
    pixels = draw.integers(0, 256, shape)
    kinds = [kind] * shape[0] if kind is not None else draw.integers(0, 5, shape[0]).tolist()
    assert np.array_equal(decode_png(filtered_png(pixels, kinds))[0], pixels[:, :, :3])


def test_large_paeth_images_decode_fast():
    pixels = np.random.default_rng(4).integers(0, 256, (1000, 1000, 3))
    data = filtered_png(pixels, [4] * 1000)
    start = time.process_time()
    decode_png(data)
    assert time.process_time() - start < 1.0
