"""NumPy pixel kernels over decoded RGB images (H x W x 3 uint8).

They run inside Arrow batches on the executors (see
``pomona.operators.images``); each is a few vectorised array operations.
"""

from __future__ import annotations

import functools
import math

import numpy as np

# Luma weights of the grey image used by the texture features.
GREY_WEIGHTS = (0.2989, 0.5870, 0.1140)


def nearest_index(src: int, dst: int) -> np.ndarray:
    """Source index of each output index for nearest-neighbour stretching."""
    idx = np.floor((np.arange(dst) + 0.5) * src / dst).astype(np.int64)
    return np.clip(idx, 0, src - 1)


def resize_nearest(img: np.ndarray, height: int, width: int) -> np.ndarray:
    ys = nearest_index(img.shape[0], height)
    xs = nearest_index(img.shape[1], width)
    return img[ys][:, xs]


def _cubic(x: np.ndarray, a: float = -0.5) -> np.ndarray:
    x = np.abs(x)
    return np.where(x < 1, ((a + 2) * x - (a + 3)) * x * x + 1,
                    np.where(x < 2, (((x - 5) * x + 8) * x - 4) * a, 0.0))


def _lanczos(x: np.ndarray, a: int = 3) -> np.ndarray:
    x = np.asarray(x, dtype=np.float64)
    out = np.sinc(x) * np.sinc(x / a)
    return np.where(np.abs(x) < a, out, 0.0)


_FILTERS = {"bicubic": (_cubic, 2.0), "lanczos": (_lanczos, 3.0)}


def resample_weights(src: int, dst: int, kind: str) -> np.ndarray:
    """dst x src weight matrix of a separable filter.

    Output index i is centred on source position (i + 0.5) * s with
    s = src / dst; when shrinking the kernel is stretched by s. Taps sit at
    source pixel centres; taps outside the image are dropped and the rest are
    renormalised to sum 1.
    """
    kernel, support = _FILTERS[kind]
    scale = src / dst
    stretch = max(scale, 1.0)
    centres = (np.arange(dst) + 0.5) * scale
    taps = np.arange(src) + 0.5
    w = kernel((taps[None, :] - centres[:, None]) / stretch)
    w = np.where(np.abs(taps[None, :] - centres[:, None]) < support * stretch, w, 0.0)
    sums = w.sum(axis=1, keepdims=True)
    sums[sums == 0] = 1.0
    return w / sums


def resize_filtered(img: np.ndarray, height: int, width: int, kind: str = "bicubic") -> np.ndarray:
    """Separable resize, horizontal pass then vertical; each pass rounds and
    clips to 0..255. Works on H x W x C or H x W arrays."""
    squeeze = img.ndim == 2
    x = img[:, :, None] if squeeze else img
    wx = _weights(x.shape[1], width, kind)
    wy = _weights(x.shape[0], height, kind)
    planes = np.moveaxis(x.astype(np.float64), 2, 0)                 # C x H x W
    horiz = _filter_last_axis(planes, wx)                            # C x H x width
    vert = np.swapaxes(_filter_last_axis(np.swapaxes(horiz, 1, 2), wy), 1, 2)
    out = np.ascontiguousarray(np.moveaxis(vert, 0, 2)).astype(np.uint8)
    return out[:, :, 0] if squeeze else out


def _filter_last_axis(planes: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Weighted sums along the last axis (one matrix product), rounded to the
    nearest integer and clipped to 0..255."""
    return np.clip(np.rint(planes @ w.T), 0, 255)


@functools.lru_cache(maxsize=64)
def _weights(src: int, dst: int, kind: str) -> np.ndarray:
    """Cached ``resample_weights``: one matrix per size pair per worker."""
    w = resample_weights(src, dst, kind)
    w.setflags(write=False)
    return w


def flip_horizontal(img: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(img[:, ::-1])


def rotate(img: np.ndarray, degrees: float, fill: int = 255) -> np.ndarray:
    """Counter-clockwise rotation on the same canvas, nearest sampling.

    Each output pixel centre is rotated clockwise by the angle about the image
    centre (y pointing down) and takes the source pixel containing that point,
    or ``fill`` outside the source.
    """
    h, w = img.shape[:2]
    if degrees % 360 == 0:
        return img.copy()
    theta = math.radians(degrees)
    c, s = math.cos(theta), math.sin(theta)
    cx, cy = w / 2.0, h / 2.0
    ys, xs = np.mgrid[0:h, 0:w]
    dx = xs + 0.5 - cx
    dy = ys + 0.5 - cy
    sx = np.floor(cx + c * dx - s * dy).astype(np.int64)
    sy = np.floor(cy + s * dx + c * dy).astype(np.int64)
    inside = (sx >= 0) & (sx < w) & (sy >= 0) & (sy < h)
    out = np.full_like(img, fill)
    out[inside] = img[sy[inside], sx[inside]]
    return out


def brightness(img: np.ndarray, factor: float) -> np.ndarray:
    """Multiply every value by ``factor``, round, and clip to 0..255."""
    if factor == 1.0:
        return img.copy()
    return np.clip(np.rint(img.astype(np.float64) * factor), 0, 255).astype(np.uint8)


def color_histogram(img: np.ndarray) -> np.ndarray:
    """48 counts: 16 bins of width 16 for red, green and blue."""
    bins = (img.reshape(-1, 3) >> 4).astype(np.int64)
    return np.concatenate([np.bincount(bins[:, c], minlength=16) for c in range(3)])


def channel_stats(img: np.ndarray) -> np.ndarray:
    """Mean, population std, min, max of red, then green, then blue."""
    flat = img.reshape(-1, 3).astype(np.float64)
    out = []
    for c in range(3):
        v = flat[:, c]
        out += [v.mean(), v.std(), v.min(), v.max()]
    return np.array(out)


def grey(img: np.ndarray) -> np.ndarray:
    r, g, b = (img[:, :, c].astype(np.float64) for c in range(3))
    return GREY_WEIGHTS[0] * r + GREY_WEIGHTS[1] * g + GREY_WEIGHTS[2] * b


def gradient_texture(img: np.ndarray) -> list[float | None]:
    """[mean |dx|, std dx, mean |dy|, std dy] of first differences of grey;
    None for a direction without differences."""
    g = grey(img)
    out: list[float | None] = []
    for d in (np.diff(g, axis=1), np.diff(g, axis=0)):
        if d.size == 0:
            out += [None, None]
        else:
            out += [float(np.abs(d).mean()), float(d.std())]
    return out


def handcrafted_features(img: np.ndarray, size: int = 128) -> np.ndarray:
    """64 values: histogram, channel statistics and gradient texture after a
    bicubic resize to size x size."""
    small = resize_filtered(img, size, size, "bicubic")
    texture = [0.0 if v is None else v for v in gradient_texture(small)]
    return np.concatenate([color_histogram(small).astype(np.float64), channel_stats(small),
                           np.array(texture)])


def normalize(img: np.ndarray, dtype: type = np.float32) -> np.ndarray:
    """Float tensor in y, x, channel order with v / 127.5 - 1."""
    return (img.astype(dtype) / dtype(127.5) - dtype(1.0)).reshape(-1)


def _dct_matrix(n: int) -> np.ndarray:
    k = np.arange(n)[:, None]
    i = np.arange(n)[None, :]
    return np.cos(np.pi * (2 * i + 1) * k / (2 * n))


_DCT64 = _dct_matrix(64)
#: Coefficients below this are zero but for rounding (the largest are near 1e6).
ROUNDING = 1e-6


def perceptual_hash(img: np.ndarray, hash_size: int = 16, factor: int = 4) -> list[int]:
    """256-bit DCT hash (Zauner, 2010) packed into 4 signed 64-bit words.

    Grey L = (299 R + 587 G + 114 B) / 1000 rounded to 8 bits, Lanczos resize
    to 64 x 64, 2-D DCT-II, the top-left 16 x 16 block compared with its
    median; bit i (row-major) sits at position 63 - i mod 64 of word i div 64.
    """
    n = hash_size * factor
    rgb = img.astype(np.int64)
    lum = ((rgb[:, :, 0] * 299 + rgb[:, :, 1] * 587 + rgb[:, :, 2] * 114 + 500) // 1000)
    small = resize_filtered(lum.astype(np.uint8), n, n, "lanczos").astype(np.float64)
    dct = (_DCT64 if n == 64 else _dct_matrix(n))
    coeffs = dct @ small @ dct.T
    low = coeffs[:hash_size, :hash_size]
    low = np.where(np.abs(low) < ROUNDING, 0.0, low)
    bits = (low > np.median(low)).reshape(-1)
    words = []
    for w in range(len(bits) // 64):
        value = 0
        for b in bits[w * 64:(w + 1) * 64]:
            value = (value << 1) | int(b)
        if value >= 1 << 63:
            value -= 1 << 64
        words.append(value)
    return words
