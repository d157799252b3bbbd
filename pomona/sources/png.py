"""Decoding image bytes held in a binary column.

Spark's ``image`` source decodes files, not bytes already in a table, so
listings stored as tables are decoded here: PNG streams are inflated with
``zlib`` and unfiltered with NumPy, one image at a time inside an Arrow batch.
Other formats are recognised by their signature so that rejects can say
whether a file is not an image at all or a damaged one.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


class DecodeError(ValueError):
    """The bytes carry an image signature but do not decode completely."""


def sniff_format(data: bytes) -> str | None:
    """'png', 'jpeg', 'gif', 'bmp', 'tiff', 'webp', or None for no image signature."""
    if data.startswith(PNG_SIGNATURE):
        return "png"
    if data.startswith(b"\xff\xd8\xff"):
        return "jpeg"
    if data.startswith(b"GIF87a") or data.startswith(b"GIF89a"):
        return "gif"
    if data.startswith(b"BM"):
        return "bmp"
    if data.startswith(b"II*\x00") or data.startswith(b"MM\x00*"):
        return "tiff"
    if len(data) >= 12 and data.startswith(b"RIFF") and data[8:12] == b"WEBP":
        return "webp"
    return None


def _chunks(data: bytes):
    pos = len(PNG_SIGNATURE)
    end = len(data)
    while pos < end:
        if pos + 8 > end:
            raise DecodeError("truncated chunk header")
        (length,) = struct.unpack(">I", data[pos:pos + 4])
        kind = data[pos + 4:pos + 8]
        body_end = pos + 8 + length
        if body_end + 4 > end:
            raise DecodeError("truncated chunk")
        body = data[pos + 8:body_end]
        (crc,) = struct.unpack(">I", data[body_end:body_end + 4])
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            raise DecodeError("bad chunk checksum")
        yield kind, body
        pos = body_end + 4
        if kind == b"IEND":
            return
    raise DecodeError("missing IEND")


def _unfilter(raw: np.ndarray, height: int, stride: int, bpp: int) -> np.ndarray:
    """Reverse the per-scanline PNG filters (None, Sub, Up, Average, Paeth)."""
    rows = raw.reshape(height, stride + 1)
    kinds = rows[:, 0]
    if kinds.max() > 4:
        raise DecodeError(f"unknown filter {kinds.max()}")
    if kinds.max() > 2:
        return _unfilter_diagonals(rows[:, 1:], kinds, stride // bpp, bpp)
    out = np.zeros((height, stride), dtype=np.uint8)
    prior = np.zeros(stride, dtype=np.uint8)
    for y in range(height):
        line = rows[y, 1:]
        if kinds[y] == 0:
            prior = line
        elif kinds[y] == 1:
            # Sub: running sum modulo 256 along each byte lane of a pixel.
            prior = np.cumsum(line.reshape(-1, bpp), axis=0, dtype=np.uint8).reshape(-1)
        else:
            prior = line + prior
        out[y] = prior
    return out


def _unfilter_diagonals(lines: np.ndarray, kinds: np.ndarray, width: int, bpp: int) -> np.ndarray:
    """Reverse filters that also predict from the left and upper-left pixel.

    The pixels of one anti-diagonal do not depend on each other, so each
    diagonal is one step. ``last`` and ``before`` hold the two diagonals before
    it by row, after a zero row that stands for the image's upper edge.
    """
    height = len(lines)
    flat = lines.copy().reshape(-1, bpp)
    sub, up, average, paeth = (np.repeat((kinds == k)[:, None], bpp, axis=1) for k in (1, 2, 3, 4))
    last, before, current = (np.zeros((height + 1, bpp), dtype=np.int16) for _ in range(3))
    for d in range(height + width - 1):
        top, bottom = max(0, d - width + 1), min(d, height - 1) + 1
        here = slice(d + top * (width - 1), d + (bottom - 1) * (width - 1) + 1, max(width - 1, 1))
        rows = slice(top, bottom)
        left, above, corner = last[top + 1:bottom + 1], last[rows], before[rows]
        from_left, from_above = np.abs(above - corner), np.abs(left - corner)
        from_corner = np.abs(left + above - 2 * corner)
        nearest = np.where((from_left <= from_above) & (from_left <= from_corner), left,
                           np.where(from_above <= from_corner, above, corner))
        guess = (nearest * paeth[rows] + ((left + above) >> 1) * average[rows]
                 + above * up[rows] + left * sub[rows])
        current[top + 1:bottom + 1] = (flat[here] + guess) & 255
        flat[here] = current[top + 1:bottom + 1]
        last, before, current = current, last, before
    return flat.reshape(height, width * bpp)


_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


def decode_png(data: bytes) -> tuple[np.ndarray, int]:
    """Decode a complete PNG stream to (H x W x 3 uint8 RGB, source channels).

    Grey is repeated into three channels and alpha is dropped, not blended.
    Source channels are 1 for grey, 3 for RGB and palette images, and 4 for any
    image with alpha or transparency.
    """
    if not data.startswith(PNG_SIGNATURE):
        raise DecodeError("not a PNG stream")
    header = None
    palette = None
    transparency = False
    idat = []
    for kind, body in _chunks(data):
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"tRNS":
            transparency = True
        elif kind == b"IDAT":
            idat.append(body)
    if header is None:
        raise DecodeError("missing IHDR")
    width, height, depth, color, _, _, interlace = header
    if width <= 0 or height <= 0:
        raise DecodeError("empty image")
    if interlace != 0:
        raise DecodeError("interlaced PNG is not supported")
    if color not in _CHANNELS or depth not in (8, 16) or (color == 3 and depth != 8):
        raise DecodeError(f"unsupported PNG colour type {color} at depth {depth}")
    channels = _CHANNELS[color]
    sample_bytes = depth // 8
    bpp = channels * sample_bytes
    stride = width * bpp
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(b"".join(idat)) + inflater.flush()
    except zlib.error as exc:
        raise DecodeError(f"bad image data: {exc}") from exc
    if not inflater.eof or len(raw) != height * (stride + 1):
        raise DecodeError("truncated image data")
    pixels = _unfilter(np.frombuffer(raw, dtype=np.uint8), height, stride, bpp)
    if sample_bytes == 2:
        pixels = pixels.reshape(height, width * channels, 2)[:, :, 0]
    pixels = pixels.reshape(height, width, channels)
    if color == 3:
        if palette is None or pixels.max(initial=0) >= len(palette):
            raise DecodeError("bad palette")
        rgb = palette[pixels[:, :, 0]]
        return rgb, 4 if transparency else 3
    if channels in (1, 2):
        rgb = np.repeat(pixels[:, :, :1], 3, axis=2)
    else:
        rgb = pixels[:, :, :3]
    return np.ascontiguousarray(rgb), 4 if channels == 2 else channels


def decode_image(data: bytes | None) -> tuple[np.ndarray | None, int, str | None]:
    """(RGB pixels or None, source channels, reject reason or None).

    Reasons: 'empty' for no bytes, 'not_image' without an image signature,
    'corrupt' when a signature is present but decoding fails or the format has
    no decoder here.
    """
    if not data:
        return None, 0, "empty"
    fmt = sniff_format(data)
    if fmt is None:
        return None, 0, "not_image"
    if fmt != "png":
        return None, 0, "corrupt"
    try:
        rgb, channels = decode_png(data)
    except (DecodeError, ValueError, struct.error):
        return None, 0, "corrupt"
    return rgb, channels, None


def encode_png(rgb: np.ndarray) -> bytes:
    """Encode H x W x 3 (or H x W grey, or H x W x 4) uint8 pixels as a PNG."""
    arr = np.asarray(rgb, dtype=np.uint8)
    if arr.ndim == 2:
        arr = arr[:, :, None]
    height, width, channels = arr.shape
    color = {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    raw = b"".join(b"\x00" + arr[y].tobytes() for y in range(height))

    def chunk(kind: bytes, body: bytes) -> bytes:
        return (struct.pack(">I", len(body)) + kind + body
                + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF))

    ihdr = struct.pack(">IIBBBBB", width, height, 8, color, 0, 0, 0)
    return (PNG_SIGNATURE + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(raw))
            + chunk(b"IEND", b""))
