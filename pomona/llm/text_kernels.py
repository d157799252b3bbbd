"""NumPy kernels over whole texts, used inside Arrow batches.

Words are runs of ASCII letters, digits and non-ASCII characters in the
lower-cased text; everything else separates them. All hashes are polynomial
over 64-bit words with fixed constants, so they agree between executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text worked on at once; the arrays made from it take about 8 bytes a byte each.
CHUNK_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)

_is_word = np.zeros(256, dtype=bool)
_is_word[128:] = True
for _low, _high in (("0", "9"), ("a", "z"), ("A", "Z")):
    _is_word[ord(_low):ord(_high) + 1] = True
IS_WORD = _is_word
_ASCII_LOWER = np.arange(256, dtype=np.uint8)
_ASCII_LOWER[ord("A"):ord("Z") + 1] += 32

#: One random odd code per byte value, and the powers of the base by place.
BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_POWERS = np.cumprod(np.full(1024, _BASE, dtype=np.uint64), dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all inputs."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def rolling_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` codes, built by doubling run lengths.

    The hash of a run of 2m codes is made from the pair of hashes of its
    halves, so a length costs about log2(length) vector operations.
    """
    if len(codes) < length:
        return np.empty(0, dtype=np.uint64)
    total, covered = None, 0
    current, span, power = codes.astype(np.uint64, copy=False), 1, np.array([_BASE])
    left = length
    while left:
        if left & 1:
            if total is None:
                total = current
            else:
                size = len(current) - covered
                total = total[:size] * power + current[covered:]
            covered += span
        left >>= 1
        if left:
            current = current[:-span] * power + current[span:]
            power = power * power
            span *= 2
    return total[:len(codes) - length + 1]


def encode_texts(texts: list, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, each followed by a line feed, and the
    offset just after each line feed. A null text counts as empty."""
    data = [((t or "").lower() if lower else (t or "")).encode("utf-8") for t in texts]
    data.append(b"")
    ends = np.cumsum([len(d) + 1 for d in data[:-1]], dtype=np.int64)
    return np.frombuffer(b"\n".join(data), dtype=np.uint8), ends


def word_chunks(buffer: np.ndarray, inside: np.ndarray = IS_WORD) -> Iterator[tuple[int, np.ndarray]]:
    """Pieces of a byte array of about CHUNK_BYTES that end between words (runs
    of bytes marked in ``inside``), with their offsets, so that memory does not
    grow with the texts."""
    at = 0
    while at < len(buffer):
        end = min(at + CHUNK_BYTES, len(buffer))
        while end < len(buffer) and inside[buffer[end - 1]]:
            gaps = np.flatnonzero(~inside[buffer[end:end + 65536]])
            end = end + int(gaps[0]) + 1 if len(gaps) else min(end + 65536, len(buffer))
        yield at, buffer[at:end]
        at = end


def hash_words(texts: list, prefixes: tuple[int, ...] = (), ascii_case: bool = False) -> tuple[np.ndarray, ...]:
    """Hashes of all words of all texts in order, and the words per text.

    With ``prefixes`` a third array has one row per given length, with the
    hashes of the words' first bytes up to that length. With ``ascii_case`` only
    the letters A to Z are lower-cased.
    """
    buffer, ends = encode_texts(texts, lower=not ascii_case)
    if ascii_case:
        buffer = _ASCII_LOWER[buffer]
    hashes, heads, places = [], [], []
    for offset, piece in word_chunks(buffer):
        inside = np.flatnonzero(IS_WORD[piece])
        if not len(inside):
            continue
        first = np.flatnonzero(np.diff(inside, prepend=-2) > 1)
        sizes = np.diff(first, append=len(inside))
        place = np.arange(len(inside)) - np.repeat(first, sizes)
        values = BYTE_CODES[piece[inside]] * _POWERS[place & 1023]
        hashes.append(mix(np.add.reduceat(values, first)))
        if prefixes:
            heads.append(np.stack([mix(np.add.reduceat(
                np.where(place < n, values, np.uint64(0)), first) + np.uint64(n)) for n in prefixes]))
        places.append(inside[first] + offset)
    empty = np.empty(0, dtype=np.uint64)
    where = np.concatenate(places) if places else np.empty(0, dtype=np.int64)
    counts = np.diff(np.searchsorted(where, ends), prepend=0)
    out = (np.concatenate(hashes) if hashes else empty, counts)
    if not prefixes:
        return out
    return (*out, np.concatenate(heads, axis=1) if heads else np.empty((len(prefixes), 0), np.uint64))


def batch_slices(batch: pa.RecordBatch, text_column: str,
                 max_bytes: int = 4 * CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of an Arrow batch with about ``max_bytes`` of text each (one
    text at least)."""
    sizes = pc.binary_length(batch.column(text_column)).fill_null(0).to_numpy(
        zero_copy_only=False)
    group = np.cumsum(sizes + 64) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(int(a), int(b - a))
