"""Packing tokenised documents into training sequences without padding.

The token count of a document is a sum of powers of two, so the document is cut
into pieces of those lengths (the longest allowed length repeats). Every piece
is a sequence of its own; a trainer batches sequences of equal length. No
sequence crosses documents and none needs padding.
"""

from __future__ import annotations

import os
import unicodedata
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.llm.steps import store
from pomona.llm.text_kernels import BYTE_CODES, batch_slices, encode_texts, mix, word_chunks
from pomona.operators.images import ship_library
from pomona.session import new_work_dir
from pomona.sources.tables import read_table

MAX_TOKENS = 4096
END_OF_DOCUMENT = 2
TOKENIZER_FILE = "word_bpe_49k.json"
MAX_KNOWN_WORDS = 1_000_000

_spaces = np.ones(256, dtype=bool)
_spaces[[9, 10, 11, 12, 13, 32]] = False
_letters = np.zeros(256, dtype=bool)
_letters[ord("a"):ord("z") + 1] = _letters[ord("A"):ord("Z") + 1] = True
_marks = _spaces & ~_letters
_marks[128:] = _marks[ord("0"):ord("9") + 1] = False
_marks[:33] = False
_lower = np.arange(256, dtype=np.uint8)
_lower[ord("A"):ord("Z") + 1] += 32
_POWERS = np.cumprod(np.full(1024, 0xD6E8FEB86659FD93, dtype=np.uint64), dtype=np.uint64)

#: The printable stand-ins of byte values in byte-level vocabularies: printable
#: Latin-1 characters stand for themselves, the others for 256, 257, ...
_own = {*range(33, 127), *range(161, 173), *range(174, 256)}
_rest = [b for b in range(256) if b not in _own]
_BYTE_CHARS = {b: chr(b if b in _own else 256 + _rest.index(b)) for b in range(256)}


class WordTokenizer:
    """Token ids of whole texts, tokenising every distinct word once.

    Valid for tokenizers that split at white space and between a letter and an
    ASCII mark, drop white space and ignore case. The words seen so far are
    kept as sorted hashes with their ids, and forgotten beyond a bound.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self._keys = np.empty(0, dtype=np.uint64)
        self._starts = np.empty(0, dtype=np.int64)
        self._sizes = np.empty(0, dtype=np.int64)
        self._ids = np.empty(0, dtype=np.uint32)

    def _word_ids(self, word: str) -> list[int]:
        plain = unicodedata.normalize("NFC", word).lower() if "Σ" not in word else ""
        if plain.isalpha():
            chars = plain if plain.isascii() else "".join(map(_BYTE_CHARS.get, plain.encode()))
            return [token.id for token in self._tokenizer.model.tokenize(chars)]
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        if len(self._keys) + len(keys) > MAX_KNOWN_WORDS:
            self._forget()
        lists = [self._word_ids(w) for w in words]
        sizes = np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))
        starts = np.cumsum(sizes) - sizes + len(self._ids)
        self._ids = np.concatenate([self._ids, np.array([i for ids in lists for i in ids], dtype=np.uint32)])
        all_keys = np.concatenate([self._keys, keys])
        order = np.argsort(all_keys)
        self._keys = all_keys[order]
        self._starts = np.concatenate([self._starts, starts])[order]
        self._sizes = np.concatenate([self._sizes, sizes])[order]

    def _chunk(self, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Offsets, token counts and token ids of the words of one chunk."""
        solid = _spaces[piece]
        before = np.concatenate([[32], piece[:-1]]).astype(np.uint8)
        first = solid & (~_spaces[before] | (_marks[piece] & _letters[before]))
        starts = np.flatnonzero(first)
        if not len(starts):
            return starts, starts, np.empty(0, dtype=np.uint32)
        followed = np.concatenate([piece[1:], [0]]) >= 128
        folded = np.where(followed, piece, _lower[piece])
        inside = np.flatnonzero(solid)
        heads = np.flatnonzero(first[inside])
        sizes = np.diff(heads, append=len(inside))
        place = np.arange(len(inside)) - np.repeat(heads, sizes)
        hashes = mix(np.add.reduceat(BYTE_CODES[folded[inside]] * _POWERS[place & 1023], heads)
                     + sizes.astype(np.uint64))
        distinct, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        for _ in range(2):  # again if learning has made it forget
            at = np.minimum(np.searchsorted(self._keys, distinct), max(0, len(self._keys) - 1))
            new = self._keys[at] != distinct if len(self._keys) else np.ones(len(distinct), dtype=bool)
            if not new.any():
                break
            if len(self._keys) + new.sum() > MAX_KNOWN_WORDS:
                self._forget()
                new[:] = True
            raw = folded.tobytes()
            self._learn(distinct[new], [raw[starts[i]:starts[i] + sizes[i]].decode() for i in sample[new]])
        at = np.searchsorted(self._keys, distinct)[which]
        counts = self._sizes[at]
        offsets = np.cumsum(counts) - counts
        ids = self._ids[np.arange(counts.sum()) + np.repeat(self._starts[at] - offsets, counts)]
        return starts, counts, ids

    def encode(self, texts: list) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in order, and the number of ids per text."""
        buffer, ends = encode_texts(texts)
        totals, ids = np.zeros(len(texts), dtype=np.int64), []
        for offset, piece in word_chunks(buffer, _spaces):
            starts, counts, found = self._chunk(piece)
            owner = np.searchsorted(ends, starts + offset, side="right")
            totals += np.bincount(owner, counts, minlength=len(texts)).astype(np.int64)
            ids.append(found)
        return np.concatenate(ids) if ids else np.empty(0, np.uint32), totals


def binary_pieces(tokens: int, longest: int = MAX_TOKENS) -> list[int]:
    """Piece lengths of a document: the longest repeated, then one for every
    binary digit of the rest, in falling order."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


_TOKENIZERS: dict[int, WordTokenizer] = {}


def cut_documents(documents: DataFrame, tokenizer_json: str, key: str = "doc_id", text: str = "text",
                  longest: int = MAX_TOKENS, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """One row per piece of every document, with its token ids.

    Columns: ``key``, ``start`` (the document's tokens before it), ``length`` (a
    power of two up to ``longest``), ``ids_crc32``, ``doc_tokens`` and ``ids``.
    Every document ends with ``end_id``, so that a null or empty text is one piece
    of that token. Repeated rows give repeated pieces.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    spark = documents.sparkSession
    ship_library(spark)
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    definition = spark.sparkContext.broadcast(tokenizer_json)

    def cut(batches):
        name = hash(definition.value)
        if name not in _TOKENIZERS:
            _TOKENIZERS.clear()
            _TOKENIZERS[name] = WordTokenizer(definition.value)
        tokenizer = _TOKENIZERS[name]
        for batch in batches:
            for part in batch_slices(batch, "text"):
                ids, counts = tokenizer.encode(part.column("text").to_pylist())
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, end_id).astype("<u4")
                counts = counts + 1
                lengths = [binary_pieces(int(n), longest) for n in counts]
                owner = np.repeat(np.arange(len(counts)), [len(x) for x in lengths])
                length = np.array([n for x in lengths for n in x], dtype=np.int64)
                offset = np.cumsum(length) - length
                start = offset - np.repeat(np.cumsum(counts) - counts, [len(x) for x in lengths])
                view = memoryview(ids).cast("B")
                sums = [zlib.crc32(view[4 * a:4 * (a + n)]) for a, n in zip(offset.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(owner)), pa.array(start), pa.array(length),
                     pa.array(sums, pa.int64()), pa.array(counts[owner]),
                     pa.ListArray.from_arrays(pa.array(np.append(offset, len(ids)).astype(np.int32)),
                                              pa.array(ids.astype(np.int32)))],
                    names=["key", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(cut, f"key {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
                                "ids array<int>").withColumnRenamed("key", key)


def number_sequences(pieces: DataFrame, key: str = "doc_id") -> DataFrame:
    """Bucket pieces by length and give each its own sequence.

    Sequences of one length follow each other in ``sequence_id``; the order
    within a length is that of the documents. ``offset`` is 0: a sequence
    holds one piece. The pieces are stored first, because sorting by range reads
    its input twice.
    """
    pieces = store(pieces, new_work_dir(pieces.sparkSession, "pieces"))
    order = [F.col("length").desc(), F.col(key), F.col("start"), F.col("ids_crc32")]
    return (pieces.repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The text of a tokenizer file, by default from the folder TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents cut and numbered, without the token ids themselves."""
    documents = read_table(spark, tables_dir, "documents")
    return number_sequences(cut_documents(documents, read_tokenizer()).drop("ids"))
