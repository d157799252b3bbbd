"""Removal of passages that occur more than once in a corpus, byte for byte.

Window starts are ranked by the string they share, for growing lengths, and
leave as soon as that string is unique. To keep the first round small it ranks
only anchors: the 32-byte string with the smallest hash in every window of the
full length. Equal windows have equal anchors at the same distance, so a window
can only repeat if its anchor does. The starts around repeated anchors then go
in blocks at fixed distances from the anchor. If everything a block covers
occurs twice, all its windows do; if the part common to its windows is unique,
none does; otherwise narrower blocks, with a longer common part, are ranked in
the next round, down to single windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from pomona.llm.steps import discard, store
from pomona.llm.text_kernels import BYTE_CODES, batch_slices, mix, rolling_hashes
from pomona.operators.images import ship_library
from pomona.session import new_work_dir
from pomona.sources.tables import read_table

WINDOW = 200
ANCHOR = 32
#: Window starts per block in each round; each is a multiple of the next.
BLOCKS = (32, 8, 1)
STEP = 1 << 20
#: Stands before and after a text; no UTF-8 text holds this byte.
OUTSIDE = b"\xff"


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values."""
    span, size = 1, len(values) - width + 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:size], values[width - span:width - span + size])


def anchor_places(data: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of at most ``STEP`` + ``window`` bytes, the place of its
    anchor (the leftmost, if several are lowest), and the hash at every place."""
    grams = mix(rolling_hashes(BYTE_CODES[data], anchor))
    places = np.uint64(2 * STEP - 1)
    ranked = (grams & ~places) | np.arange(len(grams), dtype=np.uint64)
    return (_lowest(ranked, window - anchor + 1) & places).astype(np.int64), grams.view(np.int64)


def anchor_counts(data: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct anchors of a text and how many places hold each."""
    found = [np.empty(0, np.int64)]
    for at in range(0, len(data) - window + 1, STEP):
        places, grams = anchor_places(data[at:at + STEP + window - 1], window, anchor)
        found.append(grams[places[np.diff(places, prepend=-1) > 0]])
    return np.unique(np.concatenate(found), return_counts=True)


def _anchors(window: int, anchor: int):
    def anchors(batches):
        for batch in batches:
            for part in batch_slices(batch, "text"):
                grams, counts, docs = [], [], []
                for row, text in enumerate(part.column("text").to_pylist()):
                    own, n = anchor_counts(np.frombuffer((text or "").encode(), np.uint8), window, anchor)
                    grams.append(own)
                    counts.append(n)
                    docs.append(np.full(len(own), row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(grams)),
                     part.column("doc").take(pa.array(np.concatenate(docs).astype(np.int64))),
                     pa.array(np.concatenate(counts).astype(np.int64))], names=["anchor", "doc", "n"])
    return anchors


def suspect_blocks(text: bytes, repeated: np.ndarray, window: int, anchor: int,
                   width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of ``width`` window starts around repeated anchors: first start,
    hash of the part common to their windows and hash of all they cover. A block
    may begin before the text or end behind it."""
    edge = width - 1
    data = np.frombuffer(text, np.uint8)
    padded = np.frombuffer(OUTSIDE * edge + text + OUTSIDE * edge, np.uint8)
    starts, common, whole = ([np.empty(0, t)] for t in (np.int64, np.uint64, np.uint64))
    for at in range(0, len(data) - window + 1, STEP):
        places, grams = anchor_places(data[at:at + STEP + window - 1], window, anchor)
        distance = places - np.arange(len(places))
        first = places - distance // width * width - edge
        new = np.flatnonzero((np.diff(first, prepend=first[0] - 1) != 0) | (np.diff(places, prepend=-1) != 0))
        first = np.unique(first[new[np.isin(grams[places[new]], repeated)]])
        codes = BYTE_CODES[padded[at:at + STEP + window + 3 * edge]]
        starts.append(first + at)
        common.append(rolling_hashes(codes, window - edge)[first + 2 * edge])
        whole.append(rolling_hashes(codes, window + edge)[first + edge])
    starts, one = np.unique(np.concatenate(starts), return_index=True)
    return starts, mix(np.concatenate(common)[one]), np.concatenate(whole)[one]


def _binary_rows(rows: np.ndarray) -> pa.Array:
    """A matrix of bytes as one binary value per row."""
    n, width = rows.shape
    ends = np.arange(n + 1, dtype=np.int32) * np.int32(width)
    return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(ends), pa.py_buffer(rows.tobytes())])


def _blocks(window: int, anchor: int, width: int):
    """The first blocks of every text, one of each kind. What a text repeats
    itself comes as finished spans, with ``end`` and no hashes."""
    reach = window + width - 1

    def blocks(batches):
        for batch in batches:
            for part in batch_slices(batch, "text"):
                for row, (text, repeated) in enumerate(zip(part.column("text").to_pylist(),
                                                           part.column("repeated").to_pylist())):
                    start, common, whole = suspect_blocks(text.encode(), np.array(repeated), window, anchor, width)
                    _, one, kind, n = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
                    again = start[n[kind] > 1]
                    gaps = np.flatnonzero(np.diff(again) > reach)
                    low, high = again, again
                    if len(again):
                        low, high = again[np.append(0, gaps + 1)], again[np.append(gaps, -1)]
                    rows, none = pa.array(np.full(len(one) + len(low), row)), pa.nulls(len(low), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc").take(rows), part.column("version").take(rows),
                         pa.array(np.concatenate([start[one], low])),
                         pa.concat_arrays([pa.nulls(len(one), pa.int64()), pa.array(high + reach)]),
                         *(pa.concat_arrays([pa.array(h[one].view(np.int64)), none]) for h in (common, whole))],
                        names=["doc", "version", "start", "end", "common", "whole"])
    return blocks


def _edges(window: int, width: int):
    """Blocks with the bytes before and after the part common to their windows,
    and the last window start of their text."""
    edge = width - 1

    def edges(batches):
        for batch in batches:
            for part in batch_slices(batch, "text"):
                for row, text in enumerate(part.column("text").to_pylist()):
                    text, blocks = text.encode(), part.column("blocks")[row].values
                    start, common = blocks.field("start"), blocks.field("common")
                    padded = np.frombuffer(OUTSIDE * edge + text + OUTSIDE * edge, np.uint8)
                    before = (start.to_numpy() + edge)[:, None] + np.arange(edge)
                    rows = pa.array(np.full(len(start), row))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc").take(rows), part.column("version").take(rows), start,
                         pa.array(np.full(len(start), len(text) - window)), common,
                         _binary_rows(padded[before]), _binary_rows(padded[before + window])],
                        names=["doc", "version", "start", "last", "common", "before", "after"])
    return edges


def _narrower(blocks: DataFrame, width: int, part: int) -> DataFrame:
    """Blocks of ``width`` starts cut into blocks of ``part`` starts that hold a
    window of the text."""
    at, edge = F.col("at"), part - 1
    return (blocks.withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(width - part), F.lit(part))))
            .select("doc", "version", (F.col("start") + at).alias("start"), "last",
                    F.xxhash64("common", "at", F.substring("before", at + part, F.lit(width)),
                               F.substring("after", F.lit(1), at)).alias("common"),
                    F.substring("before", at + 1, F.lit(edge)).alias("before"),
                    F.substring("after", at + 1, F.lit(edge)).alias("after"))
            .where((F.col("start") + edge >= 0) & (F.col("start") <= F.col("last")))
            .withColumn("whole", F.xxhash64("common", "before", "after")))


def _rank(blocks: DataFrame, reach: int, path: str) -> tuple[DataFrame, DataFrame]:
    """Spans of the blocks that occur twice as a whole, and one block of each
    kind that shares only the part common to its windows with others.

    Blocks with a unique common part leave. Only two hashes a block are grouped,
    and copies shrink to one row before their windows are looked at.
    """
    def spans(found: DataFrame) -> DataFrame:
        return found.select("doc", "version", "start", (F.col("start") + reach).alias("end"))

    shared = blocks.groupBy("common").agg(
        F.count("*").alias("n"), (F.min("whole") == F.max("whole")).alias("equal")).where("n > 1").drop("n")
    shared = store(blocks.join(shared, "common"), f"{path}-shared")
    mixed = shared.where("not equal").drop("equal")
    kinds = store(mixed.groupBy("whole").agg(F.count("*").alias("n"), F.min(F.struct(
        *(c for c in mixed.columns if c != "whole"))).alias("one")), f"{path}-kinds")
    copies = mixed.join(kinds.where("n > 1").select("whole"), "whole")
    return spans(shared.where("equal")).unionByName(spans(copies)), kinds.select("one.*")


def _repeated_spans(suspects: DataFrame, window: int, anchor: int, work: str) -> DataFrame:
    """Spans of all windows around repeated anchors that occur twice; they may
    reach beyond the text."""
    width, *parts = (w for w in BLOCKS if w <= window)
    kind = suspects.schema["doc"].dataType.simpleString()
    blocks = store(suspects.mapInArrow(
        _blocks(window, anchor, width),
        f"doc {kind}, version long, start long, end long, common long, whole long"), f"{work}/blocks")
    found = blocks.where("end is not null").select("doc", "version", "start", "end")
    spans, blocks = _rank(blocks.where("end is null").drop("end"), window + width - 1, f"{work}/{width}")
    found = found.unionByName(spans)
    if parts:
        wanted = blocks.groupBy("doc", "version").agg(F.collect_list(F.struct("start", "common")).alias("blocks"))
        blocks = store(suspects.drop("repeated").join(wanted, ["doc", "version"]).mapInArrow(
            _edges(window, width), f"doc {kind}, version long, start long, last long, common long, before binary, "
            "after binary"), f"{work}/edges")
    for part in parts:
        spans, blocks = _rank(store(_narrower(blocks, width, part), f"{work}/{part}"), window + part - 1,
                              f"{work}/{part}")
        found, width = found.unionByName(spans), part
    return found


def _cut(batches):
    """Take the spans out of the first column, the text; the others pass."""
    for batch in batches:
        for part in batch_slices(batch, batch.schema.names[0]):
            kept, removed, runs = [], [], []
            for text, spans in zip(part.column(0).to_pylist(), part.column("spans").to_pylist()):
                data, out, at, gone, n = text.encode(), [], 0, 0, 0
                end = -1
                for span in sorted((max(s["start"], 0), min(s["end"], len(data))) for s in spans or ()):
                    if span[0] > end:
                        out.append(data[at:span[0]])
                        n += 1
                        gone += span[1] - span[0]
                        end = span[1]
                    elif span[1] > end:
                        gone += span[1] - end
                        end = span[1]
                    at = end
                out.append(data[at:])
                kept.append(b"".join(out))
                removed.append(gone)
                runs.append(n)
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                 pa.array(runs, pa.int64())],
                names=[*part.schema.names[:-1], "kept", "n_removed", "n_spans"])


def remove_repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text",
                             window: int = WINDOW) -> DataFrame:
    """Every row of ``documents`` with ``kept``, ``n_removed`` and ``n_spans``.

    Removed is each UTF-8 byte covered by a string of ``window`` bytes that also
    starts anywhere else, in the same text or another. ``kept`` holds the
    remaining bytes (null for a null text), ``n_spans`` the number of removed
    runs. Repeated rows of ``window`` bytes or more are removed whole.
    """
    spark = documents.sparkSession
    ship_library(spark)
    work = new_work_dir(spark, "repeated-passages")
    anchor = min(ANCHOR, window)
    kind = documents.schema[key].dataType.simpleString()
    rows = documents.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    anchors = store(rows.mapInArrow(_anchors(window, anchor), f"anchor long, doc {kind}, n long"),
                    f"{work}/search/anchors")
    shared = anchors.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor")
    per_text = store(anchors.join(shared, "anchor").groupBy(F.col("doc").alias("_doc")).agg(
        F.collect_set("anchor").alias("repeated")), f"{work}/search/suspects")
    names = [f"c{i}" for i in range(len(documents.columns))]
    stored = store(documents.toDF(*names).join(
        per_text, F.col(names[documents.columns.index(key)]) == F.col("_doc"), "left").drop("_doc"), f"{work}/texts")

    doc, body = names[documents.columns.index(key)], names[documents.columns.index(text)]
    version = F.xxhash64(body)
    touched = F.col("repeated").isNotNull() & F.col(body).isNotNull()
    suspects = stored.where(touched).select(F.col(doc).alias("doc"), version.alias("version"),
                                            F.col(body).alias("text"), "repeated")
    spans = store(_repeated_spans(suspects, window, anchor, f"{work}/search").groupBy("doc", "version")
                  .agg(F.collect_set(F.struct("start", "end")).alias("spans")), f"{work}/spans")
    discard(spark, f"{work}/search")
    plain = [body, *(n for n in names if n != body)]
    found = (stored.where(touched).join(spans, (F.col(doc) == spans["doc"]) & (version == spans["version"]), "left")
             .select(*plain, "spans"))
    shape = StructType([*found.schema.fields[:-1], StructField("kept", BinaryType()),
                        StructField("n_removed", LongType()), StructField("n_spans", LongType())])
    none = F.lit(0).cast("long")
    same = stored.where(~touched).select(
        *plain, F.col(body).cast("binary").alias("kept"), none.alias("n_removed"), none.alias("n_spans"))
    return (same.unionByName(found.mapInArrow(_cut, shape)).select(*names, "kept", "n_removed", "n_spans")
            .toDF(*documents.columns, "kept", "n_removed", "n_spans"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from every document, and a digest of what is left."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2(F.coalesce("kept", F.lit("").cast("binary")), 256).alias("kept_sha256"))
