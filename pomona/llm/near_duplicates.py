"""Near-duplicate documents: an n-gram Jaccard join through an LSH forest.

Every distinct set of word shingles gets a MinHash signature, whose labels are
its paths through several prefix tries. Prefixes are shortened until a pair at
the threshold shares one with the wanted probability. Sets under one prefix whose
whole signatures agree well enough are then compared exactly, block by block, and
only counts and connecting links leave a block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.llm.text_kernels import batch_slices, hash_words, mix
from pomona.operators.components import connected_components
from pomona.operators.images import ship_library
from pomona.session import reliable_checkpoint
from pomona.sources.tables import read_table

WORDS = 5
THRESHOLD = 0.8
TRIES = 16
LONGEST_PREFIX = 6
RECALL = 0.999
BLOCK_ROWS = 512


def prefix_length(threshold: float = THRESHOLD, tries: int = TRIES, recall: float = RECALL,
                  longest: int = LONGEST_PREFIX) -> int:
    """The longest shared prefix that still finds a pair at the threshold.

    Starts at full labels and shortens them one hash at a time until one of the
    tries holds such a pair under a common prefix with probability ``recall``.
    """
    length = longest
    while length > 1 and 1 - (1 - threshold ** length) ** tries < recall:
        length -= 1
    return length


def shingle_sets(texts: list, words: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of the runs of ``words`` words of every text; a
    shorter text is one run, a text without words has none."""
    hashes, counts = hash_words(texts)
    runs = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for i in range(words):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(runs)]
    runs, sets, start = mix(runs), [], 0
    for n in counts.tolist():
        if n >= words:
            sets.append(np.unique(runs[start:start + n - words + 1]))
        else:
            places = np.arange(1, 2 * n, 2, dtype=np.uint64)
            sets.append(mix((hashes[start:start + n] * places).sum(keepdims=True)) if n else runs[:0])
        start += n
    return sets


def _digest(shingles: np.ndarray) -> tuple[int, int]:
    """Two order-free sums that tell sets of shingles apart."""
    if not len(shingles):
        return 0, 0
    return (int(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum().astype(np.int64)),
            int(np.bitwise_xor.reduce(mix(shingles + np.uint64(0x14057B7EF767814F))).astype(np.int64)))


def _signatures(hashes: int, words: int):
    """Signatures of ``hashes`` labels of 16 bits each, besides the digest of every set."""
    rng = np.random.default_rng(11)
    factors = rng.integers(1, 2**63, hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches):
        for batch in batches:
            for part in batch_slices(batch, "text"):
                sets = shingle_sets(part.column("text").to_pylist(), words)
                digests = [_digest(s) for s in sets]
                labels = np.zeros((len(sets), hashes), dtype=np.uint16)
                for row, own in enumerate(sets):
                    if len(own):
                        lows = np.full(len(factors), 2**64 - 1, dtype=np.uint64)
                        for at in range(0, len(own), 4096):
                            block = own[at:at + 4096, None] * factors
                            np.minimum(lows, (block ^ (block >> np.uint64(32))).min(axis=0), out=lows)
                        labels[row] = mix(lows).astype(np.uint16)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array([d[0] for d in digests], pa.int64()),
                     pa.array([d[1] for d in digests], pa.int64()),
                     pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([own.tobytes() for own in labels], pa.binary())],
                    names=["doc", "set_a", "set_b", "n_shingles", "labels"])
    return sign


def _shingle_rows(words: int):
    def rows(batches):
        for batch in batches:
            for part in batch_slices(batch, "text"):
                sets = shingle_sets(part.column("text").to_pylist(), words)
                digests = np.array([_digest(s) for s in sets], dtype=np.int64).reshape(-1, 2)
                right = ((digests[:, 0] == part.column("set_a").to_numpy())
                         & (digests[:, 1] == part.column("set_b").to_numpy()))
                own = part.select(["class", "copies", "pool", "blocks"])
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=[*own.schema.names, "shingles"]).filter(pa.array(right))
    return rows


def _labels(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(len(column), -1)


def _first_linked(linked: np.ndarray) -> np.ndarray:
    """The first row that each row is connected to by a symmetric matrix of links."""
    n = len(linked)
    group = np.arange(n)
    while True:
        better = np.minimum(group, np.where(linked, group, n).min(axis=1, initial=n))
        better = better[better]
        if (better == group).all():
            return group
        group = better


def _agree_with_head(least: int):
    def agree(batches):
        for batch in batches:
            if len(batch):
                same = (_labels(batch.column("labels")) == _labels(batch.column("head_labels"))).sum(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.select(["class", "head"]).columns, pa.array(same >= least)],
                                                 names=["class", "head", "near"])
    return agree


def _connect_strangers(least: int):
    def connect(table: pa.Table) -> pa.Table:
        classes, labels = table.column("class").to_numpy(), _labels(table.column("labels"))
        linked = np.zeros((len(classes), len(classes)), dtype=bool)
        for row in np.flatnonzero(table.column("stranger").to_numpy()):
            linked[row] = (labels == labels[row]).sum(axis=1) >= least
        return pa.table({"class": classes, "head": classes[_first_linked(linked | linked.T)]})
    return connect


def count_links(sets: list[np.ndarray], copies: np.ndarray, side: np.ndarray,
                threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Exact comparison of the sets of one block pair.

    ``side`` is 0 or 1; if both occur only pairs across are compared. Returns the
    linked copies per set, and per set the first set of its group of links.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    values, column, spread = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = spread[column] > 1
    owner, column = owner[shared], (np.cumsum(spread > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), dtype=np.float32)
    width = max(1024, (1 << 22) // n)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [at, at + width])
        ones = np.zeros((n, width), dtype=np.float32)
        ones[owner[low:high], column[low:high] - at] = 1
        common += ones @ ones.T
    linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-6
    if side.any() and not side.all():
        linked &= side[:, None] != side
    np.fill_diagonal(linked, False)
    return linked @ copies, _first_linked(linked)


def _compare(threshold: float):
    def compare(table: pa.Table) -> pa.Table:
        part = table.column("part").to_numpy()
        classes, first = np.unique(table.column("class").to_numpy(), return_index=True)
        blobs = table.column("shingles").to_pylist()
        sets = [np.frombuffer(blobs[i], dtype=np.uint64) for i in first]
        side = (part != part.min())[first].astype(int)
        links, group = count_links(sets, table.column("copies").to_numpy()[first], side, threshold)
        return pa.table({"class": classes, "links": links.astype(np.int64), "head": classes[group]})
    return compare


def _block_pairs(rows: DataFrame, blocks: Column) -> DataFrame:
    """Every row once for each pair of blocks (``low``, ``high``) that its own block ``part`` is in."""
    return (rows.withColumn("_blocks", blocks.cast("int"))
            .withColumn("part", F.pmod(F.xxhash64("class"), F.col("_blocks")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("low", F.least("part", "_other")).withColumn("high", F.greatest("part", "_other"))
            .drop("_blocks", "_other"))


def forest_nodes(sets: DataFrame, length: int, tries: int, longest: int) -> DataFrame:
    """``node``, ``class``, ``head`` (the node's smallest class) and ``n`` (its
    sets) of all sets that share a prefix of ``length`` labels with another."""
    nodes = (sets.withColumn("trie", F.explode(F.sequence(F.lit(0), F.lit(tries - 1))))
             .select("class", F.xxhash64("trie", F.col("labels").substr(
                 F.col("trie") * (2 * longest) + 1, F.lit(2 * length))).alias("node")))
    shared = reliable_checkpoint(
        nodes.groupBy("node").agg(F.min("class").alias("head"), F.count("*").alias("n")).where("n > 1"))
    return nodes.join(shared, "node")


def forest_candidates(sets: DataFrame, threshold: float = THRESHOLD, tries: int = TRIES,
                      longest: int = LONGEST_PREFIX, recall: float = RECALL) -> DataFrame:
    """Links (``class``, ``head``) that connect all sets which may be similar.

    Sets under one prefix are linked if so many of their labels agree as pairs at
    the threshold have but for one in 100,000. They are compared with the first
    set of the node; only those unlike it are compared with all others there.
    """
    hashes = tries * longest
    least = math.floor(hashes * threshold - 4.5 * math.sqrt(hashes * threshold * (1 - threshold)))
    members = reliable_checkpoint(forest_nodes(
        sets, prefix_length(threshold, tries, recall, longest), tries, longest))
    labels = sets.select("class", "labels")
    compared = reliable_checkpoint(
        members.where("class != head").select("class", "head").distinct().join(labels, "class")
        .join(labels.toDF("head", "head_labels"), "head")
        .mapInArrow(_agree_with_head(least), "class long, head long, near boolean"))
    strangers = members.where("n > 2").join(compared.where("not near").drop("near"), ["class", "head"], "left_semi")
    mixed = reliable_checkpoint(strangers.select("node").distinct())
    rows = (members.join(mixed, "node").join(compared, ["class", "head"], "left").join(labels, "class")
            .select("node", "class", "n", "labels", F.coalesce(~F.col("near"), F.lit(False)).alias("stranger")))
    others = (_block_pairs(rows, F.ceil(F.col("n") / BLOCK_ROWS)).groupBy("node", "low", "high")
              .applyInArrow(_connect_strangers(least), "class long, head long"))
    return compared.where("near").drop("near").unionByName(others.where("class != head"))


def near_duplicate_classes(documents: DataFrame, key: str = "doc_id", text: str = "text",
                           threshold: float = THRESHOLD, words: int = WORDS, tries: int = TRIES,
                           recall: float = RECALL) -> DataFrame:
    """One row per document: ``key``, ``class_id``, ``links``, ``n_shingles``.

    ``links`` counts the other documents whose shingle sets have a Jaccard
    similarity of ``threshold`` or more; ``class_id`` is the smallest key among
    all documents connected by links. Documents without words (null, empty or
    only marks) have no links and are their own class. Repeated rows are copies
    of each other. Keys must be whole numbers and stand for one text each; a null
    key stays null and has no links.
    """
    spark = documents.sparkSession
    ship_library(spark)
    rows = documents.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    signed = reliable_checkpoint(rows.mapInArrow(
        _signatures(tries * LONGEST_PREFIX, words),
        "doc long, set_a long, set_b long, n_shingles long, labels binary"))
    sets = reliable_checkpoint(
        signed.where("n_shingles > 0 and doc is not null").groupBy("set_a", "set_b")
        .agg(F.min("doc").alias("class"), F.count("*").alias("copies"), F.first("labels").alias("labels")))

    pools = connected_components(forest_candidates(sets, threshold, tries, recall=recall), "class", "head")
    sizes = pools.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    members = (sets.drop("labels").join(pools, sets["class"] == pools["node"]).join(sizes, "component")
               .select("class", "set_a", "set_b", "copies", F.col("component").alias("pool"), "blocks"))
    shingled = (rows.join(members, rows["doc"] == members["class"]).drop("doc")
                .mapInArrow(_shingle_rows(words),
                            "class long, copies long, pool long, blocks int, shingles binary"))
    found = reliable_checkpoint(
        _block_pairs(shingled, F.col("blocks")).groupBy("pool", "low", "high").applyInArrow(_compare(threshold), "class long, links long, head long"))

    classes = connected_components(found.where("links > 0"), "class", "head")
    links = found.groupBy("class").agg(F.sum("links").alias("near"))
    per_set = (sets.drop("labels").join(links, "class", "left")
               .join(classes, F.col("class") == F.col("node"), "left")
               .select("set_a", "set_b", F.coalesce("component", "class").alias("class_id"),
                       (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return signed.join(per_set, ["set_a", "set_b"], "left").select(
        F.col("doc").alias(key), F.coalesce("class_id", "doc").alias("class_id"),
        F.when(F.col("n_shingles") > 0, F.coalesce("links", F.lit(0))).otherwise(0).alias("links"), "n_shingles")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))
