"""Document fingerprints by winnowing, in DataFrame functions only.

Every run of k words gets a hash, and every window of neighbouring runs keeps its
smallest (the rightmost among equals) with its position. Two texts that share
WINDOW + WORDS - 1 words in a row share at least one kept hash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pomona.session import reliable_checkpoint
from pomona.sources.tables import read_table

WORDS = 5
WINDOW = 4
_POSITIONS = (1 << 31) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def winnow(text: Column, words: int = WORDS, window: int = WINDOW) -> Column:
    """The kept hashes of a text in order, as array<long>.

    The upper 32 bits (but for the sign) are the hash, the lower 31 count
    positions down from their maximum, so that the minimum is the rightmost of
    equal hashes. A text with fewer words than a run is one run.
    """
    hashes = F.transform(F.split(F.lower(text), r"\s+"), lambda w: F.xxhash64(w))

    def runs(w: Column) -> Column:
        last = F.greatest(F.size(w) - words, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.shiftleft(
            F.xxhash64(*[F.get(w, i + j) for j in range(words)]).bitwiseAND(0xFFFFFFFF), 31)
            .bitwiseOR(F.lit(_POSITIONS) - i))

    def minima(v: Column) -> Column:
        last = F.greatest(F.size(v) - window, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last),
                           lambda i: F.least(F.get(v, i), *[F.get(v, i + j) for j in range(1, window)]))

    return F.array_distinct(_let(_let(hashes, runs), minima))


def hash_set(kept: Column) -> Column:
    """The distinct hashes among the kept ones, without positions."""
    return F.array_distinct(F.transform(kept, lambda x: (F.shiftright(x, 31) - (1 << 31)).cast("int")))


def as_text(kept: Column) -> Column:
    """``hash@position`` of every kept hash, in order."""
    return F.array_join(F.transform(kept, lambda x: F.concat_ws(
        "@", F.hex(F.shiftright(x, 31)), F.lit(_POSITIONS) - x.bitwiseAND(_POSITIONS))), " ")


def likeness(left: Column, right: Column) -> Column:
    """Shared hashes over all hashes of two sets."""
    shared = F.size(F.array_intersect(left, right))
    return _let(shared, lambda n: n / (F.size(left) + F.size(right) - n))


def previous_documents(documents: DataFrame, key: str, size: Column) -> DataFrame:
    """``key``, ``to`` and ``to_size``: the id before each one and its largest size.

    The first id follows the last. Ids are sorted by range and stored with their
    range, so neighbours are found within ranges and across their edges.
    """
    ids = documents.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(F.max(size).alias("size"))
    ranges = reliable_checkpoint(ids.repartitionByRange("id").withColumn("range", F.spark_partition_id()))
    own = F.struct("id", "size")
    everywhere = Window.orderBy("range")
    edges = ranges.groupBy("range").agg(F.max(own).alias("last"))
    edges = edges.select("range", F.coalesce(
        F.lag("last").over(everywhere),
        F.last("last").over(everywhere.rowsBetween(0, Window.unboundedFollowing))).alias("before"))
    inside = F.lag(own).over(Window.partitionBy("range").orderBy("id"))
    return (ranges.withColumn("inside", inside).join(edges, "range")
            .withColumn("to", F.coalesce("inside", "before"))
            .select(F.col("id").alias(key), F.col("to.id").alias("to"), F.col("to.size").alias("to_size")))


def fingerprint_edits(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited version of it.

    The edit replaces the last quarter of a text by the beginning of the next
    document's. A null text counts as empty; two empty fingerprint sets do not
    occur, as an empty text is one run. Repeated keys are all kept; any one
    text of a key serves as the next document. A row with a null key has no next
    document, and its quarter is cut off.
    """
    rows = documents.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    before = previous_documents(rows, "id", F.char_length("text"))
    following = rows.join(before, "id").dropDuplicates(["id"]).select(
        "to", F.col("text").substr(F.lit(1), F.floor(F.col("to_size") / 4).cast("int")).alias("beginning"),
        hash_set(winnow(F.col("text"))).alias("next_set"))
    n = F.char_length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), n - quarter),
                      F.coalesce(F.col("beginning").substr(F.lit(1), quarter), F.lit("")))
    # rows with a key apart, so that both joins can share one shuffle of the texts
    paired = (rows.where("id is not null").join(following, F.col("id") == F.col("to"), "left")
              .unionByName(rows.where("id is null"), allowMissingColumns=True))
    joined = paired.select(
        "id", n.cast("long").alias("n_chars"), edited.alias("edited"), "next_set", winnow(F.col("text")).alias("kept"))
    marked = joined.select("id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "next_set", "kept",
                           winnow(F.col("edited")).alias("edited_kept"))
    own = hash_set(F.col("kept"))
    return marked.select(
        F.col("id").alias(key), "n_chars", "edited_sha256", as_text(F.col("kept")).alias("fingerprint"),
        as_text(F.col("edited_kept")).alias("edited_fingerprint"),
        _let(own, lambda s: likeness(s, hash_set(F.col("edited_kept")))).alias("near_edited"),
        _let(own, lambda s: likeness(s, F.col("next_set"))).alias("near_next"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and their edited texts."""
    return fingerprint_edits(read_table(spark, tables_dir, "documents"))
