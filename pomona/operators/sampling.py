"""Class profiles, splits, samples and class rebalancing.

Every random choice is a function of the row key (``unit_hash`` or an md5
ordering), so results do not change with partitioning, retries or the order
in which files were listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pomona.functions.columns import split_of, unit_hash
from pomona.session import reliable_checkpoint


def with_split(rows: DataFrame, key: str = "path", seed: int = 42,
               test_share: float = 0.2) -> DataFrame:
    """Adds ``u`` (the seeded draw) and ``split`` ('train' or 'test')."""
    return (rows.withColumn("u", unit_hash(f"{seed}:", key))
            .withColumn("split", split_of(key, seed, test_share)))


def training_rows(rows: DataFrame, key: str = "path", seed: int = 42,
                  test_share: float = 0.2) -> DataFrame:
    return rows.where(split_of(key, seed, test_share) == "train")


def class_counts(rows: DataFrame, label: str = "label") -> DataFrame:
    return rows.groupBy(label).agg(F.count("*").alias("rows"))


def class_ratios(rows: DataFrame, label: str = "label") -> DataFrame:
    """Per class: rows, the smallest and largest class size, and min / rows.

    The class table has one row per label (dictionary-sized, already reduced
    from the rows), so its extremes are taken with a window over that small
    table.
    """
    counts = class_counts(rows, label)
    everything = Window.partitionBy()
    return counts.select(label, "rows",
                         F.min("rows").over(everything).alias("min_rows"),
                         F.max("rows").over(everything).alias("max_rows")) \
        .withColumn("ratio", F.col("min_rows") / F.col("rows"))


def distinct_labels(rows: DataFrame, label: str = "label") -> DataFrame:
    """One row: the number of distinct labels and the sorted label list.

    Labels are deduplicated in a distributed aggregate first, so only the
    label set (model-sized) is gathered into the single output row.
    """
    labels = rows.select(label).distinct()
    return labels.agg(F.count("*").alias("n_labels"),
                      F.sort_array(F.collect_list(label)).alias("labels"))


def index_labels(rows: DataFrame, label: str = "label") -> DataFrame:
    """Labels to 0..n-1 by descending frequency, ties by label (code points).

    Matches MLlib's ``StringIndexer(stringOrderType='frequencyDesc')``. The
    ranking window runs over the label table (one row per class), not over
    the data rows.
    """
    counts = class_counts(rows, label)
    order = Window.orderBy(F.col("rows").desc(), F.col(label))
    return counts.withColumn("label_index", (F.row_number().over(order) - 1).cast("double"))


def bounded_sample(rows: DataFrame, n: int = 1000, key: str = "path",
                   salt: str = "sample:42:") -> DataFrame:
    """Exactly min(n, count) rows without replacement: those with the
    smallest md5(salt || key). A top-n, planned as TakeOrderedAndProject."""
    return (rows.withColumn("_h", F.md5(F.concat(F.lit(salt), F.col(key))))
            .orderBy("_h", key).limit(n).drop("_h"))


def class_positions(rows: DataFrame, label: str, key: str, salt: str) -> DataFrame:
    """Adds ``_pos``: the 1-based position of each row inside its class when
    the class is ordered by md5(salt || key), then key."""
    hashed = rows.withColumn("_h", F.md5(F.concat(F.lit(salt), F.col(key))))
    return ranked_within(hashed, label, ["_h", key]).drop("_h")


def ranked_within(rows: DataFrame, label: str, order_cols: list[str]) -> DataFrame:
    """Adds ``_pos``, the 1-based position within ``label`` in ``order_cols``
    order, without a window partitioned by label.

    A window per label would put a whole class into one task. Instead the
    rows are range-partitioned and sorted on (label, order), which spreads a
    large class over many tasks; each row gets its position inside its
    partition from ``monotonically_increasing_id``. The sorted table is stored
    once with these numbers, since a second sort may draw the partitions'
    borders elsewhere. A small table of
    per-(partition, label) counts -- at most partitions + labels rows, since
    each partition holds a contiguous run of labels -- gives the offset of
    every partition's first row within each label. Adaptive execution
    broadcasts that table after measuring it.
    """
    order_cols = list(order_cols)
    tagged = reliable_checkpoint(
        rows.repartitionByRange(label, *order_cols)
        .sortWithinPartitions(label, *order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id()))
    starts = tagged.groupBy("_pid", label).agg(F.min("_mid").alias("_start"),
                                                F.count("*").alias("_n_part"))
    before = Window.partitionBy(label).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select("_pid", label, "_start",
                           F.coalesce(F.sum("_n_part").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(starts, ["_pid", label])
            .withColumn("_pos", F.col("_mid") - F.col("_start") + 1 + F.col("_offset"))
            .drop("_pid", "_mid", "_start", "_offset"))


COPY_BLOCK = 10_000


def rebalance(rows: DataFrame, label: str = "label", key: str = "path",
              salt: str = "rebalance:", target: str = "max") -> DataFrame:
    """Resample every class to exactly the size of the largest ('max') or the
    smallest ('min') class.

    For a class of n rows and target m, every row gets m div n copies and the
    first m mod n rows in md5(salt || key) order one more; with target 'min'
    this keeps the first m rows. Output: the input columns plus ``copy``
    (1, 2, ...).
    """
    counts = class_counts(rows, label).withColumnRenamed("rows", "_n")
    agg = F.max if target == "max" else F.min
    sizes = counts.withColumn("_m", agg("_n").over(Window.partitionBy()))
    positioned = class_positions(rows, label, key, salt)
    joined = positioned.join(sizes, label)
    copies = (F.floor(F.col("_m") / F.col("_n"))
              + F.when(F.col("_pos") <= F.col("_m") % F.col("_n"), 1).otherwise(0))
    with_copies = joined.withColumn("_copies", copies).where(F.col("_copies") > 0)
    # a row of a rare class can need very many copies: number them in blocks, not in one array
    blocks = with_copies.withColumn("_first", F.explode(F.sequence(F.lit(1).cast("bigint"), "_copies", F.lit(COPY_BLOCK))))
    last = F.least(F.col("_copies"), F.col("_first") + COPY_BLOCK - 1)
    exploded = blocks.withColumn("copy", F.explode(F.sequence(F.col("_first").cast("int"), last.cast("int"))))
    return exploded.drop("_pos", "_n", "_m", "_copies", "_first")
