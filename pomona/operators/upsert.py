"""Merging appended feature rows into a table with one current row per path.

Paths are dealt by hash over a fixed number of buckets. Every merged batch adds a
version, ``<table>/version=<n>/bucket=<b>``, which holds only the buckets that the
batch touches; the table is the newest version of each bucket. Merging batch
``n`` reads the touched buckets as they were before ``n``, keeps the newest row
per path, and overwrites version ``n``. So a batch costs as much as the buckets
it touches, a replayed batch rewrites only its own version, and merging the
batches one by one gives the same table as merging them all at once.

A version is complete when Spark's job commit has written its ``_SUCCESS``
marker; readers never see a half-written version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pomona.operators.features import DEEP_EXTRACTOR, DEEP_LENGTH, is_usable
from pomona.operators.versions import latest_per_key

MERGED_COLUMNS = ["path", "label", "features", "run_id", "extracted_at"]
#: Buckets of a new table. Fixed for a table's life; large tables need more, so
#: that a bucket stays cheap to rewrite.
BUCKETS = 16
MERGED_SCHEMA = ("path string, label string, features array<float>, run_id bigint, "
                 "extracted_at timestamp, valid boolean")


def merge_feature_rows(current: DataFrame | None, batch: DataFrame,
                       extractor: str = DEEP_EXTRACTOR, length: int = DEEP_LENGTH) -> DataFrame:
    """The merged table after adding ``batch`` (rows of a stored feature table).

    Per path the row with the latest ``extracted_at`` wins, ties going to the
    larger ``run_id``; a newer row replaces an older one even when its vector
    is NULL or broken. ``valid`` flags complete, finite, non-zero vectors.
    """
    rows = batch.where(F.col("extractor") == extractor).select(*MERGED_COLUMNS)
    if current is not None:
        rows = current.select(*MERGED_COLUMNS).unionByName(rows)
    merged = latest_per_key(rows, ["path"], ["extracted_at", "run_id"], MERGED_COLUMNS[1:])
    return merged.select(*MERGED_COLUMNS, is_usable("features", length).alias("valid"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def complete_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers under ``table_dir`` whose write has committed."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/version={version}"


def bucket_of(path: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(path), F.lit(buckets)).cast("int")


def bucket_folders(spark: SparkSession, table_dir: str, below: int | None = None) -> dict[int, str]:
    """The newest complete folder of every bucket (from versions below ``below`` if given)."""
    folders: dict[int, str] = {}
    for version in complete_versions(spark, table_dir):
        if below is None or version < below:
            fs, root = _fs(spark, version_path(table_dir, version))
            names = [status.getPath().getName() for status in fs.listStatus(root)]
            folders |= {int(name.split("=", 1)[1]): f"{version_path(table_dir, version)}/{name}"
                        for name in names if name.startswith("bucket=")}
    return folders


def merge_into(table_dir: str, extractor: str = DEEP_EXTRACTOR, length: int = DEEP_LENGTH, buckets: int = BUCKETS):
    """A ``foreachBatch`` function merging each micro-batch into ``table_dir``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bucket = bucket_of("path", buckets)
        touched = {r.bucket for r in batch.where(F.col("extractor") == extractor)
                   .select(bucket.alias("bucket")).distinct().collect()}
        before = [folder for b, folder in bucket_folders(spark, table_dir, below=batch_id).items() if b in touched]
        current = spark.read.schema(MERGED_SCHEMA).parquet(*before) if before else None
        merged = merge_feature_rows(current, batch, extractor, length).withColumn("bucket", bucket)
        (merged.hint("rebalance", F.col("bucket")).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("bucket").parquet(version_path(table_dir, batch_id)))
    return merge


def merged_table(spark: SparkSession, table_dir: str) -> DataFrame:
    folders = bucket_folders(spark, table_dir)
    if not folders:
        return spark.createDataFrame([], MERGED_SCHEMA)
    return spark.read.schema(MERGED_SCHEMA).parquet(*folders.values())


def merge_log_rows(batch: DataFrame, extractor: str = DEEP_EXTRACTOR) -> DataFrame:
    """What the log of merges keeps of a batch: one short row per appended row, with a digest of all its columns."""
    return batch.where(F.col("extractor") == extractor).select(
        "path", "extracted_at", F.xxhash64(*MERGED_COLUMNS).alias("digest"))


def merge_lag(log: DataFrame) -> DataFrame:
    """Per UTC day of extraction: rows merged, paths replaced and seconds behind the newest row.

    Days are those of ``extracted_at``, whatever batches their rows arrived in. Equal rows count
    once. A path is replaced on every day but its first.
    """
    day = F.expr("date_from_unix_date(cast(unix_micros(extracted_at) div 86400000000 as int))")
    visits = (log.groupBy("path", day.alias("batch_day"))
              .agg(F.count_distinct("extracted_at", "digest").alias("rows"), F.max("extracted_at").alias("newest"))
              .withColumn("first_day", F.min("batch_day").over(Window.partitionBy("path"))))
    days = visits.groupBy("batch_day").agg(
        F.sum("rows").alias("rows_merged"), F.count_if(F.col("batch_day") > F.col("first_day")).alias("paths_replaced"),
        F.max(F.unix_micros("newest")).alias("newest"))
    behind = F.max("newest").over(Window.partitionBy(F.lit(0))) - F.col("newest")
    return days.select("batch_day", "rows_merged", "paths_replaced", (behind / 1e6).alias("seconds_behind"))
