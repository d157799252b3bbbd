"""Operators over a stored feature table
(path, label, features array<float>, extractor, run_id, extracted_at).

Featurisation runs append rows; the current row of a path is its newest
``deep_v1`` row. Failed rows were written as NULL or as all-zero vectors
depending on the run, and some rows are broken (wrong length, NaN inside).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pomona.functions.columns import all_zero, cosine_similarity, has_nan, pad_or_truncate
from pomona.operators.versions import latest_per_key

DEEP_EXTRACTOR = "deep_v1"
DEEP_LENGTH = 1280


def vector_length(features: Column | str) -> Column:
    """Length of an array, NULL for a NULL array whatever the session's settings."""
    f = F.col(features) if isinstance(features, str) else features
    return F.when(f.isNotNull(), F.size(f))


def feature_error(features: Column | str, length: int = DEEP_LENGTH) -> Column:
    """Why a vector is unusable: 'null', 'length', 'nan', 'zeros', or NULL when good."""
    f = F.col(features) if isinstance(features, str) else features
    return (F.when(f.isNull(), F.lit("null"))
            .when(F.size(f) != length, F.lit("length"))
            .when(has_nan(f), F.lit("nan"))
            .when(all_zero(f), F.lit("zeros")))


def is_usable(features: Column | str, length: int = DEEP_LENGTH) -> Column:
    return feature_error(features, length).isNull()


def newest_rows(features: DataFrame, extractor: str = DEEP_EXTRACTOR) -> DataFrame:
    """Newest row per path of one extractor (latest extracted_at, then larger run_id)."""
    rows = features.where(F.col("extractor") == extractor)
    return latest_per_key(rows, ["path"], ["extracted_at", "run_id"],
                          ["label", "features", "run_id", "extracted_at"])


def compare_runs(features: DataFrame, earlier: int, later: int, extractor: str = DEEP_EXTRACTOR,
                 length: int = DEEP_LENGTH) -> DataFrame:
    """What a later run changed, per path of either run: path, status, cosine.

    ``status`` is "gained" or "lost" for paths of one run only; "repaired",
    "broken" or "unusable" if the later, the earlier or no vector is usable;
    "same" or "moved" if both are. ``cosine`` is given for the last two. Of
    several rows of a path in one run the newest counts. Both runs are reduced in
    one aggregation, so the vectors are shuffled once and null paths are one path.
    """
    def of_run(run: int) -> Column:
        return F.max(F.when(F.col("run_id") == run, F.struct("extracted_at", "features")))

    both = (features.where((F.col("extractor") == extractor) & F.col("run_id").isin(earlier, later))
            .groupBy("path").agg(of_run(earlier).alias("old"), of_run(later).alias("new"))
            .select("path", F.col("old").isNotNull().alias("had"), F.col("new").isNotNull().alias("has"),
                    F.col("old.features").alias("old"), F.col("new.features").alias("new"))
            .withColumn("old_usable", is_usable("old", length)).withColumn("new_usable", is_usable("new", length)))
    usable = F.col("old_usable") & F.col("new_usable")
    status = (F.when(~F.col("had"), "gained").when(~F.col("has"), "lost")
              .when(usable, F.when(F.col("old") == F.col("new"), "same").otherwise("moved"))
              .when(F.col("new_usable"), "repaired").when(F.col("old_usable"), "broken").otherwise("unusable"))
    return both.select("path", status.alias("status"), F.when(usable, cosine_similarity("old", "new")).alias("cosine"))


def current_feature_rows(features: DataFrame, extractor: str = DEEP_EXTRACTOR,
                         length: int = DEEP_LENGTH) -> DataFrame:
    """The usable current vector per path.

    The newest row decides: when it is a failure marker or broken, the path is
    absent even if an older row was usable.
    """
    newest = newest_rows(features, extractor)
    return (newest.where(is_usable("features", length))
            .select("path", "label", "features", "run_id", "extracted_at"))


def current_labels(features: DataFrame, extractor: str = DEEP_EXTRACTOR,
                   length: int = DEEP_LENGTH) -> DataFrame:
    """``path`` and ``label`` of the usable current vectors.

    Vectors are judged where they are read, so that only a flag is shuffled.
    """
    judged = (features.where(F.col("extractor") == extractor)
              .withColumn("usable", is_usable("features", length)))
    return (latest_per_key(judged, ["path"], ["extracted_at", "run_id"], ["label", "usable"])
            .where("usable").select("path", "label"))


def read_features_check(features: DataFrame) -> DataFrame:
    """Per (run_id, extractor): rows, distinct paths, failure markers and the
    shortest and longest stored vector."""
    f = F.col("features")
    return (features.groupBy("run_id", "extractor")
            .agg(F.count("*").alias("rows"),
                 F.count_distinct("path").alias("distinct_paths"),
                 F.count_if(f.isNull()).alias("null_vectors"),
                 F.count_if(f.isNotNull() & all_zero(f)).alias("zero_vectors"),
                 F.count_if(F.coalesce(has_nan(f), F.lit(False))).alias("nan_vectors"),
                 F.min(vector_length(f)).alias("min_length"),
                 F.max(vector_length(f)).alias("max_length")))


def pad_or_truncate_features(features: DataFrame, n: int = DEEP_LENGTH) -> DataFrame:
    """Every row with its vector forced to length n (zeros appended or tail cut)."""
    return features.select("path", "run_id", "extracted_at",
                           vector_length("features").alias("original_length"),
                           pad_or_truncate("features", n).alias("features"))


def apply_error_policy(features: DataFrame, policy: str = "null",
                       extractor: str = DEEP_EXTRACTOR, length: int = DEEP_LENGTH) -> DataFrame:
    """Mark failed rows of one extractor and apply a policy.

    ``null`` sets failed vectors to NULL, ``zeros`` to ``length`` zeros, and
    ``fail`` makes the job raise (inside the executors, through
    ``raise_error``) naming a failed path.
    """
    if policy not in ("null", "zeros", "fail"):
        raise ValueError(f"unknown policy {policy!r}")
    rows = (features.where(F.col("extractor") == extractor)
            .select("path", "run_id", "extracted_at", "features").distinct()
            .withColumn("error", feature_error("features", length)))
    failed = F.col("error").isNotNull()
    if policy == "null":
        fixed = F.when(failed, F.lit(None).cast("array<float>")).otherwise(F.col("features"))
    elif policy == "zeros":
        fixed = F.when(failed, F.array_repeat(F.lit(0.0).cast("float"), length)) \
                 .otherwise(F.col("features"))
    else:
        # a filter, since an unused column would be pruned with its check
        rows = rows.where(F.when(failed, F.raise_error(
            F.concat(F.lit("feature row failed ("), F.col("error"), F.lit("): "), F.col("path")))
            .cast("boolean")).otherwise(True))
        fixed = F.col("features")
    return rows.select("path", "run_id", "extracted_at", fixed.alias("features"), "error")


def orphan_feature_rows(listing: DataFrame, features: DataFrame) -> DataFrame:
    """Paths on one side only: feature rows without a listed file
    ('feature_only') and listed '*.jpg' files without any feature row
    ('file_only')."""
    from pomona.operators.listing import jpg_files
    files = jpg_files(listing).select("path").distinct()
    feats = features.select("path").distinct()
    feature_only = feats.join(files, "path", "left_anti").withColumn("side", F.lit("feature_only"))
    file_only = files.join(feats, "path", "left_anti").withColumn("side", F.lit("file_only"))
    return feature_only.unionByName(file_only)


def write_features(rows: DataFrame, out_path: str, legacy_list_layout: bool = False,
                   partition_by_label: bool = False) -> None:
    """Write ``path, label, features`` as Parquet, replacing earlier output.

    ``legacy_list_layout`` writes arrays in the older Parquet list encoding
    that some readers still expect; ``partition_by_label`` lays the files out
    in one folder per label so that readers can prune by class.
    """
    spark = rows.sparkSession
    out = rows.select("path", "label", "features")
    key = "spark.sql.parquet.writeLegacyFormat"
    previous = spark.conf.get(key, "false")
    spark.conf.set(key, "true" if legacy_list_layout else "false")
    try:
        writer = out.write.mode("overwrite")
        if partition_by_label:
            writer = writer.partitionBy("label")
        writer.parquet(out_path)
    finally:
        spark.conf.set(key, previous)


def feature_table_check(spark, path: str, expected_length: int | None = None) -> DataFrame:
    """Read a written feature table back: rows, distinct paths, and the
    shortest and longest vector, as one row."""
    back = spark.read.parquet(path)
    aggs = [F.count("*").alias("rows"),
            F.count_distinct("path").alias("distinct_paths"),
            F.min(F.size("features")).alias("min_length"),
            F.max(F.size("features")).alias("max_length")]
    if expected_length is not None:
        aggs.append(F.count_if(F.size("features") != expected_length).alias("wrong_length"))
    return back.agg(*aggs)
