"""Jobs over the stored feature table of a dataset folder.

Each job takes the session and the folder holding the tables and returns a
DataFrame; jobs with outputs on storage also take the output location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.operators import features as feat
from pomona.operators import neighbours, sampling, similarity
from pomona.operators.listing import scan_jpg_files
from pomona.session import new_work_dir, reliable_checkpoint
from pomona.sources.tables import (CLASS_INDEX, IMAGE_FEATURES, IMAGE_FILES, read_table)


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, IMAGE_FEATURES)


def usable_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current usable deep vectors: path, label, features, run_id, extracted_at."""
    return feat.current_feature_rows(_features(spark, tables_dir))


def usable_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.current_labels(_features(spark, tables_dir))


def current_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usable_features(spark, tables_dir)


def read_features_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.read_features_check(_features(spark, tables_dir))


def pad_or_truncate_features(spark: SparkSession, tables_dir: str, n: int = 1280) -> DataFrame:
    return feat.pad_or_truncate_features(_features(spark, tables_dir), n)


def feature_error_policy(spark: SparkSession, tables_dir: str, policy: str = "null") -> DataFrame:
    return feat.apply_error_policy(_features(spark, tables_dir), policy)


def orphan_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    listing = read_table(spark, tables_dir, IMAGE_FILES).select("path")
    return feat.orphan_feature_rows(listing, _features(spark, tables_dir))


def write_features_parquet(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                           legacy_list_layout: bool = False,
                           partition_by_label: bool = False) -> DataFrame:
    """Write the usable vectors, check the written table, and return it as read back.

    Raises when the read-back row count differs from the rows written.
    """
    out_path = out_path or new_work_dir(spark, "features")
    rows = usable_features(spark, tables_dir).select("path", "label", "features")
    feat.write_features(rows, out_path, legacy_list_layout, partition_by_label)
    back = spark.read.parquet(out_path).select("path", "label", "features")
    written, read_back = rows.count(), back.count()
    if written != read_back:
        raise RuntimeError(f"wrote {written} feature rows but read back {read_back}")
    return back


def compare_feature_runs(spark: SparkSession, tables_dir: str, earlier: int = 2026040100017,
                         later: int = 2026070900031) -> DataFrame:
    """Photos gained, lost, repaired, broken or moved between two featurisation runs."""
    return feat.compare_runs(_features(spark, tables_dir), earlier, later)


def distinct_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.distinct_labels(usable_labels(spark, tables_dir))


def class_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.class_ratios(usable_labels(spark, tables_dir))


def class_representatives(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return similarity.class_representatives(usable_features(spark, tables_dir), n)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = usable_labels(spark, tables_dir)
    return sampling.with_split(rows).select("path", "label", "u", "split")


def bounded_sample(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    rows = usable_labels(spark, tables_dir)
    return sampling.bounded_sample(rows, n)


def rebalance_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = sampling.training_rows(usable_labels(spark, tables_dir))
    return sampling.rebalance(rows, target="max").select("path", "label", "copy")


def undersample_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = sampling.training_rows(usable_labels(spark, tables_dir))
    return sampling.rebalance(rows, target="min").select("path", "label")


def filter_by_label(spark: SparkSession, tables_dir: str, mode: str = "keep",
                    label: str | None = None) -> DataFrame:
    """Rows of one class ('keep') or of all other classes ('exclude').

    Without an explicit label, the class with index 0 in the label dictionary
    is used; it is looked up by a join, not collected to the driver.
    """
    rows = usable_labels(spark, tables_dir)
    if label is not None:
        wanted = spark.createDataFrame([(label,)], "label string")
    else:
        wanted = (read_table(spark, tables_dir, CLASS_INDEX)
                  .where(F.col("label_index") == 0).select("label"))
    how = "left_semi" if mode == "keep" else "left_anti"
    if mode not in ("keep", "exclude"):
        raise ValueError(f"unknown mode {mode!r}")
    return rows.join(F.broadcast(wanted), "label", how).select("path", "label")


def index_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.index_labels(usable_labels(spark, tables_dir))


def nearest_other_class(spark: SparkSession, tables_dir: str, n_probes: int = 5,
                        k: int = 3) -> DataFrame:
    rows = usable_features(spark, tables_dir).select("path", "label", "features")
    probes = similarity.class_representatives(rows, n_probes)
    return similarity.nearest_other_class(rows, probes, k)


def top_k_nearest(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    rows = usable_features(spark, tables_dir).select("path", "label", "features")
    query = rows.agg(F.min_by(F.struct("path", "features"), F.col("path")).alias("q")) \
                .select("q.path", "q.features")
    return similarity.top_k_nearest(rows, query, k)


def distance_to_class_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = usable_features(spark, tables_dir).select("path", "label", "features")
    return similarity.distance_to_class_centroid(rows)


def attach_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The similarity pairs with the current bytes of probe and neighbour.

    Only the paths of the 15 pairs are looked up; the listing is filtered by
    a semi-join on those paths before its bytes are carried anywhere.
    """
    from pomona.operators.listing import current_files
    pairs = reliable_checkpoint(nearest_other_class(spark, tables_dir))  # read four times below
    listing = read_table(spark, tables_dir, IMAGE_FILES)
    wanted = (pairs.select(F.col("probe_path").alias("path"))
              .union(pairs.select(F.col("neighbour_path").alias("path"))).distinct())
    files = current_files(listing.join(F.broadcast(wanted), "path", "left_semi"),
                          columns=("modificationTime", "content"))
    probe = files.select(F.col("path").alias("probe_path"), F.col("content").alias("probe_content"))
    neigh = files.select(F.col("path").alias("neighbour_path"),
                         F.col("content").alias("neighbour_content"))
    return (pairs.join(probe, "probe_path", "left").join(neigh, "neighbour_path", "left")
            .select("probe_path", "rank", "neighbour_path", "probe_content", "neighbour_content"))


def scan_jpg_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_jpg_files(read_table(spark, tables_dir, IMAGE_FILES))


def approx_nearest_neighbours(spark: SparkSession, tables_dir: str, k: int = 10,
                              trees: int = 32, leaf_size: int = 64) -> DataFrame:
    """Approximate k nearest usable rows of every usable row (random-projection
    forest; exact distances for the returned pairs)."""
    rows = usable_features(spark, tables_dir).select("path", "features")
    return neighbours.approx_nearest_neighbours(rows, k=k, trees=trees, leaf_size=leaf_size)
