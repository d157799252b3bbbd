"""Streaming jobs over the photo listing.

Each job defines a Structured Streaming query over the listing table (or
any folder of listing files that grows by appends), runs it until it has
caught up with the input, and returns the table the query maintains. Output
goes through an idempotent per-batch sink and progress is committed to a
checkpoint folder, so a job stopped at any point and started again with the
same folders resumes from the last committed batch with no lost or repeated
rows.

The output and checkpoint folders default to new folders under the
session's shared checkpoint directory; pass them explicitly to resume a
previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.functions.columns import split_of
from pomona.operators import images as img
from pomona.operators import models, upsert
from pomona.operators.features import is_usable, newest_rows
from pomona.operators.versions import latest_per_key
from pomona.plans.model_jobs import save_photo_classifier
from pomona.session import new_work_dir
from pomona.sources.files import stream_table
from pomona.sources.tables import ENCODER_WEIGHTS, IMAGE_FEATURES, IMAGE_FILES, read_table
from pomona.streaming import changelog
from pomona.streaming.listing_streams import (checked_files, class_count_updates,
                                              newest_embeddings)

CLASS_COUNT_SCHEMA = "label string, files bigint, last_modified timestamp"
QUARANTINE_SCHEMA = "path string, modificationTime timestamp, length bigint, reason string"
PASSED_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
CLASSIFIED_SCHEMA = "path string, label string, run_id bigint, extracted_at timestamp, predicted_label string"
MERGE_LOG_SCHEMA = "path string, extracted_at timestamp, digest bigint"
FEATURE_SCHEMA = ("path string, label string, modificationTime timestamp, "
                  "features array<float>, decoded boolean")


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


def _folders(spark, name, out_dir, checkpoint_dir):
    return (out_dir or new_work_dir(spark, name),
            checkpoint_dir or new_work_dir(spark, f"{name}-checkpoint"))


def run_class_counts(listing: DataFrame, out_dir: str, checkpoint_dir: str):
    writer = (class_count_updates(listing).writeStream.outputMode("update")
              .foreachBatch(changelog.batch_writer(out_dir)))
    return changelog.run_until_caught_up(writer, checkpoint_dir)


def class_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current totals: per label, the row of its latest batch."""
    changes = changelog.read_changes(spark, out_dir, _schema(spark, CLASS_COUNT_SCHEMA))
    return latest_per_key(changes, ["label"], ["batch_id"], ["files", "last_modified"])


def stream_class_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        checkpoint_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-label file counts of the listing: label, files, last_modified."""
    out_dir, checkpoint_dir = _folders(spark, "class-counts", out_dir, checkpoint_dir)
    listing = stream_table(spark, tables_dir, IMAGE_FILES, max_files_per_trigger)
    run_class_counts(listing, out_dir, checkpoint_dir)
    return class_counts_table(spark, out_dir).select("label", "files", "last_modified")


def quarantine_writer(quarantine_dir: str, passed_dir: str):
    """foreachBatch function writing bad rows to the quarantine table and
    good rows (with their bytes) to the table the featuriser reads."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            bad = batch.where(~F.col("valid")).select("path", "modificationTime", "length",
                                                      "reason")
            good = batch.where("valid").select("path", "modificationTime", "length", "content")
            bad.write.mode("overwrite").parquet(changelog.batch_folder(quarantine_dir, batch_id))
            good.write.mode("overwrite").parquet(changelog.batch_folder(passed_dir, batch_id))
        finally:
            batch.unpersist()
    return write


def run_quarantine(listing: DataFrame, quarantine_dir: str, passed_dir: str,
                   checkpoint_dir: str):
    writer = (checked_files(listing).writeStream.outputMode("append")
              .foreachBatch(quarantine_writer(quarantine_dir, passed_dir)))
    return changelog.run_until_caught_up(writer, checkpoint_dir)


def stream_quarantine_bad_files(spark: SparkSession, tables_dir: str,
                                out_dir: str | None = None,
                                checkpoint_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Quarantine of empty or undecodable '*.jpg' versions as they arrive:
    path, modificationTime, length, reason. Good versions are written to
    ``<out_dir>/passed`` for featurising."""
    out_dir, checkpoint_dir = _folders(spark, "quarantine", out_dir, checkpoint_dir)
    listing = stream_table(spark, tables_dir, IMAGE_FILES, max_files_per_trigger)
    run_quarantine(listing, f"{out_dir}/quarantine", f"{out_dir}/passed", checkpoint_dir)
    quarantined = changelog.read_changes(spark, f"{out_dir}/quarantine",
                                         _schema(spark, QUARANTINE_SCHEMA))
    return quarantined.select("path", "modificationTime", "length", "reason")


def run_featurize(listing: DataFrame, weights: DataFrame, out_dir: str, checkpoint_dir: str,
                  size: int = 16):
    matrix = img.encoder_matrix(weights)
    bc = listing.sparkSession.sparkContext.broadcast(matrix)
    writer = (newest_embeddings(listing, bc, size).writeStream.outputMode("update")
              .foreachBatch(changelog.batch_writer(out_dir)))
    return changelog.run_until_caught_up(writer, checkpoint_dir)


def feature_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current features: per path, the row of its latest batch, if decodable."""
    changes = changelog.read_changes(spark, out_dir, _schema(spark, FEATURE_SCHEMA))
    current = latest_per_key(changes, ["path"], ["batch_id"],
                             ["label", "modificationTime", "features", "decoded"])
    return current.where("decoded").select("path", "label", "modificationTime", "features")


def stream_featurize_images(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            checkpoint_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Embeddings of the newest decodable version of every '*.jpg' path seen
    so far: path, label, modificationTime, features."""
    out_dir, checkpoint_dir = _folders(spark, "stream-features", out_dir, checkpoint_dir)
    listing = stream_table(spark, tables_dir, IMAGE_FILES, max_files_per_trigger)
    weights = read_table(spark, tables_dir, ENCODER_WEIGHTS)
    run_featurize(listing, weights, out_dir, checkpoint_dir)
    return feature_table(spark, out_dir)


def run_feature_upsert(features: DataFrame, table_dir: str, checkpoint_dir: str):
    writer = features.writeStream.outputMode("append").foreachBatch(upsert.merge_into(table_dir))
    return changelog.run_until_caught_up(writer, checkpoint_dir)


def upsert_image_features(spark: SparkSession, tables_dir: str, table_dir: str | None = None,
                          checkpoint_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the appended feature rows, batch by batch as they arrive, into a
    table with one current deep_v1 row per path: path, label, features,
    run_id, extracted_at, valid."""
    table_dir, checkpoint_dir = _folders(spark, "merged-features", table_dir, checkpoint_dir)
    appended = stream_table(spark, tables_dir, IMAGE_FEATURES, max_files_per_trigger)
    run_feature_upsert(appended, table_dir, checkpoint_dir)
    return upsert.merged_table(spark, table_dir)


def stream_upsert_lag(spark: SparkSession, tables_dir: str, table_dir: str | None = None,
                      checkpoint_dir: str | None = None, log_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the appended feature rows as ``upsert_image_features`` does, and report per day of
    extraction how much was merged and how far it lies behind: batch_day, rows_merged,
    paths_replaced, seconds_behind.

    Every batch overwrites its own part of the log, so one that is merged again after a stop
    counts once."""
    table_dir, checkpoint_dir = _folders(spark, "merged-features", table_dir, checkpoint_dir)
    log_dir = log_dir or new_work_dir(spark, "merge-log")
    merge, write_log = upsert.merge_into(table_dir), changelog.batch_writer(log_dir, upsert.merge_log_rows)

    def merge_and_log(batch: DataFrame, batch_id: int) -> None:
        merge(batch, batch_id)
        write_log(batch, batch_id)

    appended = stream_table(spark, tables_dir, IMAGE_FEATURES, max_files_per_trigger)
    changelog.run_until_caught_up(appended.writeStream.foreachBatch(merge_and_log), checkpoint_dir)
    return upsert.merge_lag(changelog.read_changes(spark, log_dir, _schema(spark, MERGE_LOG_SCHEMA)))


def classify_arriving_photos(spark: SparkSession, tables_dir: str, model_path: str, out_dir: str,
                             checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score the feature rows of new (held-out) paths as they arrive, with a saved model.

    Returns path, label, extracted_at and predicted_label of every path's newest
    row; the prediction is null if that row has no usable vector.
    """
    model = models.load_pipeline(model_path)

    def score(batch: DataFrame) -> DataFrame:
        newest = newest_rows(batch)
        usable = is_usable("features")
        scored = model.transform(models.with_vector(newest.where(usable)))
        own = ["path", "label", "run_id", "extracted_at"]
        return (scored.select(*own, F.col("prediction_label").alias("predicted_label"))
                .unionByName(newest.where(~usable).select(*own, F.lit(None).cast("string").alias("predicted_label"))))

    arriving = stream_table(spark, tables_dir, IMAGE_FEATURES, max_files_per_trigger).where(split_of("path") == "test")
    changelog.run_until_caught_up(arriving.writeStream.foreachBatch(changelog.batch_writer(out_dir, score)),
                                  checkpoint_dir)
    changes = changelog.read_changes(spark, out_dir, _schema(spark, CLASSIFIED_SCHEMA))
    return latest_per_key(changes, ["path"], ["extracted_at", "run_id"], ["label", "extracted_at", "predicted_label"])


def stream_classify_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save a classifier on the known photos, then name the new ones as a stream."""
    model_path = new_work_dir(spark, "photo-classifier")
    save_photo_classifier(spark, tables_dir, model_path)
    return classify_arriving_photos(spark, tables_dir, model_path, *_folders(spark, "classified-photos", None, None))
