"""Jobs that decode the photo listing: validation, pixels, features, hashes
and embeddings."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.functions.columns import canonical_label, label_from_path, split_of, unit_hash
from pomona.operators import images as img
from pomona.operators.combine import one_row
from pomona.operators.features import current_labels
from pomona.operators.listing import current_files, jpg_files
from pomona.operators.versions import latest_per_key
from pomona.session import new_work_dir, reliable_checkpoint
from pomona.sources.tables import (CLASS_INDEX, ENCODER_WEIGHTS, IMAGE_FEATURES, IMAGE_FILES, read_table)

ENCODER_SIZE = 16


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, IMAGE_FILES)


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_files(_listing(spark, tables_dir), columns=("modificationTime", "content"))


def per_version(listing: DataFrame, fn, out_ddl: str, batch_fn=None) -> DataFrame:
    """Apply a kernel to every listed version, then keep each path's newest.

    Undecodable versions are kept as markers through the selection (so a
    broken newer file is not replaced by an older good one); the result has a
    ``decoded`` flag.
    """
    versions = listing.select("path", "modificationTime", "content")
    mapped = img.map_images(versions, fn, out_ddl, ["path", "modificationTime"],
                            batch_fn=batch_fn, emit_failed=True)
    outputs = [c for c in mapped.columns if c not in ("path",)]
    return latest_per_key(mapped, ["path"], ["modificationTime"], outputs)


def image_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    dims = per_version(_listing(spark, tables_dir), img.dimensions_kernel,
                       "width int, height int, channels int")
    return dims.select("path", "width", "height", "channels")


def validate_images(listing: DataFrame) -> DataFrame:
    """Current '*.jpg' files split into decodable images and rejects with a reason."""
    checked = per_version(jpg_files(listing), img.validity_kernel,
                          "valid boolean, width int, height int, reason string")
    return checked.select("path", label_from_path("path").alias("label"), "valid",
                          "width", "height", "reason")


def filter_valid_images(spark: SparkSession, tables_dir: str,
                        rejects_path: str | None = None) -> DataFrame:
    """Validation before featurising; rejected rows are also written to their
    own table at ``rejects_path``."""
    checked = reliable_checkpoint(validate_images(_listing(spark, tables_dir)))
    rejects_path = rejects_path or new_work_dir(spark, "rejects")
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(rejects_path)
    return checked


def _pixel_job(spark, tables_dir, fn, with_label_col=False) -> DataFrame:
    out = img.map_images(_current(spark, tables_dir), fn, "height int, width int, pixels binary",
                         ["path"])
    if with_label_col:
        return out.select("path", label_from_path("path").alias("label"), "height", "width",
                          "pixels")
    return out.select("path", "height", "width", "pixels")


def load_images_rgb(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pixel_job(spark, tables_dir, img.rgb_kernel, with_label_col=True)


def resize_images_nearest(spark: SparkSession, tables_dir: str, size: int = 224) -> DataFrame:
    return _pixel_job(spark, tables_dir, img.ResizeKernel(size, "nearest"))


def resize_images_bicubic(spark: SparkSession, tables_dir: str, size: int = 224) -> DataFrame:
    return _pixel_job(spark, tables_dir, img.ResizeKernel(size, "bicubic"))


def flip_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pixel_job(spark, tables_dir, img.flip_kernel)


def rotate_images(spark: SparkSession, tables_dir: str, angle: float = 15.0) -> DataFrame:
    return _pixel_job(spark, tables_dir, img.RotateKernel(angle))


def adjust_brightness(spark: SparkSession, tables_dir: str, factor: float = 1.2) -> DataFrame:
    return _pixel_job(spark, tables_dir, img.BrightnessKernel(factor))


def _decoded_feature(spark, tables_dir, fn, ddl, name) -> DataFrame:
    out = per_version(_listing(spark, tables_dir), fn, ddl)
    return out.where("decoded").select("path", name)


def normalize_pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decoded_feature(spark, tables_dir, img.TensorKernel(ENCODER_SIZE),
                            "tensor array<float>", "tensor")


def color_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decoded_feature(spark, tables_dir, img.histogram_kernel, "hist array<bigint>", "hist")


def channel_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decoded_feature(spark, tables_dir, img.stats_kernel, "stats array<double>", "stats")


def gradient_texture(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decoded_feature(spark, tables_dir, img.texture_kernel, "texture array<double>",
                            "texture")


def handcrafted_features(spark: SparkSession, tables_dir: str, pad: int | None = None) -> DataFrame:
    return _decoded_feature(spark, tables_dir, img.HandcraftedKernel(128, pad),
                            "features array<float>", "features")


def perceptual_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = per_version(_listing(spark, tables_dir), img.phash_kernel, "phash array<bigint>")
    return out.select("path", "phash")


def embeddings_of(listing: DataFrame, weights: DataFrame) -> DataFrame:
    """Newest decodable version per path scored by the frozen encoder:
    path, modificationTime, embedding."""
    spark = listing.sparkSession
    matrix = img.encoder_matrix(weights)
    bc = spark.sparkContext.broadcast(matrix)
    out = per_version(listing, None, "embedding array<float>",
                      batch_fn=img.EncoderKernel(bc, ENCODER_SIZE))
    return out.where("decoded").select("path", "modificationTime", "embedding")


def embed_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    weights = read_table(spark, tables_dir, ENCODER_WEIGHTS)
    return embeddings_of(_listing(spark, tables_dir), weights).select("path", "embedding")


def embed_with_model(listing: DataFrame, model: bytes, score: Callable[[Any, np.ndarray], np.ndarray],
                     load: Callable[[bytes], Any] = bytes, size: int = ENCODER_SIZE) -> DataFrame:
    """``path`` and ``embedding`` of every current decodable file by a model of the user's own.

    The job knows the model only as ``model``, its bytes. ``load`` makes a model of them once per
    worker, and ``score`` takes that and a batch of images, n x size x size x 3 with red first
    and values from -1 to 1, and returns n vectors of one length. The job fails if it returns
    more or fewer. How images are batched must not matter to ``score``.
    """
    kernel = img.ModelKernel(listing.sparkSession.sparkContext.broadcast(model), load, score, size)
    scored = per_version(listing, None, "embedding array<float>", batch_fn=kernel)
    return scored.where("decoded").select("path", "embedding")


def featurize_images(listing: DataFrame, weights: DataFrame) -> DataFrame:
    """path, label, features for every current decodable '*.jpg' file."""
    emb = embeddings_of(jpg_files(listing), weights)
    return emb.select("path", label_from_path("path").alias("label"),
                      F.col("embedding").alias("features"))


def featurize_images_to_parquet(spark: SparkSession, tables_dir: str,
                                out_path: str | None = None) -> DataFrame:
    """Featurise the listing, write the feature table, and check it on read-back.

    Raises when the read-back count differs or a vector is not 32 long.
    """
    out_path = out_path or new_work_dir(spark, "features")
    weights = read_table(spark, tables_dir, ENCODER_WEIGHTS)
    feats = featurize_images(_listing(spark, tables_dir), weights)
    feats.write.mode("overwrite").parquet(out_path)
    back = spark.read.parquet(out_path)
    check = back.agg(F.count("*").alias("rows"),
                     F.count_if(F.size("features") != 32).alias("bad"),
                     F.count_distinct("path").alias("paths")).first()
    if check.bad or check.paths != check.rows:
        raise RuntimeError(f"feature table check failed: {check.rows} rows, {check.bad} bad, "
                           f"{check.paths} distinct paths")
    return back.select("path", "label", "features")


def augmentation_draws(files: DataFrame) -> DataFrame:
    """Seeded augmentation parameters per path: each step applies with
    probability one half; rotation in [-20, 20) degrees, brightness in [0.8, 1.2)."""
    d = {k: unit_hash(f"aug{k}:", "path") for k in range(1, 6)}
    return (files.withColumn("rotation", F.when(d[1] < 0.5, F.lit(-20.0) + 40.0 * d[2]))
            .withColumn("flipped", d[3] < 0.5)
            .withColumn("brightness", F.when(d[4] < 0.5, F.lit(0.8) + 0.4 * d[5])))


def augment_training_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    listing = jpg_files(_listing(spark, tables_dir)).where(split_of("path") == "train")
    current = current_files(listing, columns=("modificationTime", "content"))
    drawn = augmentation_draws(current.withColumn("label", label_from_path("path")))
    out = img.map_images(drawn, img.augment_kernel, "height int, width int, pixels binary",
                         ["path", "label", "rotation", "flipped", "brightness"])
    return out.select("path", "label", "rotation", "flipped", "brightness", "height", "width",
                      "pixels")


def clean_training_files(listing: DataFrame, classes: DataFrame) -> DataFrame:
    """``path``, ``class``, ``status`` and ``split`` of every current '*.jpg' file.

    Folder names are matched with the labels of ``classes`` whatever their case and white space.
    Of byte-identical files that are readable and have a class, all go as ``conflict`` if their
    classes differ, else all but the first by path go as ``copy``. Only kept files have a split.
    Bytes are compared by their SHA-256, so no file is shuffled.
    """
    versions = jpg_files(listing).select("path", "modificationTime", "content", F.sha2("content", 256).alias("digest"))
    checked = img.map_images(versions, img.validity_kernel, "valid boolean, width int, height int, reason string",
                             ["path", "modificationTime", "digest"])
    current = latest_per_key(checked, ["path"], ["modificationTime"], ["valid", "digest"])
    known = classes.groupBy(canonical_label("label").alias("name")).agg(F.min_by("label", "label_index").alias("class"))
    files = reliable_checkpoint(
        current.withColumn("name", canonical_label(label_from_path("path"))).join(F.broadcast(known), "name", "left"))
    usable = F.col("valid") & F.col("class").isNotNull()
    # stored, so that adaptive execution can split the files of a content with very many copies
    contents = reliable_checkpoint(files.where(usable).groupBy("digest").agg(
        F.min("path").alias("first"), (F.min("class") != F.max("class")).alias("mixed")))
    status = (F.when(~F.col("valid"), "unreadable").when(F.col("class").isNull(), "unknown_class")
              .when(F.col("mixed"), "conflict").when(F.col("path") != F.col("first"), "copy").otherwise("kept"))
    return files.join(contents, "digest", "left").select("path", "class", status.alias("status")).withColumn(
        "split", F.when(F.col("status") == "kept", split_of("path")))


def build_clean_training_set(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sort the photo listing into a training set without copies, and the rest.

    Writes ``<out_dir>/photos`` (the kept files with their bytes, class and split) and
    ``<out_dir>/others`` (the other files with their status), and returns all files' status.
    """
    out_dir = out_dir or new_work_dir(spark, "training-set")
    listing = _listing(spark, tables_dir)
    sorted_files = reliable_checkpoint(clean_training_files(listing, read_table(spark, tables_dir, CLASS_INDEX)))
    kept = sorted_files.where(F.col("status") == "kept").drop("status")
    current_files(jpg_files(listing), columns=("modificationTime", "content")).join(kept, "path").write.parquet(f"{out_dir}/photos")
    sorted_files.where(F.col("status") != "kept").drop("split").write.parquet(f"{out_dir}/others")
    return sorted_files


def dataset_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline counts of a run: listed files, '*.jpg' files, valid images,
    usable feature rows and their train/test split."""
    listing = _listing(spark, tables_dir)
    listed = listing.select("path").distinct().agg(F.count("*").alias("listed_files"))
    checked = validate_images(listing)
    jpg = checked.agg(F.count("*").alias("jpg_files"),
                      F.count_if("valid").alias("valid_images"))
    rows = current_labels(read_table(spark, tables_dir, IMAGE_FEATURES))
    split = rows.select(split_of("path").alias("split")).agg(
        F.count("*").alias("feature_rows"),
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"))
    return one_row(listed, jpg, split).select(
        "listed_files", "jpg_files", "valid_images", "feature_rows", "train_rows", "test_rows")
