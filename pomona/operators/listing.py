"""Operators over a binary-file listing (path, modificationTime, length, content).

The listing has the schema of Spark's ``binaryFile`` source, whether it comes
from a scan of real folders (``pomona.sources.files``) or from a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.functions.columns import (canonical_label, collapse_whitespace, is_listed_jpg,
                                      label_from_path)
from pomona.operators.versions import latest_per_key


def current_files(listing: DataFrame, columns=("modificationTime", "length", "content")) -> DataFrame:
    """Current version of every path: the row with the latest modification time."""
    return latest_per_key(listing, ["path"], ["modificationTime"], list(columns))


def latest_file_versions(listing: DataFrame) -> DataFrame:
    """Current row of every path with all four columns, plus the number of
    distinct modification times seen for it."""
    current = current_files(listing)
    versions = (listing.select("path", "modificationTime").distinct()
                .groupBy("path").agg(F.count("*").alias("versions")))
    return (current.join(versions, "path")
            .select("path", "modificationTime", "length", "content", "versions"))


def jpg_files(listing: DataFrame) -> DataFrame:
    """Rows a featuriser's ``*.jpg`` scan sees: exact-case '.jpg' names that do
    not start with '_' or '.'."""
    return listing.where(is_listed_jpg("path"))


def scan_jpg_files(listing: DataFrame) -> DataFrame:
    """Current non-empty '*.jpg' files with bytes and folder label.

    Empty files are dropped because the file scan never lists them.
    """
    rows = jpg_files(listing).where(F.col("length") > 0)
    current = current_files(rows)
    return current.select("path", "modificationTime", "length", "content",
                          label_from_path("path").alias("label"))


def labelled_paths(listing: DataFrame) -> DataFrame:
    """One row per distinct path with its parent-folder label."""
    return (listing.select("path").distinct()
            .select("path", label_from_path("path").alias("label")))


def class_distribution(listing: DataFrame) -> DataFrame:
    """Distinct '*.jpg' paths per label, labels in code-point order."""
    paths = jpg_files(listing).select("path").distinct()
    return (paths.groupBy(label_from_path("path").alias("label"))
            .agg(F.count("*").alias("files"))
            .orderBy("label"))


def normalize_label_whitespace(listing: DataFrame) -> DataFrame:
    """Files per label after collapsing whitespace runs, with the number of raw
    spellings that map to each normalised label."""
    paths = labelled_paths(listing)
    return (paths.withColumn("normalized", collapse_whitespace("label"))
            .groupBy(F.col("normalized").alias("label"))
            .agg(F.count_distinct("label").alias("raw_spellings"),
                 F.count("*").alias("files")))


def label_spelling_variants(listing: DataFrame) -> DataFrame:
    """Raw labels that spell one class differently (case, whitespace, no-break
    spaces), with the number of files under each spelling."""
    per_label = (labelled_paths(listing).groupBy("label")
                 .agg(F.count("*").alias("files"))
                 .withColumn("canonical", canonical_label("label")))
    groups = (per_label.groupBy("canonical").agg(F.count("*").alias("spellings"))
              .where(F.col("spellings") >= 2))
    return (per_label.join(groups, "canonical", "left_semi")
            .select("canonical", "label", "files"))


def preview_files(listing: DataFrame, n: int = 20) -> DataFrame:
    """The first n distinct paths in code-point order with their current time
    and size, without the bytes."""
    small = listing.select("path", "modificationTime", "length")
    first = small.select("path").distinct().orderBy("path").limit(n)
    current = latest_per_key(small.join(first, "path", "left_semi"), ["path"],
                             ["modificationTime"], ["modificationTime", "length"])
    return current.orderBy("path")


def duplicate_content(listing: DataFrame) -> DataFrame:
    """Current non-empty files whose bytes are identical to another path's.

    The SHA-256 digest of the bytes is computed in the scan stage, so no
    shuffle ever carries file contents, only 64-character keys.
    """
    digests = listing.select("path", "modificationTime", "length",
                             F.sha2("content", 256).alias("digest"))
    current = current_files(digests, columns=("modificationTime", "length", "digest"))
    keyed = (current.where(F.col("length") > 0)
             .select("path", label_from_path("path").alias("label"), "digest"))
    groups = (keyed.groupBy("digest")
              .agg(F.count("*").alias("group_size"),
                   F.count_distinct("label").alias("group_labels"),
                   F.min("path").alias("first_path"))
              .where(F.col("group_size") >= 2))
    return keyed.join(groups, "digest").select("path", "label", "group_size",
                                               "group_labels", "first_path")
