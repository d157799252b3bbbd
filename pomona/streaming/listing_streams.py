"""Stateful stream operators over an arriving photo listing.

Each function takes a streaming DataFrame with the binary-file schema (path,
modificationTime, length, content) and returns the streaming DataFrame a
query writes. State lives in Spark's state store keyed by path, so it is
spread over all executors and restored from the query's checkpoint after a
failure; nothing is gathered per label or on the driver.

Listings are dirty: the same row is listed twice, a path comes back with a
later time and new bytes, and old versions arrive late. The operators are
written so that the result after any prefix of the stream equals the batch
job over the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.functions.columns import is_listed_jpg, label_from_path
from pomona.operators import images as img


def class_count_updates(listing: DataFrame) -> DataFrame:
    """Running count of distinct '*.jpg' paths and latest file time per label.

    Two branches of the same stream feed one aggregation: the first sighting
    of each path (streaming de-duplication keeps one state row per path) adds
    one file to its label, and every row updates the label's latest time.
    Emit in ``update`` mode; each output row is the label's new total.
    """
    jpg = (listing.where(is_listed_jpg("path"))
           .select(label_from_path("path").alias("label"), "path", "modificationTime"))
    first_seen = (jpg.dropDuplicates(["path"])
                  .select("label", F.lit(1).alias("new_file"), "modificationTime"))
    every_row = jpg.select("label", F.lit(0).alias("new_file"), "modificationTime")
    return (first_seen.unionByName(every_row)
            .groupBy("label")
            .agg(F.sum("new_file").alias("files"),
                 F.max("modificationTime").alias("last_modified")))


def checked_files(listing: DataFrame) -> DataFrame:
    """'*.jpg' rows, each distinct (path, modificationTime) once, decoded and
    marked: path, modificationTime, length, content, valid, reason.

    ``reason`` is 'empty', 'not_image' or 'corrupt' for bad files (see
    ``pomona.sources.png.decode_image``). Copies of a row are dropped before
    decoding, so each version is decoded once.
    """
    versions = (listing.where(is_listed_jpg("path"))
                .dropDuplicates(["path", "modificationTime"]))
    return img.map_images(versions, img.validity_kernel,
                          "valid boolean, width int, height int, reason string",
                          ["path", "modificationTime", "length", "content"])


def newest_embeddings(listing: DataFrame, weights_broadcast, size: int = 16) -> DataFrame:
    """Per '*.jpg' path, the embedding of its newest version so far.

    Every arriving version is scored (undecodable ones as markers), then a
    streaming aggregation keeps, per path, the version with the greatest
    modification time: a newer version replaces the row, a late older one
    leaves it as it is. Emit in ``update`` mode; ``decoded`` is false when
    the newest version cannot be decoded.
    """
    jpg = listing.where(is_listed_jpg("path"))
    scored = img.map_images(jpg, None, "embedding array<float>", ["path", "modificationTime"],
                            batch_fn=img.EncoderKernel(weights_broadcast, size),
                            emit_failed=True)
    newest = F.max_by(F.struct("modificationTime", "embedding", "decoded"), "modificationTime")
    return (scored.groupBy("path").agg(newest.alias("v"))
            .select("path", label_from_path("path").alias("label"),
                    F.col("v.modificationTime").alias("modificationTime"),
                    F.col("v.embedding").alias("features"),
                    F.col("v.decoded").alias("decoded")))
