"""Jobs that read and write the photo listing across storage locations.

Locations are Hadoop URIs, so the same code reads local disks (``file:``),
object stores (``s3a://``, ``gs://``, ``abfss://``) and distributed file
systems (``hdfs://``); which schemes work depends on the connectors of the
cluster. A location ending in ``.parquet`` is a stored listing table; any
other location is a folder tree of photo files scanned with the binary-file
source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.operators.listing import scan_jpg_files
from pomona.session import new_work_dir
from pomona.sources.files import read_with_fallback, scan_binary_files
from pomona.sources.tables import IMAGE_FILES, table_path


def read_listing(spark: SparkSession, location: str) -> DataFrame:
    """The binary-file listing at a location: a stored table or a folder scan."""
    if location.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(location)
    return scan_binary_files(spark, location, glob="*.jpg", recursive=True)


def scan_with_fallback(spark: SparkSession, tables_dir: str,
                       locations: Sequence[str] | None = None) -> DataFrame:
    """Current '*.jpg' photo files from the first readable location.

    By default the primary location is the ``photos`` folder tree beside the
    tables and the fallback is the stored listing table. Raises when no
    location can be read. Output: path, modificationTime, length, label and
    the location used.
    """
    locations = list(locations or [f"{tables_dir.rstrip('/')}/photos",
                                   table_path(tables_dir, IMAGE_FILES)])
    used, listing = read_with_fallback(locations, lambda loc: read_listing(spark, loc))
    files = scan_jpg_files(listing)
    return files.select("path", "modificationTime", "length", "label",
                        F.lit(used).alias("source_location"))


def round_trip(listing: DataFrame, base_uri: str) -> dict:
    """Write the listing under ``base_uri`` as Parquet and read it back.

    Returns counts and a content checksum of what was written and what was
    read: rows, total bytes, and the sum of per-row hashes of path, time and
    bytes, so that a lossy store is caught, not only a short one.
    """
    spark = listing.sparkSession
    target = f"{base_uri.rstrip('/')}/listing.parquet"
    listing.write.mode("overwrite").parquet(target)
    back = spark.read.parquet(target)

    def summary(df: DataFrame):
        h = F.xxhash64("path", "modificationTime", "content")
        return df.agg(F.count("*").alias("rows"), F.sum("length").alias("bytes"),
                      F.sum(h.cast("decimal(38,0)")).alias("checksum")).first()

    wrote, read = summary(listing), summary(back)
    return {"uri": target, "scheme": target.split(":", 1)[0] if ":" in target else "file",
            "rows_written": wrote.rows, "rows_read": read.rows,
            "bytes_written": wrote.bytes or 0, "bytes_read": read.bytes or 0,
            "same_content": wrote.checksum == read.checksum and wrote.rows == read.rows}


def storage_uri_round_trip(spark: SparkSession, tables_dir: str,
                           base_uris: Sequence[str] | None = None) -> DataFrame:
    """Write and read back the whole listing at every given base URI.

    Defaults to one new folder under the session's shared checkpoint
    directory (a ``file:`` URI in local mode). One row per URI: uri, scheme,
    rows and bytes written and read, and whether the contents match.
    """
    listing = spark.read.parquet(table_path(tables_dir, IMAGE_FILES))
    uris = list(base_uris or [new_work_dir(spark, "round-trip")])
    results = [round_trip(listing, uri) for uri in uris]
    return spark.createDataFrame(
        [(r["uri"], r["scheme"], r["rows_written"], r["rows_read"], r["bytes_written"],
          r["bytes_read"], r["same_content"]) for r in results],
        "uri string, scheme string, rows_written bigint, rows_read bigint, "
        "bytes_written bigint, bytes_read bigint, same_content boolean")
