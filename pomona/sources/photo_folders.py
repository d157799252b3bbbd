"""Reading folder trees of photo files.

Files are decoded by Spark's ``image`` source, which tells formats (JPEG, PNG, BMP,
GIF, TIFF) by content, whatever a file is called. It returns pixels in blue, green, red
order and leaves grey and alpha as they are; here every photo becomes 8-bit RGB.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from pomona.functions.columns import label_from_path
from pomona.operators.images import IMAGES_AT_ONCE, ship_library

PHOTO_EXTENSIONS = ("jpg", "jpeg", "png", "bmp", "tiff")


def any_case_glob(extensions: tuple[str, ...] = PHOTO_EXTENSIONS) -> str:
    """A file name pattern for extensions in upper, lower or mixed case."""
    return "*.{" + ",".join("".join(f"[{c.lower()}{c.upper()}]" for c in e) for e in extensions) + "}"


def _folder_uri(spark: SparkSession, root: str) -> str:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder).toString()


def _gathered(photos: DataFrame) -> DataFrame:
    """Rows of photo files in fewer tasks and, once written, in fewer files.

    Spark packs only some 30 small files into a partition. A task here takes up to 16 of these one after
    another, so that it holds no more at once than before.
    """
    return photos.coalesce(max(4 * photos.sparkSession.sparkContext.defaultParallelism, photos.rdd.getNumPartitions() // 16))


def _listed_path(spark: SparkSession, path: Column, root: str, listed_as: str | None) -> Column:
    """The path of a file, as if ``root`` were at ``listed_as``."""
    if listed_as is None:
        return path
    inside = path.substr(F.lit(len(_folder_uri(spark, root).rstrip("/")) + 1), F.length(path))
    return F.concat(F.lit(listed_as.rstrip("/")), inside)


def list_photo_folder(spark: SparkSession, root: str, glob: str | None = None,
                      listed_as: str | None = None) -> DataFrame:
    """``path``, ``label`` and ``length`` of the photo files under ``root``, without reading them.

    Spark passes over empty files and over names that start with '_' or '.'.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob or any_case_glob()).load(root))
    path = _listed_path(spark, F.col("path"), root, listed_as)
    return _gathered(files.select(path.alias("path"), label_from_path(path).alias("label"), "length"))


def _rgb(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
    pixels = np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)
    return np.repeat(pixels, 3, axis=2) if channels == 1 else pixels[:, :, 2::-1]


def map_photo_folder(spark: SparkSession, root: str, fn: Callable[[list[np.ndarray]], dict[str, list]], out: str,
                     glob: str | None = None, listed_as: str | None = None) -> DataFrame:
    """``path``, ``label`` and the columns ``out`` for every photo under ``root`` that decodes.

    ``fn`` takes some photos as height x width x 3 arrays and returns a list of values per
    column. Photos that do not decode have no row. The label is the name of a file's folder.
    """
    ship_library(spark)
    images = (spark.read.format("image").option("recursiveFileLookup", "true").option("dropInvalid", "true")
              .option("ignoreCorruptFiles", "true").option("pathGlobFilter", glob or any_case_glob()).load(root))
    # the source percent-encodes paths, but leaves '+' alone
    path = F.regexp_replace(F.url_decode(F.replace(F.col("image.origin"), F.lit("+"), F.lit("%2B"))),
                            "^([A-Za-z][A-Za-z0-9+.-]*):///", "$1:/")
    rows = images.select(_listed_path(spark, path, root, listed_as).alias("path"), "image.height", "image.width",
                         "image.nChannels", "image.data")
    names = spark.createDataFrame([], out).schema
    schema = to_arrow_schema(names)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, IMAGES_AT_ONCE):
                part = batch.slice(at, IMAGES_AT_ONCE)
                photos = [_rgb(*photo) for photo in zip(*(part.column(c).to_pylist()
                                                          for c in ("data", "height", "width", "nChannels")))]
                values = fn(photos)
                yield pa.RecordBatch.from_arrays(
                    [part.column("path"), *(pa.array(values[f.name], f.type) for f in schema)],
                    ["path", *schema.names])

    found = rows.mapInArrow(apply, f"path string, {out}")
    return _gathered(found.select("path", label_from_path("path").alias("label"), *names.names))


def _pixel_rows(photos: list[np.ndarray]) -> dict[str, list]:
    return {"height": [p.shape[0] for p in photos], "width": [p.shape[1] for p in photos],
            "pixels": [p.tobytes() for p in photos]}


def read_photo_folder(spark: SparkSession, root: str, glob: str | None = None,
                      listed_as: str | None = None) -> DataFrame:
    """``path``, ``label``, ``height``, ``width`` and row-major RGB ``pixels`` of all photos under ``root``.

    Grey is repeated in all channels, alpha is dropped and orientation tags are ignored. With
    ``listed_as`` paths are given as if the folder were there, for copies of a folder.
    """
    return map_photo_folder(spark, root, _pixel_rows, "height int, width int, pixels binary", glob, listed_as)
