"""Photo listings from storage: folder scans, table streams, fallbacks, URIs.

A listing has the schema of Spark's ``binaryFile`` source (path,
modificationTime, length, content). It comes either from scanning class
folders of image files or from a stored listing table. Both work as batch
reads and as streams, and every location is a Hadoop URI (``file:``,
``s3a://``, ``hdfs://`` …), so the same job runs against local disks, object
stores and distributed file systems.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# The fixed schema of Spark's binary-file source; streams must state it.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def scan_binary_files(spark: SparkSession, root: str, glob: str = "*.jpg",
                      recursive: bool = True) -> DataFrame:
    """Every file under ``root`` whose name matches ``glob``, with its bytes.

    The glob is case-sensitive, and Hadoop skips names starting with '_' or
    '.', as well as empty files.
    """
    return (spark.read.format("binaryFile")
            .option("pathGlobFilter", glob)
            .option("recursiveFileLookup", str(recursive).lower())
            .load(root))


def stream_binary_files(spark: SparkSession, root: str, glob: str = "*.jpg",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of ``scan_binary_files`` as a stream: new files arrive as rows."""
    reader = (spark.readStream.format("binaryFile")
              .schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", glob)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(root)


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of a Parquet table as a stream, in file and row order.

    ``folder/name.parquet`` may be one file or a folder of part files that
    grows by appends; each new file arrives in a later micro-batch. The
    schema is taken from the files present when the stream is defined.
    """
    base = folder.rstrip("/")
    path = f"{base}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    # A single file: stream the folder, matching only that file's name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def read_with_fallback(locations: Sequence[str], read: Callable[[str], DataFrame],
                       probe: bool = True) -> tuple[str, DataFrame]:
    """Read the first location that works, in order; raise if none does.

    ``read`` builds the DataFrame for one location. With ``probe`` a cheap
    action (the schema plus one row) is run, so that a location that exists
    but cannot be read fails here rather than later in the job. Returns the
    location used and its DataFrame.
    """
    if not locations:
        raise ValueError("no locations given")
    errors = []
    for location in locations:
        try:
            df = read(location)
            if probe:
                df.limit(1).collect()
            return location, df
        except Exception as exc:  # any storage or analysis error moves on
            errors.append(f"{location}: {type(exc).__name__}: {str(exc).splitlines()[0]}")
    raise FileNotFoundError("no location could be read:\n  " + "\n  ".join(errors))


def is_missing_path_error(exc: Exception) -> bool:
    return isinstance(exc, AnalysisException) and "PATH_NOT_FOUND" in str(exc)


def with_location(df: DataFrame, location: str) -> DataFrame:
    return df.withColumn("source_location", F.lit(location))
