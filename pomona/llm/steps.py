"""Storing the steps of long jobs."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession


def store(frame: DataFrame, path: str) -> DataFrame:
    """Write a step's result to shared storage and read it back.

    Later steps then depend on the written table alone. The shuffle files behind
    it are of no more use, and Spark removes them once the collector of its
    driver finds them unreachable, so it is asked to run now rather than when
    memory gets short.
    """
    spark = frame.sparkSession
    frame.write.parquet(path)
    del frame
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    return spark.read.parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder of steps that the running job made and no later step reads."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
