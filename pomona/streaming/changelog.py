"""Idempotent micro-batch sinks.

``foreachBatch`` gives each micro-batch an id that Structured Streaming reuses
when it replays a batch after a failure or restart. Writing every batch to
its own ``batch_id=<n>`` folder in overwrite mode therefore makes the sink
exactly-once: a replayed batch replaces its own earlier, possibly partial,
output and nothing else. Readers see the folder as one table partitioned by
``batch_id``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType


def batch_folder(out_dir: str, batch_id: int) -> str:
    return f"{out_dir.rstrip('/')}/batch_id={batch_id}"


def batch_writer(out_dir: str,
                 transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function that overwrites the folder of its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        rows.write.mode("overwrite").parquet(batch_folder(out_dir, batch_id))
    return write


def read_changes(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """All batches written under ``out_dir`` with their ``batch_id``.

    Returns an empty table of ``schema`` plus ``batch_id`` when no batch has
    been written yet.
    """
    from pyspark.errors import AnalysisException
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    try:
        return spark.read.schema(full).parquet(out_dir)
    except AnalysisException:
        return spark.createDataFrame([], full)


def run_until_caught_up(stream_writer, checkpoint_dir: str):
    """Start a query that processes everything available, then stops.

    ``availableNow`` splits the backlog into micro-batches under the source's
    rate limits and commits each one to ``checkpoint_dir``, so a stopped run
    resumes from the last committed batch.
    """
    query = (stream_writer.option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
