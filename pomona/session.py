"""Session helpers: building a session and finding shared scratch space.

Iterative jobs (farthest-first rounds, merges) cut their lineage with
``DataFrame.checkpoint()``, which writes to the shared folder the cluster names
in ``spark.checkpoint.dir``. Only a local session without that setting gets a
private folder created here, so tests and notebooks work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "pomona", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume: AQE on, UTC, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the context's checkpoint directory, else ``spark.checkpoint.dir``.
    A local-mode session with neither gets a fresh private folder; on a
    cluster the setting is required because executors must share the path.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = sc.getConf().get("spark.checkpoint.dir", None) or \
        spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="pomona-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df, eager: bool = True):
    """``df.checkpoint()`` into the session's shared checkpoint folder.

    Cuts the lineage of iterative plans so that a lost executor recomputes
    from the written copy instead of from the first scan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=eager)
