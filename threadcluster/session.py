"""Session settings and shared working folders."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution (partition coalescing
# and skew-join splitting at run time), UTC timestamps, Arrow transfer for the
# few pandas steps, and streaming state kept in RocksDB on local disk (one
# winner per posting id outgrows executor memory on a large feed).
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "threadcluster",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints, fit state and intermediate tables go below it, so
    they outlive a lost executor.  Fails when the setting is missing.
    """
    # The setting comes first: the context's own folder has a new name in every application.
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder shared by the cluster")
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name below :func:`shared_dir` for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, name: str, *inputs: object) -> str:
    """The lasting folder of a job below :func:`shared_dir`, the same for the same ``inputs``.

    A job that keeps its state there continues after a restart of the
    application.  Delete the folder to start the job afresh.
    """
    return f"{shared_dir(spark)}/{name}-{hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]}"
