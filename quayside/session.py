"""Session defaults and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on or benefits from.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Keeps the state of streaming jobs on disk where it outgrows memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "quayside", **conf) -> SparkSession:
    """Return a session with the defaults above plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for state and staged results, as a URI or path.

    It is the checkpoint folder the cluster names (``spark.checkpoint.dir``
    or ``SparkContext.setCheckpointDir``), so every executor and a restarted
    driver can see the files. Without one, a folder below the session's
    warehouse directory is used, which is shared storage on a cluster too.
    """
    try:
        path = spark.sparkContext.getCheckpointDir()
    except Exception:  # a remote session has no SparkContext; use its settings
        path = None
    path = path or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = f"{warehouse.rstrip('/')}/quayside-work"
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below :func:`work_dir` for one run of one job."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
