"""Session settings and per-run working folders.

Jobs that write (staging tables, new dimension states, streaming
checkpoints) place their files under the folder the cluster names in
``spark.checkpoint.dir``: a shared, fault-tolerant location that every
executor can reach.  Nothing is ever written to a machine-local temp folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every wareflow job relies on: one time zone for rendering and
# parsing, adaptive execution for runtime join choice, skew splitting and
# partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming de-duplication keeps every response id seen; RocksDB holds
    # that state off-heap instead of in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "wareflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings wareflow expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the directory set with ``SparkContext.setCheckpointDir``,
    then to a folder inside the session's warehouse directory (which a
    cluster places on shared storage, like the tables it holds).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_wareflow_state"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable, using ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd-checkpoints")
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/wareflow/{label}-{uuid.uuid4().hex[:12]}"


def session_time_zone(spark: SparkSession | None = None) -> str:
    """The session time zone (used only to render and parse wall-clock values)."""
    spark = spark or SparkSession.active()
    return spark.conf.get("spark.sql.session.timeZone")
