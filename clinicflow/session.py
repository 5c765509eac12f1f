"""Session settings and the shared working folder.

Jobs that must cut lineage or keep state write under the folder the cluster
names in ``spark.checkpoint.dir`` (a shared file system on a cluster).  The
library never invents a machine-local folder: a session without that setting
must be given one by its owner.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Settings a job of this package expects; they are all standard Spark knobs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # streaming state (one row per appointment for the upsert job) lives in
    # RocksDB on local disk, checkpointed incrementally, not in the JVM heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app: str = "clinicflow",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (conf or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Without it, a session on one machine uses its warehouse folder (where
    managed tables go); on a cluster that may be one machine's own disk, so the
    setting is required there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir before running jobs that write state")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, setting ``fallback`` only when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.sparkContext.setCheckpointDir(fallback)
        spark.conf.set("spark.checkpoint.dir", fallback)
        root = fallback
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/clinicflow/{job}/{uuid.uuid4().hex}"


def reliable_checkpoints(df_or_spark) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder to write to.

    Uses ``spark.checkpoint.dir`` when the session names one; otherwise the
    shared root from :func:`checkpoint_root` (the warehouse folder).
    """
    spark = getattr(df_or_spark, "sparkSession", df_or_spark)
    if spark.sparkContext.getCheckpointDir():
        return
    spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/_checkpoints")
