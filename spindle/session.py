"""Session settings the operators rely on, and the shared work folder.

Event times on the wire are naive and read as UTC, and strict time parsing
relies on ANSI mode, so jobs run with a UTC session zone and ANSI on.
Intermediate tables, stream checkpoints and sink folders of the bundled jobs
live under the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the library expects.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}

# Settings that suit the operators at scale: runtime re-planning, skew splitting.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Delete a materialized intermediate's checkpoint files once it is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep per-key stream state off the JVM heap, checkpointed as incremental changelogs.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "spindle", conf: dict | None = None) -> SparkSession:
    """Create or get a session with the required and recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_CONF, **REQUIRED_CONF, "spark.ui.enabled": "false", **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators need to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent on a local session (tests, a laptop), a fresh
    folder is made and registered as the checkpoint folder. On a cluster the
    setting is required, because a machine-local folder is not visible to
    other executors and does not survive their loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="spindle-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Jobs whose plans read the same intermediate in several branches (a
    windowed pass, a per-block summary, a duplicate-group aggregate) would
    otherwise recompute it, JSON parsing included, once per branch. The
    checkpoint is written to reliable storage, so losing an executor later
    does not lose it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def stream_partitions(spark: SparkSession):
    """Start streaming queries with no more shuffle partitions than the cluster has cores.

    A stream's shuffle and state partition count is fixed when it first
    starts and kept in its checkpoint; adaptive execution cannot merge state
    partitions later, so every micro-batch would run one task per partition
    however small the batch. The session's own setting is restored afterwards.
    """
    key = "spark.sql.shuffle.partitions"
    current = spark.conf.get(key)
    cores = spark.sparkContext.defaultParallelism
    spark.conf.set(key, str(max(1, min(int(current), cores))))
    try:
        yield
    finally:
        spark.conf.set(key, current)
