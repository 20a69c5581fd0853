"""Session settings shared by every job.

Jobs work in UTC: stored wall times are UTC ``timestamp_ntz`` values and
text timestamps without an offset are read as UTC, so each job pins the
session time zone. Jobs that write tables or streaming checkpoints put them
under the folder named by ``spark.checkpoint.dir``, which on a cluster must
be shared storage (HDFS, S3, ...). Only when it is unset and Spark runs in
local mode does the library pick a local folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> None:
    """Pin what every job expects: the time zone UTC, and JSON objects whose repeated names take their last value."""
    for key, value in (("spark.sql.session.timeZone", UTC), ("spark.sql.variant.allowDuplicateKeys", "true")):
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def work_root(spark: SparkSession) -> str:
    """Folder for tables and checkpoints written by jobs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a local-mode session gets a fresh temporary folder,
    which is also registered as its checkpoint folder; any other master
    raises, because a machine-local folder would not survive a lost executor.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage; "
            "jobs keep their tables and checkpoints there"
        )
    root = tempfile.mkdtemp(prefix="orderflow-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new path under the work root for one run of ``job``; the first write creates it."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S")
    return f"{work_root(spark)}/orderflow/{job}/{stamp}_{uuid.uuid4().hex[:8]}"


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "orderflow", master: str | None = None,
                  shuffle_partitions: int | None = None, rocksdb_state: bool = False) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and shuffle sizes at run time (small
    sides become broadcasts, skewed partitions are split, small partitions
    are merged); the UI is off. On a cluster, set ``shuffle_partitions`` to
    a few times the total cores, and ``rocksdb_state`` for streaming state
    (message positions, per-key figures) that should live on local disk
    instead of executor memory; a query keeps the state store it started with.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if rocksdb_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
