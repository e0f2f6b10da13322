"""Session helpers: a tuned SparkSession and the shared scratch folder.

Jobs that cut lineage or keep streaming state write to the folder the
cluster names in ``spark.checkpoint.dir``.  The library never invents a
machine-local folder; callers (tests, local runs) set the option when it
is unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: The state store that keeps a stream's state on disk.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", app_name: str = "starmart",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Return a SparkSession with the settings the warehouse jobs expect.

    Adaptive execution re-plans joins from runtime sizes (turning a
    sort-merge join into a broadcast only when the measured side is small)
    and splits skewed shuffle partitions.  Timestamps are interpreted in UTC.
    Streaming state (deduplication keys, running totals) lives in RocksDB,
    off the JVM heap, so it can outgrow executor memory.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder, from the session.

    Raises when neither ``spark.checkpoint.dir`` nor
    ``SparkContext.setCheckpointDir`` has named one: a machine-local
    fallback would silently break on a multi-node cluster.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach")
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def warehouse_root(spark: SparkSession) -> str:
    """Where published and staged warehouse tables live.

    ``starmart.warehouse.dir`` when set, else a ``starmart`` folder in the
    catalog's warehouse (``spark.sql.warehouse.dir``), which a cluster points
    at shared storage.
    """
    own = spark.conf.get("starmart.warehouse.dir", None)
    if own:
        return own.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/starmart"


def new_run_id() -> str:
    """A unique name for one run's output folders."""
    return uuid.uuid4().hex[:16]
