"""Session settings and the shared working folder of a job.

Jobs that write intermediate tables, stream checkpoints or merge tables put
them under the folder named by ``spark.checkpoint.dir``, which on a cluster
must be shared storage that every executor and the driver can reach. Each
run takes its own subfolder, so concurrent or repeated runs never collide.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(
    master: str = "local[*]",
    app_name: str = "opsledger",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings these jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time; skew-join splitting covers hot keys; the RocksDB state store
    keeps streaming state off the JVM heap when keys are many.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config(STATE_PROVIDER, ROCKSDB)
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def working_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``; without it, a folder in the warehouse,
    which a cluster shares as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    return (root or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/opsledger-work").rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the working root."""
    return f"{working_root(spark)}/{job}/{uuid.uuid4().hex}"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Start streaming queries with the RocksDB state store, which custom keyed state needs."""
    before = spark.conf.get(STATE_PROVIDER, None)
    spark.conf.set(STATE_PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_PROVIDER)
        else:
            spark.conf.set(STATE_PROVIDER, before)
