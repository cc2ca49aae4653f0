"""Session settings and shared working folders.

Every job that cuts lineage or keeps streaming state writes below the folder
named by ``spark.checkpoint.dir``. On a cluster that setting must name shared
storage; only a local-mode session without it gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs are written for: UTC event times, adaptive
# execution (partition coalescing, skew-join splitting and runtime broadcast
# of sides whose measured size is below the threshold), Arrow for Python.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target partition sizes: scans split at 256 MB, shuffles coalesced toward
    # 128 MB, so the shuffle partition count can be set high for the largest
    # stage and adaptive execution shrinks it where data is small.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "eventide",
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prepare_streaming(spark: SparkSession) -> None:
    """Settings every streaming job here needs, applied to the live session:
    UTC event times and the RocksDB state store, which keyed processors with
    several state variables require. Takes effect for queries started
    afterwards; a restarted query keeps the provider recorded in its
    checkpoint."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


_STARTING = threading.Lock()


@contextmanager
def compact_state(spark: SparkSession) -> Iterator[None]:
    """Streams first started within deal their state over as many partitions as tasks
    can run at once, if ``spark.sql.shuffle.partitions`` is higher. Every partition of every
    stateful step writes files of its own in each micro-batch, however few rows it has,
    and adaptive execution does not join the partitions of a stream."""
    with _STARTING:
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(min(int(before), max(8, spark.sparkContext.defaultParallelism))))
        try:
            yield
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the session (``spark.checkpoint.dir``). A local-mode session
    without the setting gets a fresh temporary folder; any other session
    without it is an error, because executors could not share a local path.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="eventide-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return os.path.join(root.rstrip("/"), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The rows of ``frame``, written to a new folder and read from there. This cuts its
    lineage as a checkpoint does, and later plans see the true size of the files."""
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
