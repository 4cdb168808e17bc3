"""Spark session settings and the shared work folder.

The jobs in this package are plain DataFrame programs; they run on any
session.  ``build_session`` only collects the settings they were tuned for:
adaptive execution (coalescing and skew splitting at run time), UTC session
time, ANSI casts, dynamic partition overwrite for the snapshot history and a
RocksDB state store for the streaming jobs, whose state grows with the number
of keys rather than with memory.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.forceDeleteTempCheckpointLocation": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None, app_name: str = "reelgap") -> SparkSession:
    """Return a session with the settings the jobs assume.

    ``shuffle_partitions`` should follow the cluster: about two to three times
    the executor cores, so each shuffle partition stays well under executor
    memory; adaptive execution then merges the small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_SETTINGS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions.

    Given to ``repartition``, it keeps adaptive execution from merging them:
    for steps that need much more memory or time than the bytes shuffled tell.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep restartable progress write below it, so the
    folder must be visible to every executor (HDFS, object store, NFS).  It is
    read from the session and never invented here.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run."""
    return f"{shared_folder(spark)}/reelgap-{label}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Path of a source table saved as Parquet below ``root``."""
    return os.path.join(root, f"{name}.parquet")
