"""Idempotent result tables for ``foreachBatch`` sinks.

A streaming aggregation in update mode emits, per micro-batch, the current
full value of every key it touched.  ``KeyedTable.upsert`` replaces those
keys and keeps the rest, so replaying a micro-batch after a failure writes
the same table again: the sink is exactly-once together with the query's
checkpoint.  Each version is a new folder named by batch id; readers take
the newest complete one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class KeyedTable:
    """A small table, versioned by batch id, with upserts on ``keys`` (NULL-safe)."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, root.getFileSystem(conf), root

    def _versions(self) -> list[int]:
        jvm, fs, root = self._fs()
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if name.startswith("v=") and fs.exists(done):
                out.append(int(name[2:]))
        return sorted(out)

    def read(self, before: int | None = None) -> DataFrame:
        versions = [v for v in self._versions() if before is None or v < before]
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={versions[-1]}")

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Write version ``batch_id``: the previous version with ``updates`` replacing its keys."""
        updates = updates.persist()  # read twice, and the aggregation behind it is dear
        previous = self.read(before=batch_id)
        cond = reduce(lambda a, b: a & b,
                      [previous[k].eqNullSafe(updates[k]) for k in self.keys])
        kept = previous.join(updates, cond, "left_anti")
        merged = kept.unionByName(updates.select(*previous.columns))
        merged.write.mode("overwrite").parquet(f"{self.path}/v={batch_id}")
        updates.unpersist()


class PartitionedKeyedTable:
    """A keyed table partitioned by one column; an upsert rewrites only the partitions it touches.

    For state that grows with the data (for example one row per day, genre
    and title): each micro-batch reads the touched partitions (pruned by a
    semi-join on the partition values, one row per value), replaces
    the updated keys and overwrites just those partitions.  Replacing keys is
    idempotent, so replaying a micro-batch leaves the same table.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], partition: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.partition = partition
        self.schema = schema

    def _exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(conf).exists(p)

    def read(self) -> DataFrame:
        if not self._exists():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        touched = updates.select(self.partition).distinct()
        previous = self.read().join(touched, self.partition, "left_semi")
        cond = reduce(lambda a, b: a & b,
                      [previous[k].eqNullSafe(updates[k]) for k in self.keys])
        merged = (previous.join(updates, cond, "left_anti")
                  .unionByName(updates.select(*previous.columns)))
        # the merge reads the partitions it replaces: cut that lineage first
        merged = merged.checkpoint(eager=True)
        # one task writes a partition, so it ends up in one file and not in one per task
        (merged.repartition(self.partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.partition).parquet(self.path))
