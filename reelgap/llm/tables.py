"""Small shared steps: saving an intermediate table and running totals in a global order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelgap.session import new_run_folder, table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder below ``spark.checkpoint.dir`` and read it back.

    Later steps then read files that every executor can reach, so a lost
    executor costs only its running tasks, and values such as partition
    numbers or random keys stay as written.
    """
    folder = new_run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def with_total_before(df: DataFrame, value: Column, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows that sort before a row by ``order``.

    The rows are range-sorted over the cluster and saved with their partition
    number.  One total per partition gives each partition's start, and a
    window inside the partition does the rest, so no task sees all rows.
    """
    placed = saved(df.withColumn("_value", value).repartitionByRange(*order)
                   .withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_range").agg(F.sum("_value").alias("_sum")).select(
        "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (placed.join(starts, "_range")
            .withColumn(name, F.col("_start") + F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .drop("_range", "_value", "_start"))


def pack(docs: DataFrame, *needed: str) -> DataFrame:
    """The ``needed`` columns, and all others in one struct, so that no added name can clash with them."""
    others = [c for c in docs.columns if c not in needed]
    return docs.select(*needed, F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def unpack(packed: DataFrame, columns: list[str], *needed: str) -> DataFrame:
    """Undo :func:`pack`: the original ``columns`` in their order."""
    return packed.select(*[F.col(c) if c in needed else F.col("_others").getField(c).alias(c) for c in columns])
