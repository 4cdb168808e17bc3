"""Predecessor lookups in a global order without one unbounded window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_key(items: DataFrame, key: str, ts: str, out: str = "prev_key") -> DataFrame:
    """For each item, the key of the item just before it in ``(ts, key)`` order.

    A single ordered window over all items would run in one task.  Instead
    the predecessor is found within each calendar day (one window per day),
    and the first item of a day takes the last item of the latest earlier
    day, found by an ordered window over the per-day maxima (one row per day).
    Returns ``key`` and ``out`` (NULL for the very first item).
    """
    day = F.to_date(ts)
    with_day = items.select(key, ts, day.alias("_day"))
    in_day = with_day.withColumn(
        "_prev_in_day", F.lag(key).over(Window.partitionBy("_day").orderBy(ts, key)))
    day_last = (with_day.groupBy("_day").agg(F.max(F.struct(ts, key)).alias("_last"))
                .select("_day", F.col(f"_last.{key}").alias("_last_key")))
    day_prev = day_last.select(
        "_day", F.lag("_last_key").over(Window.orderBy("_day")).alias("_prev_day_last"))
    return (in_day.join(day_prev, "_day", "left")
            .select(key, F.coalesce("_prev_in_day", "_prev_day_last").alias(out)))
