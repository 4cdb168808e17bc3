"""Side-by-side shares of two count tables and the gap between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_gap(left: DataFrame, right: DataFrame, key: str, left_count: str, right_count: str,
              left_share: str, right_share: str, gap: str = "share_gap") -> DataFrame:
    """Full outer join of two per-key count tables with shares and their gap.

    Both inputs are small aggregates (one row per key, e.g. per genre or per
    decade).  Keys compare NULL-safe, so a NULL key gives one row whichever
    side holds it.  Each side's total is a window sum over the joined table:
    it reads the same aggregate instead of re-running its input in a
    subquery.  A side whose counts sum to zero has NULL shares and gaps.
    """
    joined = left.join(right, left[key].eqNullSafe(right[key]), "full")
    counts = joined.select(
        F.coalesce(left[key], right[key]).alias(key),
        F.coalesce(left[left_count], F.lit(0)).cast("long").alias(left_count),
        F.coalesce(right[right_count], F.lit(0)).cast("long").alias(right_count))
    everything = Window.partitionBy()
    return (counts
            .withColumn(left_share, F.try_divide(F.col(left_count).cast("double"),
                                                 F.sum(left_count).over(everything)))
            .withColumn(right_share, F.try_divide(F.col(right_count).cast("double"),
                                                  F.sum(right_count).over(everything)))
            .withColumn(gap, F.col(right_share) - F.col(left_share)))
