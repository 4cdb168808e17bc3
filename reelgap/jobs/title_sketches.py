"""One stored sketch of trending titles per day, which answers distinct counts for any range of days.

A sketch has a fixed size however many titles a day has, and the sketches of
several days merge into that of their union.  Ranges of days are therefore
counted without reading the history again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgap.jobs.warehouse import Warehouse

#: 2^14 registers of a byte: a standard error of 0.8%, so that 5% is out of reach.
REGISTERS = 14


def daily_title_sketches(stg_trending: DataFrame) -> DataFrame:
    """``snapshot_date, titles``: a HyperLogLog sketch of the day's title ids."""
    return stg_trending.groupBy(F.to_date("snapshot_timestamp").alias("snapshot_date")) \
        .agg(F.hll_sketch_agg("movie_id", F.lit(REGISTERS)).alias("titles"))


def update_title_sketches(wh: Warehouse, stg_trending: DataFrame) -> DataFrame:
    """Merge new feed rows into ``analytics.daily_title_sketches``.

    Merging the same titles again changes nothing, so a batch may be repeated
    after a stop, and late snapshots simply join their day.
    """
    new, stored = daily_title_sketches(stg_trending), wh.stored("analytics", "daily_title_sketches")
    merged = new if stored is None else stored.unionByName(new).groupBy("snapshot_date").agg(F.hll_union_agg("titles").alias("titles"))
    return wh.save(merged, "analytics", "daily_title_sketches")


def distinct_titles_by_range(sketches: DataFrame, lengths: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """For each stored day and each length, the estimated distinct titles of the days up to it.

    Every sketch is added to the ranges that hold its day, in partial
    aggregation, so a task keeps one sketch per range and not their inputs.
    """
    def reached(length: int) -> F.Column:
        ahead = F.sequence(F.lit(0), F.lit(length - 1))
        return F.transform(ahead, lambda n: F.struct(F.date_add("snapshot_date", n).alias("snapshot_date"), F.lit(length).alias("days")))

    ends = F.explode(F.concat(*[reached(length) for length in lengths]))
    spread = sketches.select(ends.alias("range"), "titles").select("range.*", "titles")
    counted = spread.join(sketches.select("snapshot_date"), "snapshot_date", "left_semi") \
        .groupBy("snapshot_date", "days").agg(F.hll_union_agg("titles").alias("titles"))
    return counted.select("snapshot_date", "days", F.hll_sketch_estimate("titles").cast("double").alias("est_titles"))
