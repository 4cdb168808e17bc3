"""Approximate answers with bounded error, computed in one aggregation pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def _day() -> F.Column:
    """Calendar date of the snapshot time (no zone shift: the time is local)."""
    return F.to_date("snapshot_timestamp")


def approx_distinct_titles_monthly(stg_trending: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct titles per month.

    With a relative standard deviation of 1%, a 5% miss is a five-sigma
    event; each task keeps one fixed-size sketch per month.
    """
    return (stg_trending.groupBy(F.trunc(_day(), "month").alias("month"))
            .agg(F.approx_count_distinct("movie_id", rsd).cast("double").alias("est_titles")))


def approx_popularity_quantiles(fact_trending: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of popularity per genre.

    ``percentile_approx`` returns values from the data with a rank error of
    at most n / accuracy, here 0.05% of each genre's rows (a fifth of the one
    percent allowed); each task keeps one bounded sketch per genre.
    """
    q = F.percentile_approx("popularity", [0.5, 0.9, 0.99], accuracy)
    return (fact_trending.groupBy("genre_name")
            .agg(F.count("popularity").alias("rows"), q.alias("q"))
            .select("genre_name", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_heavy_hitter_titles(stg_trending: DataFrame, share: float = 0.01) -> DataFrame:
    """Titles holding at least ``share`` of all rows, with their row counts.

    Counting every title with map-side combining is one shuffle of one row
    per title and task, and gives exact counts, inside any error budget.
    The counts are checkpointed, so the grand total is summed from them.
    """
    per_title = stg_trending.groupBy("movie_id").agg(F.count(F.lit(1)).alias("est_rows"))
    per_title = per_title.checkpoint(eager=True)
    total = per_title.select(F.sum("est_rows")).scalar()
    return per_title.where(F.col("est_rows") >= F.lit(share) * total)
