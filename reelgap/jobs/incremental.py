"""Incremental maintenance: daily KPIs for touched days, and the latest-title dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgap.plans import intermediate, marts, staging


def touched_days(new_rows: DataFrame) -> DataFrame:
    """Distinct snapshot days of newly added history rows (one row per day)."""
    return new_rows.select(F.to_date("snapshot_timestamp").alias("snapshot_date")).distinct()


def upsert_daily_kpis(kpi_table: DataFrame, history: DataFrame, new_rows: DataFrame,
                      genre_list: DataFrame) -> DataFrame:
    """Daily KPIs after ``new_rows`` join ``history``, recomputing only the days they touch.

    Untouched days keep their stored rows.
    """
    days = touched_days(new_rows).checkpoint(eager=True)
    first, last = days.agg(F.min("snapshot_date"), F.max(F.date_add("snapshot_date", 1))).first()
    # the plain time range reaches the scan, so files and row groups of other days are skipped
    in_range = history.where((F.col("snapshot_timestamp") >= F.lit(first).cast("timestamp_ntz"))
                             & (F.col("snapshot_timestamp") < F.lit(last).cast("timestamp_ntz")))
    affected = (in_range.withColumn("snapshot_date", F.to_date("snapshot_timestamp"))
                .join(days, "snapshot_date", "left_semi").drop("snapshot_date"))
    extended = affected.unionByName(new_rows.select(*affected.columns))
    facts = marts.fact_trending(intermediate.trending_genres(
        staging.stg_trending(extended), staging.stg_genres(genre_list)))
    fresh = marts.kpis_from_rollup(marts.daily_rollup(facts))
    kept = kpi_table.join(days, "snapshot_date", "left_anti")
    return kept.unionByName(fresh.select(*kpi_table.columns))


DIM_COLUMNS = ["movie_id", "last_seen", "title", "release_date", "original_language",
               "vote_average", "vote_count", "genre_ids"]


def latest_title_rows(stg_trending: DataFrame) -> DataFrame:
    """Per title, its attributes from one row at its latest snapshot.

    A ``max`` over a struct led by the snapshot time is a partial aggregation:
    the hot title contributes one candidate per task, not all its rows.
    """
    best = F.max(F.struct(F.col("snapshot_timestamp").alias("last_seen"), "title", "release_date",
                          "original_language", "vote_average", "vote_count", "genre_ids"))
    return (stg_trending.groupBy("movie_id").agg(best.alias("b"))
            .select("movie_id", *[F.col(f"b.{c}").alias(c) for c in DIM_COLUMNS[1:]]))


def merge_title_dimension(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the title dimension: newer rows replace, new ids insert.

    Both sides are one row per title; a single aggregation per title keeps
    the row with the later ``last_seen`` (the update on a tie).
    """
    tagged = (current.select(*DIM_COLUMNS).withColumn("_rank", F.lit(0))
              .unionByName(updates.select(*DIM_COLUMNS).withColumn("_rank", F.lit(1))))
    best = F.max(F.struct("last_seen", "_rank", *DIM_COLUMNS[2:]))
    return (tagged.groupBy("movie_id").agg(best.alias("b"))
            .select("movie_id", F.col("b.last_seen").alias("last_seen"),
                    *[F.col(f"b.{c}").alias(c) for c in DIM_COLUMNS[2:]]))
