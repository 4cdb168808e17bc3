"""Stored tables about trending titles, updated as snapshots arrive: latest attributes, and all versions of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgap.jobs.incremental import latest_title_rows, merge_title_dimension
from reelgap.jobs.warehouse import Warehouse
from reelgap.session import shuffle_partitions

ATTRIBUTES = ["title", "release_date", "original_language"]


def update_latest_titles(wh: Warehouse, stg_trending: DataFrame) -> DataFrame:
    """Merge new feed rows into ``analytics.trending_title_latest``: newer rows replace, new ids insert."""
    updates = latest_title_rows(stg_trending)
    stored = wh.stored("analytics", "trending_title_latest")
    merged = updates if stored is None else merge_title_dimension(stored, updates)
    return wh.save(merged, "analytics", "trending_title_latest")


def _per_snapshot(rows: DataFrame) -> DataFrame:
    """One row per title and snapshot, dealt out by title and day, as one title may be in every snapshot."""
    return (rows.withColumn("day", F.to_date("snapshot_timestamp"))
            .repartition(shuffle_partitions(rows.sparkSession), "movie_id", "day")
            .groupBy("movie_id", "day", "snapshot_timestamp").agg(*[F.min(a).alias(a) for a in ATTRIBUTES]))


def _changes(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows whose values, once missing ones are filled from before, differ from the previous row of the same ``keys``."""
    in_time = Window.partitionBy(*keys).orderBy("snapshot_timestamp")
    held = F.struct(*ATTRIBUTES)
    filled = rows.select(*keys, "snapshot_timestamp", *[
        F.last(a, ignorenulls=True).over(in_time).alias(a) for a in ATTRIBUTES])
    return filled.withColumn("before", F.lag(held).over(in_time)).where(~held.eqNullSafe(F.col("before"))).drop("before")


def title_versions(rows: DataFrame) -> DataFrame:
    """Each title's attribute values with the time span in which they held.

    A snapshot counts with its smallest non-NULL values; a missing value is no
    change.  Rows are folded to one per title and snapshot before the windows,
    so repeated rows change nothing.  Changes are looked for within each day
    first, and the windows over whole titles see a row per day and change.
    """
    starts = _changes(_changes(_per_snapshot(rows), "movie_id", "day"), "movie_id")
    in_time = Window.partitionBy("movie_id").orderBy("snapshot_timestamp")
    return starts.select("movie_id", F.col("snapshot_timestamp").alias("valid_from"),
                         F.lead("snapshot_timestamp").over(in_time).alias("valid_to"), *ATTRIBUTES)


def update_title_versions(wh: Warehouse, stg_trending: DataFrame) -> DataFrame:
    """Merge new feed rows into ``analytics.trending_title_versions``, whatever their order.

    The values seen per snapshot are kept in ``analytics.trending_title_values``,
    because a late snapshot can split a stored version.  Only titles with new
    rows are worked out again.  A batch may be repeated after a stop.
    """
    wh.create_namespaces()
    new = _per_snapshot(stg_trending).drop("day").checkpoint(eager=True)
    touched = new.select("movie_id").distinct()
    seen = wh.append(new, "analytics", "trending_title_values")
    stored = wh.stored("analytics", "trending_title_versions")
    if stored is None:
        versions = title_versions(seen)
    else:
        versions = (stored.join(touched, "movie_id", "left_anti")
                    .unionByName(title_versions(seen.join(touched, "movie_id", "left_semi"))))
    return wh.save(versions, "analytics", "trending_title_versions")
