"""One snapshot straight from a landing folder, for feeds that are not yet kept in a history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from reelgap.plans import intermediate, staging
from reelgap.sources import payloads


def snapshot_from_files(spark: SparkSession, folder: str, taken_at: dt.datetime | None = None) -> DataFrame:
    """Titles of the JSON files below ``folder/trending``, one row per genre, all with one snapshot time.

    Genre names come from the files below ``folder/genres``.  ``taken_at`` is the
    snapshot's time, by default that of the run.  A file without its list fails
    the load.
    """
    rows = payloads.stamp_snapshot(payloads.scan_trending_json(spark, f"{folder}/trending"), taken_at)
    names = payloads.scan_genres_json(spark, f"{folder}/genres")
    return intermediate.trending_genres(staging.stg_trending(rows), staging.stg_genres(names))
