"""Joining rows to the version of their title that was valid at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgap.jobs.titles import ATTRIBUTES


def history_as_of(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Feed rows with the title, release date and language that were valid at their snapshot.

    ``versions`` has ``valid_from`` and ``valid_to`` (open for the last one).  A
    version stands in every month it reaches into, up to the last one of the
    history, so rows meet their version through equal titles and months.  The
    title that is in every snapshot is thereby dealt out by month, and a row is
    compared only with that month's versions.  Tasks hold the versions, which are
    few, and let the feed rows pass by unsorted.  Rows without a valid version
    keep NULL in the version's columns; rows without a title id are left out.
    """
    month = lambda time: F.trunc(time.cast("date"), "month")
    last = history.select(F.max("snapshot_timestamp")).scalar()
    until = F.greatest(F.least(F.coalesce("valid_to", last), last), F.col("valid_from"))
    spread = versions.select("movie_id", "valid_from", "valid_to", *ATTRIBUTES, F.explode(
        F.sequence(month(F.col("valid_from")), month(until), F.expr("interval 1 month"))).alias("month"))
    rows = history.where(F.col("movie_id").isNotNull()).withColumn("month", month(F.col("snapshot_timestamp")))
    valid = ((F.col("h.movie_id") == F.col("v.movie_id")) & (F.col("h.month") == F.col("v.month"))
             & (F.col("snapshot_timestamp") >= F.col("valid_from"))
             & (F.col("valid_to").isNull() | (F.col("snapshot_timestamp") < F.col("valid_to"))))
    return rows.alias("h").join(spread.hint("shuffle_hash").alias("v"), valid, "left").select(
        *[F.col(f"v.{c}" if c in ATTRIBUTES else f"h.{c}") for c in history.columns], "valid_from")
