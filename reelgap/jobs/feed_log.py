"""Loading both landed feeds with a log of what became of every file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgap.jobs.history import HistoryStore, landed_day_range, new_snapshot_rows
from reelgap.jobs.refresh import load_new_genre_payloads
from reelgap.jobs.warehouse import Warehouse
from reelgap.sources import payloads


def _outcomes(store: HistoryStore, landed: DataFrame) -> DataFrame:
    """``payload_id, feed, outcome, rows_loaded`` of every file of both feeds."""
    first_day, last_day = landed_day_range(landed)
    stored = store.snapshot_ids_between(first_day, last_day) if first_day else store.snapshot_ids().limit(0)
    latest = payloads.latest_valid_payloads(landed).select("payload_id", F.lit(True).alias("latest"))
    trending = (payloads.classify_trending(landed)
                .join(stored.withColumn("stored", F.lit(True)), "snapshot_id", "left")
                .join(latest, "payload_id", "left"))
    outcome = (F.when(F.col("reason").isNotNull(), "rejected").when(F.col("stored"), "already_stored")
               .when(F.col("latest"), "loaded").otherwise("superseded"))
    genres = payloads.classify_genre_payloads(landed)

    def logged(files: DataFrame, feed: str, outcome, field: str) -> DataFrame:
        size = F.size(payloads.elements(F.col("body"), field)).cast("long")
        return files.withColumn("outcome", outcome).select(
            "payload_id", F.lit(feed).alias("feed"), "outcome",
            F.when(F.col("outcome") == "loaded", size).otherwise(0).alias("rows_loaded"))

    return logged(trending, "trending", outcome, "results").unionByName(logged(
        genres, "genres", F.when(F.col("reason").isNotNull(), "rejected").otherwise("loaded"), "genres"))


def _load_logged(wh: Warehouse, store: HistoryStore, landed: DataFrame) -> None:
    """Load the files that the log calls loaded and that are not stored yet."""
    wanted = wh.table("raw", "feed_load_log").where("outcome = 'loaded'").select("payload_id")
    files = landed.join(wanted, "payload_id", "left_semi")
    first_day, last_day = landed_day_range(files)
    if first_day:
        store.write_snapshots(new_snapshot_rows(store.snapshot_ids_between(first_day, last_day), files))
    load_new_genre_payloads(wh, files)


def load_feeds(wh: Warehouse, store: HistoryStore, landed: DataFrame) -> DataFrame:
    """Load landed trending files into the history and genre files into the lookup; returns the log.

    What becomes of a new file is logged first and carried out afterwards.  A
    run that was stopped in between is finished by the next one, and files in
    the log are not judged again.
    """
    wh.create_raw_tables()
    log = wh.stored("raw", "feed_load_log")
    if log is not None:
        _load_logged(wh, store, landed)
        new = landed.join(log, "payload_id", "left_anti")
    else:
        new = landed
    wh.append(_outcomes(store, new), "raw", "feed_load_log")
    _load_logged(wh, store, landed)
    return wh.table("raw", "feed_load_log")
