"""The catalog load, the dashboard refresh and the daily run.

``refresh_dashboard`` recomputes every model from the raw tables in one
Spark application.  Facts are saved first and the marts are computed from
the saved facts, so the expensive explode-and-lookup work runs once and the
later jobs start from compact Parquet instead of re-deriving lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgap.jobs.history import HistoryStore, ingest_trending_payloads
from reelgap.jobs.warehouse import Warehouse
from reelgap.plans import intermediate, marts, quality, staging
from reelgap.sources import payloads
from reelgap.sources.catalog_csv import load_catalog_rows


def load_catalog(wh: Warehouse, catalog_records: DataFrame) -> dict:
    """Bootstrap load: replace ``raw.catalog`` with the loadable records, by field position.

    Creates the namespaces and raw tables when absent; a full refresh, so
    loading twice leaves the same table.  Records may have a column ``damaged``;
    those where it is true are skipped, too.  Returns the loaded and skipped
    counts and the post-load audit, which ``raw.catalog_loads`` keeps.
    """
    wh.create_raw_tables()
    whole = catalog_records.where("not damaged") if "damaged" in catalog_records.columns else catalog_records
    loaded = wh.save(load_catalog_rows(whole), "raw", "catalog")
    audit = quality.load_audit(loaded).first()
    records = catalog_records.agg(F.count(F.struct(*catalog_records.columns))).first()[0]
    report = {"loaded": audit["total_rows"], "skipped": records - audit["total_rows"],
              "missing_key_rows": audit["missing_key_rows"]}
    wh.append(wh.spark.createDataFrame([tuple(report.values())], "loaded bigint, skipped bigint, missing_key_rows bigint"),
              "raw", "catalog_loads")
    return report


def refresh_models(wh: Warehouse, raw_catalog: DataFrame, raw_trending: DataFrame,
                   raw_genres: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Recompute and save all models, publish the serving views, replace the summary table.

    Returns the saved summary rows.  A kept movie whose duration is not an
    integer fails the job while ``dim_title`` is written, before any mart.
    """
    wh.create_namespaces()
    stg_catalog = staging.stg_catalog(raw_catalog)
    stg_trending = staging.stg_trending(raw_trending)
    stg_genres = staging.stg_genres(raw_genres)
    wh.save(marts.dim_title(stg_catalog), "analytics", "dim_title")
    fact_catalog = wh.save(marts.fact_catalog(intermediate.catalog_genres(stg_catalog)),
                           "analytics", "fact_catalog")
    fact_trending = wh.save(marts.fact_trending(intermediate.trending_genres(stg_trending, stg_genres)),
                            "analytics", "fact_trending")
    wh.save(marts.dim_genre(fact_catalog, fact_trending), "analytics", "dim_genre")
    gap = wh.save(marts.genre_gap(fact_catalog, fact_trending), "analytics", "genre_gap")
    kpis = wh.save(marts.daily_kpis(fact_trending), "analytics", "daily_kpis")
    wh.publish_views()
    stamp = loaded_at or dt.datetime.now(dt.timezone.utc)
    return wh.save(marts.dashboard_summary(kpis, gap, stamp), "dashboard", "dashboard_summary")


def refresh_dashboard(wh: Warehouse, catalog_records: DataFrame, trending_history: DataFrame,
                      genre_list: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load the catalog, then recompute everything from the history and the lookup where they stand."""
    load_catalog(wh, catalog_records)
    return refresh_models(wh, wh.table("raw", "catalog"), trending_history, genre_list, loaded_at)


def load_genre_payloads(wh: Warehouse, landed: DataFrame) -> DataFrame:
    """Append every valid landed genre list to ``raw.genres``; invalid ones are rejected.

    Each load appends again, so loading the same file twice repeats its rows.
    Rejected files (no ``genres`` array) are recorded with their reason in
    ``raw.genre_rejects`` and add nothing.
    """
    wh.create_raw_tables()
    rejects = (payloads.classify_genre_payloads(landed).where(F.col("reason").isNotNull())
               .select("payload_id", "path", "received_at", "reason"))
    if rejects.limit(1).count():
        wh.append(rejects, "raw", "genre_rejects")
    return wh.append(payloads.parse_genre_payloads(landed), "raw", "genres")


def load_new_genre_payloads(wh: Warehouse, landed: DataFrame) -> DataFrame:
    """The raw genre lookup with every valid landed genre list added once, however often this runs.

    The lists are kept with their file's id in ``raw.genre_files``.  One write
    adds both, so a stopped run leaves no rows that the next one would repeat.
    """
    wh.create_raw_tables()
    files = payloads.parse_genre_payloads(landed, "payload_id")
    wh.register("raw", "genre_files")
    if wh.exists("raw", "genre_files"):
        loaded = wh.table("raw", "genre_files").select("payload_id").distinct()
        files = files.join(loaded, "payload_id", "left_anti")
    added = wh.append(files, "raw", "genre_files").select("genre_id", "genre_name")
    return wh.table("raw", "genres").unionByName(added)


def daily_ingest_refresh(wh: Warehouse, store: HistoryStore, catalog_records: DataFrame,
                         landed: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The daily run: ingest landed trending and genre files, then refresh everything.

    The two loads are independent; the refresh reads the catalog, the
    extended history and the extended lookup.  Landed files are logged once
    processed, so a repeated or restarted run loads none twice.  The models read
    the history store itself; a run writes only its new snapshots there.
    """
    ingest_trending_payloads(store, landed)
    genres = load_new_genre_payloads(wh, landed)
    load_catalog(wh, catalog_records)
    return refresh_models(wh, wh.table("raw", "catalog"), store.read(), genres, loaded_at)
