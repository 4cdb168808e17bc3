"""One function per named job, each taking ``(spark, source_dir)``.

``source_dir`` is a folder holding the source tables as Parquet files named
``catalog_titles``, ``trending_history``, ``genre_list`` and
``landed_payloads``.  Every function returns a DataFrame; jobs that write
store their output below a fresh folder under ``spark.checkpoint.dir`` and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgap import schemas
from reelgap.jobs import acquisition, feed_log, history, incremental, refresh, title_sketches, titles
from reelgap.jobs.history import HistoryStore
from reelgap.jobs.warehouse import Warehouse
from reelgap.plans import as_of, feed_changes, forecast, genre_patterns, marts, quality
from reelgap.plans import catalog_reports as cr
from reelgap.plans import sketches as sk
from reelgap.plans import trending_reports as tr
from reelgap.plans.models import Models
from reelgap.plans.title_links import trending_catalog_links as link_titles
from reelgap.session import new_run_folder
from reelgap.sources import csv_io, payloads, tables
from reelgap.streaming import jobs as streams
from reelgap.streaming.sinks import KeyedTable, PartitionedKeyedTable


def _models(spark: SparkSession, root: str) -> Models:
    return Models.from_folder(spark, root)


def stg_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalog movies cleaned and typed, one row per genre token and country token."""
    return _models(spark, root).stg_catalog


def stg_trending(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows with an id and a non-blank title; title and language cleaned."""
    return _models(spark, root).stg_trending


def stg_genres(spark: SparkSession, root: str) -> DataFrame:
    """Genre lookup rows with an id and a non-blank name; repeats kept."""
    return _models(spark, root).stg_genres


def catalog_genres(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows per movie, genre label and country, empty genre tokens dropped."""
    return _models(spark, root).catalog_genres


def trending_genres(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows per genre id with the looked-up name (NULL for unknown ids)."""
    return _models(spark, root).trending_genres


def fact_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalog fact rows with labels mapped to the shared genre vocabulary."""
    return _models(spark, root).fact_catalog


def fact_trending(spark: SparkSession, root: str) -> DataFrame:
    """Trending fact rows with feed genre names mapped to the shared vocabulary."""
    return _models(spark, root).fact_trending


def dim_title(spark: SparkSession, root: str) -> DataFrame:
    """Distinct catalog movie attributes, one row per combination including country."""
    return _models(spark, root).dim_title


def dim_genre(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-NULL genre names seen in either fact table."""
    return _models(spark, root).dim_genre


def genre_gap(spark: SparkSession, root: str) -> DataFrame:
    """Which genres trend more than the catalog supplies them: shares per side and the gap."""
    return _models(spark, root).genre_gap


def daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot day: distinct titles, mean rating and popularity, top genre."""
    return _models(spark, root).daily_kpis


def dashboard_summary(spark: SparkSession, root: str) -> DataFrame:
    """Replace the summary table: every daily KPI row next to every genre gap row, stamped with the load time."""
    wh = _warehouse(spark, new_run_folder(spark, "summary"))
    wh.create_namespaces()
    return wh.save(_models(spark, root).dashboard_summary(), "dashboard", "dashboard_summary")


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Loaded catalog records and those missing an id or a title."""
    return quality.load_audit(_models(spark, root).raw_catalog)


def rows_missing_keys(spark: SparkSession, root: str) -> DataFrame:
    """Loaded catalog records whose id or title is NULL."""
    return quality.rows_missing_keys(_models(spark, root).raw_catalog)


def catalog_genre_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows and distinct movies per country and genre."""
    m = _models(spark, root)
    return cr.catalog_genre_by_country(m.catalog_genres)


def catalog_additions_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Distinct catalog movies added per calendar month."""
    m = _models(spark, root)
    return cr.catalog_additions_by_month(m.stg_catalog)


def catalog_release_decade_mix(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows per release decade and genre, with shares within the decade."""
    m = _models(spark, root)
    return cr.catalog_release_decade_mix(m.fact_catalog)


def catalog_duration_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Per genre: distinct movies and their shortest, longest and mean running time."""
    m = _models(spark, root)
    return cr.catalog_duration_by_genre(m.catalog_genres)


def catalog_rating_mix(spark: SparkSession, root: str) -> DataFrame:
    """Distinct catalog movies per content rating and their share."""
    m = _models(spark, root)
    return cr.catalog_rating_mix(m.stg_catalog)


def release_decade_gap(spark: SparkSession, root: str) -> DataFrame:
    """Share of titles per release decade in the catalog versus trending, and the gap."""
    m = _models(spark, root)
    return cr.release_decade_gap(m.stg_catalog, m.stg_trending)


def trending_in_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Trending titles matched to catalog movies by normalised title text."""
    m = _models(spark, root)
    return cr.trending_in_catalog(m.stg_trending, m.stg_catalog)


def unmapped_catalog_labels(spark: SparkSession, root: str) -> DataFrame:
    """Catalog genre labels outside the vocabulary map, and whether the feed uses them."""
    m = _models(spark, root)
    return cr.unmapped_catalog_labels(m.catalog_genres, m.fact_trending)


def catalog_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Catalog ids held by more than one record, and whether the copies differ."""
    m = _models(spark, root)
    return cr.catalog_duplicate_ids(m.catalog_records)


def trending_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """One-row audit of the feed history: rows, missing keys, blank titles, repeats."""
    m = _models(spark, root)
    return quality.trending_load_audit(m.trending_history)


def snapshot_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: row counts and counts of each data defect."""
    m = _models(spark, root)
    return quality.snapshot_quality_report(m.trending_history, m.genre_list)


def genre_lookup_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Genre ids loaded more than once or with other than one distinct name."""
    m = _models(spark, root)
    return quality.genre_lookup_conflicts(m.genre_list)


def unknown_genre_ids(spark: SparkSession, root: str) -> DataFrame:
    """Feed genre ids the lookup cannot name, with occurrences and first/last seen."""
    m = _models(spark, root)
    return quality.unknown_genre_ids(m.stg_trending, m.stg_genres)


def genre_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trending fact rows and distinct titles per day and genre."""
    m = _models(spark, root)
    return tr.genre_daily_counts(m.trending_rollup("snapshot_date", "movie_id"))


def top_genres_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The three highest-ranked genres of each day, ties kept."""
    m = _models(spark, root)
    return tr.top_genres_per_day(
        tr.genre_daily_counts(m.trending_rollup("snapshot_date", "movie_id")))


def top_titles_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The ten most popular titles of each day by peak popularity, ties kept."""
    m = _models(spark, root)
    return tr.top_titles_per_day(m.stg_trending)


def title_trend_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per title: first and last snapshot, days and snapshots seen, peak, latest title."""
    m = _models(spark, root)
    return tr.title_trend_summary(m.stg_trending)


def new_titles_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day: titles trending for the first time, and all titles that day."""
    m = _models(spark, root)
    return tr.new_titles_per_day(m.stg_trending)


def title_trending_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive days on which each title trended."""
    m = _models(spark, root)
    return tr.title_trending_streaks(m.stg_trending)


def kpi_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPIs next to the previous snapshot day's values and the changes."""
    m = _models(spark, root)
    return tr.kpi_day_over_day(
        marts.kpis_from_rollup(m.trending_rollup("snapshot_date", "movie_id")))


def genre_popularity_rolling_7d(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day rolling mean popularity per genre."""
    m = _models(spark, root)
    return tr.genre_popularity_rolling_7d(m.trending_rollup("snapshot_date"))


def language_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day and language: distinct titles and their share of the day."""
    m = _models(spark, root)
    return tr.language_mix_daily(m.stg_trending)


def vote_weighted_rating_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Per genre, the vote-count-weighted mean rating."""
    m = _models(spark, root)
    return tr.vote_weighted_rating_by_genre(m.stg_trending, m.stg_genres)


def kpis_weekly(spark: SparkSession, root: str) -> DataFrame:
    """KPIs over Monday-start calendar weeks."""
    m = _models(spark, root)
    return tr.kpis_weekly(m.trending_rollup("week_start", "movie_id"))


def snapshot_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of calendar days without any snapshot."""
    m = _models(spark, root)
    return tr.snapshot_coverage_gaps(m.trending_history)


def release_to_trend_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per title, days from release to its first trending day."""
    m = _models(spark, root)
    return tr.release_to_trend_lag(m.stg_trending)


def popularity_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a title's peak popularity at least doubled from its previous day."""
    m = _models(spark, root)
    return tr.popularity_spikes(m.stg_trending)


def title_rank_movement(spark: SparkSession, root: str) -> DataFrame:
    """Each title's rank per snapshot and its change since the preceding snapshot."""
    m = _models(spark, root)
    return tr.title_rank_movement(m.trending_history)


def latest_snapshot_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPIs from only the last snapshot of each day."""
    m = _models(spark, root)
    return tr.latest_snapshot_daily_kpis(m.stg_trending, m.stg_genres)


def genre_gap_daily(spark: SparkSession, root: str) -> DataFrame:
    """Genre gap with the trending side taken one day at a time."""
    m = _models(spark, root)
    return tr.genre_gap_daily(m.fact_catalog, m.trending_rollup("snapshot_date"))


def genre_gap_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Genre gap with the trending side taken one month at a time."""
    m = _models(spark, root)
    return tr.genre_gap_monthly(m.fact_catalog, m.trending_rollup("month"))


def genre_gap_distinct_titles(spark: SparkSession, root: str) -> DataFrame:
    """Genre gap counting each title once per genre."""
    m = _models(spark, root)
    return tr.genre_gap_distinct_titles(m.fact_catalog, m.trending_rollup("movie_id"))


def genre_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of feed genres found together on titles, with title counts."""
    m = _models(spark, root)
    return tr.genre_cooccurrence(m.stg_trending)


def genre_counts_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Trending rows by month and genre with month subtotals and a grand total."""
    m = _models(spark, root)
    return tr.genre_counts_rollup(m.trending_rollup("month"))


def language_genre_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Trending rows per original language, one column per genre."""
    m = _models(spark, root)
    return tr.language_genre_pivot(m.trending_rollup("original_language"))


def approx_distinct_titles_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct trending titles per month (HyperLogLog++)."""
    m = _models(spark, root)
    return sk.approx_distinct_titles_monthly(m.stg_trending)


def approx_popularity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of popularity per genre."""
    m = _models(spark, root)
    return sk.approx_popularity_quantiles(m.fact_trending)


def approx_heavy_hitter_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles holding at least one percent of all feed rows, with their counts."""
    m = _models(spark, root)
    return sk.approx_heavy_hitter_titles(m.stg_trending)


# Jobs that write.  Each run gets its own folder under spark.checkpoint.dir.


def _warehouse(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(spark, f"{folder}/warehouse", prefix=f"rg{folder[-12:]}_")


def _history_store(spark: SparkSession, folder: str, root: str) -> HistoryStore:
    """A history store over the given history table: runs write only what they add."""
    return HistoryStore(spark, f"{folder}/history", base=tables.trending_history(spark, root))


def list_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed files with dataset, size and arrival time."""
    return payloads.list_landed_files(tables.landed_payloads(spark, root))


def late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot day: trending files landed, how many late, and the worst delay."""
    return payloads.late_arrivals_report(tables.landed_payloads(spark, root))


def replayed_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Landed replays of stored snapshots compared title by title."""
    return payloads.replayed_snapshot_diff(tables.trending_history(spark, root),
                                           tables.landed_payloads(spark, root))


def quarantine_bad_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Landed trending files that cannot be loaded, each with its reason."""
    path = f"{new_run_folder(spark, 'quarantine')}/quarantine"
    payloads.quarantine_bad_payloads(tables.landed_payloads(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def load_catalog_csv(spark: SparkSession, root: str) -> DataFrame:
    """Bootstrap load of the catalog records by field position (full refresh)."""
    wh = _warehouse(spark, new_run_folder(spark, "catalog-load"))
    refresh.load_catalog(wh, tables.catalog_titles(spark, root))
    return wh.table("raw", "catalog")


def ingest_trending_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Append newly landed snapshots to the history once; restartable."""
    store = _history_store(spark, new_run_folder(spark, "ingest"), root)
    history.ingest_trending_payloads(store, tables.landed_payloads(spark, root))
    return store.read()


def backfill_trending(spark: SparkSession, root: str) -> DataFrame:
    """Reload the landed snapshots of a date range, replacing exactly those snapshots.

    The range is the full span of validly landed snapshot days.
    """
    landed = tables.landed_payloads(spark, root)
    store = _history_store(spark, new_run_folder(spark, "backfill"), root)
    first_day, last_day = history.landed_day_range(landed)
    if first_day is not None:
        history.backfill_trending(store, landed, first_day, last_day)
    return store.read()


def load_genre_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Append landed genre lists to the raw genre lookup."""
    wh = _warehouse(spark, new_run_folder(spark, "genres"))
    wh.create_raw_tables()
    wh.save(tables.genre_list(spark, root), "raw", "genres")
    return refresh.load_genre_payloads(wh, tables.landed_payloads(spark, root))


def refresh_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Recompute and save every model, publish the views, replace the summary."""
    wh = _warehouse(spark, new_run_folder(spark, "refresh"))
    return refresh.refresh_dashboard(wh, tables.catalog_titles(spark, root),
                                     tables.trending_history(spark, root),
                                     tables.genre_list(spark, root))


def publish_dashboard_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish the six serving views and report their row counts."""
    wh = _warehouse(spark, new_run_folder(spark, "views"))
    refresh.refresh_dashboard(wh, tables.catalog_titles(spark, root),
                              tables.trending_history(spark, root), tables.genre_list(spark, root))
    return wh.publish_views()


def daily_ingest_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The daily run: ingest landed files, then refresh models, views and summary."""
    folder = new_run_folder(spark, "daily")
    wh = _warehouse(spark, folder)
    wh.create_raw_tables()
    wh.save(tables.genre_list(spark, root), "raw", "genres")
    store = _history_store(spark, folder, root)
    return refresh.daily_ingest_refresh(wh, store, tables.catalog_titles(spark, root),
                                        tables.landed_payloads(spark, root))


def upsert_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Refresh daily KPIs for only the days that new snapshots touch."""
    folder = new_run_folder(spark, "kpis")
    m = _models(spark, root)
    m.daily_kpis.write.parquet(f"{folder}/kpis_v0")
    current = spark.read.parquet(f"{folder}/kpis_v0")
    landed = tables.landed_payloads(spark, root)
    first_day, last_day = history.landed_day_range(landed)
    if first_day is None:
        return current
    stored = HistoryStore(spark, f"{folder}/history", base=m.trending_history)
    new_rows = history.new_snapshot_rows(stored.snapshot_ids_between(first_day, last_day), landed)
    (incremental.upsert_daily_kpis(current, m.trending_history, new_rows, m.genre_list)
     .write.parquet(f"{folder}/kpis_v1"))
    return spark.read.parquet(f"{folder}/kpis_v1")


def trending_title_latest(spark: SparkSession, root: str) -> DataFrame:
    """Merge the latest attributes of each trending title into a dimension."""
    wh = _warehouse(spark, new_run_folder(spark, "titles"))
    return titles.update_latest_titles(wh, _models(spark, root).stg_trending)


def trending_title_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of a trending title's attributes with the time span in which it held."""
    wh = _warehouse(spark, new_run_folder(spark, "title-versions"))
    return titles.update_title_versions(wh, _models(spark, root).stg_trending)


def trending_history_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows with the title attributes that were valid at their time."""
    return as_of.history_as_of(tables.trending_history(spark, root), trending_title_versions(spark, root))


def distinct_titles_by_range(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct titles of the last 7, 30 and 90 days, from stored daily sketches."""
    wh = _warehouse(spark, new_run_folder(spark, "title-sketches"))
    return title_sketches.distinct_titles_by_range(title_sketches.update_title_sketches(wh, _models(spark, root).stg_trending))


def feed_load_log(spark: SparkSession, root: str) -> DataFrame:
    """Load both landed feeds; one row per file tells what became of it."""
    folder = new_run_folder(spark, "feeds")
    wh = _warehouse(spark, folder)
    wh.create_raw_tables()
    wh.save(tables.genre_list(spark, root), "raw", "genres")
    return feed_log.load_feeds(wh, _history_store(spark, folder, root), tables.landed_payloads(spark, root))


def dedupe_trending_history(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored history by its rows without exact repeats."""
    wh = _warehouse(spark, new_run_folder(spark, "dedupe"))
    wh.create_namespaces()
    return wh.save(history.dedupe_history(tables.trending_history(spark, root)), "raw", "trending_history")


def export_trending_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the history as lossless CSV and read it back."""
    path = f"{new_run_folder(spark, 'export')}/trending_csv"
    csv_io.write_csv(tables.trending_history(spark, root), path)
    return csv_io.read_csv_typed(spark, path, schemas.TRENDING_HISTORY)


def stage_compressed_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Land gzip CSV copies of each feed in its own folder and count them back."""
    folder = new_run_folder(spark, "staging")
    feeds = [("trending", tables.trending_history(spark, root), schemas.TRENDING_HISTORY),
             ("genres", tables.genre_list(spark, root), schemas.RAW_GENRES)]
    parts = []
    for name, df, schema in feeds:
        path = f"{folder}/staged/{name}"
        csv_io.write_csv(df, path, compression="gzip")
        back = csv_io.read_csv_typed(spark, path, schema)
        parts.append(spark.range(1).select(
            F.lit(name).alias("dataset"),
            df.select(F.count(F.lit(1))).scalar().alias("rows_written"),
            back.select(F.count(F.lit(1))).scalar().alias("rows_read_back")))
    return parts[0].unionByName(parts[1])


# Streaming jobs: run to completion over the files present (availableNow), then read the result.


def stream_hourly_snapshot_counts(spark: SparkSession, root: str) -> DataFrame:
    """Streaming hourly row counts by snapshot time, late rows included."""
    folder = new_run_folder(spark, "stream-hourly")
    result = KeyedTable(spark, f"{folder}/hourly", ["window_start"],
                        "window_start timestamp_ntz, rows bigint, null_id_rows bigint")
    stream = streams.read_table_stream(spark, root, "trending_history", schemas.TRENDING_HISTORY)
    streams.hourly_snapshot_counts(stream, result, f"{folder}/checkpoint")
    return result.read()


def stream_genre_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Streaming fact-row counts per day and genre, late rows included."""
    folder = new_run_folder(spark, "stream-genres")
    result = KeyedTable(spark, f"{folder}/genre_daily", ["snapshot_date", "genre_name"],
                        "snapshot_date date, genre_name string, genre_count bigint")
    stream = streams.read_table_stream(spark, root, "trending_history", schemas.TRENDING_HISTORY)
    streams.genre_daily_counts(stream, tables.genre_list(spark, root), result,
                               f"{folder}/checkpoint")
    return result.read()


def stream_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPIs maintained from the history read as a stream."""
    folder = new_run_folder(spark, "stream-kpis")
    rollup = PartitionedKeyedTable(spark, f"{folder}/rollup",
                                   ["snapshot_date", "genre_name", "movie_id"], "snapshot_date",
                                   streams.ROLLUP_SCHEMA)
    kpis = KeyedTable(spark, f"{folder}/kpis", ["snapshot_date"], streams.KPI_SCHEMA)
    stream = streams.read_table_stream(spark, root, "trending_history", schemas.TRENDING_HISTORY)
    streams.daily_kpis(stream, tables.genre_list(spark, root), rollup, kpis,
                       f"{folder}/checkpoint")
    return kpis.read()


def stream_ingest_history(spark: SparkSession, root: str) -> DataFrame:
    """Streaming ingest of landed files into the history, exactly once."""
    folder = new_run_folder(spark, "stream-ingest")
    store = _history_store(spark, folder, root)
    landed = streams.read_table_stream(spark, root, "landed_payloads", schemas.LANDED_PAYLOADS)
    streams.ingest_history(landed, store, f"{folder}/checkpoint")
    return store.read()


def stream_title_rank_movement(spark: SparkSession, root: str) -> DataFrame:
    """Rank movement per snapshot maintained from the history read as a stream."""
    folder = new_run_folder(spark, "stream-ranks")
    keys = ["snapshot_date", "snapshot_id", "movie_id"]
    scores = PartitionedKeyedTable(spark, f"{folder}/scores", keys, "snapshot_date", streams.SCORE_SCHEMA)
    movement = PartitionedKeyedTable(spark, f"{folder}/movement", keys, "snapshot_date", streams.MOVEMENT_SCHEMA)
    stream = streams.read_table_stream(spark, root, "trending_history", schemas.TRENDING_HISTORY)
    streams.title_rank_movement(stream, scores, movement, f"{folder}/checkpoint")
    return movement.read().drop("snapshot_date")


def trend_persistence_model(spark: SparkSession, root: str) -> DataFrame:
    """How likely each current title still trends seven days later, with the model's test figures."""
    return forecast.trend_persistence_model(_models(spark, root).stg_trending)


def genre_share_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast each genre's trending share for the next seven days."""
    return forecast.genre_share_forecast(_models(spark, root).trending_rollup("snapshot_date"))


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """Any five rows of the feed history."""
    return quality.preview_rows(tables.trending_history(spark, root))


def catalog_coverage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day: trending titles, how many the catalog carries, and that share."""
    m = _models(spark, root)
    return cr.catalog_coverage_daily(m.stg_trending, m.stg_catalog)


def catalog_country_gap(spark: SparkSession, root: str) -> DataFrame:
    """Catalog titles per production country against trending titles by their language's countries."""
    m = _models(spark, root)
    return cr.catalog_country_gap(m.stg_catalog, m.stg_trending, tables.language_countries(spark, root))


def catalog_missing_titles(spark: SparkSession, root: str) -> DataFrame:
    """Trending titles the catalog lacks, with their most undersupplied genre."""
    m = _models(spark, root)
    return cr.catalog_missing_titles(
        tr.title_trend_summary(m.stg_trending), cr.trending_in_catalog(m.stg_trending, m.stg_catalog),
        m.trending_rollup("movie_id").select("movie_id", "genre_name"), m.genre_gap)


def catalog_acquisition_plan(spark: SparkSession, root: str) -> DataFrame:
    """Which trending titles to add to the catalog, in which order, so that its genre mix nears the trending mix fastest."""
    m = _models(spark, root)
    found = cr.trending_in_catalog(m.stg_trending, m.stg_catalog).select("movie_id").distinct()
    missing = tr.title_trend_summary(m.stg_trending).join(found, "movie_id", "left_anti")
    return acquisition.catalog_acquisition_plan(
        missing, m.trending_rollup("movie_id").select("movie_id", "genre_name"), m.genre_gap)


def trending_catalog_links(spark: SparkSession, root: str) -> DataFrame:
    """The catalog movie each trending title most likely is, by release year and nearly equal title."""
    m = _models(spark, root)
    return link_titles(m.stg_trending, m.stg_catalog)


def genre_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which genres titles have together, as rules with support, confidence and lift."""
    m = _models(spark, root)
    return genre_patterns.genre_rules(genre_patterns.genre_baskets(m.stg_trending, m.stg_genres))


def genre_share_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a genre's share of the trending rows moved lastingly to another level."""
    m = _models(spark, root)
    return genre_patterns.genre_share_shifts(tr.genre_daily_counts(m.trending_rollup("snapshot_date", "movie_id")))


def genre_trending_survival(spark: SparkSession, root: str) -> DataFrame:
    """Per genre, how likely a title's run of trending days lasts longer than a given length."""
    m = _models(spark, root)
    last_day = m.stg_trending.select(F.max(F.to_date("snapshot_timestamp"))).scalar()
    return genre_patterns.genre_trending_survival(
        tr.title_trending_streaks(m.stg_trending), m.trending_rollup("movie_id").select("movie_id", "genre_name"), last_day)


def kpi_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Daily KPIs as known at the day's end next to the final ones."""
    return feed_changes.kpi_restatements(tables.trending_history(spark, root), tables.landed_payloads(spark, root),
                                         tables.genre_list(spark, root))


def feed_field_drift(spark: SparkSession, root: str) -> DataFrame:
    """Fields of the landed trending results with their JSON types, how often and since when."""
    return feed_changes.feed_field_drift(tables.landed_payloads(spark, root))
