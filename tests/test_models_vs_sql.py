"""Each model against its DuckDB restatement, at sf0.01 and on the odd tables."""

from __future__ import annotations

import os

import pytest

from reelgap import entrypoints as ep
from reelgap.plans import duckdb_sql as ref

from helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    ("stg_catalog", ep.stg_catalog, ref.STG_CATALOG_SQL, False),
    ("stg_trending", ep.stg_trending, ref.STG_TRENDING_SQL, False),
    ("stg_genres", ep.stg_genres, ref.STG_GENRES_SQL, False),
    ("catalog_genres", ep.catalog_genres, ref.CATALOG_GENRES_SQL, False),
    ("trending_genres", ep.trending_genres, ref.TRENDING_GENRES_SQL, False),
    ("fact_catalog", ep.fact_catalog, ref.FACT_CATALOG_SQL, False),
    ("fact_trending", ep.fact_trending, ref.FACT_TRENDING_SQL, False),
    ("dim_title", ep.dim_title, ref.DIM_TITLE_SQL, False),
    ("dim_genre", ep.dim_genre, ref.DIM_GENRE_SQL, False),
    ("load_audit", ep.load_audit, ref.LOAD_AUDIT_SQL, False),
    ("rows_missing_keys", ep.rows_missing_keys, ref.ROWS_MISSING_KEYS_SQL, False),
    ("catalog_genre_by_country", ep.catalog_genre_by_country, ref.CATALOG_GENRE_BY_COUNTRY_SQL, False),
    ("catalog_additions_by_month", ep.catalog_additions_by_month, ref.CATALOG_ADDITIONS_BY_MONTH_SQL, False),
    ("catalog_release_decade_mix", ep.catalog_release_decade_mix, ref.CATALOG_RELEASE_DECADE_MIX_SQL, False),
    ("catalog_rating_mix", ep.catalog_rating_mix, ref.CATALOG_RATING_MIX_SQL, False),
    ("catalog_duration_by_genre", ep.catalog_duration_by_genre, ref.CATALOG_DURATION_BY_GENRE_SQL, False),
    ("genre_daily_counts", ep.genre_daily_counts, ref.GENRE_DAILY_COUNTS_SQL, False),
    ("top_genres_per_day", ep.top_genres_per_day, ref.TOP_GENRES_PER_DAY_SQL, False),
    ("top_titles_per_day", ep.top_titles_per_day, ref.TOP_TITLES_PER_DAY_SQL, False),
    ("title_trend_summary", ep.title_trend_summary, ref.TITLE_TREND_SUMMARY_SQL, False),
    ("new_titles_per_day", ep.new_titles_per_day, ref.NEW_TITLES_PER_DAY_SQL, False),
    ("title_trending_streaks", ep.title_trending_streaks, ref.TITLE_TRENDING_STREAKS_SQL, False),
    ("genre_popularity_rolling_7d", ep.genre_popularity_rolling_7d, ref.GENRE_POPULARITY_ROLLING_7D_SQL, False),
    ("language_mix_daily", ep.language_mix_daily, ref.LANGUAGE_MIX_DAILY_SQL, False),
    ("vote_weighted_rating_by_genre", ep.vote_weighted_rating_by_genre, ref.VOTE_WEIGHTED_RATING_BY_GENRE_SQL, False),
    ("kpis_weekly", ep.kpis_weekly, ref.KPIS_WEEKLY_SQL, False),
    ("snapshot_coverage_gaps", ep.snapshot_coverage_gaps, ref.SNAPSHOT_COVERAGE_GAPS_SQL, False),
    ("release_to_trend_lag", ep.release_to_trend_lag, ref.RELEASE_TO_TREND_LAG_SQL, False),
    ("popularity_spikes", ep.popularity_spikes, ref.POPULARITY_SPIKES_SQL, False),
    ("title_rank_movement", ep.title_rank_movement, ref.TITLE_RANK_MOVEMENT_SQL, False),
    ("latest_snapshot_daily_kpis", ep.latest_snapshot_daily_kpis, ref.LATEST_SNAPSHOT_DAILY_KPIS_SQL, False),
    ("genre_gap_distinct_titles", ep.genre_gap_distinct_titles, ref.GENRE_GAP_DISTINCT_TITLES_SQL, False),
    ("genre_gap_monthly", ep.genre_gap_monthly, ref.GENRE_GAP_MONTHLY_SQL, False),
    ("genre_cooccurrence", ep.genre_cooccurrence, ref.GENRE_COOCCURRENCE_SQL, False),
    ("genre_counts_rollup", ep.genre_counts_rollup, ref.GENRE_COUNTS_ROLLUP_SQL, False),
    ("unknown_genre_ids", ep.unknown_genre_ids, ref.UNKNOWN_GENRE_IDS_SQL, False),
    ("genre_lookup_conflicts", ep.genre_lookup_conflicts, ref.GENRE_LOOKUP_CONFLICTS_SQL, False),
    ("unmapped_catalog_labels", ep.unmapped_catalog_labels, ref.UNMAPPED_CATALOG_LABELS_SQL, False),
    ("catalog_duplicate_ids", ep.catalog_duplicate_ids, ref.CATALOG_DUPLICATE_IDS_SQL, False),
    ("trending_load_audit", ep.trending_load_audit, ref.TRENDING_LOAD_AUDIT_SQL, False),
    ("list_landed_files", ep.list_landed_files, ref.LIST_LANDED_FILES_SQL, False),
    ("release_decade_gap", ep.release_decade_gap, ref.RELEASE_DECADE_GAP_SQL, False),
    ("trending_in_catalog", ep.trending_in_catalog, ref.TRENDING_IN_CATALOG_SQL, False),
    ("genre_gap_daily", ep.genre_gap_daily, ref.GENRE_GAP_DAILY_SQL, False),
    ("kpi_day_over_day", ep.kpi_day_over_day, ref.KPI_DAY_OVER_DAY_SQL, False),
    ("quarantine_bad_payloads", ep.quarantine_bad_payloads, ref.QUARANTINE_BAD_PAYLOADS_SQL, False),
    ("late_arrivals_report", ep.late_arrivals_report, ref.LATE_ARRIVALS_REPORT_SQL, False),
    ("ingest_trending_payloads", ep.ingest_trending_payloads, ref.INGEST_TRENDING_PAYLOADS_SQL, False),
    ("replayed_snapshot_diff", ep.replayed_snapshot_diff, ref.REPLAYED_SNAPSHOT_DIFF_SQL, False),
    ("snapshot_quality_report", ep.snapshot_quality_report, ref.SNAPSHOT_QUALITY_REPORT_SQL, False),
    ("load_catalog_csv", ep.load_catalog_csv, ref.LOAD_CATALOG_CSV_SQL, False),
    ("dedupe_trending_history", ep.dedupe_trending_history, ref.DEDUPE_TRENDING_HISTORY_SQL, False),
    ("stream_hourly_snapshot_counts", ep.stream_hourly_snapshot_counts, ref.STREAM_HOURLY_SNAPSHOT_COUNTS_SQL, False),
    ("stream_genre_daily_counts", ep.stream_genre_daily_counts, ref.STREAM_GENRE_DAILY_COUNTS_SQL, False),
    ("catalog_coverage_daily", ep.catalog_coverage_daily, ref.CATALOG_COVERAGE_DAILY_SQL, False),
    ("load_genre_payloads", ep.load_genre_payloads, ref.LOAD_GENRE_PAYLOADS_SQL, False),
    ("backfill_trending", ep.backfill_trending, ref.BACKFILL_TRENDING_SQL, False),
    ("export_trending_csv", ep.export_trending_csv, ref.EXPORT_TRENDING_CSV_SQL, False),
    ("stage_compressed_feeds", ep.stage_compressed_feeds, ref.STAGE_COMPRESSED_FEEDS_SQL, False),
    ("publish_dashboard_views", ep.publish_dashboard_views, ref.PUBLISH_DASHBOARD_VIEWS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, folder, name, job, sql, ordered):
    root = os.path.join(data_dir, folder)
    got = job(spark, root)
    cols, want = rows_of_duck(duck(root), sql)
    assert got.columns == cols
    assert_same_rows(rows_of_spark(got), want, ordered)
