"""Incremental upserts, streaming jobs and operators against full recomputation or brute force.

Rows built here are made up for the tests; the larger checks read the sf0.01 tables.
"""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelgap import entrypoints as ep
from reelgap import schemas
from reelgap.jobs.history import HistoryStore
from reelgap.jobs.incremental import latest_title_rows, merge_title_dimension, upsert_daily_kpis
from reelgap.operators.sequence import previous_key
from reelgap.plans import forecast, marts, sketches
from reelgap.plans.models import Models
from reelgap.sources import tables
from reelgap.streaming import jobs
from reelgap.streaming.sinks import KeyedTable


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _sorted(df):
    rows = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(rows, key=repr)


def test_upsert_daily_kpis_equals_full_recompute(spark, sf):
    history = tables.trending_history(spark, sf)
    genres = tables.genre_list(spark, sf)
    cut = history.where(F.col("snapshot_timestamp") < "2026-03-01")
    new = history.where(F.col("snapshot_timestamp") >= "2026-03-01")
    before = Models(tables.catalog_titles(spark, sf), cut, genres).daily_kpis
    after = upsert_daily_kpis(before, cut, new, genres)
    full = Models(tables.catalog_titles(spark, sf), history, genres).daily_kpis
    assert _sorted(after) == _sorted(full)


def test_title_dimension_merge_updates_and_inserts(spark, sf):
    stg = Models.from_folder(spark, sf).stg_trending
    first = latest_title_rows(stg.where(F.col("snapshot_timestamp") < "2025-09-01"))
    merged = merge_title_dimension(first, latest_title_rows(stg.where(F.col("snapshot_timestamp") >= "2025-09-01")))
    direct = latest_title_rows(stg)
    assert merged.count() == direct.count() == stg.select("movie_id").distinct().count()
    pick = ["movie_id", "last_seen"]
    assert _sorted(merged.select(*pick)) == _sorted(direct.select(*pick))


def test_previous_key_matches_global_order(spark):
    rows = [(f"s{i}", dt.datetime(2026, 5, 1 + i // 3, i % 3, 0)) for i in range(10)]
    df = spark.createDataFrame(rows, "snapshot_id string, ts timestamp_ntz")
    got = dict((r[0], r[1]) for r in previous_key(df, "snapshot_id", "ts").collect())
    ordered = [k for k, _ in sorted(rows, key=lambda x: (x[1], x[0]))]
    assert got == {k: (ordered[i - 1] if i else None) for i, k in enumerate(ordered)}


def test_stream_aggregates_equal_batch_and_survive_restart(spark, sf, scratch):
    history = tables.trending_history(spark, sf)
    # split the history into two files so the stream sees two micro-batches
    folder = f"{scratch}/feed"
    history.where(F.col("snapshot_timestamp") < "2025-10-01").coalesce(1).write.parquet(f"{folder}/a")
    stream = jobs.read_history_stream(spark, folder, max_files=1)
    genres = tables.genre_list(spark, sf)
    counts = KeyedTable(spark, f"{scratch}/counts", ["snapshot_date", "genre_name"],
                        "snapshot_date date, genre_name string, genre_count bigint")
    jobs.genre_daily_counts(stream, genres, counts, f"{scratch}/ckpt")
    history.where(F.col("snapshot_timestamp") >= "2025-10-01").coalesce(1).write.parquet(f"{folder}/b")
    # restart from the checkpoint: only the new file is read
    jobs.genre_daily_counts(jobs.read_history_stream(spark, folder, max_files=1), genres, counts,
                            f"{scratch}/ckpt")
    batch = Models.from_folder(spark, sf).fact_trending.groupBy(
        F.to_date("snapshot_timestamp").alias("snapshot_date"), "genre_name").agg(
        F.count(F.lit(1)).alias("genre_count"))
    assert _sorted(counts.read()) == _sorted(batch)


def test_stream_daily_kpis_equal_batch(spark, sf):
    streamed = ep.stream_daily_kpis(spark, sf)
    assert _sorted(streamed) == _sorted(ep.daily_kpis(spark, sf))


def test_stream_ingest_equals_batch_ingest(spark, sf):
    assert _sorted(ep.stream_ingest_history(spark, sf).select("snapshot_id", "movie_id", "popularity")) == \
        _sorted(ep.ingest_trending_payloads(spark, sf).select("snapshot_id", "movie_id", "popularity"))


def test_approx_sketches_within_bounds(spark, sf):
    m = Models.from_folder(spark, sf)
    est = {r[0]: r[1] for r in sketches.approx_distinct_titles_monthly(m.stg_trending).collect()}
    exact = {r[0]: r[1] for r in m.stg_trending.groupBy(F.trunc(F.to_date("snapshot_timestamp"), "month"))
             .agg(F.count_distinct("movie_id")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    values = {}
    for r in m.fact_trending.where("popularity IS NOT NULL").select("genre_name", "popularity").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in sketches.approx_popularity_quantiles(m.fact_trending).collect():
        xs = sorted(values.get(r["genre_name"], []))
        assert r["rows"] == len(xs)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert any(abs(p - q * len(xs)) <= 0.01 * len(xs) + 1 for p in positions)


def test_heavy_hitters_exact_threshold(spark, sf):
    stg = Models.from_folder(spark, sf).stg_trending
    n = stg.count()
    got = {r[0]: r[1] for r in sketches.approx_heavy_hitter_titles(stg).collect()}
    exact = {r[0]: r[1] for r in stg.groupBy("movie_id").count().collect()}
    assert got == {k: v for k, v in exact.items() if v >= 0.01 * n}


def test_forecast_line_matches_weighted_least_squares(spark):
    # made-up daily genre counts: A grows by one row a day, B stays at ten rows, C is last seen long ago
    rows = [(dt.date(2026, 1, 1), "C", 5)]
    for day in range(28):
        d = dt.date(2026, 5, 1) + dt.timedelta(days=day)
        rows += [(d, "A", day + 1), (d, "B", 10)]
    day_rollup = spark.createDataFrame(rows, "snapshot_date date, genre_name string, fact_rows bigint")
    got = {r["genre_name"]: r for r in forecast.genre_share_forecast(day_rollup).collect()}
    x = np.array([-(dt.date(2026, 5, 28) - dt.date(2026, 1, 1)).days, *range(-27, 1)], float)
    share_a = np.array([0.0, *((np.arange(28.0) + 1) / (np.arange(28.0) + 11))])
    slope, level = np.polyfit(x, share_a, 1, w=np.sqrt(0.5 ** (-x / 14)))
    assert got["A"]["trend_per_day"] == pytest.approx(slope, rel=1e-6)
    assert got["A"]["forecast_share"] == pytest.approx(min(1.0, level + slope * 4), rel=1e-6)
    assert got["A"]["recent_share"] == pytest.approx(share_a[-7:].mean(), rel=1e-9)
    assert got["C"]["recent_share"] == 0 and got["C"]["forecast_share"] < 0.01


def test_days_without_a_snapshot_a_week_later_have_no_label(spark):
    days = [dt.datetime(2026, 5, d) for d in (1, 2, 8)]
    rows = spark.createDataFrame([(1, 1.0, 1.0, days[0]), (1, 1.0, 1.0, days[1]), (2, 1.0, 1.0, days[2])],
                                 "movie_id bigint, popularity double, vote_average double, snapshot_timestamp timestamp_ntz")
    got = {(r["movie_id"], r["d"].day): r["label"] for r in forecast.title_day_features(rows).collect()}
    assert got == {(1, 1): 0.0, (1, 2): None, (2, 8): None}


def test_trend_model_beats_majority_baseline(spark, sf):
    rows = ep.trend_persistence_model(spark, sf).collect()
    assert len({r["movie_id"] for r in rows}) == len(rows) > 0
    assert all(0 <= r["probability"] <= 1 for r in rows)
    assert rows[0]["test_rows"] > 0
    assert rows[0]["test_accuracy"] > rows[0]["baseline_accuracy"]
    assert rows[0]["test_area_under_roc"] > 0.6
