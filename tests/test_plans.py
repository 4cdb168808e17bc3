"""Physical plan properties of the headline queries, and checks of the unfixed-output reports."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reelgap import entrypoints as ep
from reelgap.plans import quality
from reelgap.plans.models import Models


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["genre_gap", "daily_kpis", "genre_gap_daily", "title_rank_movement",
                                  "top_titles_per_day", "genre_cooccurrence"])
def test_no_cartesian_products_or_python_rows(spark, sf, name):
    plan = executed_plan(getattr(ep, name)(spark, sf))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, f"{name} plans {node}"


def test_genre_lookup_is_broadcast_and_feed_read_once(spark, sf):
    plan = executed_plan(ep.genre_gap(spark, sf))
    assert "BroadcastHashJoin" in plan
    assert plan.count("trending_history.parquet") == 1
    plan = executed_plan(ep.daily_kpis(spark, sf))
    assert plan.count("trending_history.parquet") == 1
    assert "SortMergeJoin" not in plan


def test_scans_read_only_needed_columns(spark, sf):
    plan = executed_plan(ep.daily_kpis(spark, sf))
    read = plan[plan.index("trending_history.parquet"):]
    schema = read[read.index("ReadSchema: "):].split("\n")[0]
    assert "original_language" not in schema and "release_date" not in schema
    assert "PushedFilters: [IsNotNull(movie_id)" in plan


def test_language_pivot_cells_sum_to_fact_rows(spark, sf):
    m = Models.from_folder(spark, sf)
    pivot = ep.language_genre_pivot(spark, sf)
    genre_cols = [c for c in pivot.columns if c != "original_language"]
    per_lang = {r[0]: r[1] for r in pivot.select(
        "original_language", sum(F.col(c) for c in genre_cols)).collect()}
    facts = m.trending_genres.groupBy("original_language").count().collect()
    assert per_lang == {r[0]: r[1] for r in facts}


def test_quality_report_compares_rows_inside_their_snapshot(spark):
    """Genre lists are shared by very many rows, so rows must not be dealt out by them."""
    schema = "movie_id long, title string, popularity double, genre_ids array<long>, snapshot_timestamp timestamp_ntz, snapshot_id string"
    taken = dt.datetime(2026, 5, 1)
    rows = [(1, "a", 0.0, [1, 9, 9], taken, "s1"), (1, "a", -0.0, [1, 9, 9], taken, "s1"), (None, " ", None, None, taken, "s1"),
            (None, " ", None, None, taken, "s1"), (2, None, 1.0, [None, 1], taken, "s1"), (2, "b", 1.0, [], taken, "s2"),
            (3, "c", float("nan"), [1], taken, None), (3, "c", float("nan"), [1], taken, None), (3, "c", 1.0, [8], taken, None)]
    names = spark.createDataFrame([(1, "Drama"), (8, " "), (None, "x")], "genre_id long, genre_name string")
    report = quality.snapshot_quality_report(spark.createDataFrame(rows, schema), names)
    assert "hashpartitioning(genre_ids" not in report._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in report.collect()} == {
        ("s1", taken, 5, 3, 2, 3, 2, 5, 2), ("s2", taken, 1, 1, 0, 0, 1, 0, 0), (None, taken, 3, 2, 0, 0, 0, 1, 0)}
