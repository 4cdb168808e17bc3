"""Title links, title versions, country gap, streamed rank movement and the feed log against worked or brute-force results."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from reelgap import entrypoints as ep
from reelgap.jobs.feed_log import load_feeds
from reelgap.jobs import titles
from reelgap.jobs.history import HistoryStore
from reelgap.jobs.refresh import load_catalog
from reelgap.jobs.titles import title_versions, update_latest_titles, update_title_versions
from reelgap.jobs.warehouse import Warehouse
from reelgap.plans import catalog_reports, trending_reports
from reelgap.plans.as_of import history_as_of
from reelgap.plans.models import Models
from reelgap.plans.title_links import trending_catalog_links
from reelgap.schemas import CATALOG_RECORD, LANDED_PAYLOADS, TRENDING_HISTORY
from reelgap.sources.catalog_csv import read_catalog_csv
from reelgap.sources.payloads import is_json
from reelgap.streaming import jobs as streams
from reelgap.streaming.sinks import PartitionedKeyedTable


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def wh(spark, scratch):
    return Warehouse(spark, f"{scratch}/wh", prefix=f"t{uuid.uuid4().hex[:8]}_")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def distance(a: str, b: str) -> int:
    line = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, line[0] = line[0], i
        for j, y in enumerate(b, 1):
            before, line[j] = line[j], min(line[j] + 1, line[j - 1] + 1, before + (x != y))
    return line[-1]


def test_links_equal_a_comparison_of_all_titles(spark):
    # made-up titles: each catalog title with edits at the front, in the middle and at the end
    base = ["the long road to nowhere", "winter", "ocean of silver light and of dark", "a quiet place by the old river bend",
            "ten chars!", "nine char", "ünder the wide sky", "x" * 41]
    changed = {t: [t, t[1:], t[:-1], "z" + t, t + "zz", t[:5] + "q" + t[6:], t[:4] + t[6:], t[2:] + "zz", "zzz" + t + "z",
                   "q" + t[1:-1] + "q"] for t in base}
    catalog = [(f"s{i}", t, 2000 + i % 3) for i, t in enumerate(base + [base[0]])]
    feed = [(100 * i + j, t, dt.date(2001, 5, 1)) for i, b in enumerate(base) for j, t in enumerate(changed[b])]
    feed += feed[:3] + [(9000, base[0], None), (9001, base[0], dt.date(2003, 1, 1)), (9002, " ", dt.date(2001, 1, 1))]
    got = trending_catalog_links(spark.createDataFrame(feed, "movie_id bigint, title string, release_date date"),
                                 spark.createDataFrame(catalog, "show_id string, title string, release_year bigint"))
    best = {}
    for movie, title, released in feed:
        for show, other, year in catalog:
            norm = " ".join(title.lower().split())
            if released and norm and abs(released.year - year) <= 1:
                far = distance(norm, other)
                if far <= max(len(norm), len(other)) // 10:
                    found = (far, abs(released.year - year), show)
                    best[movie] = min(best.get(movie, found), found)
    assert {r["movie_id"]: (r["title_distance"], r["year_difference"], r["show_id"]) for r in got.collect()} == best
    assert len(best) > 30


VALUES = "movie_id bigint, snapshot_timestamp timestamp_ntz, title string, release_date date, original_language string"


def test_versions_do_not_depend_on_the_order_of_batches(spark, wh):
    at = lambda day: dt.datetime(2026, 5, day)
    seen = [(1, at(1), "A", None, "en"), (1, at(2), "A", None, None), (1, at(3), "B", None, "en"), (1, at(3), "C", None, "en"),
            (1, at(5), "A", None, "en"), (2, at(2), "Z", dt.date(2020, 1, 1), None)]
    expected = [(1, at(1), at(3), "A", None, "en"), (1, at(3), at(5), "B", None, "en"), (1, at(5), None, "A", None, "en"),
                (2, at(2), None, "Z", dt.date(2020, 1, 1), None)]
    table = lambda part: spark.createDataFrame(part, VALUES)
    assert rows(title_versions(table(seen + seen[:2]))) == sorted(expected, key=str)
    for batch in (seen[4:], seen[:1], seen[:1], seen[1:4]):
        stored = update_title_versions(wh, table(batch))
    assert rows(stored) == sorted(expected, key=str)


def test_latest_titles_are_updated_in_the_stored_table(spark, sf, wh):
    stg = Models.from_folder(spark, sf).stg_trending
    wh.create_namespaces()
    early = stg.where("snapshot_timestamp < timestamp_ntz'2025-09-01'")
    late = stg.where("snapshot_timestamp >= timestamp_ntz'2025-09-01'")
    update_latest_titles(wh, late)
    assert rows(update_latest_titles(wh, early)) == rows(ep.trending_title_latest(spark, sf))


def test_country_gap_by_hand(spark):
    catalog = spark.createDataFrame([("s1", "France"), ("s1", "France"), ("s2", "France"), ("s2", "")], "show_id string, country string")
    feed = spark.createDataFrame([(1, "fr"), (1, "fr"), (2, "fr"), (3, "xx"), (4, None), (4, "fr")],
                                 "movie_id bigint, original_language string")
    lookup = spark.createDataFrame([(" fr", "France ", 0.5), ("fr", "France", 0.75), ("fr", "Belgium", 0.25), ("fr", " ", 1.0),
                                    ("xx", "Peru", None)], "language string, country string, film_share double")
    assert rows(catalog_reports.catalog_country_gap(catalog, feed, lookup)) == sorted([
        ("France", 2, 2.25, 2 / 3, 0.5625, 0.5625 - 2 / 3), ("", 1, 0.0, 1 / 3, 0.0, -1 / 3),
        ("Belgium", 0, 0.75, 0.0, 0.1875, 0.1875), ("Unknown", 0, 1.0, 0.0, 0.25, 0.25)], key=str)


def test_missing_and_matched_titles_are_all_titles(spark, sf):
    m = Models.from_folder(spark, sf)
    missing = [r[0] for r in ep.catalog_missing_titles(spark, sf).collect()]
    matched = {r[0] for r in ep.trending_in_catalog(spark, sf).collect()}
    assert len(missing) == len(set(missing)) and not matched & set(missing)
    assert matched | set(missing) == {r[0] for r in m.stg_trending.select("movie_id").distinct().collect()}


def test_streamed_rank_movement_equals_the_batch_one_with_late_snapshots(spark, scratch):
    at = lambda day, hour=0: dt.datetime(2026, 5, day, hour)
    parts = [[(1, 5.0, at(4)), (2, 4.0, at(4))], [(2, 9.0, at(1)), (1, 3.0, at(1)), (1, 3.0, at(1))],
             [(1, 1.0, at(2)), (2, 2.0, at(2)), (None, 1.0, at(3))], [(1, 5.0, at(4)), (3, 8.0, at(4)), (3, 1.0, at(4, 5))]]
    for part in parts:
        data = [(m, p, t, t.strftime("%Y%m%dT%H%M%S")) for m, p, t in part]
        (spark.createDataFrame(data, "movie_id bigint, popularity double, snapshot_timestamp timestamp_ntz, snapshot_id string")
         .coalesce(1).write.mode("append").parquet(f"{scratch}/feed"))
    keys = ["snapshot_date", "snapshot_id", "movie_id"]
    scores = PartitionedKeyedTable(spark, f"{scratch}/scores", keys, "snapshot_date", streams.SCORE_SCHEMA)
    movement = PartitionedKeyedTable(spark, f"{scratch}/movement", keys, "snapshot_date", streams.MOVEMENT_SCHEMA)
    stream = streams.read_history_stream(spark, f"{scratch}/feed", max_files=1)
    streams.title_rank_movement(stream, scores, movement, f"{scratch}/checkpoint")
    history = spark.read.schema(TRENDING_HISTORY).parquet(f"{scratch}/feed")
    assert rows(movement.read().drop("snapshot_date")) == rows(trending_reports.title_rank_movement(history))


def test_one_json_value_and_nothing_after_it(spark):
    texts = {'{"results": []}': True, '{"a": 1, "a": 2}': True, '[1]\n': True, '{"results": []} more': False,
             '{"results": []}] more': False, '{"results": []}} more': False, '{}, {}': False, '{"a":': False, "{'a': 1}": False}
    df = spark.createDataFrame([(t,) for t in texts], "body string")
    assert {r[0]: r[1] for r in df.select("body", is_json(df["body"])).collect()} == texts


def test_feed_log_and_loads_end_up_the_same_after_a_stop(spark, scratch, wh, monkeypatch):
    # made-up landed files
    trending = "landing/trending/snapshot_id={}/payload.json"
    when = dt.datetime(2026, 5, 1, 12, tzinfo=dt.timezone.utc)
    files = [(1, trending.format("20260501T000000"), when, '{"results": [{"id": 1}]}'),
             (2, trending.format("20260501T000000"), when + dt.timedelta(hours=1), '{"results": [{"id": 2}, {"id": 3}]}'),
             (3, trending.format("20260401T000000"), when, '{"results": [{"id": 4}]}'),
             (4, trending.format("20260502T000000"), when, '{"results": []} more'),
             (5, "landing/genres/genres.json", when, '{"genres": [{"id": 9, "name": "Noir"}]}'),
             (6, "landing/genres/bad.json", when, '{"genres": 1}'), (7, "landing/other/x.json", when, "{}")]
    landed = spark.createDataFrame(files, LANDED_PAYLOADS)
    base = spark.createDataFrame([(8, dt.datetime(2026, 4, 1), "20260401T000000")],
                                 "movie_id bigint, snapshot_timestamp timestamp_ntz, snapshot_id string")
    for name in TRENDING_HISTORY.fieldNames():
        if name not in base.columns:
            base = base.selectExpr("*", f"cast(null as {TRENDING_HISTORY[name].dataType.simpleString()}) as {name}")
    store = HistoryStore(spark, f"{scratch}/history", base=base)
    with monkeypatch.context() as stopped:
        stopped.setattr("reelgap.jobs.feed_log._load_logged", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load_feeds(wh, store, landed)
    for _ in range(2):
        log = load_feeds(wh, store, landed)
        assert rows(log) == [(1, "trending", "superseded", 0), (2, "trending", "loaded", 2), (3, "trending", "already_stored", 0),
                             (4, "trending", "rejected", 0), (5, "genres", "loaded", 1), (6, "genres", "rejected", 0)]
        assert sorted(r["movie_id"] for r in store.read().collect()) == [2, 3, 8]
        assert wh.table("raw", "genre_files").count() == 1


def test_catalog_file_records_of_wrong_length_are_skipped(spark, scratch, wh):
    good = 's1,Movie,"A, ""b""\nc",,,France,"May 4, 2020",2020,PG,90 min,Dramas,'
    with open(f"{scratch}/catalog.csv", "w") as out:
        out.write("\n".join([",".join(CATALOG_RECORD.fieldNames()), "s3,Movie,Short", good, good.replace("s1", "s7") + ",x,x",
                             good.replace("s1", "s8").replace(",2020,", ",soon,"), good.replace(",PG,", ',"",')]) + "\n")
    report = load_catalog(wh, read_catalog_csv(spark, f"{scratch}/catalog.csv"))
    assert (report["loaded"], report["skipped"]) == (2, 3)
    assert [(r["show_id"], r["title"], r["rating"]) for r in wh.table("raw", "catalog").orderBy("rating").collect()] == [
        ("s1", 'A, "b"\nc', ""), ("s1", 'A, "b"\nc', "PG")]
    assert rows(wh.table("raw", "catalog_loads")) == [(2, 3, 0)]


def test_a_replaced_table_takes_the_new_columns(spark, wh):
    wh.create_namespaces()
    wh.save(spark.range(1), "analytics", "numbers")
    assert wh.save(spark.range(2).selectExpr("id", "id * 2 as twice"), "analytics", "numbers").columns == ["id", "twice"]
    assert wh.table("analytics", "numbers").count() == 2


def test_versions_of_a_title_in_every_snapshot_are_dealt_out_by_day(spark):
    start = dt.datetime(2026, 1, 1)
    seen = [(1, start + dt.timedelta(hours=i), "a" if i < 500 else "b", None, "en") for i in range(24 * 30)]
    feed = spark.createDataFrame(seen, "movie_id long, snapshot_timestamp timestamp_ntz, title string, release_date date, "
                                       "original_language string")
    dealt = titles._per_snapshot(feed)
    assert dealt.select(F.spark_partition_id()).distinct().count() > 1
    assert titles._changes(dealt, "movie_id", "day").count() == 31
    change = start + dt.timedelta(hours=500)
    assert rows(title_versions(feed)) == [(1, start, change, "a", None, "en"), (1, change, None, "b", None, "en")]


def test_rows_of_a_title_in_every_snapshot_take_the_version_of_their_time(spark):
    start = dt.datetime(2026, 1, 20)
    seen = [(1, start + dt.timedelta(hours=i), None if i % 3 else "a" if i < 500 else "b", None, "en") for i in range(24 * 30)]
    feed = spark.createDataFrame(seen, "movie_id long, snapshot_timestamp timestamp_ntz, title string, release_date date, "
                                       "original_language string")
    change = start + dt.timedelta(hours=501)
    assert rows(history_as_of(feed, title_versions(feed))) == sorted(
        [(i, t, "a" if t < change else "b", None, "en", start if t < change else change) for i, t, *_ in seen], key=str)


def test_feed_rows_are_not_sorted_to_find_their_version(spark):
    """Sorting takes memory for all feed rows of a task, the versions alone take little."""
    feed = spark.range(1000).selectExpr(
        "id % 7 as movie_id", "timestamp_ntz'2026-01-20 00:00:00' + make_interval(0, 0, 0, 0, id) as snapshot_timestamp",
        "'a' as title", "cast(null as date) as release_date", "'en' as original_language")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = history_as_of(feed, title_versions(feed).checkpoint())
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert found.where("valid_from is not null").count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
