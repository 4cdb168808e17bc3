"""Landed payload validation, history ingest, backfill, genre loads and CSV round trips.

All payload bodies and rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from reelgap import schemas
from reelgap.jobs.history import HistoryStore, backfill_trending, ingest_trending_payloads
from reelgap.jobs.refresh import load_genre_payloads
from reelgap.jobs.warehouse import Warehouse
from reelgap.sources import csv_io, payloads

UTC = dt.timezone.utc


def body(results):
    return json.dumps({"page": 1, "results": results, "total_pages": 1})


R1 = {"id": 1, "title": "One", "release_date": "2026-01-02", "popularity": 5.5, "vote_average": 7.0,
      "vote_count": 3, "genre_ids": [28, 18], "original_language": "en", "extra": "ignored"}
R2 = {"id": 2, "title": "Two", "release_date": "", "popularity": 1.0, "genre_ids": []}
R1B = dict(R1, popularity=9.0)

LANDED = [
    (1, "landing/trending/snapshot_id=20260501T060000/payload.json",
     dt.datetime(2026, 5, 1, 6, 1, tzinfo=UTC), body([R1, R2])),
    (2, "landing/trending/snapshot_id=20260501T060000/payload.json",
     dt.datetime(2026, 5, 3, 7, 0, tzinfo=UTC), body([R1B])),
    (3, "landing/trending/snapshot_id=20261301T060000/payload.json",
     dt.datetime(2026, 5, 1, 6, 1, tzinfo=UTC), body([R1])),
    (4, "landing/trending/snapshot_id=20260502T060000/payload.json",
     dt.datetime(2026, 5, 2, 6, 1, tzinfo=UTC), "  \n"),
    (5, "landing/trending/snapshot_id=20260502T070000/payload.json",
     dt.datetime(2026, 5, 2, 7, 1, tzinfo=UTC), '{"page": 1, "results": [{"id": 1'),
    (6, "landing/trending/snapshot_id=20260502T080000/payload.json",
     dt.datetime(2026, 5, 2, 8, 1, tzinfo=UTC), '{"genres": [{"id": 1, "name": "A"}]}'),
    (7, "landing/genres/load=20260501T000000/genres.json",
     dt.datetime(2026, 5, 1, 0, 1, tzinfo=UTC), '{"genres": [{"id": 18, "name": " Drama "}, {"id": 5}]}'),
    (8, "landing/genres/load=20260502T000000/genres.json",
     dt.datetime(2026, 5, 2, 0, 1, tzinfo=UTC), '{"error": "rate limited"}'),
    (9, "landing/trending/snapshot_id=20260504T060000/payload.json",
     dt.datetime(2026, 5, 4, 6, 1, tzinfo=UTC), body([R2])),
]


@pytest.fixture()
def landed(spark):
    return spark.createDataFrame(LANDED, schemas.LANDED_PAYLOADS)


def test_quarantine_reasons(landed):
    got = {r["payload_id"]: r["reason"] for r in payloads.quarantine_bad_payloads(landed).collect()}
    assert got == {3: "bad_path", 4: "empty", 5: "malformed_json", 6: "no_results"}


def test_parse_results_fields(landed):
    rows = payloads.parse_trending_results(payloads.latest_valid_payloads(landed)).collect()
    by_snapshot = {}
    for r in rows:
        by_snapshot.setdefault(r["snapshot_id"], []).append(r)
    # the later copy of 20260501T060000 wins
    assert [r["popularity"] for r in by_snapshot["20260501T060000"]] == [9.0]
    two = by_snapshot["20260504T060000"][0]
    assert two["release_date"] is None and two["vote_count"] is None and two["genre_ids"] == []
    assert two["snapshot_timestamp"] == dt.datetime(2026, 5, 4, 6, 0)


def test_ingest_adds_new_snapshots_once_and_restarts(spark, scratch, landed):
    existing = spark.createDataFrame(
        [(9, "Nine", None, 1.0, 1.0, 1, [18], "en", dt.datetime(2026, 5, 4, 6, 0), "20260504T060000")],
        schemas.TRENDING_HISTORY)
    store = HistoryStore(spark, f"{scratch}/history").create(existing)
    first = ingest_trending_payloads(store, landed)
    assert first["rows_added"] == 1
    history = store.read()
    assert history.count() == 2
    # the stored snapshot 20260504T060000 is not replaced by its landed copy
    assert {r["movie_id"] for r in history.where("snapshot_id = '20260504T060000'").collect()} == {9}
    again = ingest_trending_payloads(store, landed)
    assert again["rows_added"] == 0 and store.read().count() == 2
    assert store.quarantined().count() == 4


def test_backfill_replaces_only_reloaded_snapshots(spark, scratch, landed):
    existing = spark.createDataFrame([
        (1, "Old", None, 0.5, 1.0, 1, [18], "en", dt.datetime(2026, 5, 1, 6, 0), "20260501T060000"),
        (1, "Old", None, 0.5, 1.0, 1, [18], "en", dt.datetime(2026, 5, 1, 6, 0), "20260501T060000"),
        (3, "Keep", None, 0.5, 1.0, 1, [18], "en", dt.datetime(2026, 5, 2, 9, 0), "20260502T090000"),
    ], schemas.TRENDING_HISTORY)
    store = HistoryStore(spark, f"{scratch}/history").create(existing)
    backfill_trending(store, landed, dt.date(2026, 5, 1), dt.date(2026, 5, 2))
    rows = sorted((r["snapshot_id"], r["title"], r["popularity"]) for r in store.read().collect())
    assert rows == [("20260501T060000", "One", 9.0), ("20260502T090000", "Keep", 0.5)]
    backfill_trending(store, landed, dt.date(2026, 5, 1), dt.date(2026, 5, 2))
    assert store.read().count() == 2


def test_genre_payloads_append_each_load(spark, scratch, landed):
    wh = Warehouse(spark, f"{scratch}/wh", prefix="gp_")
    wh.create_raw_tables()
    wh.save(spark.createDataFrame([(18, "Drama")], schemas.RAW_GENRES), "raw", "genres")
    once = sorted(tuple(r) for r in load_genre_payloads(wh, landed).collect())
    assert once == [(5, None), (18, " Drama "), (18, "Drama")]
    assert load_genre_payloads(wh, landed).count() == 5
    assert wh.table("raw", "genre_rejects").count() == 2


def test_late_arrivals(landed):
    got = {r["snapshot_date"]: (r["payloads"], r["late_payloads"])
           for r in payloads.late_arrivals_report(landed).collect()}
    assert got[dt.date(2026, 5, 1)] == (2, 1)
    assert got[dt.date(2026, 5, 2)] == (3, 0)


def test_list_landed_files_sizes(landed):
    rows = {r["payload_id"]: r for r in payloads.list_landed_files(landed).collect()}
    assert rows[7]["dataset"] == "genres"
    assert rows[4]["length"] == 3


# Text with commas, quotes, line breaks, tabs, spaces, non-ASCII and empty strings,
# made up for the round trip.
ODD_ROWS = [
    (1, 'a, "quoted"\nline', dt.date(2026, 1, 1), 1.5, 0.1, 7, [3, 104], " fr ",
     dt.datetime(2026, 5, 4, 23, 36, 43, 368828), "20260504T233643"),
    (None, "", None, None, None, None, [], "", dt.datetime(2026, 5, 4, 0, 0), "20260504T000000"),
    (2, "\tTab 和", None, 2.0, None, 0, None, None, dt.datetime(2026, 5, 4, 0, 0, 0, 1),
     "20260504T000000"),
]


def test_csv_round_trip_is_lossless(spark, scratch):
    df = spark.createDataFrame(ODD_ROWS + ODD_ROWS[:1], schemas.TRENDING_HISTORY)
    csv_io.write_csv(df, f"{scratch}/out")
    back = csv_io.read_csv_typed(spark, f"{scratch}/out", schemas.TRENDING_HISTORY)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    csv_io.write_csv(df.limit(1), f"{scratch}/out")
    assert csv_io.read_csv_typed(spark, f"{scratch}/out", schemas.TRENDING_HISTORY).count() == 1


def test_large_exports_are_read_by_several_tasks(spark, scratch):
    csv_io.write_csv(spark.range(600_000).coalesce(1), f"{scratch}/out")
    text = csv_io.read_csv_text(spark, f"{scratch}/out", ["id"])
    assert len(text.inputFiles()) == 3 and text.count() == 600_000


def test_large_strict_loads_are_shared_by_several_tasks(spark, scratch):
    feed = spark.range(300_000).coalesce(1)
    csv_io.write_csv(feed, f"{scratch}/feed")
    assert len(csv_io.load_csv_strict(spark, f"{scratch}/feed", feed.schema).inputFiles()) == 2
    assert csv_io.append_strict_load(spark, f"{scratch}/feed", feed.schema, f"{scratch}/raw").distinct().count() == 300_000


def test_strict_load_fails_whole_on_bad_record(spark, scratch):
    good = spark.createDataFrame([r[:9] for r in ODD_ROWS], schemas.RAW_TRENDING)
    csv_io.write_csv(good, f"{scratch}/good")
    loaded = csv_io.append_strict_load(spark, f"{scratch}/good", schemas.RAW_TRENDING, f"{scratch}/raw")
    assert loaded.count() == 3
    with open(f"{scratch}/bad.csv", "w", encoding="utf-8") as fh:
        fh.write("movie_id,title,release_date,popularity,vote_average,vote_count,genre_ids,"
                 "original_language,snapshot_timestamp\n"
                 "1,x,2026-01-01,1.0,1.0,1,[1],en,2026-05-01 00:00:00.000000\n"
                 "2,y,2026-01-01,1.0,1.0,1,[1],en\n")
    with pytest.raises(Exception):
        csv_io.append_strict_load(spark, f"{scratch}/bad.csv", schemas.RAW_TRENDING, f"{scratch}/raw")
    with open(f"{scratch}/bad2.csv", "w", encoding="utf-8") as fh:
        fh.write("h1,h2,h3,h4,h5,h6,h7,h8,h9\n"
                 "1,x,2026-01-01,abc,1.0,1,[1],en,2026-05-01 00:00:00.000000\n")
    with pytest.raises(Exception):
        csv_io.append_strict_load(spark, f"{scratch}/bad2.csv", schemas.RAW_TRENDING, f"{scratch}/raw")
    assert spark.read.parquet(f"{scratch}/raw").count() == 3


def test_json_file_scanners(spark, scratch):
    import os
    os.makedirs(f"{scratch}/t/snapshot_id=20260501T060000")
    with open(f"{scratch}/t/snapshot_id=20260501T060000/payload.json", "w", encoding="utf-8") as fh:
        fh.write(json.dumps({"page": 1, "results": [R1, R2]}, indent=2))
    rows = payloads.scan_trending_json(spark, f"{scratch}/t").collect()
    assert sorted(r["movie_id"] for r in rows) == [1, 2]
    assert [r["release_date"] for r in rows if r["movie_id"] == 1] == [dt.date(2026, 1, 2)]
    os.makedirs(f"{scratch}/g")
    with open(f"{scratch}/g/genres.json", "w", encoding="utf-8") as fh:
        fh.write('{"genres": [{"id": 18, "name": "Drama"}, {"id": 28, "name": " Action "}]}')
    assert sorted(tuple(r) for r in payloads.scan_genres_json(spark, f"{scratch}/g").collect()) == \
        [(18, "Drama"), (28, " Action ")]
    with open(f"{scratch}/g/bad.json", "w", encoding="utf-8") as fh:
        fh.write('{"error": "rate limited"}')
    with pytest.raises(Exception):
        payloads.scan_genres_json(spark, f"{scratch}/g").collect()
    listed = payloads.list_landing_folder(spark, f"{scratch}/g").collect()
    sizes = sorted(os.path.getsize(f"{scratch}/g/{name}") for name in ("genres.json", "bad.json"))
    assert sorted(r["length"] for r in listed) == sizes


def test_stamp_snapshot(spark):
    batch = spark.createDataFrame([(1,), (2,)], "movie_id bigint")
    fixed = payloads.stamp_snapshot(batch, dt.datetime(2026, 5, 4, 23, 36, 43, 368828)).collect()
    assert {(r["snapshot_timestamp"], r["snapshot_id"]) for r in fixed} == \
        {(dt.datetime(2026, 5, 4, 23, 36, 43, 368828), "20260504T233643")}
    now = payloads.stamp_snapshot(batch).collect()
    assert len({r["snapshot_timestamp"] for r in now}) == 1
