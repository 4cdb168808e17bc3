"""Catalog CSV reading, refresh reruns, late snapshots, warehouse re-attachment and stream restarts.

All file contents and rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from reelgap import schemas
from reelgap.jobs import history
from reelgap.jobs.history import HistoryStore
from reelgap.jobs.refresh import load_catalog, refresh_dashboard
from reelgap.jobs.warehouse import Warehouse
from reelgap.sources import payloads
from reelgap.sources.catalog_csv import load_catalog_rows, read_catalog_csv
from reelgap.streaming import jobs

HEADER = ("show_id,type,title,director,cast,country,date_added,release_year,rating,duration,"
          "listed_in,description\n")


def test_catalog_csv_quotes_and_line_breaks(spark, scratch):
    text = (HEADER
            + 's1,Movie,"Alpha, the ""first""",,,"United States, India",'
              '"May 4, 2020",2020,PG,90 min,"Dramas, Comedies","two\nlines"\n'
            + 's2,Movie,Beta,,,Chile,"May 5, 2020",abc,PG,80 min,Dramas,x\n'
            + 's3,Movie,"",,,Chile,"May 6, 2020", 2019 ,PG,80 min,Dramas,\n')
    with open(f"{scratch}/catalog.csv", "w", encoding="utf-8") as fh:
        fh.write(text)
    records = read_catalog_csv(spark, f"{scratch}/catalog.csv")
    assert records.count() == 3
    loaded = {r["show_id"]: r for r in load_catalog_rows(records).collect()}
    assert set(loaded) == {"s1", "s3"}
    assert loaded["s1"]["title"] == 'Alpha, the "first"'
    assert loaded["s1"]["country"] == "United States, India"
    assert loaded["s3"]["release_year"] == 2019


def _records(spark):
    rows = [("s1", "Movie", "Alpha", None, None, "Chile", "May 1, 2020", "2020", "G", "90 min",
             "Dramas", None)]
    return spark.createDataFrame(rows, schemas.CATALOG_RECORD)


def _history(spark, extra=()):
    base = [(1, "One", None, 10.0, 5.0, 1, [18], "en", dt.datetime(2026, 5, 1, 6), "20260501T060000"),
            (2, "Two", None, 20.0, 6.0, 1, [18], "en", dt.datetime(2026, 5, 2, 6), "20260502T060000")]
    return spark.createDataFrame(base + list(extra), schemas.TRENDING_HISTORY)


GENRES = [(18, "Drama")]


def test_catalog_load_twice_is_a_full_refresh(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh", prefix="cl_")
    first = load_catalog(wh, _records(spark))
    second = load_catalog(wh, _records(spark))
    assert first == second == {"loaded": 1, "skipped": 0, "missing_key_rows": 0}
    assert wh.table("raw", "catalog").count() == 1


def test_refresh_reruns_and_late_snapshots(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh", prefix="rf_")
    genres = spark.createDataFrame(GENRES, schemas.RAW_GENRES)
    stamp = dt.datetime(2026, 5, 3, tzinfo=dt.timezone.utc)
    first = refresh_dashboard(wh, _records(spark), _history(spark), genres, stamp)
    again = refresh_dashboard(wh, _records(spark), _history(spark), genres, stamp)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    late = (3, "Three", None, 40.0, 7.0, 1, [18], "en", dt.datetime(2026, 5, 1, 9), "20260501T090000")
    after = refresh_dashboard(wh, _records(spark), _history(spark, [late]), genres, stamp)
    day1 = after.where(F.col("snapshot_date") == dt.date(2026, 5, 1)).first()
    assert day1["trending_title_count"] == 2 and day1["avg_popularity"] == 25.0
    views = {r["view_name"]: r["row_count"] for r in wh.publish_views().collect()}
    assert views["kpis_daily"] == 2 and views["genre_gap_analysis"] == 1


def test_views_reattach_in_a_new_catalog_namespace(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh", prefix="va_")
    genres = spark.createDataFrame(GENRES, schemas.RAW_GENRES)
    refresh_dashboard(wh, _records(spark), _history(spark), genres)
    again = Warehouse(spark, f"{scratch}/wh", prefix="vb_")
    again.attach()
    assert spark.table("vb_dashboard.kpis_daily").count() == 2
    assert spark.table("vb_dashboard.dashboard_summary").count() == 2


def _landed(spark, rows):
    return spark.createDataFrame(rows, schemas.LANDED_PAYLOADS)


def _payload(pid, snapshot, received, movie):
    body = json.dumps({"results": [{"id": movie, "title": f"T{movie}", "popularity": 1.0,
                                    "genre_ids": [18]}]})
    return (pid, f"landing/trending/snapshot_id={snapshot}/payload.json", received, body)


def test_stream_ingest_restart_adds_nothing_twice(spark, scratch):
    utc = dt.timezone.utc
    landing = f"{scratch}/landing"
    _landed(spark, [_payload(1, "20260501T060000", dt.datetime(2026, 5, 1, tzinfo=utc), 1)]) \
        .write.parquet(f"{landing}/a")
    store = HistoryStore(spark, f"{scratch}/history")

    def run():
        stream = (spark.readStream.schema(schemas.LANDED_PAYLOADS)
                  .option("recursiveFileLookup", True).parquet(landing))
        jobs.ingest_history(stream, store, f"{scratch}/ckpt")

    run()
    # a replayed copy of the same snapshot and a new snapshot arrive; the stream restarts
    _landed(spark, [_payload(2, "20260501T060000", dt.datetime(2026, 5, 2, tzinfo=utc), 9),
                    _payload(3, "20260502T060000", dt.datetime(2026, 5, 2, tzinfo=utc), 2)]) \
        .write.parquet(f"{landing}/b")
    run()
    run()
    rows = sorted((r["snapshot_id"], r["movie_id"]) for r in store.read().collect())
    assert rows == [("20260501T060000", 1), ("20260502T060000", 2)]


def test_stream_ingest_from_landing_folder(spark, scratch):
    import os
    landing = f"{scratch}/landing"

    def land(snapshot, movie):
        folder = f"{landing}/trending/snapshot_id={snapshot}"
        os.makedirs(folder, exist_ok=True)
        with open(f"{folder}/payload.json", "w", encoding="utf-8") as fh:
            fh.write(_payload(0, snapshot, None, movie)[3])

    from reelgap.sources import payloads
    land("20260501T060000", 1)
    os.makedirs(f"{landing}/genres/load=1", exist_ok=True)
    with open(f"{landing}/genres/load=1/genres.json", "w", encoding="utf-8") as fh:
        fh.write('{"genres": [{"id": 18, "name": "Drama"}]}')
    listed = payloads.read_landing_folder(spark, landing).select("path").collect()
    assert sorted(r[0] for r in listed) == ["landing/genres/load=1/genres.json",
                                           "landing/trending/snapshot_id=20260501T060000/payload.json"]
    store = HistoryStore(spark, f"{scratch}/history")
    jobs.ingest_history(payloads.stream_landing_folder(spark, landing), store, f"{scratch}/ckpt")
    land("20260502T060000", 2)
    jobs.ingest_history(payloads.stream_landing_folder(spark, landing), store, f"{scratch}/ckpt")
    rows = sorted((r["snapshot_id"], r["movie_id"]) for r in store.read().collect())
    assert rows == [("20260501T060000", 1), ("20260502T060000", 2)]


def test_failed_save_keeps_the_previous_version(spark, scratch):
    import pytest
    wh = Warehouse(spark, f"{scratch}/wh", prefix="fs_")
    wh.create_namespaces()
    wh.save(spark.createDataFrame([(1,), (2,)], "n bigint"), "analytics", "numbers")
    broken = spark.createDataFrame([(3,)], "n bigint").select(
        F.when(F.col("n") == 3, F.raise_error(F.lit("bad row"))).otherwise(F.col("n")).cast("bigint").alias("n"))
    with pytest.raises(Exception):
        wh.save(broken, "analytics", "numbers")
    assert sorted(r[0] for r in wh.table("analytics", "numbers").collect()) == [1, 2]


def _backfill(store, landed, scratch):
    history.backfill_trending(store, landed, dt.date(2026, 5, 1), dt.date(2026, 5, 31))


def _ingest(store, landed, scratch):
    history.ingest_trending_payloads(store, landed)


def _stream(store, landed, scratch):
    landed.write.parquet(f"{scratch}/landed")
    stream = store.spark.readStream.schema(schemas.LANDED_PAYLOADS).parquet(f"{scratch}/landed")
    jobs.ingest_history(stream, store, f"{scratch}/ckpt")


@pytest.mark.parametrize("load", [_ingest, _backfill, _stream])
def test_existing_history_is_not_shuffled_after_a_load(spark, scratch, load):
    """The ids of the loaded snapshots are small enough to be sent to the existing rows; the snapshots are not."""
    utc = dt.timezone.utc
    landed = _landed(spark, [_payload(i, f"202605{i + 1:02d}T060000", dt.datetime(2026, 6, 1, tzinfo=utc), i)
                             for i in range(30)])
    old = spark.createDataFrame([(7, "20260401T000000"), (8, "20260501T060000")], "movie_id long, snapshot_id string")
    old = old.select(*[F.col(f.name) if f.name in old.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in schemas.TRENDING_HISTORY.fields])
    old = old.withColumn("snapshot_timestamp", payloads.snapshot_time(F.col("snapshot_id")))
    old.write.parquet(f"{scratch}/old")
    store = HistoryStore(spark, f"{scratch}/history", base=spark.read.parquet(f"{scratch}/old"))
    load(store, landed, scratch)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "6000")
    try:
        # the old table is tiny here, but only the right side of this join can be sent
        whole = store.read()
        assert "SortMergeJoin" not in whole._jdf.queryExecution().executedPlan().toString()
        found = {(r["snapshot_id"], r["movie_id"]) for r in whole.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    first = 0 if load is _backfill else 8
    assert found == {("20260401T000000", 7), ("20260501T060000", first)} | {(f"202605{i + 1:02d}T060000", i) for i in range(1, 30)}


@pytest.mark.parametrize("load", [_backfill, _stream])
def test_existing_history_stays_in_place_however_many_snapshots_are_loaded(spark, scratch, load):
    utc = dt.timezone.utc
    landed = _landed(spark, [_payload(i, f"202605{i + 1:02d}T060000", dt.datetime(2026, 6, 1, tzinfo=utc), i) for i in range(3)])
    base = spark.createDataFrame([], schemas.TRENDING_HISTORY)
    base.write.parquet(f"{scratch}/old")
    store = HistoryStore(spark, f"{scratch}/history", base=spark.read.parquet(f"{scratch}/old"))
    load(store, landed, scratch)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more ids than Spark sends by itself
    try:
        whole = store.read()
        assert "SortMergeJoin" not in whole._jdf.queryExecution().executedPlan().toString()
        assert whole.count() == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
