"""Repeated daily runs, tables stored as folders, and CSV values that are easy to lose."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelgap import entrypoints as ep
from reelgap import schemas
from reelgap.jobs.history import HistoryStore
from reelgap.jobs.refresh import daily_ingest_refresh
from reelgap.jobs.warehouse import Warehouse
from reelgap.sources import csv_io, payloads, tables
from reelgap.sources.catalog_csv import load_catalog_rows
from helpers import assert_same_rows, rows_of_spark

HISTORY = schemas.TRENDING_HISTORY


def rows(df, *without):
    return sorted(map(repr, df.drop(*without).collect()))


@pytest.mark.parametrize("stream, batch", [
    (ep.stream_genre_daily_counts, lambda s, d: ep.genre_daily_counts(s, d)),
    (ep.stream_daily_kpis, lambda s, d: ep.daily_kpis(s, d)),
])
def test_streams_read_a_file_and_a_folder_alike(spark, data_dir, scratch, stream, batch):
    source = os.path.join(data_dir, "sf0.001")
    for name in tables.SOURCE_SCHEMAS:
        tables.read_source(spark, source, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    streamed = stream(spark, scratch)
    expected = batch(spark, source).select(*[c for c in streamed.columns])
    assert streamed.count() > 0
    assert_same_rows(rows_of_spark(streamed), rows_of_spark(expected))


def test_daily_run_repeated_gives_the_same_rows(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    wh = Warehouse(spark, scratch + "/wh", prefix="rerun_")
    wh.create_raw_tables()
    wh.save(tables.genre_list(spark, source), "raw", "genres")
    store = HistoryStore(spark, scratch + "/history", base=tables.trending_history(spark, source))
    run = lambda: rows(daily_ingest_refresh(wh, store, tables.catalog_titles(spark, source),
                                            tables.landed_payloads(spark, source)), "loaded_at")
    first = run()
    assert first and run() == first


def test_csv_keeps_a_text_of_null_markers(spark, scratch):
    df = spark.createDataFrame([(1, "\x01"), (2, "\x01\x01"), (3, None), (4, ""), (5, "a")], "movie_id long, title string")
    csv_io.write_csv(df, scratch + "/out")
    assert rows(csv_io.read_csv_typed(spark, scratch + "/out", df.schema)) == rows(df)


@pytest.mark.parametrize("text, good", [("[1, 2]", True), ("[]", True), ("[1] x]", False), ("[1,]", False), ("1", False)])
def test_strict_load_takes_whole_integer_arrays_only(spark, text, good):
    schema = schemas.T.StructType([HISTORY["genre_ids"]])
    loaded = csv_io.decode(spark.createDataFrame([(text,)], "genre_ids string"), schema, strict=True)
    if good:
        assert loaded.count() == 1 and loaded.collect()
    else:
        with pytest.raises(Exception, match="bad genre_ids"):
            loaded.collect()


def test_catalog_year_with_a_line_break_is_skipped(spark):
    names = [f.name for f in schemas.CATALOG_RECORD]
    record = lambda year: ["s1", "Movie", "A", *[None] * 4, year, *[None] * 4]
    records = spark.createDataFrame([record("2020"), record("2020\n")], ", ".join(f"{n} string" for n in names))
    assert [r["release_year"] for r in load_catalog_rows(records).collect()] == [2020]


def test_replay_without_results_is_compared(spark):
    path = "landing/trending/snapshot_id=20250101T000000/payload.json"
    landed = spark.createDataFrame([(1, path, '{"results": []}')], "payload_id long, path string, body string") \
        .withColumn("received_at", F.current_timestamp())
    history = spark.createDataFrame([(5, "20250101T000000", 1.0)], "movie_id long, snapshot_id string, popularity double")
    found = payloads.replayed_snapshot_diff(history, landed).first()
    assert (found["history_titles"], found["payload_titles"], found["common_titles"]) == (1, 0, 0)
