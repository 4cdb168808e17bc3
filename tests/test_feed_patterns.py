"""Reports on title versions, stored sketches, genre patterns and feed changes against plain Python.

All rows and files are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
import os
import random
import uuid
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelgap import entrypoints as ep
from reelgap.jobs.history import HistoryStore
from reelgap.jobs.landing import snapshot_from_files
from reelgap.jobs.refresh import daily_ingest_refresh
from reelgap.jobs.title_sketches import distinct_titles_by_range, update_title_sketches
from reelgap.jobs.titles import title_versions
from reelgap.jobs.warehouse import SERVING_VIEWS, Warehouse
from reelgap.plans import as_of, feed_changes, genre_patterns, marts, staging
from reelgap.plans.models import Models
from reelgap.schemas import CATALOG_RECORD, LANDED_PAYLOADS, RAW_GENRES, TRENDING_HISTORY

DAY = dt.date(2025, 1, 1)
GENRES = [(1, "Drama"), (2, "Comedy"), (3, "Science Fiction"), (4, "Action"), (4, "Action"), (5, None)]


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def wh(spark, scratch):
    return Warehouse(spark, f"{scratch}/wh", prefix=f"t{uuid.uuid4().hex[:8]}_")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def feed(seed, n=400, days=100):
    """Titles at random times, some of them without a title, language or id, one title in every third row."""
    rng = random.Random(seed)
    made = []
    for _ in range(n):
        movie = rng.choice([1, None, *range(2, 12), *[1] * 5])
        at = dt.datetime.combine(DAY, dt.time()) + dt.timedelta(days=rng.randrange(days), hours=rng.choice([0, 6]))
        made.append((movie, rng.choice([None, " ", "A", "B"]), rng.choice([None, DAY]), rng.random(), 5.0, 1,
                     rng.choice([None, [], [1], [1, 2], [3, 2], [1, 2, 4, 9], [5]]), rng.choice([None, "", "en"]), at,
                     at.strftime("%Y%m%dT%H%M%S")))
    return made + made[:5]


def test_rows_get_the_version_of_their_time(spark):
    made = feed(1)
    history = spark.createDataFrame(made, TRENDING_HISTORY).repartition(4)
    versions = title_versions(staging.stg_trending(history)).checkpoint()
    spans = [tuple(r) for r in versions.collect()]
    expected = []
    for row in made:
        if row[0] is not None:
            held = [v for v in spans if v[0] == row[0] and v[1] <= row[8] and (v[2] is None or row[8] < v[2])]
            start, title, released, language = (held[0][1], *held[0][3:]) if held else [None] * 4
            expected.append((row[0], title, released, *row[3:7], language, *row[8:], start))
    assert rows(as_of.history_as_of(history, versions)) == sorted(expected, key=str)
    assert any(e[-1] is None for e in expected)
    assert as_of.history_as_of(history.limit(0), versions.limit(0)).count() == 0


def test_ranges_are_counted_from_stored_sketches(spark, wh):
    rng = random.Random(2)
    seen = [(rng.randrange(3000), dt.datetime.combine(DAY, dt.time(5)) + dt.timedelta(days=d))
            for d in range(120) if d not in (3, 50, 51) for _ in range(60)]
    table = lambda part: spark.createDataFrame(part, "movie_id bigint, snapshot_timestamp timestamp_ntz")
    for batch in (seen[3000:], seen[:3000], seen[2000:4000]):
        stored = update_title_sketches(wh, table(batch))
    titles = defaultdict(set)
    for movie, at in seen:
        titles[at.date()].add(movie)
    got = {(r["snapshot_date"], r["days"]): r["est_titles"] for r in distinct_titles_by_range(stored, (1, 7, 90)).collect()}
    assert set(got) == {(d, n) for d in titles for n in (1, 7, 90)}
    for (day, length), estimate in got.items():
        exact = len(set().union(*(titles.get(day - dt.timedelta(days=i), ()) for i in range(length))))
        assert abs(estimate - exact) <= 0.05 * exact


def test_genre_rules_equal_counting_all_sets(spark):
    made = feed(3)
    stg = staging.stg_trending(spark.createDataFrame(made, TRENDING_HISTORY))
    genres = staging.stg_genres(spark.createDataFrame(GENRES, RAW_GENRES))
    names = {1: "Drama", 2: "Comedy", 3: "Sci-Fi", 4: "Action"}
    at = defaultdict(set)
    for r in made:
        if r[0] is not None and (r[1] or "").strip():
            at[r[0], r[8]] |= {names[g] for g in r[6] or [] if g in names}
    baskets = {(movie, frozenset(s)) for (movie, _), s in at.items() if s}
    holding = lambda items: sum(set(items) <= s for _, s in baskets)
    found = {}
    for size in (2, 3, 4):
        for items in itertools.combinations(sorted(names.values()), size):
            for last in items:
                before, n = tuple(i for i in items if i != last), holding(items)
                if n / len(baskets) >= 0.05 and n / holding(before) >= 0.3:
                    found[before, last] = (n, n / len(baskets), n / holding(before), n * len(baskets) / holding(before) / holding([last]))
    rules = genre_patterns.genre_rules(genre_patterns.genre_baskets(stg, genres), 0.05, 0.3).collect()
    assert len(rules) == len(found) > 5
    for rule in rules:
        assert found[tuple(rule["antecedent"]), rule["consequent"]] == pytest.approx(tuple(rule)[2:])


def test_survival_by_hand(spark):
    day = lambda n: DAY + dt.timedelta(days=n)
    runs = [(1, day(0), 1), (1, day(5), 3), (2, day(1), 3), (3, day(9), 2), (4, day(3), 3), (5, day(1), 1)]
    streaks = spark.createDataFrame([(m, end, n) for m, end, n in runs], "movie_id bigint, streak_end date, streak_days bigint")
    genres = spark.createDataFrame([(1, "A"), (2, "A"), (3, "A"), (4, "A"), (1, None), (3, "B"), (9, "A")], "movie_id bigint, genre_name string")
    last = spark.createDataFrame([(day(9),)], "d date").select("d").scalar()
    found = rows(genre_patterns.genre_trending_survival(streaks, genres, last))
    # genre A: five runs, of which one of two days is still going on; all of three days have ended
    assert found == sorted([("A", 1, 5, 1, 0.8), ("A", 3, 3, 3, 0.0), (None, 1, 2, 1, 0.5), (None, 3, 1, 1, 0.0)], key=str)


def exhaustive_cuts(series, shortest):
    mean, n = sum(series) / len(series), len(series)
    price = 3 * sum((x - mean) ** 2 for x in series) / n * math.log(n)
    cost = lambda part: sum((x - sum(part) / len(part)) ** 2 for x in part)
    ways = [()] + [cuts for k in (1, 2, 3) for cuts in itertools.combinations(range(shortest, n - shortest + 1), k)
                   if all(b - a >= shortest for a, b in zip(cuts, cuts[1:]))]
    scored = [(round(sum(cost(series[a:b]) for a, b in zip((0, *w), (*w, n))) + price * len(w), 9), len(w), w) for w in ways]
    return list(min(scored)[2])


def test_cuts_equal_all_ways_to_cut():
    rng = np.random.default_rng(4)
    for case in range(40):
        levels = rng.integers(0, 4, 3)
        series = np.repeat(levels, rng.integers(4, 9, 3)) + rng.normal(0, 0.3, 1) * (case % 2) + rng.integers(0, 2, 1)
        series = series + (rng.normal(0, 0.4, len(series)) if case % 3 else 0)
        assert genre_patterns.best_cuts(series.astype(float), 4) == exhaustive_cuts(series.tolist(), 4)
    assert genre_patterns.best_cuts(np.full(80, 0.1), 28) == genre_patterns.best_cuts(np.arange(55.0), 28) == []


def test_share_shift_is_found(spark):
    counts = [(DAY + dt.timedelta(days=i), g, n) for i in range(100) if i != 7
              for g, n in ((None, 10), ("A", 30 if i < 60 else 90), ("B", 5 if i >= 60 else None)) if n]
    found = {r["genre_name"]: r for r in genre_patterns.genre_share_shifts(
        spark.createDataFrame(counts, "snapshot_date date, genre_name string, genre_count bigint")).collect()}
    assert found["A"]["shift_date"] == found["B"]["shift_date"] == found[None]["shift_date"] == DAY + dt.timedelta(days=60)
    assert found["A"]["share_before"] == pytest.approx(0.75) and found["B"]["share_before"] == 0 and len(found) == 3


def landed_file(number, snapshot, received, results):
    return (number, f"landing/trending/snapshot_id={snapshot}/payload.json", received.replace(tzinfo=dt.timezone.utc),
            results if isinstance(results, str) else json.dumps({"results": results}))


def test_restatements_equal_two_full_runs(spark, sf):
    m = Models.from_folder(spark, sf)
    at = lambda day, hour: dt.datetime(2027, 1, day, hour)
    title = lambda movie, popularity, genre: {"id": movie, "title": "T", "popularity": popularity, "genre_ids": [genre]}
    files = [landed_file(1, "20270101T060000", at(1, 7), [title(1, 1.0, 1)]), landed_file(2, "20270101T060000", at(2, 0), [title(1, 9.0, 2)]),
             landed_file(3, "20270102T060000", at(2, 23), [title(1, 2.0, 1)]), landed_file(4, "20270102T070000", at(3, 0), [title(2, 4.0, 2)] * 2),
             landed_file(5, "20270103T060000", at(9, 0), [title(3, 5.0, 1)]), landed_file(6, "20270104T060000", at(4, 9), [title(3, 5.0, 1)]),
             landed_file(7, "20270104T060000", at(9, 9), "{}")]
    genres = spark.createDataFrame(GENRES, RAW_GENRES)
    got = {r["snapshot_date"]: tuple(r)[1:] for r in feed_changes.kpi_restatements(
        m.trending_history, spark.createDataFrame(files, LANDED_PAYLOADS), genres).collect()}
    day = lambda n: dt.date(2027, 1, n)
    assert got[day(1)] == (1, 1, 1.0, 9.0, "Drama", "Comedy")
    assert got[day(2)] == (1, 2, 2.0, pytest.approx(10 / 3), "Drama", "Comedy")
    assert got[day(3)] == (0, 1, None, 5.0, None, "Drama") and got[day(4)] == (1, 1, 5.0, 5.0, "Drama", "Drama")
    stored = marts.daily_kpis_from_staging(m.stg_trending, staging.stg_genres(genres)).collect()
    assert len(stored) == len(got) - 4
    assert all(got[r["snapshot_date"]][:2] == (r["trending_title_count"],) * 2 for r in stored)


def test_field_drift(spark):
    at = dt.datetime(2026, 5, 1)
    files = [landed_file(1, "20260501T000000", at, [{"id": 1, "Title": "x", "title": None}, {"id": "1", "nested": {"deep": 1}}]),
             landed_file(2, "20260503T000000", at, '{"results": [{"id": 1.5, "id": true}, 7, {}]}'),
             landed_file(3, "20260502T000000", at, [{"id": 2, "title": [1]}]), landed_file(4, "20260504T000000", at, "{")]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in feed_changes.feed_field_drift(spark.createDataFrame(files, LANDED_PAYLOADS)).collect()}
    one, two, three = "20260501T000000", "20260502T000000", "20260503T000000"
    assert got == {("id", "number"): (2, one, two), ("id", "string"): (1, one, one), ("id", "boolean"): (1, three, three),
                   ("id", "missing"): (2, three, three), ("Title", "string"): (1, one, one), ("Title", "missing"): (5, one, three),
                   ("title", "null"): (1, one, one), ("title", "array"): (1, two, two), ("title", "missing"): (4, one, three),
                   ("nested", "object"): (1, one, one), ("nested", "missing"): (5, one, three)}
    assert feed_changes.feed_field_drift(spark.createDataFrame([], LANDED_PAYLOADS)).count() == 0


def test_one_snapshot_from_a_landing_folder(spark, scratch):
    for name, text in (("trending/snapshot_id=1", '{"results": [{"id": 1, "title": "A",\n "genre_ids": [1, 8], "more": 1}]}'),
                       ("trending/snapshot_id=2", '{"results": []}'), ("genres/load=1", '{"genres": [{"id": 1, "name": "Drama"}]}')):
        os.makedirs(f"{scratch}/{name}")
        with open(f"{scratch}/{name}/file.json", "w") as out:
            out.write(text)
    at = dt.datetime(2026, 5, 1, 6)
    found = snapshot_from_files(spark, scratch, at).collect()
    assert {(r["movie_id"], r["genre_name"], r["snapshot_timestamp"]) for r in found} == {(1, "Drama", at), (1, None, at)}


def written(folder):
    return Counter(os.path.relpath(top, folder).split(os.sep)[0] for top, _, files in os.walk(folder) for f in files if f.endswith(".parquet"))


def test_daily_run_writes_only_new_snapshots_to_the_history(spark, scratch, wh):
    catalog = spark.createDataFrame([("s1", "Movie", "Alpha", None, None, "Chile", "May 1, 2020", "2020", "G", "90 min", "Dramas", None)],
                                    CATALOG_RECORD)
    store = HistoryStore(spark, f"{scratch}/history", base=spark.createDataFrame(feed(5), TRENDING_HISTORY))
    file = lambda day: landed_file(day, f"202605{day:02}T060000", dt.datetime(2026, 5, day, 7), [{"id": 1, "title": "A", "genre_ids": [1]}])
    daily_ingest_refresh(wh, store, catalog, spark.createDataFrame([file(1)], LANDED_PAYLOADS))
    before = written(f"{scratch}/history")
    summary = daily_ingest_refresh(wh, store, catalog, spark.createDataFrame([file(1), file(2)], LANDED_PAYLOADS))
    added = written(f"{scratch}/history") - before
    assert added == {"snapshot_date=2026-05-02": 1}
    assert wh.table("raw", "trending").count() == 0, "the raw layer must not hold a second copy of the history"
    assert summary.where("snapshot_date = date'2026-05-02'").count() > 0


def test_views_come_back_in_an_empty_catalog(spark, scratch, wh):
    catalog = spark.createDataFrame([("s1", "Movie", "Alpha", None, None, "Chile", "May 1, 2020", "2020", "G", "90 min", "Dramas", None)],
                                    CATALOG_RECORD)
    store = HistoryStore(spark, f"{scratch}/history", base=spark.createDataFrame(feed(6), TRENDING_HISTORY))
    for day in (1, 2):
        file = landed_file(day, f"202605{day:02}T060000", dt.datetime(2026, 5, day, 7), [{"id": 1, "title": "A", "genre_ids": [1]}])
        daily_ingest_refresh(wh, store, catalog, spark.createDataFrame([file], LANDED_PAYLOADS))
    views = lambda house: {v: rows(spark.table(f"{house.namespace('dashboard')}.{v}")) for v in SERVING_VIEWS}
    latest = views(wh)
    for ns in ("raw", "analytics", "dashboard"):
        spark.sql(f"DROP DATABASE {wh.namespace(ns)} CASCADE")
    assert not [d for d in spark.catalog.listDatabases() if d.name.startswith(wh.prefix)]
    assert views(Warehouse.open(spark, wh.root, wh.prefix)) == latest
    assert any(r[0] == dt.date(2026, 5, 2) for r in latest["kpis_daily"])


def test_stored_history_repairs_titles(spark, sf):
    repaired = ep.trending_history_as_of(spark, sf)
    raw = Models.from_folder(spark, sf).trending_history.where("movie_id is not null")
    assert repaired.count() == raw.count()
    assert repaired.where("title is null").count() < raw.where("trim(coalesce(title, '')) = ''").count()
