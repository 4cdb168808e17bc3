"""A small hand-checked dataset through the staging models and the marts.

All rows are invented for the test.  Expected values were worked out by hand
from the model definitions.
"""

from __future__ import annotations

import datetime as dt

import pytest

from reelgap import schemas
from reelgap.plans.models import Models

D = dt.date
TS = dt.datetime

# catalog records, all text, in file field order:
# show_id, type, title, director, cast, country, date_added, release_year, rating,
# duration, listed_in, description
CATALOG = [
    ("s1", "Movie", "Alpha", None, None, "United States, India", "September 25, 2021", "2020",
     "PG-13", "90 min", "Dramas, Comedies", None),
    (" s2 ", " Movie ", " Beta ", None, None, None, " August 4, 2017", "2016", "", "101 min",
     "Sci-Fi & Fantasy", None),
    ("s3", "TV Show", "Gamma", None, None, "Japan", "May 1, 2020", "2019", "TV-MA", "2 Seasons",
     "TV Dramas", None),
    ("s4", "Movie", "Delta", None, None, "France,", "n/a", "1999", "R", None, "Dramas,", None),
    ("s5", "Movie", "Epsilon", None, None, "Chile", "May 2, 2020", "2018", "G", "80 min", None, None),
    ("s6", "Movie", "  ", None, None, "Chile", "May 3, 2020", "2018", "G", "81 min", "Dramas", None),
    (None, "Movie", "Eta", None, None, "Chile", "May 4, 2020", "2018", "G", "82 min", "Dramas", None),
    ("s8", "Movie", "Theta", None, None, "Spain", "January 1, 2020", "2019", "NR", "75 min",
     "Cult Movies", None),
    ("s9", "movie", "Iota", None, None, "Chile", "May 5, 2020", "2018", "G", "83 min", "Dramas", None),
    ("s10", "Movie", "Kappa", None, None, "Chile", "May 6, 2020", "abc", "G", "84 min", "Dramas", None),
]

GENRES = [(18, "Drama"), (28, " Action "), (878, "Science Fiction"), (37, "Western"),
          (None, "Orphan"), (99, "  ")]


def _t(movie, title, release, pop, vote, votes, ids, lang, ts):
    return (movie, title, release, pop, vote, votes, ids, lang, ts, ts.strftime("%Y%m%dT%H%M%S"))


TRENDING = [
    _t(1, "One", D(2026, 4, 1), 100.0, 8.0, 10, [28, 878], "en", TS(2026, 5, 1, 6)),
    _t(2, "Two", D(2026, 3, 1), 40.0, 5.0, 20, [28], "en", TS(2026, 5, 1, 6)),
    _t(1, "One", D(2026, 4, 1), 110.0, 8.0, 12, [28, 878], "en", TS(2026, 5, 1, 23, 59, 59, 999999)),
    _t(3, "Three", None, 10.0, 6.0, 0, [], "", TS(2026, 5, 2)),
    _t(4, "Four", D(2026, 2, 1), 20.0, 7.0, 5, [99], "fr", TS(2026, 5, 2)),
    _t(5, "Five", D(2026, 1, 1), None, 4.0, 6, [99, 18], "ko", TS(2026, 5, 2)),
    _t(2, "Two", D(2026, 3, 1), 30.0, 5.0, 21, [28, 18], "en", TS(2026, 5, 3, 6)),
    _t(6, "Six", None, 1.0, 1.0, 1, None, "en", TS(2026, 5, 4, 6)),
    _t(None, "No id", None, 1.0, 1.0, 1, [18], "en", TS(2026, 5, 4, 6)),
    _t(7, " ", None, 1.0, 1.0, 1, [18], "en", TS(2026, 5, 4, 6)),
]


@pytest.fixture(scope="module")
def models(spark):
    return Models(spark.createDataFrame(CATALOG, schemas.CATALOG_RECORD),
                  spark.createDataFrame(TRENDING, schemas.TRENDING_HISTORY),
                  spark.createDataFrame(GENRES, schemas.RAW_GENRES))


def test_row_counts(models):
    counts = {name: getattr(models, name).count() for name in (
        "stg_catalog", "catalog_genres", "fact_catalog", "dim_title", "stg_genres", "stg_trending",
        "trending_genres", "fact_trending", "dim_genre", "genre_gap", "daily_kpis")}
    assert counts == {"stg_catalog": 10, "catalog_genres": 8, "fact_catalog": 8, "dim_title": 6,
                      "stg_genres": 4, "stg_trending": 8, "trending_genres": 10,
                      "fact_trending": 10, "dim_genre": 5, "genre_gap": 6, "daily_kpis": 3}
    assert models.dashboard_summary(dt.datetime(2026, 5, 5)).count() == 18


def test_skips_unloadable_year(models):
    assert models.raw_catalog.count() == 9
    assert models.raw_catalog.where("show_id = 's10'").count() == 0


def test_genre_gap_rows(models):
    got = [tuple(r) for r in models.genre_gap.collect()]
    want = [("Action", 0, 4, 0.0, 0.4, 0.4), (None, 0, 2, 0.0, 0.2, 0.2),
            ("Sci-Fi", 1, 2, 0.125, 0.2, 0.075), ("Cult Movies", 1, 0, 0.125, 0.0, -0.125),
            ("Comedy", 2, 0, 0.25, 0.0, -0.25), ("Drama", 4, 2, 0.5, 0.2, -0.3)]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3]
        assert g[3:] == pytest.approx(w[3:], abs=1e-9)


def test_genre_gap_same_from_facts(models):
    from reelgap.plans import marts
    from_facts = [tuple(r) for r in marts.genre_gap(models.fact_catalog, models.fact_trending).collect()]
    assert [r[:3] for r in from_facts] == [tuple(r)[:3] for r in models.genre_gap.collect()]


def test_daily_kpis_rows(models):
    got = [tuple(r) for r in models.daily_kpis.collect()]
    assert got == [(D(2026, 5, 3), 1, 5.0, 30.0, "Action", 1),
                   (D(2026, 5, 2), 2, 5.0, 20.0, None, 2),
                   (D(2026, 5, 1), 2, pytest.approx(7.4), pytest.approx(92.0), "Action", 3)]


def test_daily_kpis_same_from_facts(models):
    from reelgap.plans import marts
    a = sorted(tuple(r) for r in marts.daily_kpis(models.fact_trending).collect())
    b = sorted(tuple(r) for r in models.daily_kpis.collect())
    assert [x[:2] + x[4:] for x in a] == [x[:2] + x[4:] for x in b]


def test_duration_that_is_not_an_integer_fails(spark):
    rows = [("s1", "Movie", "Alpha", None, None, "Chile", "May 1, 2020", "2020", "G",
             "2 Seasons", "Dramas", None)]
    m = Models(spark.createDataFrame(rows, schemas.CATALOG_RECORD),
               spark.createDataFrame([], schemas.TRENDING_HISTORY),
               spark.createDataFrame([], schemas.RAW_GENRES))
    with pytest.raises(Exception):
        m.stg_catalog.collect()


def test_empty_trending_gives_null_trending_shares(spark, models):
    m = Models(models.catalog_records, spark.createDataFrame([], schemas.TRENDING_HISTORY),
               models.genre_list)
    rows = m.genre_gap.collect()
    assert len(rows) == 4
    assert all(r["trending_count"] == 0 and r["trending_share"] is None and r["share_gap"] is None
               for r in rows)
    assert m.daily_kpis.count() == 0


def test_genres_loaded_twice_double_matches(spark, models):
    m = Models(models.catalog_records, models.trending_history,
               spark.createDataFrame(GENRES + GENRES, schemas.RAW_GENRES))
    counts = {r["genre_name"]: r["n"] for r in
              m.fact_trending.groupBy("genre_name").count().withColumnRenamed("count", "n").collect()}
    assert counts == {"Action": 8, "Sci-Fi": 4, "Drama": 4, None: 2}
