"""Edge cases of the column expressions.  All strings are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelgap.functions.text import (clean, normalize_title, parse_long_date, recode, split_tokens,
                                    strict_long, strip_unit)
from reelgap.functions.vocab import CATALOG_GENRE_MAP


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v")).alias("out")).collect()]


def test_parse_long_date_accepts_only_the_exact_shape(spark):
    got = one_column(spark, ["May 4, 2020", "September 25, 2021", "May 04, 2020", "may 4, 2020",
                             "Sep 5, 2021", "February 30, 2020", "n/a", None, "May 4,2020"],
                     parse_long_date)
    assert got == [dt.date(2020, 5, 4), dt.date(2021, 9, 25), None, None, None, None, None, None, None]


def test_clean_trims_spaces_only(spark):
    got = one_column(spark, ["  a b  ", "   ", "", "\ta\t", " x ", None], clean)
    assert got == ["a b", None, None, "\ta\t", " x ", None]


def test_split_tokens_keeps_empty_tokens(spark):
    got = one_column(spark, ["Dramas, Comedies", "Dramas,", "a,,b", " ", None], split_tokens)
    assert got == [["Dramas", " Comedies"], ["Dramas", ""], ["a", "", "b"], [" "], None]


def test_strict_long_and_strip_unit(spark):
    got = one_column(spark, ["90 min", "90", None], lambda c: strict_long(strip_unit(c, " min"), "d"))
    assert got == [90, 90, None]
    with pytest.raises(Exception):
        one_column(spark, ["2 Seasons"], lambda c: strict_long(strip_unit(c, " min"), "d"))


def test_recode_is_exact_and_passes_other_values(spark):
    got = one_column(spark, ["Dramas", "dramas", "Dramas ", "Cult Movies", None],
                     lambda c: recode(c, CATALOG_GENRE_MAP))
    assert got == ["Drama", "dramas", "Dramas ", "Cult Movies", None]


def test_normalize_title(spark):
    # composed and decomposed accents, mixed case, a tab, a no-break space and a newline
    got = one_column(spark, ["Caf\u00e9  Noir", "CAFE\u0301 noir", " \tcafe\u0301\u00a0noir\n", "",
                             "   ", None], normalize_title)
    assert got == ["caf\u00e9 noir"] * 3 + ["", "", None]
