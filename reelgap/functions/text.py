"""Column expressions for cleaning catalog and feed text.

All but one are built-in Spark expressions, so they stay inside whole-stage
code generation.  ``normalize_title`` needs Unicode normalisation, which
Spark lacks, and is an Arrow-batched pandas function.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Mapping

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Full English month names accepted in catalog dates such as "May 4, 2020".
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")

_LONG_DATE_SHAPE = r"^(" + "|".join(MONTH_NAMES) + r") [1-9][0-9]?, [0-9]{4}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing U+0020 spaces; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def clean(c: str | Column) -> Column:
    """Trim spaces, then turn the empty string into NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def strip_unit(c: str | Column, unit: str) -> Column:
    """Remove every occurrence of ``unit`` (for example ``" min"``)."""
    return F.replace(_col(c), F.lit(unit), F.lit(""))


def recode(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Exact, case-sensitive relabelling; other values and NULL pass through."""
    c = _col(c)
    expr = None
    for source, target in mapping.items():
        cond = c == F.lit(source)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return c if expr is None else expr.otherwise(c)


def parse_long_date(c: str | Column) -> Column:
    """Parse ``Month D, YYYY`` with a full month name and an unpadded day.

    Spark's parser alone also accepts short or lower-case month names and
    zero-padded days, so the text is checked against the exact shape first;
    anything else, and impossible dates such as February 30, give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(_LONG_DATE_SHAPE), F.try_to_date(c, "MMMM d, yyyy"))


def strict_long(c: str | Column, what: str) -> Column:
    """Text to a 64-bit integer; a non-NULL value that is not an integer fails the job."""
    c = _col(c)
    parsed = c.try_cast("long")
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"{what} is not an integer: "), c))
                  ).otherwise(parsed)


def split_tokens(c: str | Column, sep: str = ",") -> Column:
    """Split on a literal separator, keeping empty tokens; NULL stays NULL."""
    return F.split(_col(c), re.escape(sep), -1)


@F.pandas_udf(T.StringType())
def normalize_title(titles: pd.Series) -> pd.Series:
    """Title text for matching: Unicode NFC, full lower-casing, outer white space
    removed and each inner run of white space collapsed to one space.

    Spark has no Unicode normalisation function, so this one small helper runs
    in Python on Arrow batches; callers apply it to distinct titles only.
    """
    def norm(text):
        if text is None:
            return None
        return " ".join(unicodedata.normalize("NFC", text).lower().split())
    return titles.map(norm)
