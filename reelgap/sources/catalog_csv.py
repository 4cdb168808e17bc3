"""Loading catalog records by field position.

The catalog file is bound to the raw table by position, not by header name:
fields 1, 2, 3, 7, 8, 9, 10, 11 and 6 become show_id, type, title,
date_added, release_year, rating, duration, listed_in and country.  A record
whose release year is not an integer is skipped; everything else is copied
as it is, spaces included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgap import schemas
from reelgap.sources.csv_io import read_csv_records

# Field positions (1-based) in the catalog file for each raw catalog column.
CATALOG_FIELD_POSITIONS = (
    ("show_id", 1), ("type", 2), ("title", 3), ("date_added", 7), ("release_year", 8),
    ("rating", 9), ("duration", 10), ("listed_in", 11), ("country", 6),
)

_YEAR_TEXT = r"\A[+-]?[0-9]+\z"


def _year_text(records: DataFrame) -> Column:
    return F.trim(records[records.columns[7]])


def loadable_year(records: DataFrame) -> Column:
    """True when the year field, trimmed of spaces, is NULL, empty or an integer."""
    year = _year_text(records)
    return year.isNull() | (year == "") | year.rlike(_YEAR_TEXT)


def load_catalog_rows(records: DataFrame) -> DataFrame:
    """Raw catalog rows from all-text catalog records, by field position.

    Unloadable records are dropped; repeated records stay.  The filter and the
    projection are one narrow stage with no shuffle.
    """
    year = _year_text(records)
    cols = []
    for name, pos in CATALOG_FIELD_POSITIONS:
        field = records[records.columns[pos - 1]]
        if name == "release_year":
            field = F.when(year == "", F.lit(None).cast("long")).otherwise(year.try_cast("long"))
        cols.append(field.alias(name))
    return records.where(loadable_year(records)).select(*cols)


def skipped_catalog_rows(records: DataFrame) -> DataFrame:
    """The records that ``load_catalog_rows`` skips, all fields as read."""
    return records.where(~loadable_year(records))


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Records of catalog CSV files as text, with ``damaged``: true where there are not exactly twelve fields.

    The files have a header line and the encoding of ``csv_io.write_csv``.
    """
    return read_csv_records(spark, path, schemas.CATALOG_RECORD, "damaged")
