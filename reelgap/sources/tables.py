"""Reading the source tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelgap import schemas
from reelgap.session import table_path

SOURCE_SCHEMAS = {
    "catalog_titles": schemas.CATALOG_RECORD,
    "trending_history": schemas.TRENDING_HISTORY,
    "genre_list": schemas.RAW_GENRES,
    "landed_payloads": schemas.LANDED_PAYLOADS,
    "language_countries": schemas.LANGUAGE_COUNTRIES,
}


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read source table ``name`` saved as ``<root>/<name>.parquet`` with its fixed schema.

    The schema is given, not inferred, so no job pays for a schema pass and
    column pruning and filter pushdown reach the Parquet scan.
    """
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(root, name))


def catalog_titles(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "catalog_titles")


def trending_history(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "trending_history")


def genre_list(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "genre_list")


def landed_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "landed_payloads")


def language_countries(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "language_countries")
