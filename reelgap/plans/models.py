"""All models of one run, built lazily from the four source tables.

``Models`` wires the staging, intermediate and mart functions together so
that every report reads the same definitions.  Nothing is computed until an
action runs; each property only adds to the logical plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelgap.plans import intermediate, marts, staging
from reelgap.sources import tables
from reelgap.sources.catalog_csv import load_catalog_rows


class Models:
    """Models over source tables; pass DataFrames to override any raw input."""

    def __init__(self, catalog_records: DataFrame, trending_history: DataFrame,
                 genre_list: DataFrame, landed_payloads: DataFrame | None = None):
        self.catalog_records = catalog_records
        self.trending_history = trending_history
        self.genre_list = genre_list
        self.landed_payloads = landed_payloads

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "Models":
        return cls(tables.catalog_titles(spark, root), tables.trending_history(spark, root),
                   tables.genre_list(spark, root), tables.landed_payloads(spark, root))

    @cached_property
    def raw_catalog(self) -> DataFrame:
        return load_catalog_rows(self.catalog_records)

    @cached_property
    def stg_catalog(self) -> DataFrame:
        return staging.stg_catalog(self.raw_catalog)

    @cached_property
    def stg_trending(self) -> DataFrame:
        return staging.stg_trending(self.trending_history)

    @cached_property
    def stg_genres(self) -> DataFrame:
        return staging.stg_genres(self.genre_list)

    @cached_property
    def catalog_genres(self) -> DataFrame:
        return intermediate.catalog_genres(self.stg_catalog)

    @cached_property
    def trending_genres(self) -> DataFrame:
        return intermediate.trending_genres(self.stg_trending, self.stg_genres)

    @cached_property
    def fact_catalog(self) -> DataFrame:
        return marts.fact_catalog(self.catalog_genres)

    @cached_property
    def fact_trending(self) -> DataFrame:
        return marts.fact_trending(self.trending_genres)

    @cached_property
    def dim_title(self) -> DataFrame:
        return marts.dim_title(self.stg_catalog)

    @cached_property
    def dim_genre(self) -> DataFrame:
        return marts.dim_genre(self.fact_catalog, self.fact_trending)

    @cached_property
    def genre_gap(self) -> DataFrame:
        return marts.genre_gap_from_staging(self.fact_catalog, self.stg_trending, self.stg_genres)

    @cached_property
    def daily_kpis(self) -> DataFrame:
        return marts.daily_kpis_from_staging(self.stg_trending, self.stg_genres)

    def trending_rollup(self, *keys: str) -> DataFrame:
        """``fact_trending`` folded to ``keys`` x genre with row counts and measure sums.

        Keys are any of ``snapshot_date``, ``week_start``, ``month`` (derived
        from the snapshot time), ``movie_id`` and ``original_language``.  With ``movie_id`` among
        the keys the rows are clustered by all keys but the genre, so a
        further per-title fold or window needs no shuffle.
        """
        from pyspark.sql import functions as F
        derived = {
            "snapshot_date": F.to_date("snapshot_timestamp"),
            "week_start": F.to_date(F.date_trunc("week", "snapshot_timestamp")),
            "month": F.trunc(F.to_date("snapshot_timestamp"), "month"),
            "movie_id": F.col("movie_id"),
            "original_language": F.col("original_language"),
        }
        cols = [(k, derived[k]) for k in keys]
        cluster = list(keys) if "movie_id" in keys else None
        return marts.fact_trending_rollup(self.stg_trending, self.stg_genres, cols,
                                          cluster_by=cluster)

    def dashboard_summary(self, loaded_at=None) -> DataFrame:
        """Daily KPIs x genre gap from one fold of the feed.

        The day x title x genre rollup feeds both the KPIs and the trending
        side of the gap; it is checkpointed (to ``spark.checkpoint.dir``) so
        the feed is read once for both.
        """
        from pyspark.sql import functions as F
        rollup = self.trending_rollup("snapshot_date", "movie_id")
        rollup = rollup.checkpoint(eager=True)
        kpis = marts.kpis_from_rollup(rollup)
        catalog = self.fact_catalog.groupBy("genre_name").agg(F.count(F.lit(1)).alias("catalog_count"))
        trending = rollup.groupBy("genre_name").agg(F.sum("fact_rows").alias("trending_count"))
        return marts.dashboard_summary(kpis, marts.gap_from_counts(catalog, trending), loaded_at)
