"""Facts, dimensions and the two headline marts.

``genre_gap`` answers which genres trend more than the catalog supplies them;
``daily_kpis`` tracks how trending metrics move from day to day; and
``dashboard_summary`` puts both side by side for dashboards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgap.functions.text import recode
from reelgap.functions.vocab import CATALOG_GENRE_MAP, TRENDING_GENRE_MAP
from reelgap.operators.shares import count_gap


def fact_catalog(catalog_genres: DataFrame, mapping: dict[str, str] = CATALOG_GENRE_MAP) -> DataFrame:
    """Catalog fact rows with labels recoded to the shared vocabulary; no deduplication."""
    return catalog_genres.select("show_id", "title", "date_added",
                                 recode("genre_name", mapping).alias("genre_name"),
                                 "release_year", "type")


def fact_trending(trending_genres: DataFrame,
                  mapping: dict[str, str] = TRENDING_GENRE_MAP) -> DataFrame:
    """Trending fact rows with feed genre names recoded to the shared vocabulary."""
    return trending_genres.select("movie_id", "title",
                                  recode("genre_name", mapping).alias("genre_name"),
                                  "popularity", "vote_average", "snapshot_timestamp")


def dim_title(stg_catalog: DataFrame) -> DataFrame:
    """Distinct movie attributes including country, so ``show_id`` repeats per country."""
    return stg_catalog.select("show_id", "title", "type", "release_year", "rating", "duration",
                              "country").distinct()


def dim_genre(fact_catalog: DataFrame, fact_trending: DataFrame) -> DataFrame:
    """Non-NULL genre names seen in either fact table.

    Each side is reduced to its distinct names before the union, so only a
    handful of rows per partition reach the final shuffle.
    """
    catalog = fact_catalog.select("genre_name").distinct()
    trending = fact_trending.select("genre_name").distinct()
    return catalog.unionByName(trending).where(F.col("genre_name").isNotNull()).distinct()


MEASURES = ("fact_rows", "popularity_sum", "popularity_n", "vote_sum", "vote_n")


def fact_trending_rollup(stg_trending: DataFrame, stg_genres: DataFrame,
                         keys: list[tuple[str, F.Column]],
                         mapping: dict[str, str] = TRENDING_GENRE_MAP,
                         cluster_by: list[str] | None = None) -> DataFrame:
    """``fact_trending`` folded to ``keys`` x genre, without materialising the fact rows.

    Every feed row with the same keys and the same genre id list yields the
    same fact rows, so the feed is first folded to (keys, genre_ids) with
    map-side combining; only those groups are exploded and looked up, and
    the counts and sums are carried along.  The result equals grouping the
    fact rows by keys and genre, at a fraction of the rows: the hot title's
    repeated snapshots collapse before anything is exploded or shuffled.

    ``cluster_by`` (a subset of the key names) hash-partitions the folded
    rows on those columns before the final grouping; the grouping and any
    later window or grouping on a superset of them then need no shuffle.
    """
    names = [n for n, _ in keys]
    pre = (stg_trending.groupBy(*[c.alias(n) for n, c in keys], "genre_ids")
           .agg(F.count(F.lit(1)).alias("fact_rows"),
                F.sum("popularity").alias("popularity_sum"),
                F.count("popularity").alias("popularity_n"),
                F.sum("vote_average").alias("vote_sum"),
                F.count("vote_average").alias("vote_n")))
    exploded = pre.select(*names, F.explode("genre_ids").alias("genre_id"), *MEASURES)
    joined = exploded.join(stg_genres, "genre_id", "left")
    if cluster_by:
        joined = joined.repartition(*cluster_by)
    return (joined.groupBy(*names, recode("genre_name", mapping).alias("genre_name"))
            .agg(*[F.sum(m).alias(m) for m in MEASURES]))


def gap_from_counts(catalog: DataFrame, trending: DataFrame) -> DataFrame:
    """The genre gap from per-genre counts (``catalog_count``, ``trending_count``), ordered."""
    gap = count_gap(catalog, trending, "genre_name", "catalog_count", "trending_count",
                    "catalog_share", "trending_share")
    return gap.orderBy(F.desc_nulls_first("share_gap"), F.asc_nulls_last("genre_name"))


def genre_gap(fact_catalog: DataFrame, fact_trending: DataFrame) -> DataFrame:
    """Per genre: fact rows on each side, each side's share, and trending minus catalog.

    Both sides are counted with a partial (map-side) aggregation, so the skewed
    feed shuffles only one row per genre and partition.  Ordered by the gap,
    largest first with NULL gaps first, then by genre name.
    """
    catalog = fact_catalog.groupBy("genre_name").agg(F.count(F.lit(1)).alias("catalog_count"))
    trending = fact_trending.groupBy("genre_name").agg(F.count(F.lit(1)).alias("trending_count"))
    return gap_from_counts(catalog, trending)


def genre_gap_from_staging(fact_catalog: DataFrame, stg_trending: DataFrame,
                           stg_genres: DataFrame) -> DataFrame:
    """``genre_gap`` with the trending side counted by ``fact_trending_rollup``."""
    catalog = fact_catalog.groupBy("genre_name").agg(F.count(F.lit(1)).alias("catalog_count"))
    trending = (fact_trending_rollup(stg_trending, stg_genres, [])
                .select("genre_name", F.col("fact_rows").alias("trending_count")))
    return gap_from_counts(catalog, trending)


def daily_rollup(fact_trending: DataFrame) -> DataFrame:
    """Fact rows folded to one row per day, genre and title.

    Keeps the row count and the sums and counts behind each mean, so day-level
    means, distinct title counts and genre counts can all be derived from it.
    Several snapshots a day collapse here, before the wider shuffles.
    """
    return (fact_trending
            .groupBy(F.to_date("snapshot_timestamp").alias("snapshot_date"), "genre_name",
                     "movie_id")
            .agg(F.count(F.lit(1)).alias("fact_rows"),
                 F.sum("popularity").alias("popularity_sum"),
                 F.count("popularity").alias("popularity_n"),
                 F.sum("vote_average").alias("vote_sum"),
                 F.count("vote_average").alias("vote_n")))


def top_genre_by_day(genre_counts: DataFrame, count_col: str = "genre_count") -> DataFrame:
    """The genre with most rows per day; ties go to the smallest name, NULL last.

    A ``min`` over a struct ordered (-count, name is NULL, name) picks the
    winner in a partial aggregation, with no window or sort per day.
    """
    best = F.min(F.struct((-F.col(count_col)).alias("neg"),
                          F.col("genre_name").isNull().alias("is_null"),
                          F.col("genre_name").alias("name")))
    return (genre_counts.groupBy("snapshot_date").agg(best.alias("best"))
            .select("snapshot_date", F.col("best.name").alias("top_genre"),
                    (-F.col("best.neg")).alias("top_genre_count")))


def kpis_from_rollup(rollup: DataFrame) -> DataFrame:
    """Daily KPIs from rows at day x title x genre grain (unordered).

    One pass, no join: a window over each (day, title) marks one of its rows
    so distinct titles become a sum; the rows are folded to day x genre, and
    a last grouping per day yields the means, the title count and the top
    genre.  When the rollup is already clustered by (day, title) the window
    needs no shuffle.
    """
    first = F.row_number().over(Window.partitionBy("snapshot_date", "movie_id")
                                .orderBy(F.asc_nulls_first("genre_name"))) == 1
    per_genre = (rollup.withColumn("_title", first.cast("long"))
                 .groupBy("snapshot_date", "genre_name")
                 .agg(F.sum("fact_rows").alias("genre_count"),
                      F.sum("_title").alias("titles"),
                      F.sum("popularity_sum").alias("popularity_sum"),
                      F.sum("popularity_n").alias("popularity_n"),
                      F.sum("vote_sum").alias("vote_sum"),
                      F.sum("vote_n").alias("vote_n")))
    best = F.min(F.struct((-F.col("genre_count")).alias("neg"),
                          F.col("genre_name").isNull().alias("is_null"),
                          F.col("genre_name").alias("name")))
    return (per_genre.groupBy("snapshot_date")
            .agg(F.sum("titles").alias("trending_title_count"),
                 F.try_divide(F.sum("vote_sum"), F.sum("vote_n")).alias("avg_vote_average"),
                 F.try_divide(F.sum("popularity_sum"), F.sum("popularity_n")).alias("avg_popularity"),
                 best.alias("best"))
            .select("snapshot_date", "trending_title_count", "avg_vote_average", "avg_popularity",
                    F.col("best.name").alias("top_genre"),
                    (-F.col("best.neg")).alias("top_genre_count")))


def daily_kpis_from_staging(stg_trending: DataFrame, stg_genres: DataFrame) -> DataFrame:
    """``daily_kpis`` from the staged feed via ``fact_trending_rollup``; newest day first."""
    rollup = fact_trending_rollup(
        stg_trending, stg_genres,
        [("snapshot_date", F.to_date("snapshot_timestamp")), ("movie_id", F.col("movie_id"))],
        cluster_by=["snapshot_date", "movie_id"])
    return kpis_from_rollup(rollup).orderBy(F.desc_nulls_first("snapshot_date"))


def daily_kpis(fact_trending: DataFrame) -> DataFrame:
    """Per snapshot day: distinct titles, mean rating and popularity, top genre and its count.

    Means run over fact rows (one per title, snapshot and genre).  The fact
    rows are shuffled once, at day x genre x title grain; both the per-day
    statistics and the top genre read that one exchange.  Newest day first.
    """
    return kpis_from_rollup(daily_rollup(fact_trending)).orderBy(F.desc_nulls_first("snapshot_date"))


def dashboard_summary(kpis: DataFrame, gap: DataFrame,
                      loaded_at: dt.datetime | None = None) -> DataFrame:
    """Every daily KPI row next to every genre gap row, stamped with one load time.

    The gap holds one row per genre, a bounded set, so it travels as one array
    in a scalar subquery and is exploded next to each day; no join is planned.
    """
    gap_cols = ["genre_name", "catalog_count", "trending_count", "catalog_share",
                "trending_share", "share_gap"]
    gap_rows = gap.select(F.collect_list(F.struct(*gap_cols))).scalar()
    stamp = F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.current_timestamp()
    return (kpis.select("snapshot_date", "avg_popularity", "avg_vote_average", "top_genre",
                        "top_genre_count", "trending_title_count",
                        F.explode(gap_rows).alias("g"))
            .select("snapshot_date", "avg_popularity", "avg_vote_average", "top_genre",
                    "top_genre_count", "trending_title_count",
                    *[F.col(f"g.{c}").alias(c) for c in gap_cols],
                    stamp.alias("loaded_at")))
