"""Reports on the catalog side, and the catalog set against trending titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgap.functions.text import clean, normalize_title, recode
from reelgap.functions.vocab import CATALOG_GENRE_MAP
from reelgap.operators.shares import count_gap


def _decade(year) -> F.Column:
    return year - year % 10


def catalog_genre_by_country(catalog_genres: DataFrame) -> DataFrame:
    """Catalog rows and distinct movies per country token and shared-vocabulary genre."""
    return (catalog_genres
            .select("country", recode("genre_name", CATALOG_GENRE_MAP).alias("genre_name"),
                    "show_id")
            .groupBy("country", "genre_name")
            .agg(F.count(F.lit(1)).alias("catalog_rows"),
                 F.count_distinct("show_id").alias("distinct_titles")))


def catalog_additions_by_month(stg_catalog: DataFrame) -> DataFrame:
    """Distinct movies added per calendar month of ``date_added``."""
    return (stg_catalog.where(F.col("date_added").isNotNull())
            .groupBy(F.trunc("date_added", "month").alias("month"))
            .agg(F.count_distinct("show_id").alias("titles_added")))


def catalog_release_decade_mix(fact_catalog: DataFrame) -> DataFrame:
    """Fact rows per release decade and genre, with the genre's share of its decade.

    The share's denominator is a window over the aggregated rows of one
    decade, a handful of genres, not over the facts.
    """
    counts = (fact_catalog
              .groupBy(_decade(F.col("release_year")).alias("decade"), "genre_name")
              .agg(F.count(F.lit(1)).alias("catalog_rows")))
    decade_total = F.sum("catalog_rows").over(Window.partitionBy("decade"))
    return counts.withColumn("decade_share", F.col("catalog_rows") / decade_total)


def catalog_duration_by_genre(catalog_genres: DataFrame) -> DataFrame:
    """Per genre: distinct movies and min, max and mean minutes over distinct (movie, duration).

    Deduplicating (genre, movie, duration) first removes the country fan-out,
    so a movie from three countries weighs once.
    """
    pairs = (catalog_genres
             .select(recode("genre_name", CATALOG_GENRE_MAP).alias("genre_name"), "show_id",
                     "duration")
             .distinct())
    return pairs.groupBy("genre_name").agg(
        F.count_distinct("show_id").alias("distinct_titles"),
        F.min("duration").alias("min_minutes"),
        F.max("duration").alias("max_minutes"),
        F.avg("duration").alias("avg_minutes"))


def catalog_rating_mix(stg_catalog: DataFrame) -> DataFrame:
    """Distinct movies per content rating and their share of all distinct movies."""
    total = stg_catalog.select(F.count_distinct("show_id")).scalar()
    return (stg_catalog.groupBy("rating")
            .agg(F.count_distinct("show_id").alias("titles"))
            .withColumn("title_share", F.try_divide(F.col("titles").cast("double"), total)))


def release_decade_gap(stg_catalog: DataFrame, stg_trending: DataFrame) -> DataFrame:
    """Share of distinct titles per release decade on each side, and the gap."""
    catalog = (stg_catalog.where(F.col("release_year").isNotNull())
               .groupBy(_decade(F.col("release_year")).alias("decade"))
               .agg(F.count_distinct("show_id").alias("catalog_titles")))
    year = F.year("release_date").cast("long")
    trending = (stg_trending.where(F.col("release_date").isNotNull())
                .groupBy(_decade(year).alias("decade"))
                .agg(F.count_distinct("movie_id").alias("trending_titles")))
    return count_gap(catalog, trending, "decade", "catalog_titles", "trending_titles",
                     "catalog_share", "trending_share")


def trending_in_catalog(stg_trending: DataFrame, stg_catalog: DataFrame) -> DataFrame:
    """Pairs of feed and catalog titles whose normalised title texts are equal.

    Titles are normalised once per distinct (id, title) pair, not per row, so
    the Python normaliser sees a small fraction of the feed.
    """
    feed = (stg_trending.select("movie_id", "title").distinct()
            .select("movie_id", normalize_title("title").alias("norm_title"))
            .where(F.col("norm_title") != ""))
    catalog = (stg_catalog.select("show_id", "title").distinct()
               .select("show_id", normalize_title("title").alias("norm_title"))
               .where(F.col("norm_title") != ""))
    return (feed.join(catalog, "norm_title")
            .select("movie_id", "show_id", "norm_title").distinct())


def unmapped_catalog_labels(catalog_genres: DataFrame, fact_trending: DataFrame) -> DataFrame:
    """Catalog labels outside the vocabulary map, their weight, and whether the feed uses them."""
    labels = (catalog_genres.where(~F.col("genre_name").isin(list(CATALOG_GENRE_MAP)))
              .groupBy("genre_name")
              .agg(F.count(F.lit(1)).alias("catalog_rows"),
                   F.count_distinct("show_id").alias("distinct_titles")))
    feed_names = (fact_trending.where(F.col("genre_name").isNotNull())
                  .select("genre_name").distinct().withColumn("seen", F.lit(True)))
    # both sides are per-genre aggregates; adaptive execution broadcasts the
    # smaller one at run time, with no second pass to size it up front
    return (labels.join(feed_names, "genre_name", "left")
            .select("genre_name", "catalog_rows", "distinct_titles",
                    F.coalesce("seen", F.lit(False)).alias("in_trending")))


def catalog_duplicate_ids(catalog_records: DataFrame) -> DataFrame:
    """Ids (trimmed) held by more than one catalog record, and how many distinct records."""
    record = F.struct(*[F.col(c) for c in catalog_records.columns])
    return (catalog_records
            .select(F.trim("show_id").alias("show_id"), record.alias("record"))
            .where(F.col("show_id").isNotNull() & (F.col("show_id") != ""))
            .groupBy("show_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("record").alias("distinct_records"))
            .where(F.col("records") > 1))


def catalog_coverage_daily(stg_trending: DataFrame, stg_catalog: DataFrame) -> DataFrame:
    """Per snapshot day: trending titles, how many the catalog carries, and that share.

    A trending title counts as carried when ``trending_in_catalog`` matches it
    to some catalog movie.  The matched ids are derived data, so their size is
    not checked up front (that would compute them twice); adaptive execution
    measures the shuffled side at run time and switches to a broadcast join
    only when it is small.
    """
    matched = (trending_in_catalog(stg_trending, stg_catalog).select("movie_id").distinct()
               .withColumn("carried", F.lit(True)))
    title_days = stg_trending.select(F.to_date("snapshot_timestamp").alias("snapshot_date"),
                                     "movie_id").distinct()
    return (title_days.join(matched, "movie_id", "left")
            .groupBy("snapshot_date")
            .agg(F.count(F.lit(1)).alias("trending_titles"),
                 F.count_if(F.coalesce("carried", F.lit(False))).alias("catalog_titles"))
            .withColumn("coverage", F.col("catalog_titles") / F.col("trending_titles")))


def catalog_country_gap(stg_catalog: DataFrame, stg_trending: DataFrame, language_countries: DataFrame) -> DataFrame:
    """Share of catalog titles per production country against trending titles by their language's countries.

    A trending title counts in each country by the share of its language's
    films made there; one whose languages the lookup does not know counts as
    'Unknown'.  Titles are counted per language before the lookup is joined.
    """
    lookup = (language_countries
              .select(clean("language").alias("original_language"), clean("country").alias("country"), "film_share")
              .dropna().groupBy("original_language", "country").agg(F.max("film_share").alias("film_share")))
    known = lookup.select("original_language", F.lit(1).alias("known")).distinct()
    titles = stg_trending.select("movie_id", "original_language").distinct()
    by_country = (titles.groupBy("original_language").agg(F.count(F.lit(1)).alias("n")).join(lookup, "original_language")
                  .select("country", (F.col("n") * F.col("film_share")).alias("n")))
    unknown = (titles.join(known, "original_language", "left").groupBy("movie_id").agg(F.max("known").alias("known"))
               .where("known is null").agg(F.count(F.lit(1)).cast("double").alias("n")).where("n > 0")
               .select(F.lit("Unknown").alias("country"), "n"))
    trending = by_country.unionByName(unknown).groupBy("country").agg(F.sum("n").alias("trending_titles"))
    catalog = stg_catalog.groupBy("country").agg(F.count_distinct("show_id").alias("catalog_titles"))
    everything = Window.partitionBy()
    share = lambda c: F.try_divide(F.col(c).cast("double"), F.sum(c).over(everything))
    return (catalog.join(trending, "country", "full").fillna(0, ["catalog_titles", "trending_titles"])
            .select("country", "catalog_titles", "trending_titles", share("catalog_titles").alias("catalog_share"),
                    share("trending_titles").alias("trending_share"))
            .withColumn("share_gap", F.col("trending_share") - F.col("catalog_share")))


def catalog_missing_titles(title_summary: DataFrame, matches: DataFrame, title_genres: DataFrame,
                           genre_gap: DataFrame) -> DataFrame:
    """Trending titles the catalog lacks, with their most undersupplied genre.

    ``title_genres`` has each title's genre names, ``matches`` the titles found
    in the catalog.  Of genres with equal gaps the smallest name counts.
    """
    gaps = genre_gap.where("genre_name is not null and share_gap is not null").select("genre_name", "share_gap")
    worst = (title_genres.join(gaps, "genre_name").groupBy("movie_id")
             .agg(F.min(F.struct((-F.col("share_gap")).alias("order"), "genre_name", "share_gap")).alias("worst")))
    return (title_summary.join(matches.select("movie_id").distinct(), "movie_id", "left_anti")
            .join(worst, "movie_id", "left")
            .select("movie_id", F.col("latest_title").alias("title"), "days_trending", "peak_popularity",
                    F.col("worst.genre_name").alias("gap_genre"), "worst.share_gap"))
