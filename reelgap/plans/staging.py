"""Staging models: typed, cleaned rows from the raw tables.

Cleaning means trimming U+0020 spaces and turning the empty string into NULL.
Nothing here deduplicates: repeated records and repeated lookup rows are kept,
because the downstream counts are defined over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgap.functions.text import clean, parse_long_date, split_tokens, strict_long, strip_unit


def stg_catalog(raw_catalog: DataFrame) -> DataFrame:
    """One row per kept movie record, per genre token and per country token.

    Kept: trimmed type exactly 'Movie' with a non-NULL cleaned id and title.
    The movie filter runs before the duration cast, so only kept records can
    fail it; a kept duration that is not an integer fails the job.
    """
    kept = (raw_catalog
            .select(clean("show_id").alias("show_id"),
                    F.trim("type").alias("type"),
                    clean("title").alias("title"),
                    clean("date_added").alias("date_added"),
                    F.col("release_year"),
                    clean("rating").alias("rating"),
                    clean("duration").alias("duration"),
                    clean("listed_in").alias("listed_in"),
                    F.coalesce(clean("country"), F.lit("Unknown")).alias("country"))
            .where((F.col("type") == "Movie") & F.col("show_id").isNotNull()
                   & F.col("title").isNotNull()))
    typed = kept.select(
        "show_id", "type", "title",
        parse_long_date("date_added").alias("date_added"),
        "release_year", "rating",
        strict_long(strip_unit("duration", " min"), "duration").alias("duration"),
        "listed_in", "country")
    by_genre = typed.withColumn("listed_in", F.explode(split_tokens("listed_in")))
    by_country = by_genre.withColumn("country", F.explode(split_tokens("country")))
    return by_country.select(
        "show_id", "type", "title", "date_added", "release_year", "rating", "duration",
        F.trim("listed_in").alias("listed_in"), F.trim("country").alias("country"))


def stg_trending(raw_trending: DataFrame) -> DataFrame:
    """Trending rows with a feed id and a non-blank title; title and language cleaned."""
    return (raw_trending
            .select(F.col("movie_id"), clean("title").alias("title"), "release_date", "popularity",
                    "vote_average", "vote_count", "genre_ids",
                    clean("original_language").alias("original_language"), "snapshot_timestamp")
            .where(F.col("movie_id").isNotNull() & F.col("title").isNotNull()))


def stg_genres(raw_genres: DataFrame) -> DataFrame:
    """Genre lookup rows with an id and a non-blank name; repeats are kept."""
    return (raw_genres
            .select("genre_id", clean("genre_name").alias("genre_name"))
            .where(F.col("genre_id").isNotNull() & F.col("genre_name").isNotNull()))
