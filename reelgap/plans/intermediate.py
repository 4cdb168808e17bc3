"""Intermediate models: one row per title and genre on each side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def catalog_genres(stg: DataFrame) -> DataFrame:
    """Staged catalog rows with a non-empty genre token, named ``genre_name``."""
    return (stg.where(F.col("listed_in").isNotNull() & (F.col("listed_in") != ""))
            .select("show_id", "title", "type", "release_year", "rating", "duration", "date_added",
                    F.col("listed_in").alias("genre_name"), "country"))


def trending_genres(stg_trending: DataFrame, stg_genres: DataFrame) -> DataFrame:
    """One row per trending row, genre id and matching lookup row.

    An id missing from the lookup keeps one row with a NULL name; an id found
    k times yields k rows.  Spark broadcasts the lookup where its size estimate
    allows; beyond that, adaptive execution splits skewed genres.
    """
    exploded = stg_trending.select(
        "movie_id", "title", "release_date", "popularity", "vote_average", "vote_count",
        "original_language", "snapshot_timestamp", F.explode("genre_ids").alias("genre_id"))
    joined = exploded.join(stg_genres, "genre_id", "left")
    return joined.select("movie_id", "title", "release_date", "popularity", "vote_average",
                         "vote_count", "original_language", "snapshot_timestamp", "genre_id",
                         "genre_name")
