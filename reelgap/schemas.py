"""Schemas of the source tables and of the feed payloads.

Every field is nullable: the raw layer keeps whatever arrived and the
staging models decide what is usable.
"""

from pyspark.sql import types as T

CATALOG_RECORD = T.StructType([
    T.StructField(name, T.StringType()) for name in (
        "show_id", "type", "title", "director", "cast_members", "country", "date_added",
        "release_year", "rating", "duration", "listed_in", "description")
])

RAW_CATALOG = T.StructType([
    T.StructField("show_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("date_added", T.StringType()),
    T.StructField("release_year", T.LongType()),
    T.StructField("rating", T.StringType()),
    T.StructField("duration", T.StringType()),
    T.StructField("listed_in", T.StringType()),
    T.StructField("country", T.StringType()),
])

FEED_COLUMNS = ("movie_id", "title", "release_date", "popularity", "vote_average", "vote_count",
                "genre_ids", "original_language", "snapshot_timestamp")

RAW_TRENDING = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.LongType()),
    T.StructField("genre_ids", T.ArrayType(T.LongType())),
    T.StructField("original_language", T.StringType()),
    T.StructField("snapshot_timestamp", T.TimestampNTZType()),
])

TRENDING_HISTORY = T.StructType(RAW_TRENDING.fields + [T.StructField("snapshot_id", T.StringType())])

RAW_GENRES = T.StructType([
    T.StructField("genre_id", T.LongType()),
    T.StructField("genre_name", T.StringType()),
])

LANGUAGE_COUNTRIES = T.StructType([
    T.StructField("language", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("film_share", T.DoubleType()),
])

LANDED_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# One result of a trending payload.  Dates arrive as text and are parsed
# separately, so a bad date only nulls that field.
TRENDING_RESULT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.LongType()),
    T.StructField("genre_ids", T.ArrayType(T.LongType())),
    T.StructField("original_language", T.StringType()),
])

GENRE_ENTRY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])
