"""Linking trending titles to catalog movies by release year and nearly equal title.

Two titles may differ by a tenth of the longer one's length.  A title cut into
one part more than the edits allowed keeps at least one part unchanged, moved
by no more places than there are edits.  Catalog titles are therefore looked up
by their parts, and only titles that share one are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgap.functions.text import normalize_title

KEY = ["release_year", "length", "edits", "part", "piece"]


def _parts(length: Column, edits: Column) -> Column:
    """Number, start and size of each of the ``edits`` + 1 parts of a title."""
    cut = lambda part: F.floor(part * length / (edits + 1)).cast("int")
    return F.transform(F.sequence(F.lit(0), edits), lambda part: F.struct(
        part.alias("part"), cut(part).alias("start"), (cut(part + 1) - cut(part)).alias("size")))


def _catalog_pieces(titles: DataFrame) -> DataFrame:
    """Every part of each catalog title, for each number of edits that a partner's length can allow."""
    length = F.char_length("title")
    allowed = F.sequence(F.floor(length / 10).cast("int"), F.floor((length / 9 * 10 + 1) / 10).cast("int"))
    return (titles.select("title", "release_year", length.alias("length"), F.explode(allowed).alias("edits"))
            .select("*", F.inline(_parts(F.col("length"), F.col("edits"))))
            .withColumn("piece", F.substring("title", F.col("start") + 1, F.col("size")))
            .select(F.col("title").alias("catalog_title"), *KEY))


def _feed_pieces(titles: DataFrame) -> DataFrame:
    """Every piece of a trending title that a catalog title's part can have moved to."""
    own = F.char_length("title")
    lengths = F.sequence(F.ceil(own * 9 / 10).cast("int"), F.floor(own * 10 / 9 + 1).cast("int"))
    partners = (titles.select("title", "year", own.alias("own"), F.explode(lengths).alias("length"))
                .withColumn("edits", F.floor(F.greatest("own", "length") / 10).cast("int"))
                .where(F.abs(F.col("own") - F.col("length")) <= F.col("edits"))
                .select("*", F.inline(_parts(F.col("length"), F.col("edits")))))
    first = F.greatest(F.col("start") - F.col("edits"), F.lit(0))
    last = F.least(F.col("start") + F.col("edits"), F.col("own") - F.col("size"))
    return (partners.where(first <= last).withColumn("at", F.explode(F.sequence(first, last)))
            .withColumn("piece", F.substring("title", F.col("at") + 1, F.col("size")))
            .withColumn("release_year", F.explode(F.array(*[F.col("year") + d for d in (-1, 0, 1)])))
            .select("title", "year", *KEY).distinct())


def trending_catalog_links(stg_trending: DataFrame, stg_catalog: DataFrame) -> DataFrame:
    """The catalog movie each trending title most likely is.

    Release years may differ by one.  The best match has the smallest title
    distance, then year difference, then show id; titles without a match have
    no row.
    """
    feed = (stg_trending.where("release_date is not null")
            .select("movie_id", "title", F.year("release_date").cast("long").alias("year")).distinct()
            .withColumn("title", normalize_title("title")).where("title != ''").distinct().checkpoint(eager=True))
    catalog = (stg_catalog.where("release_year is not null").select("show_id", "title", "release_year").distinct()
               .withColumn("title", normalize_title("title")).where("title != ''")
               .groupBy("title", "release_year").agg(F.min("show_id").alias("show_id")).checkpoint(eager=True))
    close = (_feed_pieces(feed.select("title", "year").distinct()).join(_catalog_pieces(catalog), KEY)
             .select("title", "year", "catalog_title", "release_year", "edits").distinct()
             .withColumn("title_distance", F.levenshtein("title", "catalog_title"))
             .where(F.col("title_distance") <= F.col("edits")))
    matched = close.join(catalog.withColumnRenamed("title", "catalog_title"), ["catalog_title", "release_year"])
    best = F.min(F.struct("title_distance", F.abs(F.col("year") - F.col("release_year")).cast("int")
                          .alias("year_difference"), "show_id"))
    per_title = matched.groupBy("title", "year").agg(best.alias("best"))
    return (feed.join(per_title, ["title", "year"]).groupBy("movie_id").agg(F.min("best").alias("best"))
            .select("movie_id", "best.show_id", "best.title_distance", "best.year_difference"))
