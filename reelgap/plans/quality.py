"""Data-quality audits of the loaded tables.

Each audit is one or two aggregations with partial (map-side) combining, so
its cost is a single pass over the table whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgap.functions.text import clean
from reelgap.session import shuffle_partitions


def missing_key(df: DataFrame, keys: tuple[str, ...] = ("show_id", "title")):
    cond = None
    for k in keys:
        cond = F.col(k).isNull() if cond is None else cond | F.col(k).isNull()
    return cond


def load_audit(raw_catalog: DataFrame) -> DataFrame:
    """Loaded records and those missing an id or a title (blank is not missing)."""
    return raw_catalog.agg(F.count(F.lit(1)).alias("total_rows"),
                           F.count_if(missing_key(raw_catalog)).alias("missing_key_rows"))


def rows_missing_keys(raw_catalog: DataFrame) -> DataFrame:
    """Loaded catalog records whose id or title is NULL, as loaded."""
    return raw_catalog.where(missing_key(raw_catalog))


def _blank_title(title):
    return title.isNotNull() & (F.trim(title) == "")


def trending_load_audit(history: DataFrame) -> DataFrame:
    """One row: total rows, missing keys, blank titles, exact repeats and snapshots.

    The history is grouped once over all its columns (map-side combining folds
    replayed snapshots early); every figure is then a sum over those groups.
    """
    grouped = history.groupBy(*history.columns).agg(F.count(F.lit(1)).alias("n"))
    return grouped.agg(
        F.sum("n").alias("total_rows"),
        F.sum(F.when(F.col("movie_id").isNull() | F.col("title").isNull(), F.col("n"))
              .otherwise(0)).alias("missing_key_rows"),
        F.sum(F.when(_blank_title(F.col("title")), F.col("n")).otherwise(0))
        .alias("blank_title_rows"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.count_distinct("snapshot_id").alias("snapshots"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
               ("total_rows", "missing_key_rows", "blank_title_rows", "repeated_rows",
                "snapshots")])


def snapshot_quality_report(history: DataFrame, genre_list: DataFrame) -> DataFrame:
    """Per snapshot: rows, distinct rows and counts of each defect, repeats weighed in.

    Rows are sorted inside their snapshot, where an exact repeat follows its
    equal.  Genre references that the lookup cannot name are counted apart, so
    that no row of the history has to meet the lookup by its genre list, which
    many rows share.
    """
    known = (genre_list.where(F.col("genre_id").isNotNull()
                              & (F.trim(F.coalesce("genre_name", F.lit(""))) != ""))
             .select("genre_id").distinct())
    unknown = (history.select(F.col("snapshot_id").alias("id"), F.explode("genre_ids").alias("genre_id"))
               .join(known, "genre_id", "left_anti")
               .groupBy("id").agg(F.count(F.lit(1)).alias("unknown")))
    row = F.struct(*history.columns)
    before = F.lag(row).over(Window.partitionBy("snapshot_id").orderBy(*history.columns))
    rows = (history.repartition(shuffle_partitions(history.sparkSession), "snapshot_id")
            .withColumn("_repeat", row.eqNullSafe(before)))
    report = rows.groupBy("snapshot_id").agg(
        F.min("snapshot_timestamp").alias("first_taken"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("_repeat")).alias("distinct_rows"),
        F.count_if(F.col("movie_id").isNull()).alias("null_id_rows"),
        F.count_if(F.col("title").isNull() | (F.trim("title") == "")).alias("blank_title_rows"),
        F.count_if(F.col("genre_ids").isNull() | (F.size("genre_ids") == 0)).alias("no_genre_rows"),
        F.count_if(F.col("popularity").isNull()).alias("null_popularity_rows"))
    return report.join(unknown, F.col("snapshot_id").eqNullSafe(F.col("id")), "left").select(
        "snapshot_id", "first_taken", "rows", "distinct_rows", "null_id_rows", "blank_title_rows", "no_genre_rows",
        F.coalesce("unknown", F.lit(0)).alias("unknown_genre_refs"), "null_popularity_rows")


def genre_lookup_conflicts(genre_list: DataFrame) -> DataFrame:
    """Genre ids loaded more than once or with other than exactly one distinct name."""
    name = clean("genre_name")
    return (genre_list.where(F.col("genre_id").isNotNull())
            .groupBy("genre_id")
            .agg(F.count(F.lit(1)).alias("load_rows"),
                 F.array_sort(F.collect_set(name)).alias("names"))
            .withColumn("distinct_names", F.size("names").cast("long"))
            .where((F.col("load_rows") > 1) | (F.col("distinct_names") != 1))
            .select("genre_id", "load_rows", "distinct_names", "names"))


def unknown_genre_ids(stg_trending: DataFrame, stg_genres: DataFrame) -> DataFrame:
    """Feed genre ids the lookup cannot name, with occurrences, titles and first/last seen.

    The feed is folded to (title, genre id list) first, keeping the row count
    and the first and last snapshot time, so the explode and the anti-join
    see one row per title and list rather than one per snapshot.
    """
    per_list = (stg_trending.groupBy("movie_id", "genre_ids")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.min("snapshot_timestamp").alias("first_seen"),
                     F.max("snapshot_timestamp").alias("last_seen")))
    refs = (per_list.select("movie_id", "n", "first_seen", "last_seen",
                            F.explode("genre_ids").alias("genre_id"))
            .where(F.col("genre_id").isNotNull()))
    known = stg_genres.select("genre_id").distinct()
    return (refs.join(known, "genre_id", "left_anti")
            .groupBy("genre_id")
            .agg(F.sum("n").alias("occurrences"),
                 F.count_distinct("movie_id").alias("distinct_titles"),
                 F.min("first_seen").alias("first_seen"),
                 F.max("last_seen").alias("last_seen")))


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows, unchanged and in no stated order: a quick look after a load.

    ``limit`` stops the scan once ``n`` rows are found, so the cost does not
    grow with the table.
    """
    return df.limit(n)
