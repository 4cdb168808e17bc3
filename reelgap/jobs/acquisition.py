"""Which titles to add to the catalog first, so that its genre mix follows the trending mix.

Titles with the same genres change the mix alike.  Every step therefore compares
genre sets, of which there are few, and takes the next title of the best one.  The
distance is kept as whole numbers, so that equally good steps compare as equal.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgap.session import new_run_folder

STEPS_AT_ONCE = 100_000
TITLES_AT_ONCE = 1_000
STEP = "step bigint, genres array<string>, place bigint, distance double"


def plan_steps(counts: dict[str | None, tuple[int, int]], titles: dict[tuple[str, ...], int], order_key):
    """Yield ``(step, genres, place, distance)``: each step takes the ``place``-th title of a genre set.

    ``counts`` has catalog and trending rows per genre, ``titles`` the number of
    titles per genre set.  Of equally good sets, the one whose next title has the
    smallest ``order_key(genres, place)`` goes first.

    With a catalog of ``size`` rows, ``size ** 2`` times the distance changes by a
    whole number that is a sum over the added title's genres.  These numbers are
    kept for all genre sets at once, and a step adds the same amounts to them
    that it adds to its genres.  Only the best sets of every length are compared
    as fractions.
    """
    catalog = {genre: c for genre, (c, _) in counts.items()}
    trend = {genre: t for genre, (_, t) in counts.items()}
    size, total = sum(catalog.values()), sum(trend.values())
    if not size or not total:
        return
    squares = sum(c * c for c in catalog.values())
    products = sum(c * trend[genre] for genre, c in catalog.items())
    trend_squares = sum(t * t for t in trend.values())
    sets = sorted(titles, key=len)
    longest, rows = max(map(len, sets), default=0), sum(len(genres) * n for genres, n in titles.items())
    largest = 2 * longest * total * (2 * max(catalog.values()) + size + 2 * rows + longest + 1)
    number = np.int64 if largest < 1 << 62 else object  # Python's whole numbers are slower, but have no limit
    trends = np.array([sum(trend[g] for g in genres) for genres in sets], number)
    gains = np.array([sum(total * (2 * catalog[g] + 1) - 2 * (size + len(genres)) * trend[g] for g in genres)
                      for genres in sets], number)
    with_genre = {genre: np.array([2 * total * (genre in genres) for genres in sets], number) for genre in counts}
    lengths = np.array([len(genres) for genres in sets])
    bounds = [(k, *np.searchsorted(lengths, [k, k + 1]).tolist()) for k in sorted(set(lengths.tolist()))]
    taken, step = dict.fromkeys(titles, 0), 0

    # all but the constant part of the distance, as top / size ** 2
    least, least_size = total * squares - 2 * size * products, size
    while True:
        best = []
        for k, start, stop in bounds:
            if start == stop:
                continue
            part, new_size = gains[start:stop], size + k
            gain = part.min()
            top = total * squares - 2 * new_size * products + int(gain)
            change = top * least_size ** 2 - least * new_size ** 2
            if change < 0:
                best, least, least_size = [], top, new_size
            if change < 0 or change == 0 and best:
                best += (start + np.flatnonzero(part == gain)).tolist()
        if not best:
            return
        at = best[0] if len(best) == 1 else min(best, key=lambda i: order_key(sets[i], taken[sets[i]] + 1))
        chosen = sets[at]
        size += len(chosen)
        squares += sum(2 * catalog[g] + 1 for g in chosen)
        products += sum(trend[g] for g in chosen)
        least, least_size = total * squares - 2 * size * products, size
        gains -= 2 * len(chosen) * trends
        for genre in chosen:
            catalog[genre] += 1
            gains += with_genre[genre]
        taken[chosen] += 1
        step += 1
        distance = total ** 2 * squares - 2 * total * size * products + size ** 2 * trend_squares
        yield step, list(chosen), taken[chosen], distance / (total * size) ** 2
        if taken[chosen] == titles[chosen]:
            del sets[at]
            trends, gains = np.delete(trends, at), np.delete(gains, at)
            with_genre = {genre: np.delete(own, at) for genre, own in with_genre.items()}
            bounds = [(k, start - (start > at), stop - (stop > at)) for k, start, stop in bounds]


def _with_places(titles: DataFrame) -> DataFrame:
    """Number the titles of each genre set, most popular first.

    Titles are sorted over the cluster, so that a genre set of very many titles
    is numbered in several tasks.
    """
    order = [F.desc_nulls_last("peak_popularity"), F.asc("movie_id")]
    dealt = (titles.repartitionByRange(F.asc("genres"), *order)
             .withColumn("part", F.spark_partition_id()).checkpoint(eager=True))
    earlier = Window.partitionBy("genres").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("genres", "part").count().select(
        "genres", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("part", "genres").orderBy(*order))
    return (dealt.withColumn("place", inside).join(before, ["genres", "part"])
            .select("genres", "movie_id", "peak_popularity", (F.col("place") + F.col("before")).alias("place")))


def catalog_acquisition_plan(missing: DataFrame, title_genres: DataFrame, genre_gap: DataFrame) -> DataFrame:
    """``step, movie_id, distance``: the titles to add, in order, and how far the two mixes are apart after each.

    ``missing`` has the titles to choose from with their peak popularity.  Each
    step adds the title that brings the catalog's genre shares closest to the
    trending ones; of equally good titles the more popular one goes first, then
    the smaller id.  The plan ends when no title brings them closer.  Titles
    without genres are never added, and without catalog or trending rows there
    is no plan.

    The driver holds one count per genre and genre set.  Steps are written in
    parts of bounded size, and titles are looked up there only where different
    genre sets are equally good.
    """
    spark = missing.sparkSession
    genres = (title_genres.where("genre_name is not null").groupBy("movie_id")
              .agg(F.array_sort(F.collect_set("genre_name")).alias("genres")))
    titles = _with_places(missing.select("movie_id", "peak_popularity").join(genres, "movie_id")).checkpoint(eager=True)

    @cache
    def keys(own: tuple[str, ...], part: int) -> list[tuple]:
        places = F.col("place").between(part * TITLES_AT_ONCE + 1, (part + 1) * TITLES_AT_ONCE)
        rows = titles.where((F.col("genres") == F.array(*map(F.lit, own))) & places).orderBy("place").collect()
        return [(r["peak_popularity"] is None, -(r["peak_popularity"] or 0), r["movie_id"]) for r in rows]

    def order_key(own: tuple[str, ...], place: int) -> tuple:
        return keys(own, (place - 1) // TITLES_AT_ONCE)[(place - 1) % TITLES_AT_ONCE]

    counts = {r["genre_name"]: (r["catalog_count"], r["trending_count"]) for r in genre_gap.collect()}
    sizes = {tuple(r["genres"]): r["count"] for r in titles.groupBy("genres").count().collect()}
    folder, steps = new_run_folder(spark, "acquisition-steps"), []
    spark.createDataFrame([], STEP).write.parquet(folder)
    for step in plan_steps(counts, sizes, order_key):
        steps.append(step)
        if len(steps) == STEPS_AT_ONCE:
            spark.createDataFrame(steps, STEP).write.mode("append").parquet(folder)
            steps = []
    if steps:
        spark.createDataFrame(steps, STEP).write.mode("append").parquet(folder)
    return (spark.read.schema(STEP).parquet(folder).join(titles, ["genres", "place"])
            .select("step", "movie_id", "distance"))
