"""What genres do over time and together: rules, lasting shifts of share, and how long titles keep trending."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgap.functions.text import recode
from reelgap.functions.vocab import TRENDING_GENRE_MAP


def genre_baskets(stg_trending: DataFrame, stg_genres: DataFrame) -> DataFrame:
    """``movie_id, genres``: each distinct set of genre names that a title had at a snapshot.

    Snapshots are folded to the distinct id lists of each title before the ids
    are looked up, so a title in every snapshot costs no more than another.
    """
    ids = F.array_sort(F.array_distinct(F.flatten(F.collect_set("genre_ids"))))
    lists = stg_trending.groupBy("movie_id", "snapshot_timestamp").agg(ids.alias("ids")).select("movie_id", "ids").distinct()
    named = lists.withColumn("genre_id", F.explode("ids")).join(stg_genres, "genre_id").where("genre_name is not null")
    return (named.groupBy("movie_id", "ids").agg(F.array_sort(F.collect_set(recode("genre_name", TRENDING_GENRE_MAP))).alias("genres"))
            .select("movie_id", "genres").distinct())


def genre_rules(baskets: DataFrame, min_support: float = 0.002, min_confidence: float = 0.1) -> DataFrame:
    """Rules "titles with these genres often have that one, too", with support, confidence and lift.

    FP-growth finds the sets of genres that are frequent together.  Every part
    of a frequent set is frequent as well, so the counts behind a rule are all
    among them, and two joins of that small table give the rules.
    """
    baskets = baskets.checkpoint(eager=True)
    total = baskets.count()
    # a little below the limit, which is then applied to whole counts
    growth = FPGrowth(itemsCol="genres", minSupport=min_support * (1 - 1e-9), minConfidence=1.0)
    sets = (growth.fit(baskets).freqItemsets.select(F.array_sort("items").alias("items"), "freq")
            .where(F.col("freq") / F.lit(total) >= min_support).checkpoint(eager=True))
    split = sets.where(F.size("items") > 1).select("items", F.col("freq").alias("baskets"), F.explode("items").alias("consequent")) \
        .select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "baskets")
    before = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("with_antecedent"))
    after = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("with_consequent"))
    confidence = F.col("baskets") / F.col("with_antecedent")
    return (split.join(before, "antecedent").join(after, "consequent").where(confidence >= min_confidence)
            .select("antecedent", "consequent", "baskets", (F.col("baskets") / F.lit(total)).alias("support"),
                    confidence.alias("confidence"), (confidence / (F.col("with_consequent") / F.lit(total))).alias("lift")))


def genre_trending_survival(streaks: DataFrame, title_genres: DataFrame, last_day) -> DataFrame:
    """Kaplan-Meier estimate, per genre, of how likely a run of trending days lasts longer than a length.

    ``title_genres`` has the distinct genres of each title; ``last_day`` is a
    column with the feed's latest day.  Runs that reach it may still go on: they
    count among those at risk, but not among the ended.  Runs are folded to one
    row per genre and length, so the windows see at most one row per day of history.
    """
    ended = F.col("streak_end") < last_day
    lengths = (streaks.select("movie_id", "streak_days", ended.alias("ended")).join(title_genres, "movie_id")
               .groupBy("genre_name", "streak_days")
               .agg(F.count(F.lit(1)).alias("streaks"), F.count_if("ended").alias("ended")))
    order = Window.partitionBy("genre_name").orderBy("streak_days")
    at_risk = F.sum("streaks").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    kept = lengths.withColumn("at_risk", at_risk).where("ended > 0")
    return kept.select("genre_name", "streak_days", "at_risk", "ended",
                       F.product(1 - F.col("ended") / F.col("at_risk")).over(
                           order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("survival"))


def best_cuts(series: np.ndarray, shortest: int) -> list[int]:
    """Where to cut a series into runs of at least ``shortest`` entries with the least total cost.

    The cost is the squared deviation from each run's mean plus, for each cut,
    three times the series' variance times the logarithm of its length.  Equal
    costs go to fewer, then to earlier cuts.
    """
    n = len(series)
    centred = series - series.mean()
    price = 3 * (centred ** 2).mean() * math.log(n) if n else 0.0
    sums, squares = np.concatenate([[0], centred.cumsum()]), np.concatenate([[0], (centred ** 2).cumsum()])
    if n < 2 * shortest or np.ptp(series) == 0:
        return []
    margin = 1e-12 * squares[-1]
    cost, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    for end in range(shortest, n + 1):
        starts = np.array([0, *range(shortest, end - shortest + 1)])
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = spread + np.where(starts > 0, cost[starts] + price, 0)
        ways = [cuts[start] + (int(start),) if start else () for start in starts[total <= total.min() + margin]]
        cuts[end] = min(ways, key=lambda way: (len(way), way))
        cost[end] = total.min()
    return list(cuts[n])


def genre_share_shifts(genre_daily: DataFrame, shortest: int = 28) -> DataFrame:
    """Days on which a genre's share of the trending rows moved to another level and stayed there.

    The series are built from one row per day and genre.  Each is cut by one
    task; it holds one number per day of history, however large the feed is.
    """
    totals = genre_daily.groupBy("snapshot_date").agg(F.sum("genre_count").alias("total"))
    days = totals.select(F.array_sort(F.collect_list(F.struct("snapshot_date", "total")))).scalar()
    series = genre_daily.groupBy("genre_name").agg(F.collect_list(F.struct("snapshot_date", "genre_count")).alias("counts"))

    def run(batches):
        for batch in batches:
            found = []
            for genre, counts, dates in zip(batch["genre_name"], batch["counts"], batch["days"]):
                own = {c["snapshot_date"]: c["genre_count"] for c in counts}
                shares = np.array([own.get(d["snapshot_date"], 0) / d["total"] for d in dates])
                edges = [0, *best_cuts(shares, shortest), len(shares)]
                found += [(genre, dates[at]["snapshot_date"], shares[a:at].mean(), shares[at:b].mean())
                          for a, at, b in zip(edges, edges[1:-1], edges[2:])]
            yield pd.DataFrame(found, columns=["genre_name", "shift_date", "share_before", "share_after"])

    return series.withColumn("days", days).mapInPandas(run, "genre_name string, shift_date date, share_before double, share_after double")
