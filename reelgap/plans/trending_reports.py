"""Time-series reports on the trending feed.

Skew note: one title sits in every snapshot.  Every per-title window below
runs after the rows are folded to one per title and day, so the hot title's
window holds at most one row per calendar day of history, never its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgap.functions.text import recode
from reelgap.functions.vocab import TRENDING_GENRE_MAP
from reelgap.operators.sequence import previous_key
from reelgap.operators.shares import count_gap
from reelgap.plans.marts import fact_trending_rollup, kpis_from_rollup


def _day() -> F.Column:
    """Calendar date of the snapshot time (no zone shift: the time is local)."""
    return F.to_date("snapshot_timestamp")


def genre_daily_counts(day_title_rollup: DataFrame) -> DataFrame:
    """Fact rows and distinct titles per day and genre (NULL genre a group).

    Input: ``fact_trending`` folded to day x title x genre (``Models.trending_rollup``);
    each of its rows is one distinct title of that day and genre.
    """
    return (day_title_rollup.groupBy("snapshot_date", "genre_name")
            .agg(F.sum("fact_rows").alias("genre_count"),
                 F.count(F.lit(1)).alias("distinct_titles")))


def top_genres_per_day(genre_daily: DataFrame, k: int = 3) -> DataFrame:
    """Genres ranked within each day by rows; ranks up to ``k``, ties kept."""
    rank = F.rank().over(Window.partitionBy("snapshot_date").orderBy(F.desc("genre_count")))
    return (genre_daily.select("snapshot_date", "genre_name", "genre_count",
                               rank.alias("genre_rank"))
            .where(F.col("genre_rank") <= k))


def daily_title_peaks(stg_trending: DataFrame) -> DataFrame:
    """Largest non-NULL popularity per title and day; days with none are left out."""
    return (stg_trending.where(F.col("popularity").isNotNull())
            .groupBy("movie_id", _day().alias("snapshot_date"))
            .agg(F.max("popularity").alias("peak_popularity")))


def top_titles_per_day(stg_trending: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most popular titles per day by peak popularity, ties kept.

    A rank filter on a window lets Spark keep only each task's local top
    ``k`` per day before the shuffle.
    """
    rank = F.rank().over(Window.partitionBy("snapshot_date").orderBy(F.desc("peak_popularity")))
    return (daily_title_peaks(stg_trending)
            .select("snapshot_date", "movie_id", "peak_popularity", rank.alias("popularity_rank"))
            .where(F.col("popularity_rank") <= k))


def title_trend_summary(stg_trending: DataFrame) -> DataFrame:
    """Per title: first and last snapshot, days and snapshots seen, peak and latest title.

    Three folds with map-side combining instead of two distinct counts: to
    (title, snapshot time), then to (title, day), then to the title.  The
    hot title reaches the last fold as one row per day and task.
    """
    per_snapshot = (stg_trending.groupBy("movie_id", "snapshot_timestamp")
                    .agg(F.max("popularity").alias("peak"), F.max("title").alias("title")))
    per_day = (per_snapshot.groupBy("movie_id", _day().alias("d"))
               .agg(F.count(F.lit(1)).alias("snapshots"),
                    F.min("snapshot_timestamp").alias("first_seen"),
                    F.max("snapshot_timestamp").alias("last_seen"),
                    F.max("peak").alias("peak"),
                    F.max(F.struct("snapshot_timestamp", "title")).alias("latest")))
    return (per_day.groupBy("movie_id")
            .agg(F.min("first_seen").alias("first_seen"),
                 F.max("last_seen").alias("last_seen"),
                 F.count(F.lit(1)).alias("days_trending"),
                 F.sum("snapshots").alias("snapshots"),
                 F.max("peak").alias("peak_popularity"),
                 F.max("latest").alias("latest"))
            .select("movie_id", "first_seen", "last_seen", "days_trending", "snapshots",
                    "peak_popularity", F.col("latest.title").alias("latest_title")))


def new_titles_per_day(stg_trending: DataFrame) -> DataFrame:
    """Per day: titles trending for the first time ever, and all titles that day."""
    title_days = stg_trending.select("movie_id", _day().alias("snapshot_date")).distinct()
    debuts = (title_days.groupBy("movie_id").agg(F.min("snapshot_date").alias("snapshot_date"))
              .groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("new_titles")))
    totals = title_days.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("total_titles"))
    return (totals.join(debuts, "snapshot_date", "left")
            .select("snapshot_date", F.coalesce("new_titles", F.lit(0)).alias("new_titles"),
                    "total_titles"))


def title_trending_streaks(stg_trending: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar days on which each title trended.

    Classic gaps-and-islands: within a run, day number minus row number is
    constant.  The window sees one row per title and day.
    """
    title_days = stg_trending.select("movie_id", _day().alias("d")).distinct()
    order = F.row_number().over(Window.partitionBy("movie_id").orderBy("d"))
    islands = title_days.withColumn("island", F.date_sub("d", order))
    return (islands.groupBy("movie_id", "island")
            .agg(F.min("d").alias("streak_start"), F.max("d").alias("streak_end"),
                 F.count(F.lit(1)).alias("streak_days"))
            .select("movie_id", "streak_start", "streak_end", "streak_days"))


def kpi_day_over_day(kpis: DataFrame) -> DataFrame:
    """Daily KPIs next to the previous snapshot day's values and the changes.

    The KPI table has one row per day of history; a single ordered window
    over it is a bounded, small task.
    """
    w = Window.orderBy("snapshot_date")
    prev = kpis.select(
        "snapshot_date", "trending_title_count", "avg_popularity",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        F.lag("trending_title_count").over(w).alias("prev_titles"),
        F.lag("avg_popularity").over(w).alias("prev_popularity"))
    return prev.select(
        "snapshot_date", "trending_title_count", "avg_popularity", "prev_date",
        (F.col("trending_title_count") - F.col("prev_titles")).alias("title_count_change"),
        (F.col("avg_popularity") - F.col("prev_popularity")).alias("popularity_change"))


def genre_popularity_rolling_7d(day_title_rollup: DataFrame) -> DataFrame:
    """Seven-day rolling mean popularity per genre, on each day the genre has rows.

    Rows are folded to genre x day first; the range window then spans the
    seven calendar days ending on each day, counting missing days as empty.
    """
    daily = (day_title_rollup.groupBy("genre_name", "snapshot_date")
             .agg(F.sum("fact_rows").alias("n"), F.sum("popularity_sum").alias("s"),
                  F.sum("popularity_n").alias("c")))
    w = (Window.partitionBy("genre_name").orderBy(F.unix_date("snapshot_date"))
         .rangeBetween(-6, 0))
    return daily.select(
        "snapshot_date", "genre_name", F.sum("n").over(w).alias("rolling_rows"),
        F.try_divide(F.sum("s").over(w), F.sum("c").over(w)).alias("rolling_avg_popularity"))


def language_mix_daily(stg_trending: DataFrame) -> DataFrame:
    """Per day and language: distinct titles and their share of the day's titles."""
    per_lang = (stg_trending.groupBy(_day().alias("snapshot_date"), "original_language")
                .agg(F.count_distinct("movie_id").alias("titles")))
    per_day = (stg_trending.groupBy(_day().alias("snapshot_date"))
               .agg(F.count_distinct("movie_id").alias("day_titles")))
    return (per_lang.join(per_day, "snapshot_date")
            .select("snapshot_date", "original_language", "titles",
                    (F.col("titles") / F.col("day_titles")).alias("title_share")))


def vote_weighted_rating_by_genre(stg_trending: DataFrame, stg_genres: DataFrame) -> DataFrame:
    """Per genre, the vote-count-weighted mean rating; NULL when no votes.

    The feed is folded to its genre id lists first (row count, vote-weighted
    rating sum and vote sum over rows with both values), so only one row per
    distinct list and task is exploded and looked up.
    """
    both = F.col("vote_average").isNotNull() & F.col("vote_count").isNotNull()
    per_list = (stg_trending.groupBy("genre_ids")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.when(both, F.col("vote_average") * F.col("vote_count"))).alias("wv"),
                     F.sum(F.when(both, F.col("vote_count"))).alias("v")))
    exploded = per_list.select(F.explode("genre_ids").alias("genre_id"), "n", "wv", "v")
    named = exploded.join(stg_genres, "genre_id", "left")
    return (named.groupBy(recode("genre_name", TRENDING_GENRE_MAP).alias("genre_name"))
            .agg(F.sum("n").alias("rows"),
                 F.try_divide(F.sum("wv"), F.nullif(F.sum("v").cast("double"), F.lit(0.0)))
                 .alias("weighted_vote")))


def kpis_weekly(week_title_rollup: DataFrame) -> DataFrame:
    """KPIs over Monday-start calendar weeks.

    Input: fact rows folded to week x title x genre, clustered by (week, title),
    so folding to week x title needs no shuffle and titles are then counted
    once per week.
    """
    per_title = (week_title_rollup.groupBy("week_start", "movie_id")
                 .agg(*[F.sum(m).alias(m) for m in ("fact_rows", "popularity_sum", "popularity_n",
                                                    "vote_sum", "vote_n")]))
    return (per_title.groupBy("week_start")
            .agg(F.sum("fact_rows").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_titles"),
                 F.try_divide(F.sum("popularity_sum"), F.sum("popularity_n")).alias("avg_popularity"),
                 F.try_divide(F.sum("vote_sum"), F.sum("vote_n")).alias("avg_vote_average")))


def snapshot_coverage_gaps(history: DataFrame) -> DataFrame:
    """Runs of calendar days without any snapshot between the first and last snapshot day.

    Works on the distinct snapshot days (one row per day of history), so the
    ordered window is small whatever the data volume.
    """
    days = history.select(_day().alias("d")).distinct()
    nxt = days.withColumn("next_d", F.lead("d").over(Window.orderBy("d")))
    gaps = nxt.where(F.date_diff("next_d", "d") > 1)
    return gaps.select(F.date_add("d", 1).alias("gap_start"),
                       F.date_sub("next_d", 1).alias("gap_end"),
                       (F.date_diff("next_d", "d") - 1).cast("long").alias("missing_days"))


def release_to_trend_lag(stg_trending: DataFrame) -> DataFrame:
    """Per title: earliest release date, first trending day and the days between."""
    per_title = (stg_trending.groupBy("movie_id")
                 .agg(F.min("release_date").alias("release_date"),
                      F.min(_day()).alias("first_trend_date")))
    return (per_title.where(F.col("release_date").isNotNull())
            .select("movie_id", "release_date", "first_trend_date",
                    F.date_diff("first_trend_date", "release_date").cast("long")
                    .alias("lag_days")))


def popularity_spikes(stg_trending: DataFrame) -> DataFrame:
    """Title-days whose peak popularity at least doubled from the title's previous day."""
    peaks = daily_title_peaks(stg_trending)
    w = Window.partitionBy("movie_id").orderBy("snapshot_date")
    with_prev = peaks.select("movie_id", "snapshot_date", "peak_popularity",
                             F.lag("snapshot_date").over(w).alias("prev_date"),
                             F.lag("peak_popularity").over(w).alias("prev_peak"))
    return with_prev.where((F.col("prev_peak") > 0)
                           & (F.col("peak_popularity") >= 2 * F.col("prev_peak")))


def title_scores(history: DataFrame) -> DataFrame:
    """One row per snapshot and title: its largest popularity (``score``) and the snapshot time (``ts``)."""
    return (history.groupBy("snapshot_id", "movie_id")
            .agg(F.max("popularity").alias("score"), F.min("snapshot_timestamp").alias("ts")))


def rank_movement(scores: DataFrame) -> DataFrame:
    """Ranks per snapshot and their change since the preceding snapshot, from saved ``title_scores``.

    The snapshot order covers every snapshot, including those without a usable
    row.  Ranks are windows over one snapshot (about ten titles).  The previous
    rank comes from an equi-join on (snapshot, title), so a title that is in
    every snapshot is spread over them instead of landing in one window.
    """
    usable = scores.where(F.col("movie_id").isNotNull() & F.col("score").isNotNull())
    ranked = usable.select(
        "snapshot_id", "movie_id", "score",
        F.rank().over(Window.partitionBy("snapshot_id").orderBy(F.desc("score"))).alias("rank"))
    snapshots = scores.groupBy("snapshot_id").agg(F.min("ts").alias("ts"))
    prev_of = previous_key(snapshots, "snapshot_id", "ts", "prev_snapshot_id")
    prev_rank = ranked.select(F.col("snapshot_id").alias("prev_snapshot_id"), "movie_id",
                              F.col("rank").alias("prev_rank"))
    return (ranked.join(prev_of, "snapshot_id", "left")
            .join(prev_rank, ["prev_snapshot_id", "movie_id"], "left")
            .select("snapshot_id", "movie_id", "score", F.col("rank").cast("int").alias("rank"),
                    F.col("prev_rank").cast("int").alias("prev_rank"),
                    (F.col("prev_rank") - F.col("rank")).cast("int").alias("rank_change")))


def title_rank_movement(history: DataFrame) -> DataFrame:
    """Each title's popularity rank per snapshot and its change since the preceding snapshot.

    The history is folded once and the fold is checkpointed, as the ranks and
    the snapshot order both read it.
    """
    return rank_movement(title_scores(history).checkpoint(eager=True))


def latest_snapshot_daily_kpis(stg_trending: DataFrame, stg_genres: DataFrame) -> DataFrame:
    """Daily KPIs over only the last snapshot taken each day.

    Fact rows exist for feed rows with at least one genre id, so the last
    fact snapshot of a day is the last such feed row's time.  Only those rows
    are folded and summarised like ``daily_kpis``.
    """
    with_facts = stg_trending.where(F.size("genre_ids") > 0)
    last = (with_facts.groupBy(_day().alias("snapshot_date"))
            .agg(F.max("snapshot_timestamp").alias("snapshot_timestamp")))
    kept = (with_facts.withColumn("snapshot_date", _day())
            .join(last, ["snapshot_date", "snapshot_timestamp"], "left_semi")
            .drop("snapshot_date"))
    rollup = fact_trending_rollup(kept, stg_genres,
                                  [("snapshot_date", _day()), ("movie_id", F.col("movie_id"))],
                                  cluster_by=["snapshot_date", "movie_id"])
    return kpis_from_rollup(rollup)


def _gap_per_period(fact_catalog: DataFrame, period_rollup: DataFrame,
                    period_name: str) -> DataFrame:
    """Genre gap per trending period against the whole catalog.

    The catalog side is one row per genre; it is attached to every period as
    one array (scalar subquery) and exploded, then joined to the period's
    trending counts on (period, genre).
    """
    catalog = fact_catalog.groupBy("genre_name").agg(F.count(F.lit(1)).alias("catalog_count"))
    catalog_rows = catalog.select(F.collect_list(F.struct("genre_name", "catalog_count"))).scalar()
    trending = period_rollup.select(period_name, "genre_name",
                                    F.col("fact_rows").alias("trending_count"))
    periods = trending.groupBy(period_name).agg(F.sum("trending_count").alias("period_total"))
    catalog_by_period = (periods.select(F.col(period_name).alias("_cp"),
                                        F.col("period_total").alias("_ct"),
                                        F.explode(catalog_rows).alias("c"))
                         .select("_cp", "_ct", F.col("c.genre_name").alias("_cg"),
                                 F.col("c.catalog_count").alias("catalog_count")))
    trending_by_period = trending.join(periods, period_name).select(
        F.col(period_name).alias("_tp"), F.col("genre_name").alias("_tg"), "trending_count",
        F.col("period_total").alias("_tt"))
    joined = catalog_by_period.join(
        trending_by_period,
        (F.col("_cp") == F.col("_tp")) & F.col("_cg").eqNullSafe(F.col("_tg")), "full")
    out = joined.select(
        F.coalesce("_cp", "_tp").alias(period_name),
        F.coalesce("_cg", "_tg").alias("genre_name"),
        F.coalesce("catalog_count", F.lit(0)).cast("long").alias("catalog_count"),
        F.coalesce("trending_count", F.lit(0)).cast("long").alias("trending_count"),
        F.col("_cp").isNotNull().alias("_from_catalog"),
        F.coalesce("_ct", "_tt").alias("_total"))
    # the catalog total, summed over the catalog genres attached to each period
    catalog_total = F.sum(F.when(F.col("_from_catalog"), F.col("catalog_count"))).over(
        Window.partitionBy(period_name))
    out = out.withColumn("_catalog_total", catalog_total)
    return out.select(
        period_name, "genre_name", "catalog_count", "trending_count",
        F.try_divide(F.col("catalog_count").cast("double"), F.col("_catalog_total")).alias("catalog_share"),
        F.try_divide(F.col("trending_count").cast("double"), F.col("_total")).alias("trending_share"),
    ).withColumn("share_gap", F.col("trending_share") - F.col("catalog_share"))


def genre_gap_daily(fact_catalog: DataFrame, day_rollup: DataFrame) -> DataFrame:
    """Genre gap with the trending side taken one snapshot day at a time.

    ``day_rollup``: fact rows folded to day x genre (``Models.trending_rollup``).
    """
    return _gap_per_period(fact_catalog, day_rollup, "snapshot_date")


def genre_gap_monthly(fact_catalog: DataFrame, month_rollup: DataFrame) -> DataFrame:
    """Genre gap with the trending side taken one calendar month at a time.

    ``month_rollup``: fact rows folded to month x genre.
    """
    return _gap_per_period(fact_catalog, month_rollup, "month")


def genre_gap_distinct_titles(fact_catalog: DataFrame, title_rollup: DataFrame) -> DataFrame:
    """Genre gap counting each title once per genre.

    ``title_rollup``: fact rows folded to title x genre, so each row is one
    distinct title of its genre.
    """
    catalog = fact_catalog.groupBy("genre_name").agg(
        F.count_distinct("show_id").alias("catalog_count"))
    trending = title_rollup.groupBy("genre_name").agg(F.count(F.lit(1)).alias("trending_count"))
    return count_gap(catalog, trending, "genre_name", "catalog_count", "trending_count",
                     "catalog_share", "trending_share")


def genre_cooccurrence(stg_trending: DataFrame) -> DataFrame:
    """Pairs of feed genre ids found together in titles' genre sets, with title counts.

    A title's set is the union of its rows' ids.  (title, id) pairs are made
    distinct with map-side combining first; the pairs of one title come from
    its sorted id array, whose size is bounded by the number of genre ids.
    """
    title_sets = (stg_trending
                  .select("movie_id", F.explode("genre_ids").alias("g"))
                  .where(F.col("g").isNotNull())
                  .distinct()
                  .groupBy("movie_id").agg(F.array_sort(F.collect_list("g")).alias("ids")))
    pairs = F.flatten(F.transform(
        "ids", lambda a, i: F.transform(F.slice("ids", i + 2, F.greatest(F.size("ids"), F.lit(1))),
                                        lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))))
    return (title_sets.select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b"))
            .agg(F.count(F.lit(1)).alias("titles")))


def genre_counts_rollup(month_rollup: DataFrame) -> DataFrame:
    """Trending rows by month and genre, with month subtotals and a grand total.

    ``month_rollup``: fact rows folded to month x genre; the subtotals are a
    ROLLUP over that small table.
    """
    rolled = (month_rollup.rollup("month", "genre_name")
              .agg(F.sum("fact_rows").alias("rows"), F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, "genre").when(F.col("gid") == 1, "month")
             .otherwise("all"))
    return rolled.select("month", "genre_name", level.alias("level"), "rows")


def _column_names(genres: list[str | None]) -> dict[str | None, str]:
    """A column name for each genre; names that differ only in case, or equal the one for NULL, are numbered."""
    names: dict[str | None, str] = {}
    used = {"original_language"}
    for genre in sorted(genres, key=lambda g: (g is not None, g)):
        base = name = "unknown_genre" if genre is None else genre
        number = 2
        while name.lower() in used:
            name, number = f"{base} ({number})", number + 1
        used.add(name.lower())
        names[genre] = name
    return names


def language_genre_pivot(language_rollup: DataFrame) -> DataFrame:
    """Trending fact rows per original language, one column per genre name.

    Input: fact rows folded to language x genre (``Models.trending_rollup``).
    The columns are the distinct genre names of that small table, in name
    order; rows without a genre name are counted in ``unknown_genre``.
    """
    rows = language_rollup.select("original_language", "genre_name", "fact_rows").checkpoint(eager=True)
    names = _column_names([r[0] for r in rows.select("genre_name").distinct().collect()])
    counts = [F.sum(F.when(F.col("genre_name").eqNullSafe(F.lit(genre)), F.col("fact_rows")).otherwise(0)).alias(name)
              for genre, name in names.items()]
    return rows.groupBy("original_language").agg(*counts) if counts else rows.select("original_language")
