"""Learning from the trending history: trend persistence and genre share forecasts.

Both are built from distributed aggregates.  Features come from windows over
one row per title and day (bounded by the calendar, whatever the skew); the
classifier is Spark ML's logistic regression, trained with tree
aggregation across executors; the forecast is a least-squares line whose
sums are one grouped aggregation per genre.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["peak_popularity", "mean_vote", "snapshots_today", "days_in_last_7", "days_since_debut",
            "popularity_change"]


def title_day_features(stg_trending: DataFrame, horizon_days: int = 7) -> DataFrame:
    """One row per title and trending day: features known that day, and the label.

    ``label`` is 1.0 when the title trends again ``horizon_days`` later, and
    NULL when that day has no snapshot at all, as after the end of the history.
    """
    day = F.to_date("snapshot_timestamp")
    per_day = (stg_trending.groupBy("movie_id", day.alias("d"))
               .agg(F.max("popularity").alias("peak_popularity"),
                    F.avg("vote_average").alias("mean_vote"),
                    F.count_distinct("snapshot_timestamp").alias("snapshots_today")))
    by_title = Window.partitionBy("movie_id").orderBy(F.unix_date("d"))
    last7 = by_title.rangeBetween(-6, 0)
    feats = per_day.select(
        "movie_id", "d", "peak_popularity", "mean_vote", "snapshots_today",
        F.count(F.lit(1)).over(last7).alias("days_in_last_7"),
        F.date_diff("d", F.min("d").over(by_title.rowsBetween(Window.unboundedPreceding, 0)))
        .alias("days_since_debut"),
        (F.col("peak_popularity") - F.lag("peak_popularity").over(by_title)).alias("popularity_change"))
    later = per_day.select("movie_id", F.date_sub("d", horizon_days).alias("d"),
                           F.lit(1.0).alias("seen_later"))
    observed = per_day.select(F.date_sub("d", horizon_days).alias("d"), F.lit(True).alias("observed")).distinct()
    labelled = feats.join(later, ["movie_id", "d"], "left").join(observed, "d", "left")
    label = F.when(F.col("observed"), F.coalesce("seen_later", F.lit(0.0)))
    return labelled.select("movie_id", "d", *FEATURES, label.alias("label")).fillna(
        0.0, subset=["peak_popularity", "mean_vote", "popularity_change"])


PREDICTION_SCHEMA = ("movie_id bigint, as_of date, probability double, test_rows bigint, test_accuracy double, "
                     "test_area_under_roc double, baseline_accuracy double")


def trend_persistence_model(stg_trending: DataFrame, horizon_days: int = 7,
                            train_share: float = 0.8) -> DataFrame:
    """How likely each title of the last day trends again ``horizon_days`` later.

    Days from the ``train_share`` point of the labelled calendar on test the
    model; training ends ``horizon_days`` earlier, so no training label looks
    into the test days.  Every row carries the test figures: number of rows,
    accuracy, area under ROC, and the accuracy of always giving the training
    days' majority answer, the baseline to beat.  Without training days there
    are no rows.
    """
    data = title_day_features(stg_trending, horizon_days).checkpoint(eager=True)
    spark = data.sparkSession
    labelled = data.where(F.col("label").isNotNull())
    bounds = labelled.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], PREDICTION_SCHEMA)
    first_test = bounds["lo"] + dt.timedelta(days=int((bounds["hi"] - bounds["lo"]).days * train_share) + 1)
    train = labelled.where(F.col("d") < F.lit(first_test - dt.timedelta(days=horizon_days)))
    test = labelled.where(F.col("d") >= F.lit(first_test))
    positive = train.agg(F.avg("label")).first()[0]
    if positive is None:
        return spark.createDataFrame([], PREDICTION_SCHEMA)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)]).fit(train)
    scored = model.transform(test)
    stats = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("label") == F.lit(float(positive >= 0.5))).cast("double")).alias("baseline")).first()
    area = BinaryClassificationEvaluator(labelCol="label").evaluate(scored) if stats["rows"] else None
    current = data.where(F.col("d") == data.select(F.max("d")).scalar())
    return model.transform(current).select(
        "movie_id", F.col("d").alias("as_of"), vector_to_array("probability")[1].alias("probability"),
        F.lit(stats["rows"]).cast("long").alias("test_rows"), F.lit(stats["accuracy"]).cast("double").alias("test_accuracy"),
        F.lit(area).cast("double").alias("test_area_under_roc"),
        F.lit(stats["baseline"]).cast("double").alias("baseline_accuracy"))


def genre_share_forecast(day_rollup: DataFrame, half_life_days: float = 14.0) -> DataFrame:
    """Forecast each genre's share of trending rows over the next seven days.

    A genre's daily share is its fact rows over the day's fact rows, 0 on days
    that lack it.  A least-squares line is fitted per genre over the whole
    history, where a day's weight halves every ``half_life_days``; its value in
    the middle of the next week, clipped to [0, 1], is the forecast.
    ``recent_share`` is the mean over the last seven calendar days.

    ``day_rollup``: fact rows folded to day x genre (``fact_rows``).  It is
    checkpointed, as the day totals and the genres both read it.
    """
    counts = day_rollup.select(F.col("snapshot_date").alias("d"), "genre_name",
                               F.col("fact_rows").alias("n")).where("d is not null").checkpoint(eager=True)
    last_day = counts.agg(F.max("d")).first()[0]
    if last_day is None:
        return counts.sparkSession.createDataFrame(
            [], "genre_name string, as_of date, forecast_week_start date, recent_share double, "
                "trend_per_day double, forecast_share double")
    x = F.date_diff("d", F.lit(last_day)).cast("double")
    weight = F.pow(F.lit(0.5), -x / half_life_days)
    days = counts.groupBy("d").agg(F.sum("n").alias("day_n"))
    w, wx, wxx, days7 = days.agg(F.sum(weight), F.sum(weight * x), F.sum(weight * x * x),
                                 F.count_if(x > -7)).first()
    y = F.col("n") / F.col("day_n")
    fit = counts.join(days, "d").groupBy("genre_name").agg(
        F.sum(weight * y).alias("wy"), F.sum(weight * x * y).alias("wxy"),
        F.sum(F.when(x > -7, y).otherwise(0.0)).alias("y7"))
    spread = w * wxx - wx * wx
    slope = (w * F.col("wxy") - wx * F.col("wy")) / F.lit(spread) if spread else F.lit(0.0)
    level = (F.col("wy") - slope * wx) / w
    return fit.select(
        "genre_name", F.lit(last_day).alias("as_of"),
        F.date_add(F.lit(last_day), 1).alias("forecast_week_start"),
        (F.col("y7") / days7).alias("recent_share"), slope.alias("trend_per_day"),
        F.least(F.greatest(level + slope * 4.0, F.lit(0.0)), F.lit(1.0)).alias("forecast_share"))
