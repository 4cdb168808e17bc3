"""What changed in the landed feed: KPIs restated by late files, and fields that come, go or change their type."""

from __future__ import annotations

import json
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgap.plans import marts, staging
from reelgap.sources import payloads


def kpi_restatements(history: DataFrame, landed: DataFrame, genre_list: DataFrame) -> DataFrame:
    """Per day, the KPIs known at its end (UTC) next to those known now.

    Only days with a file that came after their end can differ.  The earlier
    KPIs are worked out for those days alone; the others are copied.
    """
    day = F.to_date(payloads.snapshot_time(F.col("snapshot_id")))
    valid = payloads.classify_trending(landed).where(F.col("reason").isNull())
    fresh = valid.drop("reason").join(history.select("snapshot_id").distinct(), "snapshot_id", "left_anti") \
        .withColumn("on_time", F.unix_micros("received_at") < (F.unix_date(day).cast("long") + 1) * 86_400_000_000) \
        .checkpoint(eager=True)
    late_days = fresh.where("not on_time").select(day.alias("snapshot_date")).distinct().checkpoint(eager=True)
    parsed = lambda files: payloads.parse_trending_results(payloads.latest_valid_payloads(files.drop("snapshot_id")))
    of_late_days = lambda rows: rows.join(late_days, F.to_date("snapshot_timestamp") == F.col("snapshot_date"), "left_semi")

    genres = staging.stg_genres(genre_list)
    kpis = lambda rows: marts.daily_kpis_from_staging(staging.stg_trending(rows), genres).select(
        "snapshot_date", F.col("trending_title_count").alias("title_count"), "avg_popularity", "top_genre")
    final = kpis(history.unionByName(parsed(fresh)))
    first = kpis(of_late_days(history.unionByName(parsed(fresh.where("on_time")))))
    sides = final.alias("final").join(late_days.withColumn("late", F.lit(True)), "snapshot_date", "left") \
        .join(first.alias("first"), "snapshot_date", "left")
    known = lambda name, missing: F.when(F.col("late"), F.coalesce(f"first.{name}", missing)).otherwise(F.col(f"final.{name}"))
    return sides.select(
        "snapshot_date", known("title_count", F.lit(0)).alias("first_title_count"), F.col("final.title_count").alias("final_title_count"),
        known("avg_popularity", F.lit(None)).alias("first_avg_popularity"), F.col("final.avg_popularity").alias("final_avg_popularity"),
        known("top_genre", F.lit(None)).alias("first_top_genre"), F.col("final.top_genre").alias("final_top_genre"))


TYPES = {str: "string", int: "number", float: "number", bool: "boolean", list: "array", dict: "object", type(None): "null"}


def _shapes(batches):
    """Count the results of each snapshot by shape: a JSON object of their fields and types."""
    for batch in batches:
        found = Counter()
        for snapshot, body in zip(batch.column("snapshot_id").to_pylist(), batch.column("body").to_pylist()):
            for result in json.loads(body)["results"]:
                fields = result if isinstance(result, dict) else {}
                found[snapshot, json.dumps({name: TYPES[type(value)] for name, value in sorted(fields.items())})] += 1
        yield pa.RecordBatch.from_pylist([{"snapshot_id": s, "shape": shape, "results": n} for (s, shape), n in found.items()],
                                         pa.schema([("snapshot_id", pa.string()), ("shape", pa.string()), ("results", pa.int64())]))


def feed_field_drift(landed: DataFrame) -> DataFrame:
    """Every field of the landed results with the JSON types it has, how often, and from when to when.

    Results are first folded to their shapes: the fields they have, with types.
    A feed has few shapes, so all that follows runs on a handful of rows, and
    the fields that a shape lacks are counted as ``missing``.  Reading types
    takes a JSON parser, for which Spark has no function that keeps them and
    accepts repeated fields; of those, the last one counts.
    """
    valid = payloads.classify_trending(landed).where(F.col("reason").isNull()).select("snapshot_id", "body")
    shapes = (valid.mapInArrow(_shapes, "snapshot_id string, shape string, results long").groupBy("shape")
              .agg(F.sum("results").alias("results"), F.min("snapshot_id").alias("first"), F.max("snapshot_id").alias("last"))
              .withColumn("shape", F.from_json("shape", "map<string,string>")).checkpoint(eager=True))
    fields = shapes.select(F.array_distinct(F.flatten(F.collect_list(F.map_keys("shape"))))).scalar()
    typed = shapes.select(F.explode(fields).alias("field"), "shape", "results", "first", "last") \
        .withColumn("json_type", F.coalesce(F.col("shape")[F.col("field")], F.lit("missing")))
    return (typed.groupBy("field", "json_type")
            .agg(F.sum("results").alias("results"), F.min("first").alias("first_snapshot"), F.max("last").alias("last_snapshot")))
