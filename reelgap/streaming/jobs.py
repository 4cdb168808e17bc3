"""Structured Streaming jobs over the trending feed.

No watermark is set anywhere: a late snapshot must still count on its own
day, so aggregation state is kept for every key (in the RocksDB state store
configured by ``build_session``, which spills to local disk and checkpoints
to the shared folder).  Results land in ``KeyedTable`` folders through
``foreachBatch``; together with the query checkpoint each micro-batch is
applied exactly once, also after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgap import schemas
from reelgap.functions.text import recode
from reelgap.functions.vocab import TRENDING_GENRE_MAP
from reelgap.jobs.history import HistoryStore
from reelgap.plans import marts, staging
from reelgap.plans.trending_reports import rank_movement, title_scores
from reelgap.sources import payloads
from reelgap.streaming.sinks import KeyedTable


def read_table_stream(spark: SparkSession, folder: str, name: str, schema,
                      max_files: int | None = None) -> DataFrame:
    """Stream table ``name.parquet`` in ``folder``, one file or a folder of part files.

    A file source takes a folder or a pattern; the pattern here matches just
    the table's own name, whichever of the two it is.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder}/{name}.parque[t]")


def read_history_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Stream a history folder as new Parquet files arrive below it."""
    reader = spark.readStream.schema(schemas.TRENDING_HISTORY).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run(query_builder, checkpoint: str, once: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def _stream_facts(stream: DataFrame, genre_list: DataFrame) -> DataFrame:
    """Streaming trending rows to fact rows, joined to the static genre lookup."""
    stg = staging.stg_trending(stream)
    lookup = staging.stg_genres(genre_list)
    exploded = stg.select("movie_id", "title", "popularity", "vote_average", "snapshot_timestamp",
                          F.explode("genre_ids").alias("genre_id"))
    return (exploded.join(lookup, "genre_id", "left")
            .select("movie_id", "title", recode("genre_name", TRENDING_GENRE_MAP).alias("genre_name"),
                    "popularity", "vote_average", "snapshot_timestamp"))


def hourly_snapshot_counts(stream: DataFrame, result: KeyedTable, checkpoint: str, once=True):
    """Rows and NULL-id rows per snapshot hour, kept up to date as rows arrive."""
    counts = (stream.groupBy(F.date_trunc("hour", "snapshot_timestamp").alias("window_start"))
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.count_if(F.col("movie_id").isNull()).alias("null_id_rows")))
    return _run(counts.writeStream.outputMode("update")
                .foreachBatch(lambda b, i: result.upsert(b, i)), checkpoint, once)


def genre_daily_counts(stream: DataFrame, genre_list: DataFrame, result: KeyedTable,
                       checkpoint: str, once=True):
    """Fact rows per snapshot day and genre, kept up to date as rows arrive."""
    facts = _stream_facts(stream, genre_list)
    counts = (facts.groupBy(F.to_date("snapshot_timestamp").alias("snapshot_date"), "genre_name")
              .agg(F.count(F.lit(1)).alias("genre_count")))
    return _run(counts.writeStream.outputMode("update")
                .foreachBatch(lambda b, i: result.upsert(b, i)), checkpoint, once)


ROLLUP_SCHEMA = ("snapshot_date date, genre_name string, movie_id bigint, fact_rows bigint, "
                 "popularity_sum double, popularity_n bigint, vote_sum double, vote_n bigint")
KPI_SCHEMA = ("snapshot_date date, trending_title_count bigint, avg_vote_average double, "
              "avg_popularity double, top_genre string, top_genre_count bigint")


def daily_kpis(stream: DataFrame, genre_list: DataFrame, rollup, kpis: KeyedTable,
               checkpoint: str, once=True):
    """Daily KPIs maintained from the streamed history, late snapshots included.

    Streams cannot count distinct values or rank directly, so the stream keeps
    the day x genre x title rollup in state (update mode); each micro-batch
    replaces the touched rollup keys in ``rollup`` (a ``PartitionedKeyedTable``
    by day, so only touched days are rewritten), then recomputes the KPIs of
    the touched days only from the stored rollup and replaces those days.
    """
    facts = _stream_facts(stream, genre_list)
    state = (facts.groupBy(F.to_date("snapshot_timestamp").alias("snapshot_date"), "genre_name",
                           "movie_id")
             .agg(F.count(F.lit(1)).alias("fact_rows"),
                  F.sum("popularity").alias("popularity_sum"),
                  F.count("popularity").alias("popularity_n"),
                  F.sum("vote_average").alias("vote_sum"),
                  F.count("vote_average").alias("vote_n")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rollup.upsert(batch, batch_id)
        days = batch.select("snapshot_date").distinct()
        stored = rollup.read().join(days, "snapshot_date", "left_semi")
        kpis.upsert(marts.kpis_from_rollup(stored), batch_id)
        batch.unpersist()

    return _run(state.writeStream.outputMode("update").foreachBatch(apply), checkpoint, once)


SCORE_SCHEMA = "snapshot_date date, snapshot_id string, movie_id bigint, score double, ts timestamp_ntz"
MOVEMENT_SCHEMA = ("snapshot_date date, snapshot_id string, movie_id bigint, score double, rank int, prev_rank int, "
                   "rank_change int")


def title_rank_movement(stream: DataFrame, scores, movement, checkpoint: str, once=True):
    """Rank movement per snapshot, kept up to date as snapshots arrive in any order.

    ``scores`` and ``movement`` are ``PartitionedKeyedTable`` by day.  A
    micro-batch raises the stored scores of its snapshots, then works out
    again its own days and the next stored day after each, whose first
    snapshot may follow one that is new.
    """
    from pyspark.sql import Window

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = title_scores(batch).withColumn("snapshot_date", F.to_date("ts")).persist()
        touched = new.select("snapshot_date").distinct()
        before = scores.read().join(touched, "snapshot_date", "left_semi")
        scores.upsert(before.unionByName(new).groupBy("snapshot_date", "snapshot_id", "movie_id")
                      .agg(F.max("score").alias("score"), F.min("ts").alias("ts")), batch_id)
        stored = scores.read()
        in_order = Window.orderBy("snapshot_date")
        days = (stored.select("snapshot_date").distinct()
                .join(touched.withColumn("new", F.lit(True)), "snapshot_date", "left")
                .withColumn("again", F.coalesce("new", F.lag("new").over(in_order), F.lit(False)))
                .withColumn("needed", F.col("again") | F.coalesce(F.lead("again").over(in_order), F.lit(False)))
                .where("needed").select("snapshot_date", "again").checkpoint(eager=True))
        nearby = stored.join(days, "snapshot_date", "left_semi").checkpoint(eager=True)
        again = nearby.join(days.where("again"), "snapshot_date", "left_semi").select("snapshot_date", "snapshot_id").distinct()
        movement.upsert(rank_movement(nearby).join(again, "snapshot_id"), batch_id)
        new.unpersist()

    return _run(stream.writeStream.foreachBatch(apply), checkpoint, once)


def ingest_history(landed_stream: DataFrame, store: HistoryStore, checkpoint: str, once=True):
    """Extend the snapshot history from landed files, each snapshot exactly once.

    Per micro-batch: invalid files go to the quarantine folder of that batch;
    of the valid files, snapshots already stored are skipped and the first
    arrival of each new snapshot is written to its own (date, id) folder.
    Rewriting a batch after a restart rewrites the same folders.
    """
    from pyspark.sql import Window

    def apply(batch: DataFrame, batch_id: int) -> None:
        classified = payloads.classify_trending(batch).persist()
        bad = classified.where(F.col("reason").isNotNull()).select(
            "payload_id", "path", "received_at", "reason")
        bad.write.mode("overwrite").parquet(f"{store.quarantine_path}/batch={batch_id}")
        first = F.row_number().over(Window.partitionBy("snapshot_id")
                                    .orderBy("received_at", "payload_id"))
        valid = (classified.where(F.col("reason").isNull()).withColumn("_n", first)
                 .where(F.col("_n") == 1).drop("_n"))
        days = valid.agg(F.min(F.to_date(payloads.snapshot_time(F.col("snapshot_id")))).alias("lo"),
                         F.max(F.to_date(payloads.snapshot_time(F.col("snapshot_id")))).alias("hi")).first()
        if days["lo"] is None:
            classified.unpersist()
            return
        # only the days this batch covers are looked up in the history
        fresh = valid.join(store.snapshot_ids_between(days["lo"], days["hi"]), "snapshot_id", "left_anti")
        store.write_snapshots(payloads.parse_trending_results(fresh))
        classified.unpersist()

    return _run(landed_stream.writeStream.foreachBatch(apply), checkpoint, once)
