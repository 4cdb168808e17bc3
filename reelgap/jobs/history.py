"""The trending snapshot history: a Parquet folder partitioned by snapshot date and id.

One folder per snapshot (``snapshot_date=.../snapshot_id=...``) makes a
snapshot the unit of replacement: ingest adds new snapshot folders, backfill
overwrites exactly the folders it reloads (dynamic partition overwrite, by
path), and readers that filter on dates prune whole folders.  Writes go by
path only: the catalog's ``insertInto``/``saveAsTable`` overwrite would drop
partitions the job did not touch.

A store may sit on top of an existing history table (``base``), for example
the table the feed was loaded into before the store existed.  Reads merge
the two: a snapshot present in the partitioned folder replaces all base rows
of that snapshot.  Ingest and backfill therefore cost what they add, never a
rewrite of the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgap import schemas
from reelgap.session import new_run_folder, shuffle_partitions
from reelgap.sources import payloads

HISTORY_COLUMNS = schemas.TRENDING_HISTORY.fieldNames()
# False for the row that marks a snapshot folder as empty.
IS_ROW = "snapshot_timestamp is not null or snapshot_date is null"


class HistoryStore:
    """Snapshot history at ``path`` (over an optional ``base`` table), with logs beside it."""

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = base.select(*HISTORY_COLUMNS) if base is not None else None
        self.processed_path = self.path + "_processed"
        self.quarantine_path = self.path + "_quarantine"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf).exists(p)

    def write_snapshots(self, rows: DataFrame, emptied: DataFrame | None = None) -> int:
        """Write rows, replacing exactly the (date, id) snapshot folders they belong to; returns their number.

        ``emptied`` lists ids of snapshots that hold no rows from now on.  Such
        a folder gets one row without a snapshot time, which readers skip.
        """
        rows = rows.select(*HISTORY_COLUMNS).checkpoint(eager=True)
        dated = rows.withColumn("snapshot_date", F.to_date("snapshot_timestamp"))
        if emptied is not None:
            dated = dated.unionByName(emptied.select(
                "snapshot_id", F.to_date(payloads.snapshot_time(F.col("snapshot_id"))).alias("snapshot_date")),
                allowMissingColumns=True)
        # snapshots are small, but each is a file to write: all tasks share them
        (dated.repartition(shuffle_partitions(self.spark), "snapshot_date", "snapshot_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("snapshot_date", "snapshot_id").parquet(self.path))
        return rows.count()

    def create(self, initial: DataFrame) -> "HistoryStore":
        """Start the store from an existing history table (for example a one-off migration)."""
        self.write_snapshots(initial)
        return self

    def _day_folders(self, first_day: dt.date, last_day: dt.date) -> list[str]:
        """Folders of the days written in a range; lists the store's top level only."""
        if not self._exists(self.path):
            return []
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in fs.listStatus(root)]
        first, last = f"snapshot_date={first_day}", f"snapshot_date={last_day}"
        return [f"{self.path}/{name}" for name in names if first <= name <= last]

    def partitioned(self, *folders: str) -> DataFrame | None:
        """The snapshot folders written so far (or those below ``folders``), None before the first write.

        A snapshot that a reload left empty has one row, without a snapshot time.
        """
        if not folders and not self._exists(self.path):
            return None
        schema = schemas.T.StructType(schemas.TRENDING_HISTORY.fields
                                      + [schemas.T.StructField("snapshot_date", schemas.T.DateType())])
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*(folders or [self.path]))

    def read(self) -> DataFrame:
        """The whole history with its ten columns."""
        written = self.partitioned()
        if written is None:
            return self.base if self.base is not None else \
                self.spark.createDataFrame([], schemas.TRENDING_HISTORY)
        rows = written.where(IS_ROW).select(*HISTORY_COLUMNS)
        if self.base is None:
            return rows
        # the ids, one per snapshot folder that Spark lists anyway, are sent to the base rows, which are never shuffled
        folder = new_run_folder(self.spark, "replaced-snapshots")
        written.select("snapshot_id").distinct().write.parquet(folder)
        replaced = self.spark.read.schema("snapshot_id string").parquet(folder)
        kept = self.base.join(F.broadcast(replaced), "snapshot_id", "left_anti").select(*HISTORY_COLUMNS)
        return kept.unionByName(rows)

    def snapshot_ids(self) -> DataFrame:
        return self.read().select("snapshot_id").distinct()

    def snapshot_ids_between(self, first_day, last_day) -> DataFrame:
        """Distinct snapshot ids stored on days ``first_day`` to ``last_day``.

        Only that slice of the history is listed and read: the folders of those
        days, and of the base table a snapshot-time range that Parquet
        row-group statistics can skip on.
        """
        parts = []
        folders = self._day_folders(first_day, last_day)
        if folders:
            parts.append(self.partitioned(*folders).where(IS_ROW).select("snapshot_id"))
        if self.base is not None:
            start = F.lit(first_day).cast("timestamp_ntz")
            end = F.date_add(F.lit(last_day), 1).cast("timestamp_ntz")
            parts.append(self.base.where((F.col("snapshot_timestamp") >= start)
                                         & (F.col("snapshot_timestamp") < end))
                         .select("snapshot_id"))
        if not parts:
            return self.spark.createDataFrame([], "snapshot_id string")
        ids = parts[0]
        for part in parts[1:]:
            ids = ids.unionByName(part)
        return ids.distinct()

    def processed_ids(self) -> DataFrame:
        if not self._exists(self.processed_path):
            return self.spark.createDataFrame([], "payload_id bigint")
        return self.spark.read.schema("payload_id bigint").parquet(self.processed_path)

    def quarantined(self) -> DataFrame:
        schema = "payload_id bigint, path string, received_at timestamp, reason string"
        if not self._exists(self.quarantine_path):
            return self.spark.createDataFrame([], schema)
        # a run that was stopped between its two logs lists its files again
        return self.spark.read.schema(schema).parquet(self.quarantine_path).distinct()


def landed_day_range(landed: DataFrame):
    """First and last snapshot day among valid landed trending files (None, None if none)."""
    day = F.to_date(payloads.snapshot_time(F.col("snapshot_id")))
    row = (payloads.classify_trending(landed).where(F.col("reason").isNull())
           .agg(F.min(day).alias("lo"), F.max(day).alias("hi")).first())
    return row["lo"], row["hi"]


def new_snapshot_rows(history_ids: DataFrame, landed: DataFrame) -> DataFrame:
    """Parsed rows of valid landed snapshots that the history does not hold yet.

    Each snapshot comes from its latest received valid file.  ``history_ids``
    needs to cover only the days of the landed snapshots
    (``HistoryStore.snapshot_ids_between``); the anti-join shuffles that id
    slice and the landed files only.
    """
    latest = payloads.latest_valid_payloads(landed)
    fresh = latest.join(history_ids, "snapshot_id", "left_anti")
    return payloads.parse_trending_results(fresh)


def ingest_trending_payloads(store: HistoryStore, landed: DataFrame) -> dict[str, int]:
    """Add each landed snapshot not yet in the history, once; restartable.

    Files already in the processed log are skipped, invalid ones go to the
    quarantine table with their reason, and snapshots already stored add
    nothing.  The history is written before the log, so a stop in between
    only makes the next run re-read files whose snapshots are now stored.
    """
    todo = landed.join(store.processed_ids(), "payload_id", "left_anti")
    todo = todo.checkpoint(eager=True)
    rejected = payloads.quarantine_bad_payloads(todo)
    lo, hi = landed_day_range(todo)
    known = store.snapshot_ids_between(lo, hi) if lo is not None else store.snapshot_ids().limit(0)
    added = store.write_snapshots(new_snapshot_rows(known, todo))
    bad = rejected.count()
    if bad:
        rejected.write.mode("append").parquet(store.quarantine_path)
    todo.select("payload_id").write.mode("append").parquet(store.processed_path)
    return {"rows_added": added, "quarantined": bad}


def backfill_trending(store: HistoryStore, landed: DataFrame, start: dt.date, end: dt.date) -> int:
    """Reload the snapshots dated ``start`` to ``end`` (inclusive) from their latest valid files.

    Only the reloaded snapshot folders are overwritten; in-range snapshots
    without a valid file and everything outside the range stay as they are.
    Running it again gives the same history.  A valid file with an empty
    results list leaves its snapshot without rows.
    """
    latest = payloads.latest_valid_payloads(landed)
    day = F.to_date(payloads.snapshot_time(F.col("snapshot_id")))
    in_range = latest.where((day >= F.lit(start)) & (day <= F.lit(end)))
    emptied = in_range.where(F.size(payloads.elements(F.col("body"), "results")) == 0).select("snapshot_id")
    return store.write_snapshots(payloads.parse_trending_results(in_range), emptied)


def dedupe_history(history: DataFrame) -> DataFrame:
    """The history without exact repeats, in time order over the files it is written to.

    Equal rows have equal times, so one range shuffle both sorts and
    deduplicates, and readers of a few days skip the other files.
    """
    return history.repartitionByRange("snapshot_timestamp").distinct()
