"""Landed feed files: validation, parsing and arrival reports.

A landed file is one row (payload_id, path, received_at, body).  Trending
files sit under ``landing/trending/snapshot_id=<yyyyMMdd'T'HHmmss>/`` and
carry ``{"results": [...]}``; the snapshot time comes from the path only.
Genre files sit under ``landing/genres/`` and carry ``{"genres": [...]}``.

Bodies are parsed with ``from_json`` against a fixed schema, so a field of the
wrong type nulls that field only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelgap import schemas

TRENDING_PREFIX = "landing/trending/"
GENRES_PREFIX = "landing/genres/"
SNAPSHOT_SEGMENT = r"(^|/)snapshot_id=([0-9]{8}T[0-9]{6})(/|$)"
SNAPSHOT_FORMAT = "yyyyMMdd'T'HHmmss"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def snapshot_text(path: Column) -> Column:
    """The ``snapshot_id`` segment of a path when it holds a real time, else NULL.

    The check needs no time zone: the date part must be a calendar date and
    the clock part a valid 24-hour time, so the answer does not depend on the
    session's zone or its daylight-saving gaps.
    """
    text = F.nullif(F.regexp_extract(path, SNAPSHOT_SEGMENT, 2), F.lit(""))
    real_date = F.try_to_date(F.substring(text, 1, 8), "yyyyMMdd").isNotNull()
    real_clock = text.rlike(r"T([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]$")
    return F.when(real_date & real_clock, text)


def snapshot_time(text: Column) -> Column:
    """Snapshot time as written in the path (local clock, no zone)."""
    return F.to_timestamp_ntz(text, F.lit(SNAPSHOT_FORMAT))


def snapshot_instant_utc(text: Column) -> Column:
    """The path time read as UTC, independent of the session time zone."""
    return F.to_timestamp(F.concat(text, F.lit("+0000")), "yyyyMMdd'T'HHmmssZ")


def is_json(body: Column) -> Column:
    """True when the text is exactly one JSON value.

    Spark's parser stops after the first value.  A text that parses inside
    brackets and inside braces has nothing but white space after that value.
    """
    in_list = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", STRICT_JSON)
    in_object = F.from_json(F.concat(F.lit('{"value":'), body, F.lit("}")),
                            "value string, _corrupt_record string", STRICT_JSON)
    return in_list.isNotNull() & in_object["_corrupt_record"].isNull()


def elements(body: Column, field: str) -> Column:
    """The array in ``field`` of a JSON object, each element as text; NULL when there is none."""
    wrapped = F.concat(F.lit('{"value":'), body, F.lit("}"))
    return F.from_json(wrapped, f"value struct<{field}:array<string>>")["value"][field]


def _body_reason(body: Column, field: str) -> Column:
    return (F.when(body.isNull() | body.rlike(r"^(?U)\s*$"), F.lit("empty"))
            .when(~is_json(body), F.lit("malformed_json"))
            .when(elements(body, field).isNull(), F.lit(f"no_{field}")))


def trending_reason(path: Column, body: Column) -> Column:
    """Why a trending file cannot be loaded, first reason that applies; NULL when valid."""
    return F.when(snapshot_text(path).isNull(), F.lit("bad_path")).otherwise(_body_reason(body, "results"))


def classify_trending(landed: DataFrame) -> DataFrame:
    """Trending files with ``snapshot_id`` (when the path is good) and ``reason`` (NULL if valid)."""
    return (landed.where(F.col("path").startswith(TRENDING_PREFIX))
            .withColumn("snapshot_id", snapshot_text(F.col("path")))
            .withColumn("reason", trending_reason(F.col("path"), F.col("body"))))


def quarantine_bad_payloads(landed: DataFrame) -> DataFrame:
    """Trending files that cannot be loaded, each with its reason."""
    return (classify_trending(landed).where(F.col("reason").isNotNull())
            .select("payload_id", "path", "received_at", "reason"))


def latest_valid_payloads(landed: DataFrame) -> DataFrame:
    """The latest received valid trending file of each snapshot.

    Copies of one snapshot are few, so the window per snapshot is small.
    Ties on arrival time go to the larger payload id.
    """
    valid = classify_trending(landed).where(F.col("reason").isNull())
    newest = F.row_number().over(Window.partitionBy("snapshot_id")
                                 .orderBy(F.desc("received_at"), F.desc("payload_id")))
    return valid.withColumn("_n", newest).where(F.col("_n") == 1).drop("_n", "reason")


def _iso_date(text: Column) -> Column:
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def parse_trending_results(payloads: DataFrame) -> DataFrame:
    """History rows (the ten history columns) from valid trending files.

    One row per element of ``results``; missing fields are NULL and extra
    fields ignored; the snapshot time is the path time with no fraction.
    """
    schema = schemas.T.StructType([
        schemas.T.StructField("results", schemas.T.ArrayType(schemas.TRENDING_RESULT))])
    rows = (payloads
            .select("snapshot_id", F.from_json("body", schema).alias("j"))
            .select("snapshot_id", F.explode("j.results").alias("r")))
    return rows.select(
        F.col("r.id").alias("movie_id"), F.col("r.title").alias("title"),
        _iso_date(F.col("r.release_date")).alias("release_date"),
        F.col("r.popularity").alias("popularity"), F.col("r.vote_average").alias("vote_average"),
        F.col("r.vote_count").alias("vote_count"), F.col("r.genre_ids").alias("genre_ids"),
        F.col("r.original_language").alias("original_language"),
        snapshot_time(F.col("snapshot_id")).alias("snapshot_timestamp"),
        F.col("snapshot_id"))


def genre_payload_reason(body: Column) -> Column:
    """Why a genre file cannot be loaded; NULL when it holds a ``genres`` array."""
    return _body_reason(body, "genres")


def classify_genre_payloads(landed: DataFrame) -> DataFrame:
    return (landed.where(F.col("path").startswith(GENRES_PREFIX))
            .withColumn("reason", genre_payload_reason(F.col("body"))))


def parse_genre_payloads(landed: DataFrame, *keep: str) -> DataFrame:
    """Lookup rows (genre_id, genre_name) from every valid genre file, after the file columns to ``keep``."""
    schema = schemas.T.StructType([
        schemas.T.StructField("genres", schemas.T.ArrayType(schemas.GENRE_ENTRY))])
    valid = classify_genre_payloads(landed).where(F.col("reason").isNull())
    return (valid.select(*keep, F.explode(F.from_json("body", schema)["genres"]).alias("g"))
            .select(*keep, F.col("g.id").alias("genre_id"), F.col("g.name").alias("genre_name")))


def list_landed_files(landed: DataFrame) -> DataFrame:
    """One row per landed file: id, path, dataset, size in UTF-8 bytes and arrival time."""
    dataset = F.nullif(F.regexp_extract("path", r"^landing/([^/]+)/", 1), F.lit(""))
    return landed.select("payload_id", "path", dataset.alias("dataset"),
                         F.coalesce(F.octet_length("body"), F.lit(0)).cast("long").alias("length"),
                         "received_at")


def late_arrivals_report(landed: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per snapshot day: trending files landed, how many were late, and the worst lateness."""
    files = (landed.where(F.col("path").startswith(TRENDING_PREFIX))
             .withColumn("s", snapshot_text(F.col("path")))
             .where(F.col("s").isNotNull()))
    lateness_hours = (F.unix_micros("received_at")
                      - F.unix_micros(snapshot_instant_utc(F.col("s")))) / F.lit(3_600_000_000.0)
    return (files.select(F.to_date(snapshot_time(F.col("s"))).alias("snapshot_date"),
                         lateness_hours.alias("h"))
            .groupBy("snapshot_date")
            .agg(F.count(F.lit(1)).alias("payloads"),
                 F.count_if(F.col("h") > late_after_hours).alias("late_payloads"),
                 F.max("h").alias("max_lateness_hours")))


def replayed_snapshot_diff(history: DataFrame, landed: DataFrame) -> DataFrame:
    """For snapshots both stored and landed: titles on each side, in common, and changed.

    Both sides are folded to one row per (snapshot, title) with the largest
    popularity, then full-joined on that pair; only snapshots present on both
    sides are kept.
    """
    latest = latest_valid_payloads(landed)
    payload_rows = parse_trending_results(latest)

    def per_title(df: DataFrame, tag: str) -> DataFrame:
        return (df.where(F.col("movie_id").isNotNull())
                .groupBy("snapshot_id", "movie_id")
                .agg(F.max("popularity").alias(f"{tag}_pop"))
                .withColumn(f"{tag}_seen", F.lit(True)))

    # from the files, not their rows: a file with an empty results list counts too
    payload_ids = latest.select("snapshot_id").distinct()
    both_ids = history.select("snapshot_id").join(payload_ids, "snapshot_id", "left_semi").distinct()
    # only replayed snapshots matter: cut the history down to them before folding it
    stored = per_title(history.join(payload_ids, "snapshot_id", "left_semi"), "h")
    landed_rows = per_title(payload_rows, "p")
    pairs = (stored.join(landed_rows, ["snapshot_id", "movie_id"], "full")
             .join(both_ids, "snapshot_id", "left_semi"))
    common = F.col("h_seen") & F.col("p_seen")
    counted = pairs.groupBy("snapshot_id").agg(
        F.count("h_seen").alias("history_titles"),
        F.count("p_seen").alias("payload_titles"),
        F.count_if(F.coalesce(common, F.lit(False))).alias("common_titles"),
        F.count_if(F.coalesce(common & ~F.col("h_pop").eqNullSafe(F.col("p_pop")), F.lit(False)))
        .alias("changed_popularity"))
    return (both_ids.join(counted, "snapshot_id", "left")
            .select("snapshot_id",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                      ("history_titles", "payload_titles", "common_titles", "changed_popularity")]))


def _landed_columns(files: DataFrame, landing_root: str) -> DataFrame:
    """(payload_id, path, received_at, body) from whole-file text rows with file metadata."""
    base = landing_root.rstrip("/")
    parent = base.rsplit("/", 1)[0] + "/"
    full = F.col("_metadata.file_path")
    local = F.regexp_replace(full, "^file:(//)?", "")
    rel = F.when(local.startswith(parent), F.substring(local, len(parent) + 1, 1 << 30)).otherwise(local)
    received = F.col("_metadata.file_modification_time")
    return files.select(F.xxhash64(full, received).alias("payload_id"), rel.alias("path"),
                        received.alias("received_at"), F.col("value").alias("body"))


def read_landing_folder(spark: SparkSession, landing_root: str) -> DataFrame:
    """Landed files straight from a landing folder, as (payload_id, path, received_at, body).

    ``path`` is made relative to the folder's parent, so it reads
    ``landing/...``; the file's modification time stands for its arrival.
    """
    files = (spark.read.format("text").option("wholetext", True)
             .option("recursiveFileLookup", True).load(landing_root))
    return _landed_columns(files, landing_root)


def stream_landing_folder(spark: SparkSession, landing_root: str,
                          max_files: int | None = None) -> DataFrame:
    """The landing folder as a stream of whole files, oldest first, in the landed-file schema.

    The file source remembers which files it has handed out in the query's
    checkpoint, so a restarted stream reads only files that arrived since.
    """
    reader = (spark.readStream.format("text").option("wholetext", True)
              .option("recursiveFileLookup", True).option("latestFirst", False))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _landed_columns(reader.load(landing_root), landing_root)


def scan_trending_json(spark: SparkSession, path: str) -> DataFrame:
    """One row per element of ``results`` in the trending JSON files under ``path``.

    Each file is one JSON document (``multiLine``); the fixed result schema
    ignores extra fields and leaves missing ones NULL.  A file without a
    ``results`` array fails the read instead of silently giving no rows.
    """
    schema = schemas.T.StructType([
        schemas.T.StructField("results", schemas.T.ArrayType(schemas.TRENDING_RESULT))])
    docs = spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST").json(path)
    checked = docs.select(F.when(F.col("results").isNull(),
                                 F.raise_error(F.lit("trending file without a results array")))
                          .otherwise(F.col("results")).alias("results"))
    return checked.select(F.inline("results")).select(
        F.col("id").alias("movie_id"), "title", _iso_date(F.col("release_date")).alias("release_date"),
        "popularity", "vote_average", "vote_count", "genre_ids", "original_language")


def scan_genres_json(spark: SparkSession, path: str) -> DataFrame:
    """One (genre_id, genre_name) row per element of ``genres`` in the genre JSON files under ``path``."""
    schema = schemas.T.StructType([
        schemas.T.StructField("genres", schemas.T.ArrayType(schemas.GENRE_ENTRY))])
    docs = spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST").json(path)
    checked = docs.select(F.when(F.col("genres").isNull(),
                                 F.raise_error(F.lit("genre file without a genres array")))
                          .otherwise(F.col("genres")).alias("genres"))
    return checked.select(F.inline("genres")).withColumnsRenamed({"id": "genre_id", "name": "genre_name"})


def list_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Files staged under ``path`` as rows: path, size in bytes and modification time.

    Uses the ``binaryFile`` source but selects only metadata columns, so file
    contents are not read.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
            .select("path", "length", "modificationTime"))


def stamp_snapshot(batch: DataFrame, taken_at=None) -> DataFrame:
    """Give every row of a batch the same snapshot time and snapshot id.

    ``taken_at`` is the snapshot's logical time (a ``datetime``, local clock);
    when omitted, the current local time of the run is used, once for all
    rows.  The id is that time's ``yyyyMMdd'T'HHmmss`` text.
    """
    stamp = (F.lit(taken_at).cast("timestamp_ntz") if taken_at is not None
             else F.localtimestamp())
    return (batch.withColumn("snapshot_timestamp", stamp)
            .withColumn("snapshot_id", F.date_format("snapshot_timestamp", SNAPSHOT_FORMAT)))
