"""Lossless CSV export, compressed staging and the strict typed CSV load of the feed.

Encoding: one header line; fields quoted when they hold commas, quotes or
line breaks, quotes doubled; text never trimmed; timestamps with six
fraction digits; ``genre_ids`` as JSON array text.  A NULL is an empty field
and the empty string is ``""``, so the two stay apart.  Reading uses a NULL
marker that never occurs in data, which makes Spark's parser keep ``""`` as
the empty string while a bare empty field still reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
RECORDS_PER_FILE = 250_000
_NULL_MARKER = "\u0001"
# A text of null markers only is written with one more, so that it is not read as NULL.
_ONLY_MARKERS = r"\A\x01+\z"
_INTEGER_ARRAY = r"\A\s*\[\s*((-?[0-9]+|null)\s*(,\s*(-?[0-9]+|null)\s*)*)?\]\s*\z"

_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT + "XXX",
    "dateFormat": "yyyy-MM-dd",
}

_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": _NULL_MARKER,
}


def _encode(df: DataFrame) -> DataFrame:
    """Array columns as JSON text (``[3, 104]``), everything else as is."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.ArrayType):
            text = F.regexp_replace(F.to_json(F.col(field.name)), ",", ", ")
            cols.append(text.alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            marked = F.col(field.name).rlike(_ONLY_MARKERS)
            cols.append(F.when(marked, F.concat(F.lit(_NULL_MARKER), field.name)).otherwise(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write ``df`` as CSV files under ``path``, replacing earlier output.

    Fields may hold line breaks, so a file is read by one task.  Files are
    therefore kept to a bounded number of records.
    """
    writer = _encode(df).write.mode("overwrite").options(**_WRITE_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def read_csv_text(spark: SparkSession, path: str, names: list[str], mode: str = "PERMISSIVE") -> DataFrame:
    """Read CSV files as all-text columns ``names`` bound by position."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return spark.read.schema(schema).options(**_READ_OPTIONS).option("mode", mode).csv(path)


def decode(text: DataFrame, schema: T.StructType, strict: bool) -> DataFrame:
    """Type all-text columns by ``schema``.

    With ``strict`` a value that does not convert fails the job (through
    ``raise_error``, so the failure happens on the executors while writing,
    before anything is committed); otherwise it becomes NULL.
    """
    cols = []
    for field in schema.fields:
        raw = F.col(field.name)
        dtype = field.dataType
        if isinstance(dtype, T.StringType):
            marked = raw.rlike(_ONLY_MARKERS)
            cols.append(F.when(marked, F.substring(raw, 2, 1 << 30)).otherwise(raw).alias(field.name))
            continue
        if isinstance(dtype, T.ArrayType):
            value = F.from_json(raw, dtype)
            bad = raw.isNotNull() & (value.isNull() | ~raw.rlike(_INTEGER_ARRAY))
        elif isinstance(dtype, T.TimestampNTZType):
            shape = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
            value = F.when(raw.rlike(shape), raw.try_cast("timestamp_ntz"))
            bad = raw.isNotNull() & value.isNull()
        elif isinstance(dtype, T.DateType):
            value = F.when(raw.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(raw, "yyyy-MM-dd"))
            bad = raw.isNotNull() & value.isNull()
        else:
            value = raw.try_cast(dtype)
            bad = raw.isNotNull() & value.isNull()
        if strict:
            value = F.when(bad, F.raise_error(
                F.concat(F.lit(f"bad {field.name} value: "), raw))).otherwise(value)
        cols.append(value.alias(field.name))
    return text.select(*cols)


def read_csv_records(spark: SparkSession, path: str, schema: T.StructType, damaged: str) -> DataFrame:
    """Typed records, with a column ``damaged`` that tells a wrong number of fields.

    Spark notices one only while it parses whole records, so column pruning is off.
    """
    raw = T.StructType([T.StructField(n, T.StringType()) for n in [*schema.fieldNames(), "_corrupt_record"]])
    text = spark.read.schema(raw).options(**_READ_OPTIONS, columnPruning="false").csv(path)
    typed = decode(text.withColumn("_corrupt_record", F.col("_corrupt_record").isNotNull().cast("string")),
                   T.StructType([*schema.fields, T.StructField("_corrupt_record", T.BooleanType())]), strict=False)
    return typed.withColumnRenamed("_corrupt_record", damaged)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by ``write_csv`` back with their original types."""
    return decode(read_csv_text(spark, path, schema.fieldNames()), schema, strict=False)


def load_csv_strict(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed positional load that fails whole on a bad record.

    A record with more or fewer fields than ``schema`` fails the read
    (FAILFAST treats a wrong field count as malformed), and
    a value that does not convert fails through ``decode``.  Nothing is
    computed until the caller writes or collects the result, and a failed
    write job commits nothing.
    """
    text = read_csv_text(spark, path, schema.fieldNames(), mode="FAILFAST")
    return decode(text, schema, strict=True)


def append_strict_load(spark: SparkSession, path: str, schema: T.StructType, table_path: str) -> DataFrame:
    """Strictly load CSV files at ``path`` and append them to the Parquet table at ``table_path``."""
    rows = load_csv_strict(spark, path, schema)
    rows.write.mode("append").parquet(table_path)
    return spark.read.schema(schema).parquet(table_path)
