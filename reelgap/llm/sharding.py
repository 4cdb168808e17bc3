"""Uniform random sharding with exact shard sizes.

A uniform shuffle sends a random number of rows from each input partition to
each shard; those numbers follow a multivariate hypergeometric law whose row
sums are the partition sizes and whose column sums are the shard sizes.  The
matrix is drawn first, from the partition sizes alone.  Each partition then
permutes its rows and deals them out by its row of the matrix, and each shard
permutes what it received.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from reelgap.llm.tables import pack, saved, unpack

ROWS_IN_ORDER = 1_000


def hypergeometric(good: int, bad: int, sample: int, rng: np.random.Generator) -> int:
    """How many of ``sample`` draws without replacement are among the ``good``.

    Inverts the distribution over 12 standard deviations around its mode, which
    works for populations beyond the 10**9 that numpy's own sampler accepts.
    """
    low, high = max(0, sample - bad), min(good, sample)
    if low == high:
        return low
    total = good + bad
    mode = min(high, max(low, (sample + 1) * (good + 1) // (total + 2)))
    width = 20 + int(12 * (sample * (good / total) * (bad / total)) ** 0.5)
    k = np.arange(max(low, mode - width), min(high, mode + width), dtype=np.float64)
    steps = np.log((good - k) * (sample - k)) - np.log((k + 1) * (bad - sample + k + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    mass = np.cumsum(np.exp(logs - logs.max()))
    return int(max(low, mode - width) + np.searchsorted(mass, rng.random() * mass[-1], side="right"))


def shard_sizes(rows: int, shards: int) -> list[int]:
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def communication_matrix(partition_rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows to send from each partition to each shard."""
    rng = np.random.default_rng(seed)
    room = shard_sizes(sum(partition_rows), shards)
    matrix = []
    for rows in partition_rows:
        sent, others = [], sum(room)
        for s in range(shards):
            others -= room[s]
            sent.append(hypergeometric(room[s], others, rows, rng))
            rows -= sent[-1]
        room = [r - x for r, x in zip(room, sent)]
        matrix.append(sent)
    return matrix


def shuffle_to_shards(rows: DataFrame, shards: int = 24, seed: int = 11) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... inside the shard).

    Shard sizes differ by one row at most, and all assignments that keep them
    are equally likely.  Every column is kept (``shard`` and ``slot`` are
    replaced); values, nulls and repeated rows play no part in the draw.  No
    rows give no rows.  The driver holds one count per input partition and
    shard, never rows.
    """
    spark, columns = rows.sparkSession, [c for c in rows.columns if c not in ("shard", "slot")]
    # after the sort, the low 33 bits of the id number the rows inside their partition
    permuted = saved(pack(rows.select(*columns)).withColumn("_first", F.rand(seed)).withColumn("_second", F.rand(seed + 1))
                     .sortWithinPartitions("_first").drop("_first").withColumn("_id", F.monotonically_increasing_id()),
                     "permuted")
    placed = permuted.withColumn("_part", F.shiftright("_id", 33).cast("int"))
    counts = sorted((r["_part"], r["count"]) for r in placed.groupBy("_part").count().collect())
    matrix = communication_matrix([n for _, n in counts], shards, seed)
    edges = json.dumps([{"_part": part, "edges": np.cumsum(sent).tolist()}
                        for (part, _), sent in zip(counts, matrix)])
    plan = spark.range(1).select(F.inline(F.from_json(
        F.lit(edges), "array<struct<_part:int,edges:array<bigint>>>")))
    # a shard's rows are put in order by stretches of the random key, so that no task sorts a whole shard
    stretches = sum(n for _, n in counts) // (shards * ROWS_IN_ORDER) + 1
    rank = F.col("_id").bitwiseAND((1 << 33) - 1)
    dealt = placed.join(plan, "_part") \
        .withColumn("shard", F.size(F.filter("edges", lambda e: e <= rank))) \
        .withColumn("_stretch", F.floor(F.col("_second") * stretches)).drop("_part", "edges")
    earlier = Window.partitionBy("shard").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "_stretch").count().select(
        "shard", "_stretch", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("shard", "_stretch").orderBy("_second", "_id")) - 1
    slots = dealt.withColumn("_place", inside).join(starts, ["shard", "_stretch"]) \
        .withColumn("slot", F.col("_start") + F.col("_place"))
    return unpack(slots, [*columns, "shard", "slot"], "shard", "slot")
