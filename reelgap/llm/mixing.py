"""Mixing sources to target weights by weighted fair queueing.

Each source's documents stand in a shuffled queue.  A document's virtual
finish time is the number of words its source has served up to and including
it, divided by the source's weight.  Serving all queues in order of finish
time until the word budget is used gives every source its weighted share; a
source that runs out leaves its share to the others by weight.  A source may
be served ``max_repeats`` times over, one pass after the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgap.llm.tables import pack, saved, unpack, with_total_before

WORD = r"[^\x20\x09-\x0D]+"


def ranked_weights(sources: DataFrame, pattern: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """``source, weight``: weights repeat along the sources' code-point order, null last.

    ``sources`` has one row per source, so its window is small.
    """
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weights = F.array(*[F.lit(float(w)) for w in pattern])
    return sources.select("source", F.get(weights, rank % len(pattern)).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, budget_share: float,
                   max_repeats: int) -> DataFrame:
    """One row per source with its size, weight and target words.

    Targets are ``min(max_repeats * source_size, weight * level)`` with the one
    level at which they add up to the budget.  With sources sorted by the level
    at which they run out, the level is the largest of (budget - limits of the
    sources before) / (weights from here on).
    """
    own = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    known = own.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source"))) \
        .select("s.source", "source_size", "weight", (F.col("source_size") * max_repeats).alias("_limit"))
    everything = Window.partitionBy()
    by_end = Window.orderBy(F.col("_limit") / F.col("weight"), F.asc_nulls_first("source"))
    before = by_end.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_end.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    by_name = Window.orderBy(F.asc_nulls_first("source")).rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(everything) * F.lit(budget_share)
    level = (budget - F.coalesce(F.sum("_limit").over(before), F.lit(0))) / F.sum("weight").over(onward)
    return (known.withColumn("budget", budget).withColumn("_level", level)
            .withColumn("target", F.least(F.col("_limit").cast("double"),
                                          F.col("weight") * F.max("_level").over(everything)))
            .withColumn("source_start", F.coalesce(F.sum("source_size").over(by_name), F.lit(0)))
            .drop("_limit", "_level"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, budget_share: float = 1.5,
                max_repeats: int = 2, seed: int = 17) -> DataFrame:
    """All rows of ``docs`` with the number of times the mix takes them.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; all its columns are kept
    and ``size`` (words), ``source_size``, ``target`` and ``copies`` are added
    (columns of these names are replaced).  ``weights`` has ``source, weight``;
    without it, 5, 2, 1 repeat over the sources.

    The queue order is a hash of id and text, so reruns agree, and rows that are
    equal in both are taken or left together.  The mix takes whole documents,
    so a source ends within about one document of its target.  A null source is
    a source of its own; a null or empty text has size 0.  No rows give no rows.

    What the mix takes of a source is a prefix of its queue.  The result is
    therefore found from ids and sizes alone and applied to the documents as
    one cutoff per source, without moving their texts.
    """
    added, needed = ["size", "source_size", "target", "copies"], ["doc_id", "source", "text"]
    columns = [c for c in docs.columns if c not in added]
    keyed = pack(docs.select(*columns), *needed).withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")) \
        .withColumn("_key", F.xxhash64(F.lit(seed), "doc_id", "text"))
    queue = saved(keyed.select("source", "size", "_key"), "queue")
    if weights is None:
        weights = ranked_weights(queue.select("source").distinct())
    sources = saved(source_targets(queue, weights, budget_share, max_repeats), "sources")

    served = with_total_before(queue, F.col("size"), [F.asc_nulls_first("source"), F.col("_key")], "_before")
    same_source = F.col("q.source").eqNullSafe(F.col("s.source"))
    passes = served.alias("q").join(sources.alias("s"), same_source).select(
        "q.source", "_key", "size", "budget",
        F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("_pass"),
        (F.col("_before") - F.col("source_start") + F.col("size")).alias("_served"), "source_size", "weight")
    timed = passes.withColumn("_finish", (F.col("_pass") * F.col("source_size") + F.col("_served")) / F.col("weight")) \
        .select("source", "_key", "size", "budget", "_pass", "_finish")
    line = with_total_before(timed, F.col("size"), [F.col("_finish"), F.asc_nulls_first("source"), F.col("_key")],
                             "_before")
    taken = line.filter(F.col("_before") + F.col("size") <= F.col("budget"))
    last = taken.groupBy("source").agg(F.max(F.struct("_pass", "_key")).alias("_last"))
    cutoffs = saved(sources.alias("s").join(last.alias("l"), F.col("s.source").eqNullSafe(F.col("l.source")), "left")
                    .select(F.col("s.source").alias("_source"), "source_size", "target", "_last"), "cutoffs")

    copies = F.when(F.col("_last").isNull(), 0).otherwise(
        F.col("_last._pass") + (F.col("_key") <= F.col("_last._key")).cast("int"))
    mixed = keyed.join(cutoffs, F.col("source").eqNullSafe(F.col("_source"))).withColumn("copies", copies)
    return unpack(mixed, columns + added, *needed, *added)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs``, all columns unchanged, as often as the mix takes it."""
    needed = ("doc_id", "source", "text")
    mixed = mix_sources(pack(docs, *needed), **options).filter("copies > 0")
    repeated = mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return unpack(repeated, docs.columns, *needed)
