"""Collocations: phrases whose words stand together more often than their parts alone would.

Counting follows prefix-free parsing.  Texts are cut into chunks after words
that their own content marks, so repeated passages give the same chunks
wherever they stand.  Each distinct chunk is kept once with its frequency, and
phrases are counted inside distinct chunks, weighted by it.  Neighbouring chunks
overlap by the words a phrase can reach ahead; a phrase belongs to the chunk
that owns its first word, so overlaps count once.
"""

from __future__ import annotations

from collections import Counter
from functools import partial, reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgap.llm.tables import saved

#: Phrases end at these bytes; a tab parts words like a space.
BREAKS = bytes.maketrans(b".,;:!?\x0B\x0C\x0D\t", b"\n" * 9 + b" ")
#: A chunk owns at least and at most so many words, and ends at one marked word in SPACING in between.
SHORTEST, LONGEST, SPACING = 8, 64, 8
#: Words and chunks that a task counts together.
BLOCK = 1_000_000
#: Up to so many frequent phrases of one length are handed to all tasks, as 64 MB of bits at most.
FILTERED = 1 << 25


def chunks(words: list[bytes], ahead: int):
    """``(chunk, owned)``: the chunk's words joined by spaces, of which the first ``owned`` are its own."""
    start = 0
    while start < len(words):
        stop = start + SHORTEST
        while stop < len(words) and stop - start < LONGEST and crc32(words[stop - 1]) % SPACING:
            stop += 1
        stop = min(stop, len(words))
        yield b" ".join(words[start:stop + ahead]), stop - start
        start = stop


def chunk_table(docs: DataFrame, longest: int) -> DataFrame:
    """``lang, chunk, owned, times`` for the distinct chunks of all texts."""
    def run(batches):
        found = Counter()

        def flush():
            rows = list(found)
            columns = [*zip(*rows), found.values()] if rows else [[]] * 4
            batch = pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.binary(), pa.int32(), pa.int64()))],
                ["lang", "chunk", "owned", "times"])
            found.clear()
            return batch

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                for piece in (text or b"").lower().translate(BREAKS).split(b"\n"):
                    for chunk, owned in chunks(piece.split(), longest - 1):
                        found[lang, chunk, owned] += 1
                if len(found) > BLOCK:
                    yield flush()
        yield flush()

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "lang string, chunk binary, owned int, times long") \
        .groupBy("lang", "chunk", "owned").agg(F.sum("times").alias("times"))


def _codes(langs: np.ndarray, words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """64-bit hashes of the phrases of ``length`` words that start at ``at``."""
    code = langs[at]
    for k in range(length):
        code = (code ^ words[at + k]) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(32)
    return code


def _hashed(values: pa.Array) -> np.ndarray:
    return hash_array(values.to_numpy(zero_copy_only=False))


class _Words:
    """The words of some chunks one after the other, as numbers into ``known``."""

    def __init__(self, langs: pa.Array, chunks: pa.Array):
        lists = pc.split_pattern(chunks, " ")
        words, langs = lists.flatten().dictionary_encode(), langs.dictionary_encode()
        self.known, self.langs = words.dictionary, langs.dictionary
        self.ids = words.indices.to_numpy().astype(np.int64)
        sizes = lists.value_lengths().to_numpy()
        self.row = np.repeat(np.arange(len(sizes)), sizes)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.lang = langs.indices.to_numpy().astype(np.int64)[self.row]
        self.codes = partial(_codes, _hashed(self.langs)[self.lang], _hashed(self.known)[self.ids])


def _count(table: pa.Table, length: int, frequent: np.ndarray | None) -> pa.RecordBatch:
    """The phrases of ``length`` words in these chunks, and how often they occur."""
    words = _Words(table["lang"].combine_chunks(), table["chunk"].combine_chunks())
    at = np.arange(len(words.ids))
    at = at[(at - words.starts[words.row] < table["owned"].to_numpy()[words.row]) & (at + length <= words.ends[words.row])]
    if frequent is not None:
        for start in (0, 1):
            code = words.codes(at + start, length - 1) % np.uint64(8 * len(frequent))
            at = at[frequent[code >> np.uint64(3)] >> (code & np.uint64(7)).astype(np.uint8) & 1 > 0]
    phrase = words.lang[at] * len(words.known) + words.ids[at]
    for k in range(1, length):
        phrase = np.unique(phrase, return_inverse=True)[1] if k > 1 else phrase
        phrase = phrase * len(words.known) + words.ids[at + k]
    _, first, phrase = np.unique(phrase, return_index=True, return_inverse=True)
    n = np.zeros(len(first), np.int64)
    np.add.at(n, phrase, table["times"].to_numpy()[words.row[at]])
    start = at[first]
    text = pc.binary_join_element_wise(*[words.known.take(pa.array(words.ids[start + k])) for k in range(length)],
                                       pa.scalar(b" ", words.known.type))
    return pa.RecordBatch.from_arrays([words.langs.take(pa.array(words.lang[start])), text, pa.array(n)], ["lang", "phrase", "n"])


def _frequent_bits(phrases: DataFrame, length: int) -> np.ndarray | None:
    """A bit per hash of these phrases, eight times as many bits as phrases; None if there are too many to hand out."""
    size = phrases.count()
    if size > FILTERED:
        return None
    bits = 1 << max(10, (8 * size).bit_length())

    def run(batches):
        for batch in batches:
            words = _Words(batch.column("lang"), batch.column("phrase"))
            yield pa.RecordBatch.from_pydict({"bit": (words.codes(words.starts, length) % np.uint64(bits)).astype(np.int64)})

    marked = phrases.select("lang", F.col("phrase").cast("binary").alias("phrase")).mapInArrow(run, "bit long") \
        .groupBy((F.col("bit") / 8).cast("int").alias("byte")) \
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1), (F.col("bit") % 8).cast("int"))).cast("short").alias("bits")).toArrow()
    found = np.zeros(bits // 8, np.uint8)
    found[marked["byte"].to_numpy()] = marked["bits"].to_numpy()
    return found


def phrase_counts(chunked: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang, phrase, length, n`` for all phrases that occur at least ``least`` times.

    Lengths are counted one after the other.  A phrase can only be frequent if it
    is so without its first and without its last word; the bits of the frequent
    shorter phrases sift out most others before the shuffle.  They let some rare
    ones pass, which the exact counts then drop.

    Tasks add up blocks of chunks first, so that a phrase found everywhere is
    sent once per block.  Most phrases are rare; a second sum before the shuffle
    would only hold them all in memory, which the explicit partitioning avoids.
    """
    levels, bits = [], None
    for length in range(1, longest + 1):
        shared = chunked.sparkSession.sparkContext.broadcast(bits)

        def run(batches, length=length, shared=shared):
            held, size = [], 0
            for batch in batches:
                held.append(batch)
                size += batch.column("owned").to_numpy().sum()
                if size > BLOCK:
                    yield _count(pa.Table.from_batches(held), length, shared.value)
                    held, size = [], 0
            if size:
                yield _count(pa.Table.from_batches(held), length, shared.value)

        counts = chunked.mapInArrow(run, "lang string, phrase binary, n long").repartition("lang", "phrase") \
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
        levels.append(saved(counts.select("lang", F.col("phrase").cast("string").alias("phrase"),
                                          F.lit(length).alias("length"), "n"), "phrases"))
        if length < longest:
            bits = _frequent_bits(levels[-1], length)
    return reduce(DataFrame.unionByName, levels)


def _weakest_cut(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Score each phrase at the cut between its words that explains it best.

    A cut scores ``floor(1000000 * n * n / (l * r))`` for parts that occur ``l``
    and ``r`` times, in decimals of 38 digits, which counts up to 10^15 fit.
    """
    words = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", "n", words.alias("words"),
                          F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    parts = cuts.select("lang", "phrase", "n", "k", part(F.lit(1), F.col("k")).alias("first"),
                        part(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    side = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    both = parts.join(side("first", "l"), ["lang", "first"]).join(side("rest", "r"), ["lang", "rest"])
    score = F.expr("(1000000BD * cast(n as decimal(16, 0)) * n) div (cast(l as decimal(19, 0)) * r)")
    return both.groupBy("lang", "phrase", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")) \
        .select("lang", "phrase", "n", "cut.l", "cut.r", "cut.score")


def _most_around(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, around``: the count of the most frequent longer phrase that holds a phrase of two words or more."""
    words = F.split("phrase", " ")
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("length") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("length") - size + 1), lambda at: F.array_join(F.slice(words, at, size), " "))))
    return phrases.filter("length > 2").select("lang", "n", F.explode(spans).alias("phrase")) \
        .groupBy("lang", "phrase").agg(F.max("n").alias("around"))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: float = 0.5,
                 per_language: int = 2000) -> DataFrame:
    """The best-scored phrases of two to ``longest`` words of each language in ``docs(lang, text)``.

    Returns ``lang, rank, phrase, a, l, r, n, score``: the phrase's count, those
    of its parts at its weakest cut, and all words of the language.  Phrases that
    occur fewer than ``least`` times are left out, as are those that a longer
    phrase explains: one that holds them and is at least ``covered`` times as
    frequent.  Equal scores go by count, then by phrase.

    A null language is ``und``; null and empty texts have no words; repeated rows
    count as often as they stand; no texts give no rows.
    """
    chunked = saved(chunk_table(docs, longest), "chunks")
    counts = phrase_counts(chunked, longest, least)
    totals = chunked.groupBy("lang").agg(F.sum(F.col("owned") * F.col("times")).alias("total"))
    found = counts.filter("length > 1")
    free = found.join(_most_around(found), ["lang", "phrase"], "left") \
        .filter(F.col("around").isNull() | (F.col("around") < F.lit(covered) * F.col("n")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    ranked = _weakest_cut(free.select("lang", "phrase", "n"), counts).withColumn("rank", F.row_number().over(best)) \
        .filter(F.col("rank") <= per_language)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", F.col("n").alias("a"), "l", "r",
                                              F.col("total").alias("n"), "score")
