"""Exact top-k BM25 search with an inverted index and block-max pruning.

The index is a table of shards.  A shard holds the postings of some thousand
documents, cut into blocks of similar documents.  Each word's best weight in a
block gives a query's upper bound for that block, as in block-max WAND.  Blocks
whose bound falls below the k-th best score so far are skipped, and that score
rises from block to block.  Document frequencies and the mean length come from
the whole corpus, so the best of all shards' results are the exact answer.

Many queries go through a shard together: for words that stand in many
documents, bounds and scores are matrix products, which cost far less than
walking through long posting lists once per query.

Shards are searched in turns, each about as large as all before it.  The k-th
best score so far is a bound for the next turn, whose shards then report only
what can still enter the result.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgap.llm.decontamination import words_of
from reelgap.llm.tables import saved

K1, B = 1.2, 0.75
BLOCK = 256
#: Words in this part of a shard's documents are matched by matrix products, rarer ones by their postings.
FREQUENT = 0.05
#: Queries times documents that are scored together.
CELLS = 1 << 22
#: Scores count to six decimals, so that equal texts tie whatever the order of their sums.
DECIMALS, MARGIN = 6, 1e-5
NO_ID = np.iinfo(np.int64).max
SHARD_WORDS = 4_000_000
QUERY_BLOCK_TERMS = 4_000_000
FIRST_SHARDS = 8
INDEX_SCHEMA = "n_words bigint, doc_ids array<bigint>, lengths binary, words binary, starts binary, postings binary, times binary"


def build_index(docs: DataFrame) -> DataFrame:
    """Index shards of every row of ``docs(doc_id, text)``; postings are sorted by word, then document.

    Inside a shard, documents stand by their most frequent word and their length.
    Texts of one language and size thereby share blocks, which keeps bounds low.
    """

    def shard(doc_ids, texts_words, ids):
        lengths = np.array([len(w) for w in texts_words], np.int64)
        keys = np.concatenate(texts_words) * len(doc_ids) + np.repeat(np.arange(len(doc_ids)), lengths)
        keys, times = np.unique(keys, return_counts=True)
        word, doc = np.divmod(keys, len(doc_ids))
        usual = np.zeros(len(doc_ids), np.int64)
        np.maximum.at(usual, doc, times * (len(ids) + 1) + len(ids) - word)
        order = np.lexsort((lengths, usual % (len(ids) + 1)))
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        doc_ids, lengths, keys = [doc_ids[i] for i in order], lengths[order], word * len(doc_ids) + place[doc]
        order = np.argsort(keys)
        keys, times = keys[order], times[order]
        starts = np.searchsorted(keys, np.arange(len(ids) + 1) * len(doc_ids))
        return pa.RecordBatch.from_arrays(
            [pa.array([lengths.sum()]), pa.array([doc_ids], pa.list_(pa.int64())),
             *(pa.array([x], pa.binary()) for x in (
                 lengths.astype(np.int32).tobytes(), b" ".join(ids), starts.astype(np.int32).tobytes(),
                 (keys % len(doc_ids)).astype(np.int32).tobytes(), np.minimum(times, 2**31 - 1).astype(np.int32).tobytes()))],
            ["n_words", "doc_ids", "lengths", "words", "starts", "postings", "times"])

    def run(batches):
        doc_ids, texts, ids, held = [], [], {}, 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = words_of(text.as_py())
                doc_ids.append(doc_id)
                texts.append(np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words)))
                held += len(words)
                if held >= SHARD_WORDS:
                    yield shard(doc_ids, texts, ids)
                    doc_ids, texts, ids, held = [], [], {}, 0
        if doc_ids:
            yield shard(doc_ids, texts, ids)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, INDEX_SCHEMA)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the ranges, and the range each belongs to."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes), owner


class Shard:
    """One shard in memory, with every posting's BM25 weight and the frequent words' best weight per block."""

    def __init__(self, row: dict, mean_length: float):
        read = lambda name: np.frombuffer(row[name], np.int32)
        self.doc_ids = np.array([NO_ID if d is None else d for d in row["doc_ids"]], np.int64)
        self.word_ids = {w: i for i, w in enumerate(row["words"].split(b" "))}
        self.docs, self.starts = read("postings"), read("starts")
        times = read("times").astype(np.float64)
        norm = K1 * (1 - B + B * read("lengths") / max(mean_length, 1e-9))
        self.weights = times * (K1 + 1) / (times + norm[self.docs])
        found = np.diff(self.starts)
        frequent = np.flatnonzero(found > FREQUENT * len(self.doc_ids))
        self.column = np.full(len(found), -1)
        self.column[frequent] = np.arange(len(frequent))
        postings, column = _ranges(self.starts[frequent], self.starts[frequent + 1])
        order = np.argsort(self.docs[postings], kind="stable")
        self.common = self.docs[postings][order], column[order], self.weights[postings][order]
        self.edges = np.append(np.arange(0, len(self.doc_ids), BLOCK), len(self.doc_ids))
        self.cuts = np.searchsorted(self.common[0], self.edges)
        self.maxima = np.zeros((len(frequent), len(self.edges) - 1))
        np.maximum.at(self.maxima, (self.common[1], self.common[0] // BLOCK), self.common[2])

    def _block(self, block: int) -> np.ndarray:
        """Weights of the frequent words in a block's documents."""
        docs, column, weights = (x[self.cuts[block]:self.cuts[block + 1]] for x in self.common)
        found = np.zeros((len(self.maxima), self.edges[block + 1] - self.edges[block]))
        found[column, docs - self.edges[block]] = weights
        return found

    def top(self, queries: list[tuple[list[bytes], np.ndarray]], k: int, least: np.ndarray) -> list[list[tuple[int | None, float]]]:
        """For each query of words and weights, the ``k`` best ``(doc_id, score)`` that reach its ``least``; ties by smaller id."""
        step = max(1, CELLS // len(self.doc_ids))
        return [found for at in range(0, len(queries), step)
                for found in self._top(queries[at:at + step], k, least[at:at + step].copy())]

    def _top(self, queries, k, least):
        common, rare = np.zeros((len(queries), len(self.maxima))), np.zeros((len(queries), len(self.doc_ids)))
        for row, (words, weights) in enumerate(queries):
            ids = np.fromiter((self.word_ids.get(w, -1) for w in words), np.int64, len(words))
            ids, weights = ids[ids >= 0], weights[ids >= 0]
            column = self.column[ids]
            common[row, column[column >= 0]] = weights[column >= 0]
            ids, weights = ids[column < 0], weights[column < 0]
            postings, word = _ranges(self.starts[ids], self.starts[ids + 1])
            rare[row] = np.bincount(self.docs[postings], self.weights[postings] * weights[word], len(self.doc_ids))
        bounds = common @ self.maxima + np.maximum.reduceat(rare, self.edges[:-1], axis=1)
        best = [[] for _ in queries]
        for block in np.argsort(-bounds.sum(0), kind="stable"):
            rows = np.flatnonzero((bounds[:, block] > 0) & (bounds[:, block] >= least - MARGIN))
            if not len(rows):
                continue
            start, end = self.edges[block], self.edges[block + 1]
            exact = common[rows] @ self._block(block) + rare[rows, start:end]
            scores = np.where(exact > 0, np.round(exact, DECIMALS), -1)
            for row, own in zip(rows, scores):
                hits = np.flatnonzero(own >= least[row])
                if len(hits) > k:
                    hits = hits[own[hits] >= np.partition(own[hits], -k)[-k]]
                if len(hits):
                    best[row] = sorted([*best[row], *zip((-own[hits]).tolist(), self.doc_ids[start + hits].tolist())])[:k]
                    if len(best[row]) == k:
                        least[row] = max(least[row], -best[row][-1][0])
        return [[(None if doc_id == NO_ID else doc_id, -score) for score, doc_id in found] for found in best]


def _document_frequencies(index: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                found = np.diff(np.frombuffer(row["starts"], np.int32)).astype(np.int64)
                if len(found):
                    yield pa.RecordBatch.from_arrays([pa.array(row["words"].split(b" "), pa.binary()), pa.array(found)],
                                                     ["word", "found"])

    counts = index.select("words", "starts").mapInArrow(run, "word binary, found bigint")
    return counts.groupBy("word").agg(F.sum("found").alias("found"))


def _weighted_terms(queries: DataFrame, frequencies: DataFrame, documents: int) -> DataFrame:
    """``query, query_id, terms``: each query's words with their BM25 weight, in word order."""

    def run(batches):
        for batch in batches:
            terms = [[{"word": w, "times": n} for w, n in Counter(words_of(t.as_py())).items()] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("query"), batch.column("query_id"),
                 pa.array(terms, pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())])))],
                ["query", "query_id", "terms"])

    words = queries.select(F.monotonically_increasing_id().alias("query"), F.col("query_id").cast("long"), "text") \
        .mapInArrow(run, "query bigint, query_id bigint, terms array<struct<word:binary,times:bigint>>")
    weight = F.col("times") * F.log1p((documents - F.col("found") + 0.5) / (F.col("found") + 0.5))
    return saved(words.select("query", "query_id", F.inline("terms")), "query-words").join(frequencies, "word") \
        .groupBy("query", "query_id").agg(F.sort_array(F.collect_list(F.struct("word", weight.alias("weight")))).alias("terms"))


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, doc_id, score``: the ``k`` best documents for each query text.

    ``queries`` has ``query_id, text``; every word of the text is a term, as often
    as it occurs.  Documents without a common word are no results, so null and
    empty texts neither find nor are found.  Equal scores rank by smaller id,
    null ids last; scores count to six decimals.  Repeated rows are results, or queries, of their own.
    Queries are answered in blocks of bounded size, each against the whole index.
    """
    turn = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << 30)) / (1 << 30)
    index = saved(build_index(docs).withColumn("turn", turn), "index")
    documents, words, shards = index.agg(F.coalesce(F.sum(F.size("doc_ids")), F.lit(0)),
                                         F.coalesce(F.sum("n_words"), F.lit(0)), F.count(F.lit(1))).first()
    weighted = saved(_weighted_terms(queries, _document_frequencies(index), documents), "queries")
    blocks = 1 + (weighted.agg(F.sum(F.size("terms"))).first()[0] or 0) // QUERY_BLOCK_TERMS
    mean_length = words / max(1, documents)

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))

    def search_shards(part: DataFrame, queries: DataFrame) -> DataFrame:
        shipped = docs.sparkSession.sparkContext.broadcast(queries.toArrow().combine_chunks())

        def run(batches):
            numbers, query_ids, words, weights, least = shipped.value.columns
            queries = [(w.as_py(), f.values.to_numpy()) for w, f in zip(words, weights)]
            names = list(zip(numbers.to_pylist(), query_ids.to_pylist()))
            for batch in batches:
                for at in range(batch.num_rows):
                    shard = Shard({c: batch.column(c)[at].as_py() for c in batch.schema.names}, mean_length)
                    found = [(*name, *hit) for name, hits in zip(names, shard.top(queries, k, least.to_numpy())) for hit in hits]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                        zip(*found) if found else [[]] * 4, (pa.int64(), pa.int64(), pa.int64(), pa.float64()))],
                        ["query", "query_id", "doc_id", "score"])

        return part.drop("turn").mapInArrow(run, "query bigint, query_id bigint, doc_id bigint, score double")

    def answers(block: int) -> DataFrame:
        queries = weighted.filter(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).select(
            "query", "query_id", F.col("terms.word").alias("words"), F.col("terms.weight").alias("weights"))
        best, low, high = None, 0.0, FIRST_SHARDS / max(1, shards)
        while low < 1:
            part = index.filter((F.col("turn") >= low) & (F.col("turn") < high))
            if best is None:
                found = search_shards(part, queries.withColumn("least", F.lit(0.0)))
            else:
                bound = best.filter(F.col("rank") == k).select("query", F.col("score").alias("least"))
                found = best.drop("rank").unionByName(search_shards(
                    part, queries.join(bound, "query", "left").fillna(0.0, ["least"])))
            best = saved(found.withColumn("rank", rank).filter(F.col("rank") <= k), "answers")
            low, high = high, high * 2
        return best

    found = answers(0)
    for block in range(1, blocks):
        found = found.unionByName(answers(block))
    return found.select("query_id", "rank", "doc_id", "score")
