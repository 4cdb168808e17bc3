"""Removing benchmark passages from training text with a generalised suffix automaton.

The automaton holds every word sequence of the benchmark items.  Streaming a
document through it gives, at each word, the longest item passage that ends
there; where that reaches the window length, the words are hits.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgap.llm.tables import pack, saved, unpack

#: Digits, lower-cased letters and all non-ASCII bytes make words; other bytes part them.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
AUTOMATON_WORDS = 200_000


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split() if text else []


class SuffixAutomaton:
    """All word sequences of a set of items, with the items that hold each window.

    A window is ``window`` consecutive words of an item; an item of fewer words
    is one window as a whole.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        coded = [(item, [self.ids.setdefault(w, len(self.ids)) for w in words]) for item, words in items if words]
        for _, words in coded:
            last = 0
            for w in words:
                last = self._extend(last, w)
        self.owners: dict[int, set[str]] = defaultdict(set)
        self.short: dict[int, dict[int, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, words in coded:
            state = 0
            for w in words:
                state = self.next[state][w]
                at = state
                while at and self.length[at] >= window and item not in self.owners[at]:
                    self.owners[at].add(item)
                    at = self.link[at]
            if len(words) < window:
                self.short[state][len(words)].add(item)
        self.least = min([window, *(len(words) for _, words in coded)])
        self._shorts: dict[int, list[tuple[int, set[str]]]] = {0: []}

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` after state ``last`` and return the state of the longer sequence."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state({}, 0, self.length[last] + 1)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            self.link[new] = target if self.length[target] == self.length[at] + 1 else self._split(at, word, target)
        return new

    def _split(self, at: int, word: int, target: int) -> int:
        """Give the sequences of ``target`` that are reached from ``at`` a state of their own."""
        copy = self._state(dict(self.next[target]), self.link[target], self.length[at] + 1)
        self.link[target] = copy
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _short_suffixes(self, state: int) -> list[tuple[int, set[str]]]:
        """Short items that are a suffix of the state's longest sequence."""
        if state not in self._shorts:
            own = list(self.short[state].items()) if state in self.short else []
            self._shorts[state] = own + self._short_suffixes(self.link[state])
        return self._shorts[state]

    def find(self, words: list[bytes]) -> list[tuple[int, int, set[str]]]:
        """``(first word, end, items)`` of every window occurrence in ``words``."""
        ids = np.fromiter((self.ids.get(w, -1) for w in words), np.int32, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], ids >= 0, [False]])))
        found = []
        for start, end in edges.reshape(-1, 2)[np.diff(edges.reshape(-1, 2))[:, 0] >= self.least].tolist():
            state = matched = 0
            for at, w in enumerate(ids[start:end].tolist(), start + 1):
                while state and w not in self.next[state]:
                    state = self.link[state]
                    matched = self.length[state]
                if w in self.next[state]:
                    state = self.next[state][w]
                    matched += 1
                if matched >= self.window:
                    top = state
                    while self.length[self.link[top]] >= self.window:
                        top = self.link[top]
                    found.append((at - self.window, at, self.owners[top]))
                for size, items in self._short_suffixes(state) if self.short and state else ():
                    if size <= matched:
                        found.append((at - size, at, items))
        return found


def _item_groups(benchmark: DataFrame) -> list[DataFrame]:
    """Benchmark items in groups of about ``AUTOMATON_WORDS`` words; an item stays whole."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").filter(
        F.col("item").isNotNull() & F.col("text").isNotNull())
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = 1 + size // (4 * AUTOMATON_WORDS)
    group = F.pmod(F.xxhash64("item", "text"), F.lit(groups))
    return [items.filter(group == g) for g in range(groups)]


def _ship(group: DataFrame) -> Broadcast:
    return group.sparkSession.sparkContext.broadcast([(r["item"], words_of(r["text"])) for r in group.collect()])


def _merge(spans: list) -> list[list[int]]:
    """Join spans that overlap or touch."""
    merged: list[list[int]] = []
    for first, end in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([first, end])
    return merged


def _find(automaton: SuffixAutomaton, words: list[bytes]) -> tuple[list[list[int]], list[str]]:
    """Merged spans and sorted items."""
    found = automaton.find(words)
    return _merge([hit[:2] for hit in found]), sorted(set().union(*(hit[2] for hit in found)))


def _with_group_hits(docs: DataFrame, groups: list[DataFrame], window: int) -> DataFrame:
    """Add ``_spans`` and ``_items``, found in one pass over the texts for each group of items."""
    docs = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "texts")
    found = []
    for group in groups:
        shipped = _ship(group)

        def run(batches, shipped=shipped):
            automaton = SuffixAutomaton(shipped.value, window)
            for batch in batches:
                hits = [(row, *_find(automaton, words_of(text)))
                        for row, text in zip(batch.column("_row").to_pylist(), batch.column("text").to_pylist())]
                rows, spans, items = zip(*hits) if (hits := [h for h in hits if h[1]]) else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(spans, SPANS), pa.array(items, ITEMS)],
                                                 ["_row", "_spans", "_items"])

        found.append(saved(docs.select("_row", "text").mapInArrow(
            run, "_row bigint, _spans array<array<bigint>>, _items array<string>"), "group-hits"))
        shipped.destroy()
    hits = reduce(DataFrame.union, found).groupBy("_row").agg(
        *[F.flatten(F.collect_list(c)).alias(c) for c in ("_spans", "_items")])
    return docs.join(hits, "_row", "left").drop("_row")


SPANS, ITEMS = pa.list_(pa.list_(pa.int64())), pa.list_(pa.string())


def match_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, cut: bool = False) -> DataFrame:
    """Add ``n_words``, ``hits`` and ``items`` to every row of ``docs``.

    ``hits`` are the merged word spans ``[first, end)`` inside window occurrences
    and ``items`` the sorted ids of the items found.  Null or empty texts have no
    words and no hits; items without an id or words match nothing, and items
    that share an id count as one.  Columns of the added names are replaced.
    With ``cut`` the hit spans are removed from ``text``.
    Each automaton holds a bounded part of the benchmark.  A larger benchmark
    takes several passes over the texts, with one automaton in memory at a time.
    """
    groups = _item_groups(benchmark)
    docs = docs.drop("n_words", "hits", "items")
    names = docs.columns

    if len(groups) > 1:
        docs, shipped = _with_group_hits(docs, groups, window), None
    else:
        shipped = _ship(groups[0])

    def run(batches):
        automaton = shipped and SuffixAutomaton(shipped.value, window)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            words = [words_of(t) for t in texts]
            if automaton:
                found = [_find(automaton, w) for w in words]
            else:
                found = [(_merge(s or []), sorted(set(i or [])))
                         for s, i in zip(batch.column("_spans").to_pylist(), batch.column("_items").to_pylist())]
            sizes, spans, items = [len(w) for w in words], [s for s, _ in found], [i for _, i in found]
            columns = {c: batch.column(c) for c in names}
            if cut:
                columns["text"] = pa.array([_cut(t, s) if s else t for t, s in zip(texts, spans)], pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns.values(), pa.array(sizes, pa.int64()),
                 pa.array(spans, SPANS), pa.array(items, ITEMS)],
                [*names, "n_words", "hits", "items"])

    schema = docs.select(names).withColumns({"n_words": F.lit(0).cast("long"), "hits": F.array().cast("array<array<bigint>>"),
                               "items": F.array().cast("array<string>")}).schema
    return docs.mapInArrow(run, schema)


def _cut(text: str, spans: list[list[int]]) -> str:
    data = text.encode()
    words = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(WORD_BYTES))]
    kept, at = [], 0
    for first, end in spans:
        kept.append(data[at:words[first][0]])
        at = words[end - 1][1]
    return b"".join([*kept, data[at:]]).decode()


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10, coverage: float = 0.5) -> DataFrame:
    """Cut benchmark passages out of the texts; drop documents that are mostly benchmark.

    A span is removed when it reaches the window length (or is a whole shorter
    item); a document goes when hits cover more than ``coverage`` of its words.
    Documents without hits pass unchanged, null and empty texts included.
    ``n_chars`` follows the text where the table has it.
    """
    needed = ("text",)
    covered = F.aggregate("hits", F.lit(0).cast("long"), lambda n, span: n + F.get(span, F.lit(1)) - F.get(span, F.lit(0)))
    clean = match_benchmark(pack(docs, *needed), benchmark, window, cut=True) \
        .filter(covered <= F.col("n_words") * F.lit(coverage)) \
        .withColumn("_hit", F.size("hits") > 0)
    if "n_chars" in docs.columns:
        length = F.when(F.col("_hit"), F.length("text").cast(docs.schema["n_chars"].dataType)) \
            .otherwise(F.col("_others.n_chars"))
        clean = clean.withColumn("_others", F.col("_others").withField("n_chars", length))
    return unpack(clean, docs.columns, *needed)
