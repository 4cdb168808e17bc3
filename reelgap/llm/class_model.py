"""Class-based bigram language model (Brown clustering by word exchange).

Every word of the corpus belongs to a class, chosen so that the sequence of
classes becomes as predictable as possible.  A word's probability is that of
its class after the class before, times that of the word in its class.

The most frequent words are clustered first, one move at a time.  All others
then join the classes in rounds over the cluster: each word moves to the class
that fits the classes it stands between, and the classes' counts are brought up
to date after each round.
"""

from __future__ import annotations

from array import array
from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgap.llm.tables import saved

END = "\n"
SEEDS, CLASSES, SHAPES = 1500, 48, 8
ROUNDS = 3
LOOKED_UP = 150_000
MOST_WORDS = 400_000
MOST_CONTEXTS = 4_000_000
RUN_WORDS = 300_000
BASE = 0.1


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) words between ASCII white space."""
    return text.encode().lower().split() if text else []


def shape(word: bytes) -> int:
    """Unit of a word that is no seed, until it has a class: its length, and whether a letter ends it."""
    return min(3, len(word) // 5) * 2 + (word[-1:].isalnum() or word[-1] >= 128)


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` over all texts; ``END`` counts the texts."""

    def run(batches):
        counts = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(words_of(text.as_py()))
            counts[END.encode()] += batch.num_rows
            if len(counts) > MOST_WORDS:
                yield rows(counts)
                counts = Counter()
        if counts:
            yield rows(counts)

    def rows(counts):
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()).cast(pa.string()),
                                           pa.array(counts.values(), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class WordIds(dict):
    """Numbers words as they come, and holds the unit of each."""

    def __init__(self, unit: dict[bytes, int]):
        super().__init__()
        self.unit, self.units = unit, array("i")

    def __missing__(self, word: bytes) -> int:
        self[word] = at = len(self)
        found = self.unit.get(word)
        self.units.append(len(self.unit) + shape(word) if found is None else found)
        return at

    def read(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number and unit of each word."""
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return at, np.array(self.units, np.int64)[at]


def _runs(batches):
    """The words of several texts at a time, with the end before and after each text."""
    end = END.encode()
    words = [end]
    for batch in batches:
        for text in batch.column("text"):
            words += words_of(text.as_py())
            words.append(end)
            if len(words) > RUN_WORDS:
                yield words
                words = [end]
    if len(words) > 1:
        yield words


def count_pairs(docs: DataFrame, unit: dict[bytes, int]) -> np.ndarray:
    """How often each unit follows each other one; the matrix is bounded by the number of units."""
    units = len(unit) + SHAPES
    shipped = docs.sparkSession.sparkContext.broadcast(unit)

    def run(batches):
        counts = np.zeros(units * units, np.int64)
        known = WordIds(shipped.value)
        for words in _runs(batches):
            u = known.read(words)[1]
            counts += np.bincount(u[:-1] * units + u[1:], minlength=units * units)
            if len(known) > MOST_WORDS:
                known = WordIds(shipped.value)
        seen = np.flatnonzero(counts)
        for at in range(0, len(seen), 100_000):
            part = seen[at:at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(counts[part])], ["pair", "n"])

    found = docs.select("text").mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(units * units, np.int64)
    matrix[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    return matrix.reshape(units, units)


def _entropy(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 4) -> np.ndarray:
    """Class of every unit: each in turn moves to the class that makes the class sequence likeliest."""
    units = len(pairs)
    pairs = pairs.astype(np.float64)
    order = np.argsort(-pairs.sum(0), kind="stable")
    member = np.empty(units, np.int64)
    member[order] = np.arange(units) % classes
    one_hot = np.eye(classes)[member]
    after, before = pairs @ one_hot, pairs.T @ one_hot
    between = one_hot.T @ after
    for _ in range(sweeps):
        moved = 0
        for w in order:
            old, own = member[w], pairs[w, w]
            right, left = after[w].copy(), before[w].copy()
            right[old] -= own
            left[old] -= own
            between[old] -= right
            between[:, old] -= left
            between[old, old] -= own
            rows, columns = between.sum(1) + left, between.sum(0) + right
            diagonal = np.diag(between)
            gain = (_entropy(between + right) - _entropy(between)).sum(1) \
                + (_entropy(between + left[:, None]) - _entropy(between)).sum(0) \
                - _entropy(diagonal + right) - _entropy(diagonal + left) + _entropy(diagonal) \
                + _entropy(diagonal + right + left + own) \
                - _entropy(rows + right.sum() + own) + _entropy(rows) - _entropy(columns + left.sum() + own) + _entropy(columns)
            new = int(gain.argmax())
            between[new] += right
            between[:, new] += left
            between[new, new] += own
            if new != old:
                moved += 1
                member[w] = new
                after[:, old] -= pairs[:, w]
                after[:, new] += pairs[:, w]
                before[:, old] -= pairs[w]
                before[:, new] += pairs[w]
        if not moved:
            break
    return member


def count_contexts(docs: DataFrame, unit: dict[bytes, int], member: np.ndarray) -> DataFrame:
    """``word, context, n`` of all words but the seeds; a context is the class before times ``CLASSES`` plus the one after.

    The rows are dealt by word, once for all later steps: a word less frequent
    than every seed has a small share of all places.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(unit)

    def rows(place, contexts):
        seen, n = np.unique(np.concatenate(contexts), return_counts=True)
        words = pa.array(place.keys(), pa.binary()).cast(pa.string())
        for at in range(0, len(seen), 100_000):
            part = seen[at:at + 100_000]
            yield pa.RecordBatch.from_arrays([words.take(pa.array(part >> 12)), pa.array((part & 4095).astype(np.int32)),
                                              pa.array(n[at:at + 100_000])], ["word", "context", "n"])

    def run(batches):
        place, contexts, held = WordIds(shipped.value), [], 0
        for words in _runs(batches):
            at, units = place.read(words)
            others = np.flatnonzero(units >= len(shipped.value))
            classes = member[units]
            contexts.append(at[others] << 12 | (classes[others - 1] * CLASSES + classes[others + 1]))
            held += len(others)
            if len(place) > MOST_WORDS or held > MOST_CONTEXTS:
                yield from rows(place, contexts)
                place, contexts, held = WordIds(shipped.value), [], 0
        if held:
            yield from rows(place, contexts)

    return docs.select("text").mapInArrow(run, "word string, context int, n bigint") \
        .repartition("word").groupBy("word", "context").agg(F.sum("n").alias("n"))


def _neighbours(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """How often each word of a batch follows each class, and how often each class follows it."""
    contexts = batch.column("contexts")
    word = np.repeat(np.arange(batch.num_rows), contexts.value_lengths().to_numpy()) * CLASSES
    context, n = (contexts.flatten().field(i).to_numpy() for i in (0, 1))
    count = lambda classes: np.bincount(word + classes, n, batch.num_rows * CLASSES).reshape(-1, CLASSES)
    return count(context // CLASSES), count(context % CLASSES)


def _best_class(before: np.ndarray, after: np.ndarray, between: np.ndarray) -> np.ndarray:
    """The class whose neighbours are most like each word's own, measured against chance."""
    usual = np.outer(between.sum(1) + 1, between.sum(0) + 1) / (between.sum() + 1)
    fit = np.log((between + 5 * usual / (usual + 5)) / usual + 1e-3)
    return (before @ fit + after @ fit.T).argmax(1)


def _sum_pairs(counted: DataFrame) -> np.ndarray:
    """The class-by-class matrix of ``pair, n`` rows."""
    found = counted.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(CLASSES * CLASSES)
    matrix[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    return matrix.reshape(CLASSES, CLASSES)


def _pair_rows(between: np.ndarray) -> pa.RecordBatch:
    between = between.reshape(-1).astype(np.int64)
    seen = np.flatnonzero(between)
    return pa.RecordBatch.from_arrays([pa.array(seen), pa.array(between[seen])], ["pair", "n"])


def classify_words(contexts: DataFrame, between: np.ndarray, rounds: int = ROUNDS) -> DataFrame:
    """``word, n, class`` for every word of ``contexts``; ``between`` counts the seeds' class pairs.

    In a round all words choose at once, by the counts of the round before.
    """
    words = saved(contexts.groupBy("word").agg(F.collect_list(F.struct("context", "n")).alias("contexts")), "word-contexts")
    seeds = between

    def count(batches):
        total = np.zeros((CLASSES, CLASSES))
        for batch in batches:
            before, after = _neighbours(batch)
            chosen = np.eye(CLASSES)[_best_class(before, after, between)]
            total += before.T @ chosen + chosen.T @ after
        yield _pair_rows(total)

    def choose(batches):
        for batch in batches:
            before, after = _neighbours(batch)
            yield pa.RecordBatch.from_arrays([
                batch.column("word"), pa.array(before.sum(1).astype(np.int64)),
                pa.array(_best_class(before, after, between).astype(np.int32))], ["word", "n", "class"])

    for _ in range(rounds - 1):
        between = seeds + _sum_pairs(words.mapInArrow(count, "pair bigint, n bigint"))
    return saved(words.mapInArrow(choose, "word string, n bigint, class int"), "word-classes")


def _steps(between: np.ndarray) -> np.ndarray:
    """log10 of each class's probability after each class, smoothed by the classes' own shares."""
    total = between.sum(0) + 0.5
    return np.log10((between + 5 * total / total.sum()) / (between.sum(1, keepdims=True) + 5))


TOTALS = pa.int64(), pa.int64(), pa.float64(), pa.float64()


def _joined(parts: list[np.ndarray], dtype: type) -> pa.Array:
    return pa.array(np.concatenate([np.empty(0, dtype), *parts]).astype(dtype))


def _offsets(parts: list) -> pa.Array:
    return pa.array(np.cumsum([0, *map(len, parts)]), pa.int32())


def _class_sequences(docs: DataFrame, learn_from: Column, words: DataFrame, seeds: dict[bytes, tuple[int, int]],
                     of_shape: np.ndarray, sizes: np.ndarray, base_floor: float) -> DataFrame:
    """Each text's classes, the end's first and last, and its words' log10 probabilities alone and in their classes.

    The most frequent words, a fixed number, are looked up in each task; all
    others are joined with the table of classes.  A word that was never seen
    belongs to the class of its shape.
    """
    top = words.orderBy(F.desc("n"), "word").limit(LOOKED_UP).toArrow().to_pydict()
    frequent = seeds | {w.encode(): (n, c) for w, n, c in zip(top["word"], top["n"], top["class"])}
    model = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches):
        place = {w: i for i, w in enumerate(model.value)}
        n, classes = np.array(list(model.value.values()), np.int64).reshape(-1, 2).T
        base, inside = np.log10((n + BASE) / base_floor), np.log10((n + BASE) / sizes[classes])
        end = END.encode()
        for batch in batches:
            totals, sequences, rest = [], [], []
            for text in batch.column("text"):
                words = [end, *words_of(text.as_py()), end]
                at = np.fromiter(map(place.get, words, repeat(-1)), np.int64, len(words))
                found = at[1:][at[1:] >= 0]
                sequence = classes[at]
                missing = np.flatnonzero(at < 0)
                rare = [words[i] for i in missing.tolist()]
                own = {w: i for i, w in enumerate(dict.fromkeys(rare))}
                order = np.fromiter(map(own.__getitem__, rare), np.int64, len(rare))
                sequence[missing] = CLASSES + order
                totals.append((len(words) - 1, (n[found] > 0).sum(), base[found].sum(), inside[found].sum()))
                sequences.append(sequence)
                rest.append((own, np.bincount(order, minlength=len(own))))
            flat = [w for own, _ in rest for w in own]
            fields = (pa.array(flat, pa.binary()).cast(pa.string()), _joined([np.arange(len(own)) for own, _ in rest], np.int32),
                      _joined([times for _, times in rest], np.int64),
                      pa.array(of_shape[np.fromiter(map(shape, flat), np.int64, len(flat))].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("learned"),
                *(pa.array(v, t) for v, t in zip(zip(*totals) if totals else [[]] * 4, TOTALS)),
                pa.ListArray.from_arrays(_offsets(sequences), _joined(sequences, np.int32)),
                pa.ListArray.from_arrays(_offsets([own for own, _ in rest]),
                                         pa.StructArray.from_arrays(fields, ["word", "at", "times", "usual"]))],
                ["doc_id", "learned", "n_tokens", "n_known", "base_score", "inside", "classes", "rest"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scanned = docs.select("doc_id", F.coalesce(learn_from, F.lit(False)).alias("learned"), "text").mapInArrow(run, (
        f"doc_id {id_type}, learned boolean, n_tokens bigint, n_known bigint, base_score double, inside double, "
        "classes array<int>, rest array<struct<word:string,at:int,times:bigint,usual:int>>"))
    scanned = saved(scanned.withColumn("row", F.monotonically_increasing_id()), "scanned")
    n, own = F.coalesce("n", F.lit(0)), F.coalesce("class", "usual")
    size = F.get(F.array(*[F.lit(float(s)) for s in sizes]), own)
    added = scanned.select("row", F.inline("rest")).join(words, "word", "left").groupBy("row").agg(
        F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10((n + BASE) / F.lit(base_floor))).alias("more_base"),
        F.sum(F.col("times") * F.log10((n + BASE) / size)).alias("more_inside"),
        F.array_sort(F.collect_list(F.struct("at", own.alias("class"))))["class"].alias("looked_up"))
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return saved(scanned.drop("rest").join(added, "row", "left").select(
        "doc_id", "learned", "n_tokens", plus("n_known", "more_known"), plus("base_score", "more_base"),
        plus("inside", "more_inside"), "classes", F.coalesce("looked_up", F.array().cast("array<int>")).alias("looked_up")),
        "class-sequences")


def _class_pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All steps from class to class in a batch, and the row of each."""
    lengths, others = (batch.column(c).value_lengths().to_numpy().astype(np.int64) for c in ("classes", "looked_up"))
    row = np.repeat(np.arange(batch.num_rows), lengths)
    classes, looked_up = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("classes", "looked_up"))
    open_ones = np.flatnonzero(classes >= CLASSES)
    classes[open_ones] = looked_up[(np.cumsum(others) - others)[row[open_ones]] + classes[open_ones] - CLASSES]
    inside = row[1:] == row[:-1]
    return (classes[:-1] * CLASSES + classes[1:])[inside], row[1:][inside]


def score_texts(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Score every row of ``docs(doc_id, text)`` by a model of the rows where ``learn_from`` holds.

    Returns ``doc_id, learned, n_tokens, n_known, train_tokens, base_score,
    score``; the scores are log10 probabilities of the whole text and its end,
    ``base_score`` by single words and ``score`` by the class model.  Null and
    empty texts consist of the end only.  With nothing to learn from, all words
    are equally unknown.  Counts and classes cover all words of all learning texts.
    """
    training = docs.filter(learn_from)
    counts = saved(count_words(training), "word-counts")
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    end = END.encode()
    top = {r["word"].encode(): r["n"] for r in counts.orderBy(F.desc("n"), "word").limit(SEEDS).collect()}
    top = {end: counts.filter(F.col("word") == END).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]} | {
        w: n for w, n in top.items() if w != end}
    unit = {w: i for i, w in enumerate(top)}
    pairs = count_pairs(training, unit)
    member = exchange_classes(pairs)

    first_shape = len(unit)
    one_hot = np.eye(CLASSES)[member[:first_shape]]
    words = classify_words(count_contexts(training, unit, member), one_hot.T @ pairs[:first_shape, :first_shape] @ one_hot)
    seeds = {w: (n, int(member[i])) for i, (w, n) in enumerate(top.items())}
    sizes = np.full(CLASSES, BASE)
    for n, own in seeds.values():
        sizes[own] += n + BASE
    for r in words.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        sizes[r["class"]] += r["n"] + BASE * r["words"]

    rows = _class_sequences(docs, learn_from, words, seeds, member[first_shape:], sizes, tokens + BASE * (types + 1))

    def count(batches):
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            total += np.bincount(_class_pairs(batch)[0], minlength=CLASSES * CLASSES)
        yield _pair_rows(total)

    steps = _steps(_sum_pairs(rows.filter("learned").select("classes", "looked_up").mapInArrow(count, "pair bigint, n bigint"))).reshape(-1)

    def score(batches):
        for batch in batches:
            pair, row = _class_pairs(batch)
            total = np.bincount(row, steps[pair], batch.num_rows) + batch.column("inside").to_numpy()
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(total)], [*batch.schema.names[:5], "score"])

    kept = "doc_id", "learned", "n_tokens", "n_known", "base_score"
    schema = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in kept)
    return rows.select(*kept, "inside", "classes", "looked_up").mapInArrow(score, f"{schema}, score double").select(
        *kept[:4], F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
