"""Toxic-text classifier on subword embeddings.

A passage is the average of the embeddings of its words' character n-grams, and
a linear softmax reads it; both are trained together, so a misspelling never
seen in training shares most of its vectors with the word it comes from.  A
document scores as its most toxic passage, so a few bad lines in a long text
count as they would alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgap.llm.tables import pack, saved, unpack

#: Lower-cased letters, digits and all non-ASCII bytes stay; other bytes part words.
LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
SIZES = (3, 4, 5)
BUCKET_BITS = 18
PASSAGE, STEP = 128, 32
#: Texts count as toxic from this score on.
TOXIC_FROM = 0.3


def ngrams(text: str | None) -> np.ndarray:
    """Hash buckets of the n-grams at each byte of the text, one row per size.

    N-grams stay inside one word with its leading or closing space; others go to
    the last bucket, which carries no weight.
    """
    data = b" " + b" ".join((text or "").encode().translate(LETTERS).split()) + b" " * max(SIZES)
    codes = np.frombuffer(data, np.uint8)
    n = len(codes) - max(SIZES)
    space = codes == 32
    wide = codes.astype(np.uint32)
    mixed, across = wide[:n].copy(), np.zeros(n, bool)
    rows = np.empty((len(SIZES), n), np.int32)
    for at in range(1, max(SIZES)):
        if at > 1:
            across |= space[at - 1:n + at - 1]
        mixed = mixed * np.uint32(0x01000193) + wide[at:n + at]
        if at + 1 in SIZES:
            bucket = (mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
            rows[SIZES.index(at + 1)] = np.where(across, 1 << BUCKET_BITS, bucket)
    return rows


def passages(weights: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Mean weight of each passage: ``PASSAGE`` bytes, one every ``STEP`` bytes."""
    total = np.concatenate([[0.0], np.cumsum(weights[grams].sum(0))])
    count = np.concatenate([[0], np.cumsum((grams != 1 << BUCKET_BITS).sum(0))])
    starts = np.arange(0, max(1, grams.shape[1] - PASSAGE + STEP), STEP)
    ends = np.minimum(starts + PASSAGE, grams.shape[1])
    return (total[ends] - total[starts]) / np.maximum(24, count[ends] - count[starts])


class ToxicityModel:
    """``weights`` is each n-gram's embedding times the softmax direction."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def score(self, text: str | None) -> float:
        best = float(passages(self.weights, ngrams(text)).max()) + self.bias
        return float(1 / (1 + np.exp(-np.clip(best, -30, 30))))


def train(texts: list[str], labels: list[int], dims: int = 4, rounds: int = 30, rate: float = 0.3,
          seed: int = 3) -> ToxicityModel:
    """Fit embeddings and softmax to labelled texts.

    Every round picks each document's most toxic passage under the current
    model, then takes one step on those passages.  The first rounds use n-grams
    drawn from whole documents, until the model can tell passages apart.  An empty text joins the
    examples as a clean one, so short texts without evidence score low.
    """
    rng = np.random.default_rng(seed)
    truth = np.array([*labels, 0], np.float64)
    grams = [ngrams(t) for t in [*texts, ""]]
    vectors = rng.normal(0, 0.1, ((1 << BUCKET_BITS) + 1, dims))
    vectors[-1] = 0
    softmax = rng.normal(0, 0.5, (2, dims))
    bias = np.zeros(2)
    step_v, step_s, step_b = np.full(len(vectors), 1e-8), np.full_like(softmax, 1e-8), np.full(2, 1e-8)
    importance = np.where(truth == 1, 0.5 / max(1, truth.sum()), 0.5 / max(1, (1 - truth).sum()))
    importance[-1] = 0.05
    for turn in range(rounds):
        chosen = []
        weights = vectors @ (softmax[1] - softmax[0])
        for g in grams:
            if turn < 3:
                chosen.append(rng.choice(g.reshape(-1), 400))
            else:
                at = int(passages(weights, g).argmax()) * STEP
                chosen.append(g[:, at:at + PASSAGE].reshape(-1))
        chosen = [c[c != 1 << BUCKET_BITS] for c in chosen]
        sizes = np.array([len(c) for c in chosen])
        flat, owner = np.concatenate(chosen), np.repeat(np.arange(len(chosen)), sizes)
        share = 1 / np.maximum(24, sizes)
        mean = np.stack([np.bincount(owner, vectors[flat, d], len(chosen)) for d in range(dims)], 1) * share[:, None]
        logits = mean @ softmax.T + bias
        logits -= logits.max(1, keepdims=True)
        chance = np.exp(logits) / np.exp(logits).sum(1, keepdims=True)
        error = (chance - np.stack([1 - truth, truth], 1)) * importance[:, None]
        pull = (error @ softmax) * share[:, None]
        slope_v = np.stack([np.bincount(flat, pull[owner, d], len(vectors)) for d in range(dims)], 1)
        slope_s, slope_b = error.T @ mean, error.sum(0)
        step_v += (slope_v ** 2).mean(1)
        step_s += slope_s ** 2
        step_b += slope_b ** 2
        vectors -= rate * slope_v / np.sqrt(step_v)[:, None]
        softmax -= rate * slope_s / np.sqrt(step_s)
        bias -= rate * slope_b / np.sqrt(step_b)
    weights = (vectors @ (softmax[1] - softmax[0])).astype(np.float32)
    weights[-1] = 0
    return ToxicityModel(weights, float(bias[1] - bias[0]))


def labelled_examples(docs: DataFrame, labels: DataFrame, most_of_each: int = 1500) -> tuple[list[str], list[int]]:
    """Texts and labels of at most ``most_of_each`` documents of each label, chosen by a hash of their id."""
    rows = labels.filter("toxic in (0, 1)").dropDuplicates(["doc_id"])
    order = F.xxhash64("doc_id")
    ids = [rows.filter(F.col("toxic") == label).orderBy(order, "doc_id").limit(most_of_each) for label in (0, 1)]
    chosen = saved(ids[0].unionByName(ids[1]).select("doc_id", "toxic"), "examples")
    found = docs.select("doc_id", "text").join(chosen, "doc_id").dropDuplicates(["doc_id"]).collect()
    found.sort(key=lambda row: row["doc_id"])
    return [row["text"] for row in found], [row["toxic"] for row in found]


def with_toxicity(docs: DataFrame, model: ToxicityModel, keep_text: bool = True) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every row of ``docs``, from its whole text.

    A null text scores like an empty one.  A column of that name is replaced.
    """
    docs = docs.drop("toxicity")
    names = [c for c in docs.columns if keep_text or c != "text"]
    shipped = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def run(batches):
        scorer = ToxicityModel(*shipped.value)
        for batch in batches:
            scores = [scorer.score(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(scores, pa.float64())],
                                             [*names, "toxicity"])

    return docs.mapInArrow(run, docs.select(*names).withColumn("toxicity", F.lit(0.0)).schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = TOXIC_FROM) -> DataFrame:
    """Keep the rows that score below ``threshold``, all columns unchanged."""
    scored = with_toxicity(pack(docs, "text"), model)
    return unpack(scored.filter(F.col("toxicity") < threshold), docs.columns, "text")
