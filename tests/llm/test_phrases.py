"""Collocations against counting every phrase of every text.  All texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from reelgap.llm import phrases

SCHEMA = "lang string, text string, phrase string, n long"


def exhaustive(rows, longest=3, least=10, per_language=2000):
    """``(lang, rank, phrase, a, l, r, n, score)`` by plain counting in whole numbers."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in found.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    around[p[i:i + size]] = max(around[p[i:i + size]], a)
        scored = []
        for p, a in found.items():
            if 100 * around[p] < 50 * a:
                score, _, l, r = min((10 ** 6 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]])
                                     for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        result += [(lang, rank, text.decode(), -a, l, r, total[lang], -score)
                   for rank, (score, a, text, l, r) in enumerate(sorted(scored)[:per_language], 1)]
    return sorted(result)


def texts():
    rng = np.random.default_rng(3)
    words = ["of", "The", "ÉTÉ", "new", "york", "字", "x\x1cy", "city"]
    passage = " ".join(rng.choice(words, 300))
    rows = [(["en", "de", None, "und"][i % 4], "".join(
        f"{w}{rng.choice([' ', ' ', ' ', '  ', chr(9), '. ', chr(11), ',']) }" for w in rng.choice(words, rng.integers(0, 60))))
        for i in range(60)]
    return rows + [("en", passage)] * 4 + [("en", "new york city " * 700 + passage), ("en", None), (None, ""), ("fr", " \n.")]


def test_collocations_match_counting_everything(spark):
    rows = texts()
    docs = spark.createDataFrame([(*r, "kept", 0) for r in rows], SCHEMA).repartition(5)
    assert sorted(map(tuple, phrases.collocations(docs).collect())) == exhaustive(rows)
    longer = phrases.collocations(docs, longest=5, least=6, per_language=50)
    assert sorted(map(tuple, longer.collect())) == exhaustive(rows, 5, 6, 50)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_too_many_frequent_phrases_to_hand_out(spark, monkeypatch):
    rows = texts()
    monkeypatch.setattr(phrases, "FILTERED", 5)
    monkeypatch.setattr(phrases, "BLOCK", 100)
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, text string"))
    assert sorted(map(tuple, found.collect())) == exhaustive(rows)


def test_every_word_has_one_owner():
    words = [str(i % 37).encode() for i in range(1000)]
    found = list(phrases.chunks(words, 2))
    assert sum(owned for _, owned in found) == 1000
    assert [w for chunk, owned in found for w in chunk.split()[:owned]] == words
    assert all(len(chunk.split()) == min(owned + 2, 1000) for chunk, owned in found[:-1])


def test_scores_stay_exact_beyond_64_bits(spark):
    counts = spark.createDataFrame([("en", "a b", 2, 3 * 10 ** 14 + 1), ("en", "a", 1, 10 ** 15 - 1), ("en", "b", 1, 10 ** 15 - 3)],
                                   "lang string, phrase string, length int, n long")
    row = phrases._weakest_cut(counts.filter("length = 2"), counts).first()
    assert row["score"] == 10 ** 6 * (3 * 10 ** 14 + 1) ** 2 // ((10 ** 15 - 1) * (10 ** 15 - 3))
