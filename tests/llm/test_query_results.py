"""The ready-made text queries against plain Python over small odd tables.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import re
import struct
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelgap.llm import licenses, mixing, privacy, queries, sharding

WORDS = "cc by general public license all rights reserved alpha beta gamma delta Straße ÉTÉ 字".split()
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PLAIN_WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return "".join(f"{w}{rng.choice([' ', ' ', ' ', ', ', '. ', chr(10)])}" for w in rng.choice(WORDS, n))


PASSAGE = " ".join(f"item{i}" for i in range(14))
TEXTS = [None, "", " \n", "one", *(prose(i, 5 * i) for i in range(1, 24)), *[prose(50, 80)] * 4, f"{prose(60, 30)} {PASSAGE} end",
         PASSAGE.upper(), "a.b@mail.example.com x@y 10.0.0.1 and 256.1.1.1, card 4111-1111-1111-1111 or 4111 1111 1111 1112, +49 (30) 123456",
         prose(70, 4000)]
DOCS = {3 * i + (i % 4): t for i, t in enumerate(TEXTS)}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "web", "book"][n % 3], len(t or ""), "kept") for n, (i, t) in enumerate(DOCS.items())]
    tables = {"documents": (rows, "doc_id long, text string, lang string, source string, n_chars long, _key string"),
              "benchmark": ([("q1", PASSAGE), ("q2", "ONE"), ("q3", None), ("q4", "no such words")], "item_id string, text string"),
              "labels": ([(i, 1, i % 2) for i in DOCS], "doc_id long, quality int, toxic int")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def by_id(df):
    rows = {r["doc_id"]: r for r in df.collect()}
    assert set(rows) == set(DOCS)
    return rows


def lower_words(text):
    return PLAIN_WORD.findall((text or "").translate(ASCII_LOWER))


def test_mix(spark, root):
    rows = by_id(queries.source_mix(spark, root))
    assert all(r["size"] == len(re.findall("[^\x20\x09-\x0D]+", DOCS[i] or "")) for i, r in rows.items())
    size = Counter()
    for r in rows.values():
        size[r["source"]] += r["size"]
    weight = {"book": 5, "web": 2, None: 1}
    left, budget, target = dict(weight), 1.5 * sum(size.values()), {}
    while True:  # share the budget by weight until no source is above twice its size
        level = (budget - sum(target.values())) / sum(left.values())
        full = [s for s in left if left[s] * level > 2 * size[s]]
        if not full:
            break
        for s in full:
            target[s] = 2 * size[s]
            del left[s]
    target |= {s: w * level for s, w in left.items()}
    for r in rows.values():
        assert r["source_size"] == size[r["source"]] and r["target"] == pytest.approx(target[r["source"]])
        assert r["taken"] <= 2 * r["size"]


def test_token_blocks(spark, root):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    rows, start = by_id(queries.token_blocks(spark, root)), 0
    for i in sorted(DOCS):
        ids = [*tokenizer.encode(DOCS[i] or "", add_special_tokens=False).ids, 1]
        assert tuple(rows[i])[1:4] == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)


def test_benchmark_overlap(spark, root):
    items = {"q1": lower_words(PASSAGE), "q2": ["one"], "q4": ["no", "such", "words"]}
    for i, row in by_id(queries.benchmark_overlap(spark, root)).items():
        words, hit, found = lower_words(DOCS[i]), set(), []
        for name, item in items.items():
            size = min(10, len(item))
            windows = [item[a:a + size] for a in range(len(item) - size + 1)]
            places = [a for a in range(len(words) - size + 1) if words[a:a + size] in windows]
            hit |= {b for a in places for b in range(a, a + size)}
            found += [name] * bool(places)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(row)[1:6] == (len(words), len(hit), len(found), digest, bool(hit))


def test_license_notices(spark, root):
    for i, row in by_id(queries.license_notices(spark, root)).items():
        words, found = lower_words(DOCS[i]), []
        for phrase, label in licenses.PHRASES.items():
            own = phrase.split()
            found += [(a, label) for a in range(len(words)) if words[a:a + len(own)] == own]
        starts = [a for a, _ in found]
        assert tuple(row)[1:6] == (len(words), len(found), min(starts, default=None), max(starts, default=None),
                                   ",".join(sorted({label for _, label in found})))
        assert set(row["base_labels"].split(",")) <= set(row["labels"].split(",")) | {""} and 0 <= row["score"] <= 1


def test_random_shards(spark, root):
    rows = by_id(queries.random_shards(spark, root))
    for i, row in rows.items():
        data = (DOCS[i] or "").encode()
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (len(data) + 8, zlib.crc32(data), "rows", None)
    sizes = Counter(r["shard"] for r in rows.values())
    assert set(sizes) == set(range(24)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r["shard"], r["slot"]) for r in rows.values()} == {(s, n) for s, size in sizes.items() for n in range(size)}


def test_shards_hold_whole_documents(spark, root, monkeypatch):
    shuffled, shuffle = [], sharding.shuffle_to_shards
    monkeypatch.setattr(sharding, "shuffle_to_shards", lambda rows, *args: shuffled.append(rows) or shuffle(rows, *args))
    queries.random_shards(spark, root)
    documents = spark.read.parquet(f"{root}/documents.parquet")
    assert shuffled[0].columns == documents.columns and shuffled[0].exceptAll(documents).isEmpty()


def test_toxicity_scores(spark, root):
    for i, row in by_id(queries.toxicity_scores(spark, root)).items():
        assert row["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == int(row["score"] >= 0.3)


def plain_values(text):
    """Protected values as ``kind:start:end``, straight from their patterns."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda s: sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(s))) % 10 == 0
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    return [(kind, *m.span()) for kind, pattern, fits in kinds for m in re.finditer(pattern, text or "") if fits(m[0])]


def test_personal_data(spark, root):
    for i, row in by_id(queries.personal_data(spark, root)).items():
        found = plain_values(DOCS[i])
        counts, listed = Counter(kind for kind, *_ in found), ",".join(f"{k}:{a}:{b}" for k, a, b in found)
        assert tuple(row)[1:6] == (*(counts[k] for k in ("email", "ip", "card", "phone")), hashlib.sha256(listed.encode()).hexdigest())
        assert row["spans"].startswith(listed)


def test_protected_values_on_random_strings():
    rng = np.random.default_rng(6)
    for _ in range(4000):
        text = "".join(rng.choice(list("0125.-+ ()a@"), 40))
        assert [(privacy.KINDS[k], a, b) for k, a, b, _ in privacy.protected_values(text)] == plain_values(text)
    began = time.perf_counter()
    privacy.protected_values("7" * 1_000_000)
    assert time.perf_counter() - began < 5


def test_near_duplicate_groups(spark, root):
    prints = {}
    for i, text in DOCS.items():
        words = re.findall("[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
        shingles = [words[a:a + 3] for a in range(len(words) - 2)] or [words] * bool(words)
        hashes = [xxhash.xxh64_intdigest(" ".join(s), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert {i: tuple(r)[1:3] for i, r in by_id(queries.near_duplicate_groups(spark, root)).items()} == {
        i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def test_language_scores(spark, root):
    tokens = {i: re.findall("[^\x20\x09-\x0D]+", (t or "").translate(ASCII_LOWER)) + [None] for i, t in DOCS.items()}
    held_out = {i for i in DOCS if zlib.crc32(str(i).encode()) % 10 == 0}
    counts = Counter(w for i, own in tokens.items() if i not in held_out for w in own)
    total = sum(counts.values())
    for i, row in by_id(queries.language_scores(spark, root)).items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens[i])
        assert tuple(row)[1:5] == (i in held_out, len(tokens[i]), sum(counts[w] > 0 for w in tokens[i]), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0


def test_columns_named_like_helpers_pass_through(spark):
    names = ["edges", "_last", "_key", "_part", "_first", "_place", "_range", "_value", "_source", "budget", "_others"]
    rows = spark.createDataFrame([(i, f"text {i}", "s", *[i] * len(names)) for i in range(30)],
                                 "doc_id long, text string, source string, " + ", ".join(f"{n} long" for n in names))
    for result, added in ((sharding.shuffle_to_shards(rows, 4), ["shard", "slot"]),
                          (mixing.mix_sources(rows), ["size", "source_size", "target", "copies"])):
        assert result.columns == rows.columns + added
        assert result.select(*rows.columns).exceptAll(rows).count() == 0 and result.count() == 30


def test_many_notices_in_one_text(spark):
    notice = "released under the mit license "
    text = spark.range(1).select(F.lit(1).alias("doc_id"), F.repeat(F.lit(notice), F.lit(16_000)).alias("text"))
    began = time.perf_counter()
    row = licenses.scan_licenses(text).select(F.size("similar")).first()
    assert row[0] == 16_000 and time.perf_counter() - began < 60
