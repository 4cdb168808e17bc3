"""The text operators against brute-force versions, round trips and held-out accuracy, on rows built here.

All texts are made up for the tests, personal data included.
"""

from __future__ import annotations

import itertools
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelgap.llm import (class_model, decontamination, licenses, mixing, privacy, range_coder, search, sharding,
                         simhash, token_files, toxicity)

SCHEMA = "doc_id long, text string, source string, size string, fingerprint string, n_chars long"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()


def text(seed, n=40):
    rng = np.random.default_rng(seed)
    return " ".join(f"{rng.choice(WORDS)}{rng.integers(30)}" for _ in range(n))


PASSAGE = text(99, 15)
TEXTS = [text(1), text(1), text(1) + " more", text(2), None, "", "  \n ", "one", text(3, 9000), text(4) + " " + PASSAGE,
         PASSAGE, text(5), text(6), "Ünï cödé ΣΑΣ 字 <|endoftext|>", text(5)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, empty and long texts, copies, one repeated row, one null id, columns named like results."""
    rows = [(i, t, [None, "a", "b"][i % 3], "kept", "kept", len(t or "")) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, text(7), "a", None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, PASSAGE), (2, "ONE"), (3, None), (None, "alpha1")], "item_id long, text string")


def test_mix_meets_targets_and_repeats(docs, nothing):
    mixed = mixing.mix_sources(docs).collect()
    assert len(mixed) == docs.count() and mixing.mix_sources(nothing).count() == 0
    total = sum(r["size"] for r in mixed)
    targets = {r["source"]: (r["target"], r["source_size"]) for r in mixed}
    assert math.isclose(sum(t for t, _ in targets.values()), 1.5 * total)
    for source, (target, size) in targets.items():
        own = [r for r in mixed if r["source"] == source]
        assert target <= 2 * size and abs(sum(r["size"] * r["copies"] for r in own) - target) <= max(r["size"] for r in own)
    again = {(r["doc_id"], r["copies"]) for r in mixing.mix_sources(docs).collect()}
    assert again == {(r["doc_id"], r["copies"]) for r in mixed}
    repeated = mixing.mixed_documents(docs)
    assert repeated.schema == docs.schema and repeated.count() == sum(r["copies"] for r in mixed)


def test_shards_are_exact_and_gapless(spark):
    rows = sharding.shuffle_to_shards(spark.range(1003).repartition(5), shards=7).collect()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values()) and {len(v) for v in slots.values()} == {143, 144}
    assert sorted(r["id"] for r in rows) == list(range(1003))
    assert sharding.shuffle_to_shards(spark.range(0)).count() == 0


def test_hypergeometric_matches_its_law():
    rng = np.random.default_rng(1)
    draws = Counter(sharding.hypergeometric(5, 7, 4, rng) for _ in range(20_000))
    for k in range(5):
        expected = math.comb(5, k) * math.comb(7, 4 - k) / math.comb(12, 4)
        assert abs(draws[k] / 20_000 - expected) < 0.015


def test_near_duplicates_match_all_pairs(docs, nothing):
    found = simhash.near_duplicates(docs).collect()
    prints = [(r["doc_id"], r["fingerprint"] & (2**64 - 1)) for r in found]
    group = {i: {i} for i in range(len(prints))}
    for a, b in itertools.combinations(range(len(prints)), 2):
        if (prints[a][1] ^ prints[b][1]).bit_count() <= 2 and group[a] is not group[b]:
            group[a] |= group[b]
            for i in group[b]:
                group[i] = group[a]
    for i, row in enumerate(found):
        ids = [prints[j][0] for j in group[i] if prints[j][0] is not None]
        assert row["component_id"] == min(ids, default=None)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.schema == docs.schema and kept.count() == len({id(g) for g in group.values()})
    assert simhash.near_duplicates(nothing).count() == simhash.drop_near_duplicates(nothing).count() == 0


def test_benchmark_words_match_all_windows(docs, benchmark, nothing):
    found = decontamination.match_benchmark(docs, benchmark)
    items = {"1": decontamination.words_of(PASSAGE), "2": [b"one"]}
    for row in found.collect():
        words, hit, owners = decontamination.words_of(row["text"]), set(), set()
        for item, own in items.items():
            k = min(10, len(own))
            windows = {tuple(own[i:i + k]) for i in range(len(own) - k + 1)}
            for i in range(len(words) - k + 1):
                if tuple(words[i:i + k]) in windows:
                    hit |= set(range(i, i + k))
                    owners.add(item)
        assert (row["n_words"], row["items"]) == (len(words), sorted(owners))
        assert {i for a, b in row["hits"] for i in range(a, b)} == hit
    clean = decontamination.decontaminate(docs, benchmark)
    texts = {r["doc_id"]: r for r in clean.collect()}
    assert clean.schema == docs.schema and 10 not in texts and 7 not in texts and texts[4]["text"] is None
    assert texts[9]["text"].strip() == text(4) and texts[9]["n_chars"] == len(texts[9]["text"])
    assert decontamination.match_benchmark(nothing, benchmark.limit(0)).count() == 0


def test_large_benchmarks_are_matched_group_by_group(spark, docs, monkeypatch):
    items = spark.createDataFrame([(1, PASSAGE), (2, "ONE"), *((i, text(i % 4 + 1, 12 + i)) for i in range(3, 30))],
                                  "item_id long, text string")
    places = lambda: sorted((str(r) for r in decontamination.match_benchmark(docs, items, cut=True).collect()))
    at_once, shipped, ship = places(), [], decontamination._ship
    monkeypatch.setattr(decontamination, "_ship", lambda group: shipped.append(group.count()) or ship(group))
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", 300)
    assert places() == at_once
    assert len(shipped) > 2 and sum(shipped) == 29 and max(shipped) < 20


def test_suffix_automaton_on_repetitive_words():
    rng = np.random.default_rng(5)
    for _ in range(200):
        items = [(str(i), [b"ab"[x:x + 1] for x in rng.integers(0, 2, rng.integers(1, 9))]) for i in range(3)]
        words = [b"abc"[x:x + 1] for x in rng.choice(3, 25, p=[.48, .48, .04])]
        found = {(a, b, i) for a, b, owners in decontamination.SuffixAutomaton(items, 4).find(words) for i in owners}
        expected = {(a, a + k, name) for name, own in items for k in [min(4, len(own))]
                    for s in range(len(own) - k + 1) for a in range(len(words) - k + 1) if words[a:a + k] == own[s:s + k]}
        assert found == expected


@pytest.mark.parametrize("n", [0, 1, 63, 130, 5000])
@pytest.mark.parametrize("vocabulary", [2, 300, 49408])
def test_range_coder_round_trip(n, vocabulary):
    rng = np.random.default_rng(n)
    for ids in (rng.integers(0, vocabulary, n), np.full(n, vocabulary - 1), np.arange(n) % min(vocabulary, 7)):
        assert (range_coder.decode(range_coder.encode(ids, vocabulary), n, vocabulary) == ids).all()


def test_token_blocks_round_trip(spark, docs, nothing, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_blocks(docs, path, scratch + "/tokens")
    rows = token_files.read_token_blocks(spark, scratch + "/tokens").orderBy("start").collect()
    tokenizer, start, texts = Tokenizer.from_file(path), 0, {i: t for i, t in enumerate(TEXTS)} | {None: text(7)}
    assert [r["doc_id"] for r in rows] == [None, 0, 1, 2, 3, 3, *range(4, len(TEXTS))]
    for row in rows:
        ids = [*tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 1]
        assert (row["start"], row["n_tokens"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    token_files.write_token_blocks(nothing, path, scratch + "/none")
    assert token_files.read_token_blocks(spark, scratch + "/none").count() == 0


@pytest.mark.parametrize("name, by_words", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_every_tokenizer_gives_its_own_ids(name, by_words):
    """A tokenizer that keeps case and white space must not be treated like one that encodes words alone."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as source:
        definition = source.read()
    assert token_files.encodes_words_alone(definition) == by_words
    ours, plain = token_files.WordTokenizer(definition), Tokenizer.from_str(definition)
    for text in ("", " ", "The  Cat's\n\tHAT, 12.5%", "Stra\u00dfe \u0130x \u03a3\u03a3 e\u0301", "a<|endoftext|>b", "we'LL  see " * 50):
        assert ours.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_search_matches_exhaustive_scores(docs, nothing):
    queries = docs.filter("doc_id in (1, 4, 9, 11)").selectExpr("doc_id as query_id", "text")
    found = search.search(docs, queries, k=4).collect()
    bags = [(r["doc_id"], Counter(decontamination.words_of(r["text"]))) for r in docs.collect()]
    mean = sum(sum(b.values()) for _, b in bags) / len(bags)
    df = Counter(w for _, b in bags for w in b)
    for query in (1, 4, 9, 11):
        terms = Counter(decontamination.words_of(TEXTS[query]))
        scores = []
        for doc, bag in bags:
            norm = 1.2 * (0.25 + 0.75 * sum(bag.values()) / mean)
            score = sum(n * math.log1p((len(bags) - df[w] + 0.5) / (df[w] + 0.5)) * bag[w] * 2.2 / (bag[w] + norm)
                        for w, n in terms.items() if w in bag)
            scores += [score] if score else []
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert np.allclose([r["score"] for r in own], sorted(scores, reverse=True)[:4])
    assert search.search(nothing, queries).count() == search.search(docs, queries.limit(0)).count() == 0


def test_search_in_turns_finds_what_one_turn_finds(docs, monkeypatch):
    queries = docs.selectExpr("doc_id as query_id", "text")
    places = lambda found: sorted(((r["query_id"], r["rank"], r["doc_id"], round(r["score"], 6)) for r in found.collect()), key=str)
    monkeypatch.setattr(search, "FIRST_SHARDS", 1000)
    at_once = places(search.search(docs.repartition(12, "doc_id"), queries, k=3))
    monkeypatch.setattr(search, "FIRST_SHARDS", 1)
    assert places(search.search(docs.repartition(12, "doc_id"), queries, k=3)) == at_once
    assert at_once


def test_licenses(spark, nothing):
    texts = ["All rights\nreserved. all RIGHTS reserved", "rights all reserved", "CC-BY", None, "",
             "Permission is granted, free of charge, to any person obtaining a copy of this software", "x " * 5000 + "cc by"]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[tuple(p) for p in r["places"]] for r in rows] == [
        [(0, "reserved"), (3, "reserved")], [], [(0, "cc-by")], [], [], [], [(5000, "cc-by")]]
    assert [r["n_words"] for r in rows] == [6, 3, 2, 0, 0, 15, 5002]
    assert {s["label"] for s in rows[5]["similar"]} == {"mit"}
    assert licenses.scan_licenses(nothing).count() == 0


def test_notices_near_stray_words_are_found_once(spark):
    """The stray "mit" is rarer than "released", and the passage around it misses most of the notice."""
    notice = "released under the mit license"
    texts = ["a b c d e f mit g h i released under the license j k l m n", f"x {notice} y", f"{notice} {notice}",
             "released", "license under the " * 9]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[(s["label"], s["containment"]) for s in r["similar"]] for r in rows] == [
        [("mit", 1.0)], [("mit", 1.0)], [("mit", 1.0)] * 2, [], []]


def test_notices_equal_a_comparison_of_all_blocks(spark):
    """Random texts over few words, with whole, edited and torn notices; both notices are made up."""
    notices = {"You may COPY, sell and share this tool": "free", "no copy of this tool may leave the house without a note": "closed"}
    vocabulary = sorted({w for n in notices for w in licenses._as_words(n).split()}) + [f"other{i}" for i in range(30)]
    rng = np.random.default_rng(4)
    texts = []
    for i in range(150):
        words = list(rng.choice(vocabulary, 40))
        for notice in list(notices)[:i % 3]:
            own = [w if rng.random() > 0.12 else "other" for w in licenses._as_words(notice).split()]
            at = int(rng.integers(len(words)))
            words[at:at] = own
        texts.append(words)
    found = licenses.scan_licenses(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"),
                                   notices=notices)
    blocks = 0
    for row in found.collect():
        words = texts[row["doc_id"]]
        for notice, label in notices.items():
            own = licenses._as_words(notice).split()
            passages = [s for s in row["similar"] if s["label"] == label]
            held = lambda start, length: len(set(own) & set(words[start:start + length])) / len(set(own))
            assert all(s["containment"] == pytest.approx(held(s["start"], 2 * len(own))) and s["containment"] >= 0.8 for s in passages)
            similar = [a for a in range(len(words)) if held(a, len(own)) >= 0.8]
            blocks += len(similar)
            assert all(any(abs(a - s["start"]) <= 2 * len(own) for s in passages) for a in similar)
    assert blocks > 50


def test_personal_data(spark, nothing):
    """Addresses and numbers are invented."""
    secret = "write to zorblax at jo.doe@mail.example.com or +49 (30) 1234-5678, card 4111 1111 1111 1111, host 10.0.0.1 or 999.1.1.1"
    plain = [(i, f"write to {text(i, 6)}") for i in range(10, 40)]
    df = spark.createDataFrame([(1, secret), (2, secret), (3, secret + " end"), (4, None), (5, ""), *plain], "doc_id long, text string")
    found = {r["doc_id"]: [(privacy.KINDS[s["kind"]], secret[s["start"]:s["stop"]]) for s in r["spans"]]
             for r in privacy.find_personal_data(df).collect()}
    values = [s for s in found[1] if s[0] != "term"]
    assert values == [("email", "jo.doe@mail.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
                      ("phone", "+49 (30) 1234-5678")]
    assert ("term", "zorblax") in found[1] and ("term", "write") not in found[1]
    assert not any(found[i] for i in (4, 5, *range(10, 40)))
    clean = {r["doc_id"]: r["text"] for r in privacy.sanitise(df).collect()}
    assert "jo.doe" not in clean[1] and "zorblax" not in clean[1] and clean[4] is None and clean[12] == plain[2][1]
    assert privacy.find_personal_data(nothing).count() == 0


def test_terms_reveal_values_of_one_or_two_documents(spark):
    """Names and addresses are invented."""
    texts = ["ask quibnor at q.n@mail.example.com", "ask vexilda at v.x@mail.example.com", "ask vexilda at v.x@mail.example.com",
             *("ask " + text(i, 6) for i in range(40))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: {texts[r["doc_id"]][s["start"]:s["stop"]] for s in r["spans"] if s["kind"] == 4}
             for r in privacy.find_personal_data(df).collect()}
    assert found == {0: {"quibnor"}, 1: {"vexilda"}, 2: {"vexilda"}} | {i: set() for i in range(3, 43)}
    assert not any(s["kind"] == 4 for r in privacy.find_personal_data(df.filter("doc_id = 0")).collect() for s in r["spans"])


def test_terms_are_found_all_over_the_documents(spark):
    """The invented name stands far from the invented address, twice, and once in a document without it."""
    filler = " and so on" * 30
    texts = [f"Quibnor{filler} q.n@mail.example.com{filler} quibnor"] * 8 + ["by quibnor" + filler] + ["by" + filler] * 40
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [[texts[r["doc_id"]][s["start"]:s["stop"]] for s in r["spans"] if s["kind"] == 4]
             for r in privacy.find_personal_data(df).orderBy("doc_id").collect()]
    assert found == [["Quibnor", "quibnor"]] * 8 + [["quibnor"]] + [[]] * 40


def test_names_are_told_from_merely_rare_words(spark):
    """Invented names stand by their invented addresses in three texts each, among words that no other text has."""
    names = [f"name{chr(97 + i)}" for i in range(8)]
    rare = lambda i: " ".join(f"rare{i}x{j}" for j in range(30))
    texts = [f"{rare(3 * i + n)} {name} at {name[-1]}@mail.example.com" for i, name in enumerate(names) for n in range(3)]
    texts += [f"{rare(99)} single@mail.example.com"] * 3 + [f"plain {rare(100 + i)}" for i in range(200)]
    found = privacy.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    terms = Counter(texts[r["doc_id"]][s["start"]:s["stop"]] for r in found.collect() for s in r["spans"] if s["kind"] == 4)
    assert terms == dict.fromkeys(names, 3)


def test_emails_match_the_plain_pattern():
    """Strings are random, none is a real address."""
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = np.random.default_rng(8)
    for _ in range(5000):
        s = "".join(rng.choice(list("ab.@- "), 25))
        assert list(privacy._emails(s)) == [m.span() for m in pattern.finditer(s)]


def test_toxicity_reads_misspellings():
    """Both classes are made of invented words."""
    rude = ["grumblefink", "snotworbel", "dreckspatz"]
    texts = [text(i, 60) + (f" you {rude[i % 3]} " if i % 2 else " ") + text(i + 500, 60) for i in range(200)]
    model = toxicity.train(texts, [i % 2 for i in range(200)])
    held_out = [text(i, 80) + (" grumblefinck " if i % 2 else " ") + text(i + 900, 30) for i in range(1000, 1040)]
    right = [(model.score(t) >= 0.5) == (i % 2 == 1) for i, t in enumerate(held_out)]
    assert np.mean(right) >= 0.9
    assert model.score(None) == model.score("") < 0.5


def test_texts_called_toxic_are_dropped(docs):
    model = toxicity.ToxicityModel(np.zeros((1 << toxicity.BUCKET_BITS) + 1), math.log(0.4 / 0.6))
    assert toxicity.TOXIC_FROM <= model.score("some words") < 0.5
    assert toxicity.drop_toxic(docs.filter("doc_id = 3"), model).count() == 0


def test_class_model_beats_single_words(spark, nothing):
    """Sentences alternate between two word classes, which single-word counts cannot see."""
    rng = np.random.default_rng(2)
    sentence = lambda: " ".join(f"{'ab'[i % 2]}{rng.integers(12)}" for i in range(20))
    df = spark.createDataFrame([*((i, sentence()) for i in range(300)), (300, None), (301, "New words")], "doc_id long, text string")
    scored = {r["doc_id"]: r for r in class_model.score_texts(df, df.doc_id % 10 != 0).collect()}
    held_out = [scored[i] for i in range(0, 300, 10)]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out) + 30
    assert (scored[300]["n_tokens"], scored[300]["n_known"], scored[300]["learned"]) == (1, 1, False)
    assert class_model.score_texts(nothing, nothing.doc_id > 0).count() == 0


def test_rare_words_join_the_class_of_their_neighbours(spark, monkeypatch):
    """With few seeds and few looked-up words, results stay the same kind: every word has a class that fits."""
    monkeypatch.setattr(class_model, "SEEDS", 20)
    monkeypatch.setattr(class_model, "LOOKED_UP", 10)
    rng = np.random.default_rng(3)
    sentence = lambda: " ".join(f"{'ab'[i % 2]}{int(60 * rng.random() ** 2)}" for i in range(40))
    df = spark.createDataFrame([(i, sentence()) for i in range(400)], "doc_id long, text string")
    learned = df.doc_id % 10 != 0
    held_out = class_model.score_texts(df, learned).filter("not learned").collect()
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out) + 0.2 * 40 * len(held_out)

    words = [f"{side}{i}" for side in "ab" for i in range(60)]
    contexts = spark.createDataFrame([(w, (5 if w < "b" else 6) * (class_model.CLASSES + 1), 3) for w in words],
                                     "word string, context int, n long")
    between = np.zeros((class_model.CLASSES, class_model.CLASSES))
    between[5, 7] = between[7, 5] = between[6, 8] = between[8, 6] = 1000
    found = {r["word"]: (r["n"], r["class"]) for r in class_model.classify_words(contexts, between).collect()}
    assert found == {w: (3, 7 if w < "b" else 8) for w in words}
