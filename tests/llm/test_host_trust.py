"""Page verdicts against plain Python rules and a dense PageRank.  All addresses are made up for the tests."""

from __future__ import annotations

import re

import numpy as np
import pytest

from reelgap.llm import host_trust

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("Example.com", "/de/", "block"), ("org", "/fr/", "allow"),
         ("org", "/fr/", "block"), ("org", "/fr/x", "allow")]
URLS = [None, "", "no scheme", "http://", "HTTP://WWW.Example.NET/en/1?x=/de/", "http://example.net", "https://a.example.net/EN/1",
        "http://ÄB.example.com/de/#/en/", "http://notexample.com/de/", "http://b.org/fr/1", "http://b.org/fr/x", "http://.org/fr/xy",
        "http://c.example.com/de", "a://b://c.net/", "http://d.net:80/", "http://e.net#/", "http://f.com\n.net/a\nb?", "http://x..net/",
        "http://" + "." * 5000 + "net/" + "p" * 50000]


def expected(url):
    rest = (url or "").split("://", 1)[1] if "://" in (url or "") else ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h + p), h + p, v) for h, p, v in ((h.lower(), p, v) for h, p, v in RULES)
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def test_rules(spark):
    rows = [(i, u, None, "kept", "replaced") for i, u in enumerate(URLS)]
    pages = spark.createDataFrame([*rows, rows[4]], "page_id long, url string, html string, source string, rule string")
    rules = spark.createDataFrame(RULES, host_trust.RULE)
    judged = host_trust.judge_pages(pages, rules, blocked_from=2.0)
    assert judged.columns == ["page_id", "url", "html", "source", "host", "path", "rule", "verdict", "distrust"]
    got = judged.collect()
    assert len(got) == len(URLS) + 1 and {r["source"] for r in got} == {"kept"}
    for row in got:
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == expected(row["url"])
    assert host_trust.judge_pages(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in host_trust.judge_pages(pages, rules.limit(0)).collect()} == {"allow"}


def test_links_are_read_from_html(spark):
    html = """<a href="/own"><A class=x HREF = 'https://B.com/1'>b</A> <a href=//c.com?q><a href="http://b.com/1">again</a>
              <a data-href="http://no.com"> <a title="a" href="http://a.com/self"> href="http://text.com" <a href=mailto:x@y.z>"""
    pages = spark.createDataFrame([("http://a.com/", html), ("http://a.com/2", '<a href="http://b.com/1">'), (None, html),
                                   ("http://d.com", None)], "url string, html string")
    assert {tuple(r) for r in host_trust.host_links(pages).collect()} == {("a.com", "b.com", 3), ("a.com", "c.com", 1)}


def test_scores_match_a_dense_pagerank(spark):
    rng = np.random.default_rng(2)
    edges = {(int(a), int(b)): int(n) for a, b, n in rng.integers(0, 12, (30, 3)) + [0, 0, 1] if a != b}
    weights = np.zeros((12, 12))
    for (a, b), n in edges.items():
        weights[a, b] = n
    links = spark.createDataFrame([(f"h{a}", f"h{b}", n) for (a, b), n in edges.items()], "source string, target string, links long")
    seeds = spark.createDataFrame([("trust", "h0"), ("trust", "h1"), ("distrust", "h5")], "kind string, host string")
    got = {r["host"]: r for r in host_trust.propagate(links, seeds, rounds=6).collect()}
    for kind, start, matrix in (("trust", [0, 1], weights), ("distrust", [5], weights.T)):
        seed = np.isin(np.arange(12), start).astype(float)
        shares = matrix / np.maximum(matrix.sum(1, keepdims=True), 1)
        scores = seed
        for _ in range(6):
            scores = seed + 0.85 * scores @ shares
        for i, score in enumerate(scores / scores.sum()):
            assert (got[f"h{i}"][kind] if f"h{i}" in got else 0) == pytest.approx(score)


def test_bad_neighbourhoods_are_blocked(spark):
    link = lambda *hosts: "".join(f'<a href="http://{h}/">x</a>' for h in hosts)
    pages = spark.createDataFrame([("http://good.org/", link("liked.com")), ("http://liked.com/", ""), ("http://spam.net/", ""),
                                   ("http://farm.com/", link("spam.net")), ("http://alone.com/", "")], "url string, html string")
    rules = spark.createDataFrame([("org", "/", "allow"), ("net", "/", "block")], host_trust.RULE)
    verdicts = {r["host"]: r["verdict"] for r in host_trust.judge_pages(pages, rules).collect()}
    assert verdicts == {"good.org": "allow", "liked.com": "allow", "spam.net": "block", "farm.com": "block", "alone.com": "allow"}
