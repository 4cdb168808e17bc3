"""Allow or block pages by URL rules, and by how their hosts are linked where no rule fits.

Trust starts at hosts whose pages the rules mostly allow and follows links:
a host that good hosts link to is likely good.  Distrust starts at hosts
whose pages the rules mostly block and goes against the links: a host that
links to bad ones is likely bad.  Both are personalised PageRanks over the
same table of host edges, spread by joins and partial aggregation.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelgap.llm.tables import pack, saved, unpack

#: The address of a link to another host, from its double slash on.
LINK = r"""<[aA]\s[^<>]*?(?<=[\s"'])[hH][rR][eE][fF]\s*+=\s*+["']?(?:[hH][tT][tT][pP][sS]?:)?(//[^"'\s<>]++)"""
RULE = "host string, path string, verdict string"


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _after(text: Column, mark: str) -> Column:
    at = F.instr(text, mark)
    return F.when(at > 0, F.substring(text, at + len(mark), F.length(text))).otherwise("")


def host_of(url: Column) -> Column:
    """Lower-cased host after the first ``://``; empty for null and for anything else."""
    return F.coalesce(_lower(F.regexp_extract(_after(url, "://"), r"^[^/?#]*+", 0)), F.lit(""))


def path_of(url: Column) -> Column:
    """Path with its leading slash, without query and fragment; may be empty."""
    return F.coalesce(F.regexp_extract(_after(url, "://"), r"^[^/?#]*+([^?#]*+)", 1), F.lit(""))


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, rules``: for each host that has any, the rules on it and on its parent domains.

    A host is looked up by its endings after each dot, down to as many labels as the longest rule has.
    """
    labels = lambda host: F.split(host, r"\.")
    deepest = rules.agg(F.max(F.size(labels("host")))).first()[0] or 0
    rule = F.concat(_lower("host"), "path")
    known = rules.select(_lower("host").alias("domain"), F.struct(
        F.length(rule).alias("length"), rule.alias("rule"), "path", "verdict").alias("found"))
    ending = F.transform(F.sequence(F.lit(1), F.least(F.size(labels("host")), F.lit(deepest))),
                         lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    return hosts.select("host", F.explode(ending).alias("domain")).join(known, "domain") \
        .groupBy("host").agg(F.collect_set("found").alias("rules"))


def _ruled(rules: Column, path: Column) -> Column:
    """The longest rule whose path starts the page's; blocking wins between equal ones."""
    fitting = F.filter(rules, lambda r: F.startswith(path, r["path"]))
    return F.array_max(F.transform(fitting, lambda r: F.struct(r["length"], r["rule"], r["verdict"])))


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target, links``: how often the pages of one host link to another one."""
    address = F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))))
    return pages.select(host_of(F.col("url")).alias("source"), address.alias("address")) \
        .select("source", host_of(F.concat(F.lit(":"), "address")).alias("target")) \
        .filter("source != target and source != '' and target != ''") \
        .groupBy("source", "target").agg(F.count(F.lit(1)).alias("links"))


def propagate(links: DataFrame, seeds: DataFrame, rounds: int = 10, damping: float = 0.85) -> DataFrame:
    """``host, trust, distrust``: both ranks, each adding up to 1 over all hosts.

    ``seeds(kind, host)`` names trusted (``trust``) and blocked (``distrust``)
    hosts.  Each round hands on ``damping`` of a host's score over its edges.
    Scores that end at a host without edges are not dealt out again: that would
    only scale all scores alike, and so does the final division by their sum.
    """
    edges = links.select(F.lit("trust").alias("kind"), "source", "target", "links").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "links"))
    out = edges.groupBy("kind", "source").agg(F.sum("links").alias("all"))
    edges = saved(edges.join(out, ["kind", "source"]).select(
        "kind", "source", "target", (F.lit(damping) * F.col("links") / F.col("all")).alias("share")), "edges")
    start = saved(seeds.select("kind", "host", F.lit(1.0).alias("score")), "seeds")
    scores = start
    for _ in range(rounds):
        moved = scores.withColumnRenamed("host", "source").join(edges, ["kind", "source"]) \
            .select("kind", F.col("target").alias("host"), (F.col("score") * F.col("share")).alias("score"))
        scores = saved(moved.unionByName(start).groupBy("kind", "host").agg(F.sum("score").alias("score")), "scores")
    total = scores.groupBy("kind").agg(F.sum("score").alias("total"))
    part = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score") / F.col("total"))), F.lit(0.0))
    return scores.join(total, "kind").groupBy("host").agg(part("trust").alias("trust"), part("distrust").alias("distrust"))


def judge_pages(pages: DataFrame, rules: DataFrame, blocked_from: float = 0.8) -> DataFrame:
    """``pages(url, html)`` with ``host``, ``path``, ``rule``, ``verdict`` and ``distrust``.

    ``rules(host, path, verdict)`` allow or block a host and its subdomains, from
    a path on; the longest fitting rule decides.  Other pages are blocked if
    ``distrust``, their host's part of distrust in its trust and distrust, is
    ``blocked_from`` or more.  Hosts that neither reaches have null and are allowed.

    A null URL, or one without ``://``, has an empty host and path and is
    allowed.  Null html has no links.  Repeated rows are kept, and their links
    count as often; columns named like results are replaced, all others kept.
    """
    added = ["host", "path", "rule", "verdict", "distrust"]
    names = [c for c in pages.columns if c not in added]
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    sizes = saved(pages.groupBy(host.alias("host")).agg(F.count(F.lit(1)).alias("pages")), "hosts")
    by_host = saved(rules_by_host(sizes, rules), "rules")

    ruled = pages.select(host.alias("host"), path.alias("path")).join(by_host, "host") \
        .select("host", _ruled(F.col("rules"), F.col("path"))["verdict"].alias("verdict")) \
        .groupBy("host").agg(F.count_if(F.col("verdict") == "allow").alias("allow"),
                             F.count_if(F.col("verdict") == "block").alias("block"))
    kind = F.when(2 * F.col("allow") > F.col("pages"), "trust").when(2 * F.col("block") > F.col("pages"), "distrust")
    seeds = ruled.join(sizes, "host").select(kind.alias("kind"), "host").filter("kind is not null")
    ranks = propagate(host_links(pages), seeds)
    judged = sizes.select("host").join(by_host, "host", "left").join(ranks, "host", "left") \
        .withColumn("distrust", F.try_divide("distrust", F.col("trust") + F.col("distrust"))).drop("trust")

    found = pack(pages.select(*names), "url").withColumns({"host": host, "path": path}) \
        .join(saved(judged, "judged"), "host", "left").withColumn("found", _ruled(F.col("rules"), F.col("path")))
    by_links = F.when(F.col("distrust") >= blocked_from, "block").otherwise("allow")
    return unpack(found.withColumns({"rule": F.col("found.rule"), "verdict": F.coalesce("found.verdict", by_links)}),
                  names + added, "url", *added)
