"""Personal data and the terms that give it away.

Patterns find the protected values themselves.  A term that shares documents with
a value can reveal it even when the value is removed.  How strongly it does is the
share of the value's information that the term carries: the pointwise mutual
information of term and value over the information of the value, both from
document counts of the whole corpus.  Most values are in one document only, so
the counts are smoothed instead of waiting for a value to be repeated.

Every rare word of a text meets the text's values, by chance or not.  Where a value
and its terms meet in one text only, nothing tells these terms apart, so each gives
away the less the more of them there are.  A term that meets the value in several
texts needs no such discount.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgap.llm.tables import saved

KINDS = ("email", "ip", "card", "phone", "term")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TERM = re.compile(r"[^\W_]{3,}")
MOST_TERMS = 400_000
FILTER_BITS = 1 << 24

#: Stands for the digest of a text where a value and a term meet in more than one.
SEVERAL = 0


def _emails(text: str):
    """Leftmost matches of local part, @ and dotted domain; each @ is looked at once."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _passes_luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def protected_values(text: str) -> list[tuple[int, int, int, str]]:
    """``(kind, start, end, value)`` of every protected value, by kind and start."""
    found = [(0, a, b, text[a:b].lower()) for a, b in _emails(text)]
    found += [(1, *m.span(), m[0]) for m in IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) <= 3
                                                                    for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = _digits(m[0])
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((2, *m.span(), digits))
    for m in PHONE.finditer(text) if "+" in text else ():
        digits = _digits(m[0])
        if 9 <= len(digits) <= 15:
            found.append((3, *m.span(), digits))
    return found


def _outside(text: str, found: list[tuple[int, int, int, str]]) -> str:
    """``text`` with blanks in place of the values, so that all other words keep their places."""
    kept, at = [], 0
    for start, end in sorted((a, b) for _, a, b, _ in found):
        if end > at:
            kept += [text[at:start], " " * (end - max(start, at))]
            at = end
    return "".join([*kept, text[at:]])


def _count_documents(docs: DataFrame) -> DataFrame:
    """``value, term, n, one_text``: documents with both, and whether all of them have the same text.

    A null stands for any value or any term.
    """

    def rows(counts, met):
        return pa.RecordBatch.from_arrays([
            pa.array([v for v, terms in counts.items() for _ in terms], pa.string()),
            pa.array([t for terms in counts.values() for t in terms], pa.string()),
            pa.array([n for terms in counts.values() for n in terms.values()], pa.int64()),
            pa.array([met[v].get(t) if v else None for v, terms in counts.items() for t in terms], pa.int64())],
            ["value", "term", "n", "met"])

    def run(batches):
        counts, met, held = defaultdict(Counter), defaultdict(dict), 0
        for batch in batches:
            for text, digest in zip(batch.column("text"), batch.column("digest").to_pylist()):
                text = text.as_py() or ""
                found = protected_values(text)
                terms = [None, *{t.lower() for t in set(TERM.findall(_outside(text, found)))}]
                for value in {None, *(v for *_, v in found)}:
                    counts[value].update(terms)
                    if value:
                        held += len(terms)
                        texts = met[value]
                        for term in terms:
                            if texts.setdefault(term, digest) != digest:
                                texts[term] = SEVERAL
                    if held + len(counts[None]) > MOST_TERMS:
                        yield rows(counts, met)
                        counts, met, held = defaultdict(Counter), defaultdict(dict), 0
        if counts:
            yield rows(counts, met)

    return docs.select("text", F.xxhash64("text").alias("digest")) \
        .mapInArrow(run, "value string, term string, n bigint, met bigint").groupBy("value", "term") \
        .agg(F.sum("n").alias("n"), ((F.min("met") == F.max("met")) & (F.min("met") != SEVERAL)).alias("one_text"))


def _revealing_terms(counted: DataFrame, disclosure: float, smoothing: float) -> DataFrame:
    """``term``: those that carry at least ``disclosure`` of the information of some value."""
    total = counted.filter("value is null and term is null").first()
    pairs = counted.filter("value is not null and term is not null").withColumnRenamed("n", "both")
    values = counted.filter("value is not null and term is null").select("value", F.col("n").alias("with_value"))
    terms = counted.filter("value is null and term is not null").select("term", F.col("n").alias("with_term"))
    usual = F.col("with_value") / F.lit(total["n"] if total else 1)
    shared = F.log2((F.col("both") + smoothing * usual) / (F.col("with_term") + smoothing) / usual)
    spare = shared + disclosure * F.log2(usual)
    close = saved(pairs.join(values, "value").join(terms, "term").filter((usual < 1) & (spare >= 0))
                  .select("value", "term", "one_text", spare.alias("spare")), "close-terms")
    alike = close.filter("one_text").groupBy("value").agg(F.count(F.lit(1)).alias("alike"))
    apart = close.filter("one_text").join(alike, "value").filter(F.col("spare") >= F.log2("alike"))
    return close.filter("not one_text").select("term").union(apart.select("term")).distinct()


def _term_filter(terms: DataFrame) -> bytes:
    """A bit for each checksum of a term; its size is fixed, and terms it lets through by chance fail the join."""
    place = F.crc32(F.col("term").cast("binary")) % FILTER_BITS
    found = terms.select(place.alias("place")).select(
        F.expr("place div 64").alias("at"), F.expr("shiftleft(1L, cast(place % 64 as int))").alias("bit"))
    found = found.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 64, "<i8")
    table[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return table.tobytes()


PLACES = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
SPANS = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())]))
TERMS = pa.list_(pa.struct([("term", pa.string()), ("places", PLACES)]))


def _scan(docs: DataFrame, terms: bytes, keep_text: bool) -> DataFrame:
    """Each document's protected values, and the places of all terms that pass the filter."""
    shipped = docs.sparkSession.sparkContext.broadcast(terms)
    names = ["doc_id", *(["text"] if keep_text else [])]

    def run(batches):
        table = shipped.value
        for batch in batches:
            spans, seen = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                found = protected_values(text)
                spans.append([{"kind": k, "start": a, "stop": b} for k, a, b, _ in found])
                outside = _outside(text, found)
                passed = {}
                for word in set(TERM.findall(outside)):
                    place = crc32(word.lower().encode()) % FILTER_BITS
                    if table[place >> 3] >> (place & 7) & 1:
                        passed[word] = word.lower()
                places = defaultdict(list)
                for m in TERM.finditer(outside) if passed else ():
                    if m[0] in passed:
                        places[passed[m[0]]].append({"start": m.start(), "stop": m.end()})
                seen.append([{"term": t, "places": p} for t, p in places.items()])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(spans, SPANS), pa.array(seen, TERMS)],
                                             [*names, "spans", "seen"])

    schema = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in names)
    return docs.select("doc_id", "text").mapInArrow(run, (
        f"{schema}, spans array<struct<kind:int,start:int,stop:int>>, "
        "seen array<struct<term:string,places:array<struct<start:int,stop:int>>>>"))


def find_personal_data(docs: DataFrame, disclosure: float = 0.9, smoothing: float = 0.1,
                       keep_text: bool = False) -> DataFrame:
    """``doc_id, spans`` (and ``text``) for every row of ``docs``.

    ``spans`` are ``(kind, start, stop)`` in code points, ``kind`` an index into
    ``KINDS``: all protected values, and every occurrence, in any document, of a
    term that carries at least ``disclosure`` of a value's information.  The
    share of a term's documents that hold the value is estimated with
    ``smoothing`` more documents in which the value is as frequent as anywhere.  Of
    ``k`` such terms that meet a value in one text only, each carries ``log2(k)``
    bits less.  A value in every document has no information to give away.  Null and empty texts have no spans; repeated rows
    are reported each and count each.
    """
    counted = saved(_count_documents(docs), "document-counts")
    revealing = saved(_revealing_terms(counted, disclosure, smoothing), "revealing-terms")

    rows = saved(_scan(docs, _term_filter(revealing), keep_text).withColumn("row", F.monotonically_increasing_id()),
                 "personal-data")
    extra = rows.select("row", F.inline("seen")).join(revealing, "term").groupBy("row").agg(F.transform(
        F.flatten(F.collect_list("places")),
        lambda p: F.struct(F.lit(KINDS.index("term")).alias("kind"), p["start"].alias("start"), p["stop"].alias("stop"))).alias("extra"))
    return rows.join(extra, "row", "left").select(
        "doc_id", *(["text"] if keep_text else []),
        F.array_sort(F.concat("spans", F.coalesce("extra", F.array()))).alias("spans"))


def _generalise(text: str | None, spans: list) -> str | None:
    """Put a span's kind in its place; where spans overlap, the first one counts."""
    kept, at = [], 0
    for start, stop, kind in sorted((s["start"], s["stop"], s["kind"]) for s in spans):
        if start >= at:
            kept += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, stop)
    return "".join([*kept, text[at:]]) if spans else text


def sanitise(docs: DataFrame, **options) -> DataFrame:
    """``doc_id, text`` with every protected value and revealing term replaced by its kind."""
    found = find_personal_data(docs, keep_text=True, **options)
    return found.select("doc_id", F.udf(_generalise, "string", useArrow=True)("text", "spans").alias("text"))
