"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgap.llm.components import component_roots
from reelgap.llm.tables import pack, saved, unpack

HASH_SEED = 42
MAX_BITS = 2


def fingerprint(data: bytes, shingle: int) -> int:
    """64-bit SimHash of the lower-cased words' shingles; 0 for no words."""
    words = data.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    n = len(words) - shingle + 1
    parts = zip(*(words[i:i + n] for i in range(shingle)))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, parts), repeat(HASH_SEED)), ">u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65536):
        ones += np.unpackbits(hashes[at:at + 65536].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def with_fingerprint(docs: DataFrame, shingle: int = 3, keep_text: bool = True) -> DataFrame:
    """Add ``fingerprint`` (the 64 bits as a signed long) to every row."""
    docs = docs.drop("fingerprint")
    names = [c for c in docs.columns if keep_text or c != "text"]

    def run(batches):
        for batch in batches:
            texts = batch.column("_bytes").to_pylist()
            prints = np.fromiter((fingerprint(t or b"", shingle) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in names] + [pa.array(prints.view(np.int64))],
                                             names + ["fingerprint"])

    schema = docs.select(*names).withColumn("fingerprint", F.lit(0).cast("long")).schema
    sent = docs.select(*names, F.col("text").cast("binary").alias("_bytes"))
    return sent.mapInArrow(run, schema)


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within two differing bits.

    Every 16-bit segment of a fingerprint contributes the Hamming ball of radius
    one around its value, with the other segments unchanged.  Two fingerprints
    that differ in one or two bits always share such an entry, and an entry has
    at most 65 members.  Each member is matched with the entry's smallest one
    and the complete distance is verified, so no group turns into all its pairs.
    """
    flips = F.transform(F.sequence(F.lit(0), F.lit(63)),
                        lambda bit: F.col("fingerprint").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit)))
    entries = prints.select("fingerprint", F.explode(F.concat(F.array("fingerprint"), flips)).alias("entry"))
    first = F.min("fingerprint").over(Window.partitionBy("entry"))
    return entries.withColumn("b", first).select(F.col("fingerprint").alias("a"), "b").filter(
        (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))


def with_component(prints: DataFrame, member: str) -> DataFrame:
    """Add ``component``: the smallest ``member`` value reachable over links.

    ``prints`` is a saved table with ``fingerprint``.  Equal fingerprints are
    folded before they are compared, so copies cost nothing further on.
    """
    distinct = saved(prints.groupBy("fingerprint").agg(F.min(member).alias("_least")), "fingerprints")
    roots = component_roots(linked_fingerprints(distinct))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("root", F.coalesce("root", "fingerprint"))
    rooted = saved(rooted, "rooted")
    least = rooted.groupBy("root").agg(F.min("_least").alias("component"))
    mapping = saved(rooted.join(least, "root").select("fingerprint", "component"), "components")
    return prints.join(mapping, "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest id of the group.  Null and empty texts share
    fingerprint 0 and so form one group.  Null ids are grouped by their text but
    never name a group unless it has no other id; repeated rows are kept.
    """
    prints = saved(with_fingerprint(docs.select("doc_id", "text"), shingle, keep_text=False), "simhash")
    return with_component(prints, "doc_id").withColumnRenamed("component", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Keep one row of each group: the one with the smallest id, the first written among equals.

    All columns are kept as they are; null ids stand last.  No rows give no rows.
    """
    needed = ("doc_id", "text")
    rows = saved(with_fingerprint(pack(docs, *needed), shingle)
                 .withColumn("_row", F.monotonically_increasing_id()), "simhash")
    member = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("_row").alias("row"))
    others = with_component(rows.select("fingerprint", member.alias("member"), "_row"), "member") \
        .filter(F.col("component.row") != F.col("_row")).select("_row")
    return unpack(rows.join(saved(others, "copies"), "_row", "left_anti"), docs.columns, *needed)
