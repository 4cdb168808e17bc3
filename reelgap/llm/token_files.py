"""Token ids of a corpus in compressed, independently readable blocks.

A table of blocks is written through Spark's own writer, so any store that
Spark reaches will do and a retried task leaves no stray output.  Each row is
one block: whole documents in id order, their lengths, a CRC-32 of the ids and
the ids coded by :mod:`reelgap.llm.range_coder`, whose model starts anew in
every block.
"""

from __future__ import annotations

import json
import re
import unicodedata
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reelgap.llm import range_coder

BLOCK_TOKENS = 1 << 20
BLOCK_SCHEMA = ("part int, block int, doc_ids array<bigint>, lengths array<bigint>, crc32 bigint, "
                "vocabulary int, payload binary")
_tokenizers: dict[str, "WordTokenizer"] = {}


#: Words of a tokenizer that chunks may be looked up for: contractions, letters, single digits, other signs.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def encodes_words_alone(definition: str) -> bool:
    """Whether a tokenizer lower-cases texts and encodes each word by itself, whatever stands around it."""
    parts = json.loads(definition)
    steps = (parts.get("normalizer") or {}).get("normalizers", [])
    cuts = (parts.get("pre_tokenizer") or {}).get("pretokenizers", [])
    split = cuts[0] if cuts else {}
    return ([s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"]
            and (steps[1]["pattern"], steps[1]["content"]) == ({"Regex": r"\s+"}, " ")
            and [c["type"] for c in cuts] == ["Split", "ByteLevel"]
            and (split["pattern"], split["behavior"], split["invert"]) == ({"Regex": WORD_PATTERN}, "Removed", True)
            and not cuts[1]["add_prefix_space"] and not cuts[1]["use_regex"]
            and parts["model"]["type"] == "BPE" and not parts["model"].get("dropout")
            and all(t["content"].startswith("<|") for t in parts.get("added_tokens", [])))


class ChunkIds(dict):
    """Ids of white-space-separated chunks, worked out when first asked for.

    Two generations of bounded size are held: when the younger one is full it
    becomes the older one, from which chunks that are still in use come back.
    """

    MOST = 300_000
    LETTERS_AND_SIGNS = re.compile("[!-~ß-öø-ÿ]+")
    PIECE = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")

    def __init__(self, tokenizer: Tokenizer, code: str):
        super().__init__()
        self.tokenizer, self.model, self.code = tokenizer, tokenizer.model, code
        to_letters = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {code: to_letters(chr(code))[0][0] for code in range(33, 256)}
        self.older: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        ids = self.older.get(chunk)
        if ids is None:
            ids = self._encode(chunk)
        if len(self) >= self.MOST:
            self.older = dict(self)
            self.clear()
        self[chunk] = ids
        return ids

    def _encode(self, chunk: str) -> bytes:
        """A chunk of Latin letters, digits and signs is parted here, any other by the tokenizer."""
        if chunk.isascii() and chunk.isalpha():
            return array(self.code, [token.id for token in self.model.tokenize(chunk)]).tobytes()
        if self.LETTERS_AND_SIGNS.fullmatch(chunk):
            pieces = self.PIECE.findall(chunk)
            if len(pieces) > 1:
                return b"".join([self[p] for p in pieces])
            return array(self.code, [token.id for token in self.model.tokenize(chunk.translate(self.letters))]).tobytes()
        return array(self.code, self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()


class WordTokenizer:
    """Encodes texts, looking up repeated chunks where the tokenizer encodes words alone.

    A text whose lower-casing or normalisation depends on more than single
    characters, or that holds special tokens, is encoded whole, as is every text
    with any other kind of tokenizer.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype(np.uint16 if self.size <= 1 << 16 else np.uint32)
        self.known = ChunkIds(self.tokenizer, self.dtype.char) if encodes_words_alone(definition) else None

    @staticmethod
    def _simple(text: str, lowered: str) -> bool:
        try:
            text.encode("latin-1")
            return "<|" not in text
        except UnicodeEncodeError:
            return "<|" not in text and "Σ" not in text and all(unicodedata.is_normalized("NFC", t) for t in (text, lowered))

    def encode(self, text: str) -> np.ndarray:
        lowered = text.lower()
        if self.known is None or not self._simple(text, lowered):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)
        chunks = lowered.replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), self.dtype)


def write_token_blocks(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1) -> None:
    """Encode every row of ``docs(doc_id, text)`` and write the blocks in id order.

    ``end_id`` closes each document, so a null or empty text has one id.  Rows
    with the same id keep some fixed order; null ids come first.  No rows give
    an empty table.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = source.read()

    def run(batches):
        tokenizer = _tokenizers.get(tokenizer_file) or _tokenizers.setdefault(tokenizer_file, WordTokenizer(definition))
        end = np.array([end_id], tokenizer.dtype)
        part, block, held, docs_held = 0, 0, 0, []

        def close():
            ids = np.concatenate([ids for _, ids in docs_held]).astype(np.uint32)
            row = {"part": part, "block": block, "doc_ids": [d for d, _ in docs_held],
                   "lengths": [len(ids) for _, ids in docs_held], "crc32": zlib.crc32(ids.astype("<u4")),
                   "vocabulary": tokenizer.size, "payload": range_coder.encode(ids, tokenizer.size)}
            return pa.RecordBatch.from_pylist([row], SCHEMA)

        for batch in batches:
            part = batch.column("part")[0].as_py() if batch.num_rows else part
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.concatenate([tokenizer.encode(text.as_py() or ""), end])
                docs_held.append((doc_id, ids))
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    yield close()
                    block, held, docs_held = block + 1, 0, []
        if docs_held:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id") \
        .sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())
    ordered.mapInArrow(run, BLOCK_SCHEMA).write.parquet(folder)


SCHEMA = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                    ("lengths", pa.list_(pa.int64())), ("crc32", pa.int64()), ("vocabulary", pa.int32()),
                    ("payload", pa.binary())])


def read_token_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in a folder of blocks.

    ``ids`` are little-endian unsigned 32-bit integers; ``start`` counts the ids
    of all documents before.  A block whose checksum fails raises an error.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(folder)
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda n, x: n + x)
    totals = blocks.select("part", "block", size.alias("size"))
    before = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.groupBy("part").agg(F.sum("size").alias("size")).select("part", F.coalesce(F.sum("size").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("part_start"))
    starts = totals.withColumn("inside", F.coalesce(F.sum("size").over(before), F.lit(0))).join(parts, "part") \
        .select("part", "block", (F.col("part_start") + F.col("inside")).alias("block_start"))

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name: batch.column(name)[row].as_py()
                lengths = np.array(get("lengths"), np.int64)
                ids = range_coder.decode(get("payload"), int(lengths.sum()), get("vocabulary")).astype("<u4")
                if zlib.crc32(ids) != get("crc32"):
                    raise ValueError(f"token block {get('part')}/{get('block')} is damaged")
                ends = np.cumsum(lengths)
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array(get("doc_ids"), pa.int64()), pa.array(starts + get("block_start")), pa.array(lengths),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(starts, ["part", "block"]).mapInArrow(
        run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
