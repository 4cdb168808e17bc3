"""From raw documents to token files: the stages in order, each a function of ``(spark, docs, root)``.

``root`` holds the side tables (``labels``, ``benchmark``).  ``run`` writes each
stage's result below ``spark.checkpoint.dir`` and hands it to the next stage, so
a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelgap.llm import decontamination, mixing, queries, simhash, toxicity
from reelgap.llm.tables import read_table, saved


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    model = toxicity.train(*toxicity.labelled_examples(docs, read_table(spark, root, "labels")))
    return toxicity.drop_toxic(docs, model)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return decontamination.decontaminate(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source's documents up to its target, some of them twice."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the token files; returns each document's place and digest in them."""
    return queries.token_blocks(spark, root, docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table; the result lists the documents in the token files."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
