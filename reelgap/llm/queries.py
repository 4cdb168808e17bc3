"""Ready-made runs of the text operators over the tables of one folder.

Each function takes ``(spark, root)`` and reads ``documents``, and where needed
``benchmark`` or ``labels``, from Parquet below ``root``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelgap.llm import (centroids, class_model, decontamination, licenses, mixing, phrases, privacy, search, sharding,
                         simhash, token_files, toxicity)
from reelgap.llm.tables import read_table
from reelgap.session import new_run_folder

TOKENIZER = "word_bpe_49k.json"


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document, next to its source's size and target."""
    mixed = mixing.mix_sources(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "source", "copies")


def token_blocks(spark: SparkSession, root: str, docs: DataFrame | None = None) -> DataFrame:
    """Write all documents as token blocks, read them back and digest each document's ids."""
    docs = read_table(spark, root, "documents") if docs is None else docs
    folder = new_run_folder(spark, "tokens")
    token_files.write_token_blocks(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), folder)
    return token_files.read_token_blocks(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items found."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.match_benchmark(docs, read_table(spark, root, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, span: n + F.get(span, F.lit(1)) - F.get(span, F.lit(0)))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def random_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Shuffle all documents uniformly to shards of equal row counts, and digest each text where it lands."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffle_to_shards(read_table(spark, root, "documents"), shards).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the held-out quarter."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.train(*toxicity.labelled_examples(docs, read_table(spark, root, "labels").filter(~held_out)))
    score = F.col("toxicity")
    return toxicity.with_toxicity(docs, model, keep_text=False).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= toxicity.TOXIC_FROM).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and group of every document."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The best BM25 matches among all documents for every hundredth document's whole text."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return search.search(docs, docs.filter("doc_id % 100 = 0").withColumnRenamed("doc_id", "query_id"), k)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = licenses.scan_licenses(read_table(spark, root, "documents").select("doc_id", "text"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    starts, similar = F.col("places.start"), F.col("similar.label")
    score = F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("similar.containment"), F.lit(0.0)))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"), joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", similar)).alias("labels"), score.alias("score"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Protected values in every document, and the terms that give them away."""
    found = privacy.find_personal_data(read_table(spark, root, "documents"))
    names = F.array(*[F.lit(k) for k in privacy.KINDS])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < privacy.KINDS.index("term"))
    return found.select("doc_id", *[of_kind(i).alias(f"n_{name}") for i, name in enumerate(privacy.KINDS[:4])],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document by a class-based model that never saw the held-out tenth."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0
    return class_model.score_texts(docs, learn).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest pairs and triples of words of each language."""
    return phrases.collocations(read_table(spark, root, "documents"))


def centroid_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's cluster, with its cluster's centroid and how closely the vectors lie around it."""
    rows, found = centroids.cluster(read_table(spark, root, "embeddings").select("vec_id", "embedding"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    whole = F.sum("inertia").over(Window.partitionBy())
    return rows.join(found.select("cluster", F.col("inertia").alias("cluster_inertia"), whole.alias("inertia"),
                                  digest.alias("centroid_sha256")), "cluster") \
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
