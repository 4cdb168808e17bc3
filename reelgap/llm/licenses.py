"""License notices in running text, by a set-similarity join with license templates.

A template's words are ordered by how rare they are in the corpus.  A passage
can only hold the required part of the template if it holds one of its rarest
words, so only places around such words are compared.
"""

from __future__ import annotations

import json
import math
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgap.llm.tables import saved

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a license wherever their words stand together.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices of common licenses; a passage may differ from them in a few words.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "released under the mit license": "mit",
    "this work is licensed under the gnu general public license version 3": "gpl",
    "licensed under the apache license version 2 0": "apache",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this program is free software you can redistribute it and or modify it": "gpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "this work is licensed under a creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "public-domain",
}


def text_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _rare_words(counts: dict[str, int], notices: dict[str, str], threshold: float) -> list[dict]:
    """One entry per template and prefix word: the words of which a similar passage needs at least one."""
    entries = []
    for phrases, exact in ((PHRASES, True), (notices, False)):
        for phrase, label in phrases.items():
            words = phrase.split()
            ordered = sorted(set(words), key=lambda w: (counts.get(w, 0), w))
            needed = len(ordered) if exact else math.ceil(threshold * len(ordered))
            for word in ordered[:len(ordered) - needed + 1]:
                entries.append({"word": word, "label": label, "exact": exact, "phrase": words, "ordered": ordered,
                                "needed": needed, "offsets": [i for i, w in enumerate(words) if w == word]})
    return entries


def _each_notice_once(found: str) -> Column:
    """Join finds of one notice around several of its words, and keep the fullest passage.

    Finds are sorted by where the notice ends when it is laid over the text at
    the rare word; those that overlap the last kept one belong to it.
    """
    def add(kept: Column, find: Column) -> Column:
        last = F.get(kept, F.size(kept) - 1)
        fuller = F.when(find["containment"] > last["containment"], find).otherwise(last)
        joined = F.struct(last["stop"].alias("stop"), last["first"].alias("first"), fuller["start"].alias("start"),
                          fuller["containment"].alias("containment"))
        return F.when((F.size(kept) > 0) & (find["first"] < last["stop"]),
                      F.concat(F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(0))), F.array(joined))) \
            .otherwise(F.concat(kept, F.array(find)))

    return F.aggregate(found, F.filter(found, lambda _: F.lit(False)), add)


def _with_group(finds: DataFrame) -> DataFrame:
    """Number the groups of overlapping finds of a row and label, so that each is joined on its own."""
    in_order = Window.partitionBy("row", "label").orderBy("stop", "first", "start", "containment")
    reached = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return finds.withColumn("apart", (F.col("first") >= reached).cast("int")).withColumn(
        "group", F.coalesce(F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0)))


def _as_words(text: str) -> str:
    """A template as its words, read like those of the documents: runs of letters and digits, A-Z in lower case."""
    return " ".join(re.findall(WORD, text.lower()))


def scan_licenses(docs: DataFrame, threshold: float = 0.8, notices: dict[str, str] = NOTICES) -> DataFrame:
    """``doc_id, n_words, places, similar`` for every row of ``docs(doc_id, text)``.

    ``places`` lists ``(start, label)`` of every occurrence of a phrase, words
    counted from 0.  ``similar`` lists ``(start, label, containment)`` of the
    passages around a rare word that hold at least ``threshold`` of a notice's
    distinct words within twice its length, each notice once.  No block of a
    notice's length that holds as many of them lies outside these passages.
    ``notices`` maps the text of each notice to its label; words near each find
    are kept up to the length of the longest, so give paragraphs, not whole
    licenses.  Null and empty texts have no words and no finds; repeated rows are
    reported each.
    """
    spark = docs.sparkSession
    notices = {_as_words(text): label for text, label in notices.items() if _as_words(text)}
    reach = max(len(p.split()) for p in [*PHRASES, *notices])
    known = sorted({w for p in [*PHRASES, *notices] for w in p.split()})
    words = docs.select("doc_id", text_words(F.col("text")).alias("words"))
    counted = words.select(F.explode(F.filter("words", lambda w: w.isin(known))).alias("word")).groupBy("word").count()
    entries = _rare_words({r["word"]: r["count"] for r in counted.collect()}, notices, threshold)

    rare = sorted({e["word"] for e in entries})
    spots = F.filter(F.transform("words", lambda w, i: F.when(w.isin(rare), i)), lambda i: i.isNotNull())
    around = F.transform("spots", lambda i: F.struct(
        i.alias("at"), F.greatest(i - reach, F.lit(0)).alias("first"),
        F.slice("words", F.greatest(i - reach, F.lit(0)) + 1, F.lit(2 * reach)).alias("near")))
    rows = saved(words.withColumn("spots", spots).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").cast("long").alias("n_words"),
        around.alias("around")), "license-words")

    templates = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(entries)), (
        "array<struct<word:string,label:string,exact:boolean,phrase:array<string>,ordered:array<string>,"
        "needed:int,offsets:array<int>>>"))))
    places = rows.select("row", F.inline("around")).withColumn("word", F.get("near", F.col("at") - F.col("first"))) \
        .join(F.broadcast(templates), "word")
    length = F.size("phrase")

    starts = places.filter("exact").withColumn("start", F.explode("offsets")) \
        .withColumn("start", F.col("at") - F.col("start")) \
        .filter((F.col("start") >= F.col("first")) &
                (F.slice("near", F.greatest(F.col("start") - F.col("first"), F.lit(0)) + 1, length) == F.col("phrase"))) \
        .select("row", "start", "label", F.lit(1.0).alias("containment"), "exact")

    window_start = F.greatest(F.col("at") - length, F.col("first"))
    passage = F.slice("near", window_start - F.col("first") + 1, 2 * length)
    shared = F.size(F.array_intersect("ordered", "passage"))
    notice_start = F.col("at") - F.get("offsets", F.lit(0))
    similar = places.filter("not exact").withColumn("passage", passage) \
        .filter((F.size("passage") >= F.col("needed")) & (shared >= F.col("needed"))) \
        .select("row", "label", (notice_start + length).alias("stop"), notice_start.alias("first"), window_start.alias("start"),
                (shared / F.size("ordered")).alias("containment"))
    similar = _with_group(similar).groupBy("row", "label", "group").agg(
        F.sort_array(F.collect_list(F.struct("stop", "first", "start", "containment"))).alias("found")) \
        .select("row", "label", F.explode(_each_notice_once("found")).alias("found")) \
        .select("row", "found.start", "label", "found.containment", F.lit(False).alias("exact"))

    finds = starts.unionByName(similar).groupBy("row").agg(
        F.collect_list(F.when(F.col("exact"), F.struct("start", "label"))).alias("places"),
        F.collect_list(F.when(~F.col("exact"), F.struct("start", "label", "containment"))).alias("similar"))
    none = F.array()
    return rows.select("row", "doc_id", "n_words").join(finds, "row", "left").select(
        "doc_id", "n_words", F.coalesce("places", none).alias("places"), F.coalesce("similar", none).alias("similar"))
