"""The whole corpus pipeline on odd and on empty tables; all texts are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = " ".join(f"item{i}" for i in range(14))


def prose(seed, n=60):
    return " ".join(f"word{i}" for i in np.random.default_rng(seed).integers(0, 900, n))


@pytest.fixture
def write(spark, tmp_path):
    def tables(documents, labels):
        for name, rows, schema in (("documents", documents, DOCUMENTS), ("labels", labels, "doc_id long, quality int, toxic int"),
                                   ("benchmark", [("q1", PASSAGE), ("q2", None)], "item_id string, text string")):
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return tables


def test_stages_take_effect_on_odd_rows(spark, write):
    texts = [None, "", " \n", "one", prose(1), prose(1), prose(2), f"{prose(3)} {PASSAGE} {prose(4)}", prose(5, 6000),
             *(f"{prose(i)} grumblefink {prose(i + 100)} grumblefink" if i % 5 == 0 else prose(i, 120) for i in range(9, 89))]
    root = write([(i, t, None, [None, "web", "book"][i % 3], None) for i, t in enumerate(texts)],
                 [(i, None, int(i % 5 == 0)) for i in range(9, 89)])
    docs, left = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, root), "stage")
        assert docs.columns == [c.split()[0] for c in DOCUMENTS.split(", ")]
        left[name] = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    toxic = {i for i, t in enumerate(texts) if "grumblefink" in (t or "")}
    assert not toxic & set(left["toxicity"]) and {4, 5, 6, 7, 8} <= set(left["toxicity"])
    assert len({4, 5} & set(left["near duplicates"])) == 1 and {6, 7, 8} <= set(left["near duplicates"])
    assert "item5" in left["near duplicates"][7] and "item5" not in left["benchmark decontamination"][7]
    assert left["benchmark decontamination"][8] == texts[8]


def test_empty_tables(spark, write):
    assert corpus_pipeline.run(spark, write([], [])).count() == 0
