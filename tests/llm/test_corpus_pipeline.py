"""Every stage of the pipeline on rows that repeat or lack an id. Texts and slurs are made up."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, _rank int"


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A data folder whose documents hold, by ``source``, what each stage has to drop or keep."""
    rng = random.Random(11)
    root = str(tmp_path_factory.mktemp("corpus"))
    rows, labels = [], []
    for doc_id in range(600):
        words, toxic = prose(rng, 120).split(), doc_id % 5 == 0
        for at in range(0, len(words), 20):
            words[at] = rng.choice(["zzblockhead", "zznitwit", "zzbuffoon"]) if toxic else words[at]
        rows.append((doc_id, " ".join(words), "toxic" if toxic else "clean"))
        labels.append((doc_id, int(toxic)))
    item, copied, near = prose(rng, 30), prose(rng, 200), prose(rng, 400)
    rows += [(None, rows[0][1], "toxic"), (1, rows[5][1], "toxic"), (1, rows[1][1], "same row"), (None, None, "empty"),
             (None, "", "empty"), (700, copied, "copies"), (700, copied, "copies"), (None, copied + " \n", "copies"),
             (701, near, "near"), (701, near.upper(), "near"), (None, near.capitalize(), "near"),
             (None, f"{prose(rng, 50)} {item} {prose(rng, 50)}", "leak"), (702, item, "leak")]
    docs = spark.createDataFrame([(i, text, "en", source, len(text or ""), 1) for i, text, source in rows], SCHEMA)
    docs.repartition(3).write.parquet(os.path.join(root, "documents.parquet"))
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(os.path.join(root, "labels.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(
        os.path.join(root, "benchmark.parquet"))
    return root


def by_source(docs):
    return {row["source"]: row["count"] for row in docs.groupBy("source").count().collect()}


def test_stages_judge_rows(spark, corpus):
    docs = spark.read.parquet(os.path.join(corpus, "documents.parquet"))
    start = by_source(docs)
    toxicity, copies, near, leaks = (stage for _, stage in corpus_pipeline.STAGES[:4])
    left = toxicity(spark, docs, corpus)
    assert left.columns == docs.columns
    assert by_source(left).get("toxic", 0) <= 2 and by_source(left)["clean"] >= start["clean"] - 5
    assert left.where("source = 'toxic' and doc_id is null").isEmpty()

    left = by_source(copies(spark, docs, corpus))
    assert (left["copies"], left["empty"], left["near"]) == (1, 1, 3)
    assert left["clean"] + left.get("same row", 0) == start["clean"]
    left = by_source(near(spark, docs, corpus))
    assert (left["near"], left["copies"], left["empty"]) == (1, 1, 1)
    left = by_source(leaks(spark, docs, corpus))
    assert left == {source: count for source, count in start.items() if source != "leak"}


def test_a_long_drop_list_is_joined_instead_of_sent(spark, corpus, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "BROADCAST_ROWS", 0)
    docs = spark.read.parquet(os.path.join(corpus, "documents.parquet"))
    assert by_source(corpus_pipeline.drop_copies(spark, docs, corpus))["copies"] == 1


def test_no_documents(spark, corpus):
    docs = spark.read.parquet(os.path.join(corpus, "documents.parquet")).where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, corpus).isEmpty()
