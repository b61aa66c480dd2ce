"""Benchmark leaks, toxicity and the language model on texts made up for the test."""

from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from marketspark.llm.decontamination import MASKS, benchmark_leaks
from marketspark.llm.language_model import score_documents
from marketspark.llm.toxicity import score_toxicity, train_toxicity


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


def test_leaks_are_found_with_words_replaced(spark):
    rng = random.Random(5)
    items = [prose(rng, n) for n in (12, 25, 60, 60)] + ["too short", None, ""]
    edited = items[2].split()
    for at in range(2, 60, 6):
        edited[at] = "other"
    texts = [f"{prose(rng, 50)}, {items[0].upper()}! {prose(rng, 5)}", items[1], f"{prose(rng, 30)} {' '.join(edited)}",
             " ".join(items[3].split()[20:45]), " ".join(items[3].split()[20:30]), prose(rng, 500), "too short", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    for limit in (0, 1_000_000):
        got = benchmark_leaks(docs, benchmark, broadcast_rows=limit).collect()
        assert {(r["doc_id"], r["item_id"]) for r in got} == {(0, 0), (1, 1), (2, 2), (3, 3)}
    assert benchmark_leaks(docs.where("false"), benchmark).count() == 0
    assert benchmark_leaks(docs, benchmark.where("false")).count() == 0


def test_short_items_must_be_quoted_whole(spark):
    items = ["What is the capital of France?", "one two three four five six seven eight", "five words are just enough",
             "four are too few", "in the year"]
    texts = ["x y What is the capital of france z", "what is the capital of spain", "In the year four are too few, " + items[1],
             "Five words are just enough", "two three four five six seven eight", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    for limit in (0, 1_000_000):
        got = benchmark_leaks(docs, benchmark, broadcast_rows=limit).collect()
        assert sorted(map(tuple, got)) == [(0, 0, 2, 1.0), (2, 1, 7, 1.0), (3, 2, 0, 1.0)]


def test_no_allowed_replacement_hides_a_leak(spark):
    for length in range(9, 21):
        fits = [{at + offset for offset in mask} for mask in MASKS for at in range(length - mask[-1])]
        for replaced in itertools.combinations(range(length), length // 5):
            assert any(fit.isdisjoint(replaced) for fit in fits), (length, replaced)

    rng = random.Random(7)
    items = [prose(rng, n) for n in [60] * 60 + [15] * 60]
    texts = []
    for item in items:
        words = item.split()
        start = rng.randint(0, len(words) - 20) if len(words) > 20 else 0
        words = words[start:start + 20]
        for at in rng.sample(range(len(words)), len(words) // 5):
            words[at] = "other"
        texts.append(f"{prose(rng, 30)} {' '.join(words)} {prose(rng, 30)}")
    texts += [" ".join(items[0].split()[-17:]), " ".join(items[1].split()[:17]), " ".join(items[2].split()[:15])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]): (r["first_word"], r["best_share"]) for r in benchmark_leaks(docs, benchmark).collect()}
    assert set(got) == {(i, i) for i in range(120)} | {(120, 0), (121, 1)}
    assert all(30 <= first <= 34 and share == 0.8 for (doc, _), (first, share) in got.items() if doc < 120)
    assert got[120, 0] == got[121, 1] == (0, 0.85)


def test_toxicity_of_held_out_documents(spark):
    rng = random.Random(6)
    rows = []
    for doc_id in range(900):
        words, toxic = prose(rng, rng.randint(40, 150)).split(), doc_id % 5 == 0
        for at in range(0, len(words), 30):
            words[at] = rng.choice(["zzblockhead", "zznitwit", "zzbuffoon"]) if toxic else words[at]
        rows.append((doc_id, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows + [(-1, None, 0), (-2, "", 0)], "doc_id bigint, text string, toxic int")
    scored = score_toxicity(docs, train_toxicity(docs, docs.select("doc_id", "toxic"))).join(docs, "doc_id").where("held_out")
    right = scored.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double"))).first()[0]
    assert right > 0.95
    assert {r["doc_id"] for r in scored.select("doc_id").collect() if r["doc_id"] >= 0} == {
        i for i in range(900) if zlib.crc32(str(i).encode()) % 4 == 2}


def test_toxicity_without_labels(spark, docs, no_docs):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    model = train_toxicity(docs, labels)
    assert score_toxicity(docs, model).where("score between 0 and 1").count() == docs.count()
    assert score_toxicity(no_docs, model).count() == 0


def test_language_model_counts_and_base(docs, no_docs):
    rows = [(r["doc_id"], (r["text"] or "").encode().lower().split() + [None]) for r in docs.collect()]
    learns = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 5 != 1
    seen = [w for i, words in rows if learns(i) for w in words]
    count = {w: seen.count(w) for w in set(seen)}
    want = {}
    for i, words in rows:
        base = sum(np.log10((count.get(w, 0) + 0.5) / (len(seen) + 0.5 * (len(count) + 1))) for w in words)
        want[i] = (not learns(i), len(words), sum(w in count for w in words), len(seen), round(float(base), 6))
    got = score_documents(docs, frequent=5).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) == want[r["doc_id"]]
        assert -1e9 < r["score"] < 0
    assert score_documents(no_docs).count() == 0
