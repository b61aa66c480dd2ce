"""Ranked search against a plain ranking of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from marketspark.llm.lexical_search import top_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def plain_ranking(docs, items, k=10):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs = sum(1 for _, held in counts if held)
    n_terms = sum(held.total() for _, held in counts)
    df = Counter(term for _, held in counts for term in held)
    wanted = defaultdict(set)
    for item_id, text in items:
        wanted[item_id] |= set(terms(text))
    rows = []
    for item_id, asked in wanted.items():
        ranked = []
        for doc_id, held in counts:
            m = 10 + (90 * held.total() * n_docs) // n_terms if n_terms else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
                        * ((10 ** 9 * held[term]) // (1000 * held[term] + 8 * m)) for term in asked if held[term])
            if score > 0 and doc_id is not None:
                ranked.append((-score, doc_id))
        rows += [(item_id, i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(ranked)[:k])]
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def items(spark, odd_texts):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.sample((text or "").split(), min(8, len((text or "").split())))), "x")
            for i, text in enumerate(odd_texts[::7])]
    rows += [(3, "another row of item three, İSTANBUL", "x"), (None, "two words", "x"), (99, None, "x"), (98, " .,", "x")]
    return spark.createDataFrame(rows, "item_id bigint, text string, score string")


@pytest.mark.parametrize("sizes", [{}, {"items_a_pass": 7, "docs_a_tree": 30}])
def test_equals_a_plain_ranking(docs, items, sizes):
    got = sorted(map(tuple, top_documents(docs, items, **sizes).collect()), key=str)
    want = plain_ranking([(r["doc_id"], r["text"]) for r in docs.collect()],
                         [(r["item_id"], r["text"]) for r in items.collect()])
    assert got == want and len(got) > 100


def test_empty_tables(docs, no_docs, items):
    assert top_documents(no_docs, items).isEmpty()
    assert top_documents(docs, items.where("false")).isEmpty()
