"""Exact and near duplicates against comparisons of every pair."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from itertools import combinations

import pytest
import xxhash

from marketspark.llm.components import connected_components
from marketspark.llm.exact_dedup import exact_duplicates
from marketspark.llm.simhash_dedup import close_pairs, simhash, simhash_duplicates


def components(nodes, edges):
    parent = {node: node for node in nodes}

    def top(node):
        while parent[node] != node:
            node = parent[node]
        return node
    for a, b in edges:
        parent[max(top(a), top(b))] = min(top(a), top(b))
    return {node: top(node) for node in nodes}


@pytest.mark.parametrize("hot", [1, 4096])
def test_exact_duplicates_equal_grouping_by_digest(docs, hot):
    rows = [(r["doc_id"], r["text"] or "") for r in docs.collect()]
    groups = defaultdict(list)
    for doc_id, text in rows:
        bare = text.translate(dict.fromkeys(map(ord, " \t\n\x0b\x0c\r")))
        groups[hashlib.sha256(bare.encode()).hexdigest()].append((-len(text), doc_id))
    got = exact_duplicates(docs, hot_digests=hot).collect()
    assert len(got) == len(rows)
    kept = defaultdict(int)
    for row in got:
        group = groups[row["text_sha256"]]
        assert row["group_size"] == len(group)
        assert row["keep_id"] == min(group, key=lambda x: (x[0], x[1] is None, x[1] or 0))[1]
        kept[row["text_sha256"]] += row["kept"]
    assert set(kept.values()) == {1}


def fingerprint(text, size=3):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_duplicates_equal_all_pairs(docs, odd_texts):
    prints = {i: fingerprint(text or "") for i, text in enumerate(odd_texts)}
    want = components(prints, [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2])
    got = {row["doc_id"]: row for row in simhash_duplicates(docs).collect() if row["doc_id"] is not None}
    assert {i: int(row["fingerprint"], 16) for i, row in got.items()} == prints
    assert {i: row["component_id"] for i, row in got.items()} == want


@pytest.mark.parametrize("max_bits", [0, 1, 2])
@pytest.mark.parametrize("crowd", [2, 10_000])
def test_close_pairs_connect_what_is_close(spark, max_bits, crowd):
    centre = simhash(b"any text will do", 3)
    family = {centre ^ (1 << a) ^ (1 << b) ^ (1 << c) for a in range(0, 60, 7) for b in range(1, 60, 9) for c in (5, 50)}
    family |= {simhash(b"text %d" % i, 3) for i in range(50)}
    near = [(a, b) for a, b in combinations(family, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits]
    prints = spark.createDataFrame([(p,) for p in family], "print bigint")
    got = {(r["a"], r["b"]) for r in close_pairs(prints, max_bits, crowd=crowd).collect()}
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= max_bits for a, b in got)
    assert components(family, got) == components(family, near)


def test_components_of_a_long_chain(spark):
    edges = spark.range(300).selectExpr("id a", "id + 1 b").unionAll(spark.createDataFrame([(900, 901), (5, 5)], "a bigint, b bigint"))
    found = defaultdict(set)
    for row in connected_components(edges).collect():
        found[row["component"]].add(row["node"])
    assert sorted(map(len, found.values())) == [2, 301]


def test_no_documents(no_docs):
    assert exact_duplicates(no_docs).count() == simhash_duplicates(no_docs).count() == 0
