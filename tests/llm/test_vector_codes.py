"""Vector codes against a plain product quantiser."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketspark.llm.vector_codes import CoverTree, coded_vectors, nearest_two, spans, vector_codes


def plain_codes(rows, parts=16, entries=64, rounds=2):
    """Codes, errors and codebooks of ``(id, vector)`` rows by comparing everything with everything."""
    rows = sorted(rows)
    points = np.array([[math.floor(256 * x) for x in vector] for _, vector in rows]).reshape(len(rows), parts, -1)
    codes, errors, books = [], 0, []
    for part in range(parts):
        mine = points[:, part]
        book = mine[:entries].copy()
        for step in range(rounds + 1):
            away = ((mine[:, None] - book) ** 2).sum(axis=2)
            near = away.argmin(axis=1)
            if step < rounds:
                for entry in set(near):
                    held = mine[near == entry]
                    book[entry] = held.sum(axis=0) // len(held)
        codes.append(near)
        errors = errors + away.min(axis=1)
        books.append(book)
    return {row[0]: (tuple(code), error) for row, code, error in zip(rows, np.array(codes).T.tolist(), errors)}, \
        np.array(books)


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=32) * rng.choice([0.01, 0.3, 5])], i % 5 if i % 7 else None, "x")
            for i in range(900)]
    rows += [(900 + i, rows[5][1], 1, "x") for i in range(300)]
    bad = [None, [], [None] * 32, [float("nan")] * 32, [float("inf")] * 32, [1.0] * 16, [1.0] * 31, [1e30] * 32]
    rows += [(2000 + i, vector, 2, "x") for i, vector in enumerate(bad)]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, error string").repartition(4)


def test_codes_equal_plain_ones(vectors):
    want, books = plain_codes([(r["vec_id"], r["embedding"]) for r in vectors.where("vec_id < 2000").collect()])
    codes, got_books = vector_codes(vectors, vectors_a_tree=150)
    got = {r["vec_id"]: (tuple(r["code"]), r["error"]) for r in codes.collect()}
    assert got == want and (got_books == books).all()

    rows = coded_vectors(vectors).collect()
    labels = {r["vec_id"]: r["label"] for r in vectors.collect()}
    assert len(rows) == len(want)
    for row in rows:
        code, error = want[row["vec_id"]]
        assert (row["code"], row["error"]) == ("".join(f"{entry:02x}" for entry in code), error)
        assert row["label_error"] == sum(e for i, (_, e) in want.items() if labels[i] == labels[row["vec_id"]])
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    assert {row["codebooks_sha256"] for row in rows} == {digest}


@pytest.mark.parametrize("spread", [0, 1, 3, 200])
def test_tree_assigns_whole_subtrees(spread):
    rng = np.random.default_rng(2)
    points, book = rng.integers(-spread, spread + 1, (3000, 4)), rng.integers(-spread, spread + 1, (64, 4))
    tree = CoverTree(points, *CoverTree.grown(points))
    start, end, entry = tree.assign(book)
    assert sorted(spans(start, end)) == list(range(3000))
    assert (np.repeat(entry, end - start) == nearest_two(tree.points[spans(start, end)], book)[0]).all()
    away = np.sqrt(((tree.points[spans(tree.start, tree.end)] - np.repeat(tree.centre, tree.end - tree.start, axis=0)) ** 2)
                   .sum(axis=1))
    assert (away <= np.repeat(tree.radius, tree.end - tree.start)).all()


def test_subtrees_near_one_entry_are_not_taken_apart():
    rng = np.random.default_rng(3)
    book = np.array([[0, 0], [1000, 0], [0, 1000]])
    points = book[rng.integers(0, 3, 5000)] + rng.integers(-5, 6, (5000, 2))
    start, _, _ = CoverTree(points, *CoverTree.grown(points)).assign(book)
    assert start.size < 20


def test_few_and_no_rows(vectors):
    codes, books = vector_codes(vectors.where("vec_id in (3, 4)"))
    assert books.shape == (16, 2, 2) and codes.agg(F.sum("error")).first()[0] == 0
    assert coded_vectors(vectors.where("vec_id >= 2006")).isEmpty()
    assert coded_vectors(vectors.where("false")).isEmpty()
