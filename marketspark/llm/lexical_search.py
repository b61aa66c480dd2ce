"""Ranked search: the documents that share the rarest words with each of a set of texts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketspark.session import scratch_path
from marketspark.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Everything in ASCII but digits and letters separates terms; all other characters belong to them.
BETWEEN_TERMS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: The same for the bytes of UTF-8 texts: separators become spaces and A-Z small letters.
TERM_BYTES = bytes(ord(c.lower()) if c.isascii() and c.isalnum() else b if b > 0x7F else 0x20
                   for b, c in ((b, chr(b)) for b in range(256)))

COUNTED = "doc_id bigint, n bigint, term array<int>, tf array<int>"


def distinct_terms(text: Column) -> Column:
    """The terms of a text, once each; none for a null."""
    words = F.split(F.translate(text, UPPER, LOWER), BETWEEN_TERMS)
    return F.array_distinct(F.filter(F.coalesce(words, F.array().cast("array<string>")), lambda w: w != ""))


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: number of its terms ``n``, and how often it holds each term of ``vocabulary``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, found = [], [], []
            for text in batch["text"].cast(pa.binary()):
                counts = Counter((text.as_py() or b"").translate(TERM_BYTES).split())
                shared = counts.keys() & vocabulary.keys()
                lengths.append(counts.total())
                terms.append([vocabulary[term] for term in shared])
                found.append([counts[term] for term in shared])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(found, pa.list_(pa.int32()))], ["doc_id", "n", "term", "tf"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(count, COUNTED)


class DocumentTree:
    """A prefix tree over documents whose terms are listed from the most to the least frequent.

    Documents that start with the same frequent terms share a path. Only nodes
    where paths part are kept, and neighbours share a leaf of up to ``per_leaf``
    documents. Each node knows the highest count of every term and the
    smallest length factor ``m`` below it, which together bound any score there.
    """

    def __init__(self, doc_ids: np.ndarray, m: np.ndarray, sizes: np.ndarray, ranks: np.ndarray, tf: np.ndarray,
                 n_ranks: int, per_leaf: int = 16):
        owner = np.repeat(np.arange(sizes.size), sizes)
        by_rank = np.lexsort((ranks, owner))
        paths = np.split(ranks[by_rank].astype(">u4"), np.cumsum(sizes)[:-1])
        order = np.array(sorted(range(sizes.size), key=[path.tobytes() for path in paths].__getitem__))
        place = np.empty_like(order)
        place[order] = np.arange(order.size)
        self.doc_ids, self.m, self.n_ranks = doc_ids[order], m[order], n_ranks
        # Entries by document, then term, so that one search finds any pair's count.
        entries = np.lexsort((ranks, place[owner]))
        owner, ranks, self.tf = place[owner][entries], ranks[entries], tf[entries]
        self.keys = owner * n_ranks + ranks

        shared = np.array([0, *(self._common(paths[a], paths[b]) for a, b in zip(order, order[1:]))])
        self.spans, self.children = self._nodes(shared, per_leaf)
        self.most = np.zeros((len(self.spans), n_ranks), dtype=np.int64)
        self.least_m = np.array([self.m[start:end].min() for start, end in self.spans])
        leaves = sorted((start, node) for node, (start, _) in enumerate(self.spans) if not self.children[node])
        starts, leaf = np.array(leaves).T
        np.maximum.at(self.most, (leaf[np.searchsorted(starts, owner, "right") - 1], ranks), self.tf)
        for node in range(len(self.spans) - 1, -1, -1):
            for child in self.children[node]:
                np.maximum(self.most[node], self.most[child], out=self.most[node])

    @staticmethod
    def _common(a: np.ndarray, b: np.ndarray) -> int:
        """How many terms two paths share from the start."""
        size = min(a.size, b.size)
        parted = np.flatnonzero(a[:size] != b[:size])
        return int(parted[0]) if parted.size else size

    @staticmethod
    def _nodes(shared: np.ndarray, per_leaf: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
        """Document spans and children of all nodes, parents first."""
        spans, children, todo = [], [], [(0, shared.size, None)]
        while todo:
            start, end, parent = todo.pop()
            if parent is not None:
                children[parent].append(len(spans))
            spans.append((start, end))
            children.append([])
            if end - start <= per_leaf:
                continue
            inner = shared[start + 1:end]
            cuts = [*(start + 1 + np.flatnonzero(inner == inner.min())), end]
            first = start
            for cut, after in zip(cuts, [*cuts[1:], None]):
                if after is None or after - first > per_leaf:
                    todo.append((first, int(cut), len(spans) - 1))
                    first = int(cut)
        return spans, children

    def best(self, ranks: np.ndarray, weights: np.ndarray, k: int, ids: np.ndarray,
             points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of the given ids and scores and the tree's documents, best first.

        Depth first, the most promising child first; subtrees that can't reach
        the ``k`` best found so far are left out.
        """
        bounds = scores(self.most[:, ranks], self.least_m, weights)
        todo = [0]
        while todo:
            node = todo.pop()
            if bounds[node] < (points[-1] if points.size == k else 1):
                continue
            if self.children[node]:
                todo += sorted(self.children[node], key=bounds.__getitem__)
                continue
            start, end = self.spans[node]
            here = self.most[node, ranks] > 0
            wanted = np.arange(start, end)[:, None] * self.n_ranks + ranks[here]
            at = np.minimum(np.searchsorted(self.keys, wanted), self.keys.size - 1)
            tf = np.where(self.keys[at] == wanted, self.tf[at], 0)
            ids = np.append(ids, self.doc_ids[start:end])
            points = np.append(points, scores(tf, self.m[start:end], weights[here]))
            first = np.lexsort((ids, -points))[:k]
            ids, points = ids[first], points[first]
        return ids, points


def scores(tf: np.ndarray, m: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score per row of term counts: rises with every count and falls with the length factor ``m``."""
    return ((1_000_000_000 * tf) // np.maximum(1000 * tf + 8 * m[:, None], 1)) @ weights


def top_documents(docs: DataFrame, items: DataFrame, k: int = 10, items_a_pass: int = 500,
                  docs_a_tree: int = 4096) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id, rank, doc_id, score``.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased. An item's terms count once each; rare ones weigh more, and
    repeated occurrences in a document count less and less, the sooner the
    shorter the document is. Equal scores rank by ``doc_id``; only scores
    above 0 are listed. Rows that repeat an ``item_id`` are one item with the
    terms of all of them. Null and empty texts have no terms. Every document
    row counts; those without a ``doc_id`` count in the statistics but can't
    be listed. Empty tables give an empty result.

    Items are searched ``items_a_pass`` at a time, so what tasks get of them is
    bounded. Per pass, the documents are read once and reduced to their counts
    of the items' terms. Each task then puts ``docs_a_tree`` documents at a
    time into a ``DocumentTree`` and searches it depth first for every item,
    leaving out subtrees that can't beat the best it has.
    """
    spark = docs.sparkSession
    queries = (items.select("item_id", F.explode(distinct_terms(F.col("text"))).alias("term"))
               .groupBy("item_id").agg(F.sort_array(F.collect_set("term")).alias("terms")))
    passes = max(1, ceil(queries.count() / items_a_pass))
    found = None
    for block in range(passes):
        rows = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == block).collect()
        best = _search(spark, docs, items.schema["item_id"].dataType.simpleString(), rows, k, docs_a_tree)
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _search(spark: SparkSession, docs: DataFrame, id_type: str, queries: list, k: int, docs_a_tree: int) -> DataFrame:
    """The ``k`` best documents of each task for each of ``queries`` (rows of ``item_id, terms``)."""
    terms = sorted({term for row in queries for term in row["terms"]})
    vocabulary = {term.encode(): i for i, term in enumerate(terms)}
    path = scratch_path(spark, "term-counts")
    term_counts(docs, vocabulary).write.parquet(path)
    counted = spark.read.schema(COUNTED).parquet(path)
    total = counted.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    df = np.zeros(len(terms), dtype=np.int64)
    for row in counted.select(F.explode("term").alias("term")).groupBy("term").count().collect():
        df[row["term"]] = row["count"]

    rank = np.empty_like(df)
    rank[np.argsort(-df, kind="stable")] = np.arange(df.size)
    wanted = []
    for row in queries:
        held = np.array([vocabulary[term.encode()] for term in row["terms"]], dtype=np.int64)
        weights = [floor(1000 * log((2 * total["docs"] + 2) / (2 * int(df[term]) + 1))) for term in held]
        wanted.append((rank[held], np.array(weights, dtype=np.int64)))

    def grown(rows: pa.Table) -> DocumentTree:
        term, tf = rows["term"].combine_chunks(), rows["tf"].combine_chunks()
        m = 100 - 90 + (90 * rows["n"].to_numpy() * total["docs"]) // total["terms"]
        return DocumentTree(rows["doc_id"].to_numpy(), m, term.value_lengths().to_numpy().astype(np.int64),
                            rank[term.flatten().to_numpy()], tf.flatten().to_numpy().astype(np.int64), rank.size)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(wanted)
        for rows in tables(batches, docs_a_tree):
            tree = grown(rows)
            for i, (ranks, weights) in enumerate(wanted):
                best[i] = tree.best(ranks, weights, k, *best[i])
        for i, (ids, points) in enumerate(best):
            held = points > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(held.sum(), i, np.int32)), pa.array(ids[held]), pa.array(points[held])],
                ["item", "doc_id", "score"])

    hits = (counted.where("doc_id is not null and size(term) > 0")
            .mapInArrow(search, "item int, doc_id bigint, score bigint"))
    names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(queries)], f"item int, item_id {id_type}")
    return hits.join(F.broadcast(names), "item").select("item_id", "doc_id", "score")


def tables(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The rows of ``batches`` as tables of ``rows`` rows; the last may have fewer."""
    held, size = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, rows - size)
            held.append(part)
            size += part.num_rows
            batch = batch.slice(part.num_rows)
            if size == rows:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def run_top_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return top_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
