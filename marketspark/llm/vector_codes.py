"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a trained codebook."""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketspark.llm.lexical_search import tables
from marketspark.llm.text import stored
from marketspark.sources.tables import read_table

#: Components at or beyond this, after scaling, have no exact 64-bit distances.
LARGEST = 2 ** 24

#: Up to so many labels, their totals are sent to all tasks.
BROADCAST_LABELS = 100_000


class CoverTree:
    """A tree over integer points in which every node covers the points below it with a ball.

    A node's children lie farther than half its radius from one another and
    cover its points with balls of at most that radius; the first has the
    node's own centre. Points are kept in tree order with cumulative sums, so
    a subtree is a span whose sum takes one subtraction.
    """

    def __init__(self, points: np.ndarray, order: np.ndarray, *nodes: np.ndarray):
        """The tree that ``grown`` describes."""
        points, self.order = points.astype(np.int64), order.astype(np.int64)
        centres, self.start, self.end, reach, first, last = (numbers.astype(np.int64) for numbers in nodes)
        self.radius = np.sqrt(reach)
        self.children = np.column_stack([first, last])
        self.centre = points[centres]
        self.points = points[self.order]
        self.totals = np.concatenate([np.zeros((1, points.shape[1]), np.int64), self.points.cumsum(axis=0)])

    @classmethod
    def grown(cls, points: np.ndarray, per_leaf: int = 16) -> list[np.ndarray]:
        """The order of the points, and per node its centre, span, squared radius and span of children."""
        points = points.astype(np.int64)
        order = np.arange(len(points))
        centre, start, end = np.zeros(1, np.int64), np.zeros(1, np.int64), np.array([len(points)])
        reach = ((points - points[0]) ** 2).sum(axis=1).max(keepdims=True)
        levels, first_child = [], 1
        while centre.size:
            split = (end - start > per_leaf) & (reach > 0)
            parent = np.flatnonzero(split)
            sizes = (end - start)[parent]
            owner = np.repeat(np.arange(parent.size), sizes)
            place = np.repeat(start[parent] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            members = order[place]
            child, chosen, distance = cls._cover(points, members, owner, centre[parent], reach[parent])
            by_child = np.argsort(child, kind="stable")
            order[place] = members[by_child]
            cuts = np.flatnonzero(np.diff(child[by_child], prepend=-1))
            owners = owner[by_child][cuts]
            first, last = np.zeros(centre.size, np.int64), np.zeros(centre.size, np.int64)
            first[parent] = first_child + np.searchsorted(owners, np.arange(parent.size))
            last[parent] = first_child + np.searchsorted(owners, np.arange(parent.size), "right")
            levels.append((centre, start, end, reach, first, last))
            first_child += cuts.size
            centre, start = chosen[child[by_child][cuts]], place[cuts]
            end = start + np.diff(cuts, append=place.size)
            reach = np.maximum.reduceat(distance[by_child], cuts) if cuts.size else np.zeros(0, np.int64)
        return [order, *map(np.concatenate, zip(*levels))]

    @staticmethod
    def _cover(points: np.ndarray, members: np.ndarray, owner: np.ndarray, centre: np.ndarray,
               reach: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Splits all nodes of a level: each member's child, the children's centres and the squared distances to them.

        In every pass each node with uncovered points gets one more centre;
        children are numbered by node, then by pass.
        """
        left = np.arange(members.size)
        passed, distance = np.zeros(members.size, np.int64), np.zeros(members.size, np.int64)
        centres = []
        while left.size:
            away = ((points[members[left]] - points[centre[owner[left]]]) ** 2).sum(axis=1)
            near = 4 * away <= reach[owner[left]]
            passed[left[near]], distance[left[near]] = len(centres), away[near]
            centres.append(centre)
            left = left[~near]
            open_nodes, first = np.unique(owner[left], return_index=True)
            centre = centre.copy()
            centre[open_nodes] = members[left[first]]
        return owner * max(len(centres), 1) + passed, np.array(centres).T.ravel(), distance

    def assign(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Spans of points and the nearest entry of ``book`` for each; the lower index wins ties.

        A subtree goes to an entry as a whole when the triangle inequality
        shows that no other entry is as near to any of its points.
        """
        found, nodes = [], np.zeros(1, np.int64)
        while nodes.size:
            entry, near, other = nearest_two(self.centre[nodes], book)
            settled = near + 2 * self.radius[nodes] + 1e-3 < other
            found.append((self.start[nodes[settled]], self.end[nodes[settled]], entry[settled]))
            nodes = nodes[~settled]
            leaf = self.children[nodes, 0] == self.children[nodes, 1]
            single = spans(self.start[nodes[leaf]], self.end[nodes[leaf]])
            found.append((single, single + 1, nearest_two(self.points[single], book)[0]))
            nodes = spans(*self.children[nodes[~leaf]].T)
        return tuple(map(np.concatenate, zip(*found)))


def packed(matrix: np.ndarray) -> bytes:
    """Vectors (row, part, component) with a tree for every part, in as few bytes as their numbers need."""
    def small(numbers: np.ndarray) -> np.ndarray:
        return numbers.astype(np.result_type(np.min_scalar_type(numbers.min()), np.min_scalar_type(numbers.max())))

    trees = [[small(numbers) for numbers in CoverTree.grown(matrix[:, part])] for part in range(matrix.shape[1])]
    return pickle.dumps((small(matrix), trees))


def unpacked(data: pa.BinaryScalar) -> list[CoverTree]:
    """The trees that ``packed`` stored."""
    matrix, trees = pickle.loads(data.as_py())
    return [CoverTree(matrix[:, part], *tree) for part, tree in enumerate(trees)]


def spans(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The numbers of all half-open spans, one span after another."""
    sizes = end - start
    return np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def nearest_two(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of and distance to the nearest entry, and the distance to the second nearest."""
    away = ((points[:, None, :] - book[None]) ** 2).sum(axis=2)
    entry = away.argmin(axis=1)
    rows = np.arange(len(points))
    near = np.sqrt(away[rows, entry])
    away[rows, entry] = np.iinfo(np.int64).max
    return entry, near, np.sqrt(away.min(axis=1))


def usable_vectors(vectors: DataFrame, column: str, parts: int, scale: int) -> DataFrame:
    """The rows whose vector can be coded, with its components as whole numbers ``floor(scale * x)``."""
    scaled = F.transform(column, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    rows = vectors.where(finite & (F.size(column) > 0) & (F.size(column) % parts == 0))
    return rows.withColumn(column, scaled.cast("array<int>"))


def vector_codes(vectors: DataFrame, column: str = "embedding", id_column: str = "vec_id", parts: int = 16,
                 entries: int = 64, rounds: int = 2, scale: int = 256,
                 vectors_a_tree: int = 16_384) -> tuple[DataFrame, np.ndarray]:
    """Product quantisation: the other columns with ``code`` and ``error``, and the codebooks.

    Vectors become whole numbers, ``floor(scale * x)``, and are cut into
    ``parts`` equal parts. Each part position has a codebook, which starts as
    that part of the ``entries`` smallest ids and moves in ``rounds`` of
    Lloyd's algorithm to ``floor(sum / count)`` of what is nearest to it; an
    entry that nothing uses stays. ``code`` holds the nearest entry of every
    part and ``error`` the sum of squared distances. The codebooks have the
    shape (parts, entries, width), with fewer entries if there are fewer rows.

    Left out are vectors that are null, hold a null, NaN or infinite component
    or one that reaches ``LARGEST`` after scaling, can't be cut equally or
    differ in length from that of the smallest id. Repeated rows stay.

    Every task builds cover trees over its own vectors once; each round sends
    them the codebooks and adds up the sums they return.
    """
    usable = usable_vectors(vectors, column, parts, scale)
    first = [row[0] for row in usable.orderBy(F.col(id_column).asc_nulls_last(), column).select(column).take(entries)]
    size = len(first[0]) if first else parts
    books = np.array([row for row in first if len(row) == size], dtype=np.int64).reshape(-1, parts, size // parts)
    books = books.transpose(1, 0, 2)
    others = [field for field in usable.drop(column, "code", "error").schema.fields]
    names = [field.name for field in others]

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in tables(batches, vectors_a_tree):
            matrix = rows[column].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, parts, -1)
            lists = [pa.ListArray.from_arrays([0, rows.num_rows], rows[name].combine_chunks()) for name in names]
            yield pa.RecordBatch.from_arrays([pa.array([packed(matrix)], pa.binary()), *lists], ["_trees", *names])

    kept = usable.where(F.size(column) == size).select(column, *names)
    grown = T.StructType([T.StructField("_trees", T.BinaryType()),
                          *(T.StructField(field.name, T.ArrayType(field.dataType)) for field in others)])
    forest = stored(kept.mapInArrow(grow, grown))
    for _ in range(rounds if books.size else 0):
        books = moved(forest, books)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, trees in enumerate(batch["_trees"]):
                codes, errors = coded(unpacked(trees), books)
                flat = pa.array(codes.ravel(), pa.int32())
                lists = pa.ListArray.from_arrays(pa.array(range(0, len(flat) + 1, parts), pa.int32()), flat)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[name][i].values for name in names), lists, pa.array(errors)], [*names, "code", "error"])

    fields = [*others, T.StructField("code", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())]
    return forest.mapInArrow(code, T.StructType(fields)), books


def coded(trees: list[CoverTree], books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry of every vector and part, and the squared distances summed over the parts."""
    codes = np.zeros((trees[0].order.size, len(trees)), dtype=np.int64)
    errors = np.zeros(len(codes), dtype=np.int64)
    for part, (tree, book) in enumerate(zip(trees, books)):
        start, end, entry = tree.assign(book)
        here = np.zeros(len(codes), dtype=np.int64)
        here[spans(start, end)] = np.repeat(entry, end - start)
        codes[tree.order, part] = here
        errors[tree.order] += ((tree.points - book[here]) ** 2).sum(axis=1)
    return codes, errors


def moved(forest: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every entry at the floor of the mean of what is nearest to it."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((*books.shape[:2], books.shape[2] + 1), dtype=np.int64)
        for batch in batches:
            for trees in batch["_trees"]:
                for part, tree in enumerate(unpacked(trees)):
                    start, end, entry = tree.assign(books[part])
                    np.add.at(sums[part], entry, np.column_stack([tree.totals[end] - tree.totals[start], end - start]))
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used])], ["cell", "total"])

    totals = np.zeros((*books.shape[:2], books.shape[2] + 1), dtype=np.int64)
    for row in forest.select("_trees").mapInArrow(add_up, "cell bigint, total bigint").groupBy("cell") \
            .agg(F.sum("total").alias("total")).collect():
        totals.ravel()[row["cell"]] = row["total"]
    counts = totals[:, :, -1:]
    return np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), books)


def coded_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` of labelled vectors.

    ``code`` has two hexadecimal digits a part, ``label_error`` is the error
    summed over all vectors of the same label (a null is a label too) and
    ``codebooks_sha256`` the digest of all codebook components in order.
    """
    codes, books = vector_codes(vectors.select("vec_id", "embedding", "label"))
    codes = stored(codes)
    by_label = stored(codes.groupBy("label").agg(F.sum("error").alias("label_error")))
    by_label = by_label.select(F.col("label").alias("of_label"), "label_error")
    if by_label.count() <= BROADCAST_LABELS:
        by_label = F.broadcast(by_label)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    text = F.array_join(F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", text.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def run_coded_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Codes for all embeddings."""
    return coded_vectors(read_table(spark, root, "embeddings"))
