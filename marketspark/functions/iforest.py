"""Isolation Forest kernel (Liu, Ting and Zhou, ICDM 2008) for one series.

Spark's MLlib has no isolation forest, and the model here is one forest per
ticker, so Spark spreads the tickers over tasks and this module grows and
scores one ticker's forest with NumPy. All trees grow together, one level at a
time, so the Python work per ticker is a few dozen array operations whatever
the number of trees.

Trees are heap-indexed: node ``h`` has children ``2h + 1`` (values below the
threshold) and ``2h + 2``. A node's ``feature`` is -1 when it is a leaf or
was never reached.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Euler's constant, as used by the average path length c(m).
EULER_GAMMA = 0.5772156649

# A feature whose range in a node is at most this is treated as constant.
CONSTANT_RANGE = 1e-7


def average_path_length(m: np.ndarray | float) -> np.ndarray:
    """c(m): c(1) = 0, c(2) = 1, c(m) = 2(ln(m - 1) + gamma) - 2(m - 1)/m; c(0) = 0."""
    m = np.asarray(m, dtype=np.float64)
    out = np.zeros_like(m)
    out[m == 2] = 1.0
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    return out


@dataclass
class Forest:
    """One fitted forest: per-tree heap arrays and fit statistics."""

    sample_size: int
    depth_limit: int
    feature: np.ndarray     # (trees, nodes) int16, -1 for leaves
    threshold: np.ndarray   # (trees, nodes) float64
    leaf_size: np.ndarray   # (trees, nodes) int32, rows held by each leaf
    own_lengths: np.ndarray | None = None  # (trees, rows) path lengths of the grown rows, if each tree held them all

    @property
    def n_trees(self) -> int:
        return self.feature.shape[0]

    def tree_stats(self) -> dict[str, np.ndarray]:
        """Leaves, deepest leaf and rows held by leaves, per tree."""
        is_leaf = self.leaf_size > 0
        nodes = np.arange(self.feature.shape[1])
        depth = np.floor(np.log2(nodes + 1)).astype(np.int32)
        leaf_depth = np.where(is_leaf, depth[None, :], -1)
        return {
            "leaves": is_leaf.sum(axis=1).astype(np.int64),
            "max_depth": leaf_depth.max(axis=1).astype(np.int32),
            "leaf_rows": self.leaf_size.sum(axis=1).astype(np.int64),
        }


def empty_forest(n_trees: int, sample_size: int, depth_limit: int) -> Forest:
    """Trees without any node yet, with room down to ``depth_limit``."""
    shape = n_trees, 2 ** (depth_limit + 1) - 1
    return Forest(sample_size, depth_limit, np.full(shape, -1, dtype=np.int16), np.zeros(shape),
                  np.zeros(shape, dtype=np.int32))


def varying_features(x: np.ndarray, repeated: np.ndarray, row_of: np.ndarray, starts: np.ndarray,
                     counts: np.ndarray) -> np.ndarray:
    """Per node and feature, whether the feature is not constant among the node's ``counts`` rows from ``starts`` on.

    Only features with ``repeated`` values can be, and two rows that differ
    settle it for most nodes; the others are looked through whole.
    """
    varying = np.ones((starts.size, x.shape[1]), dtype=bool)
    for f in repeated:
        values = x[:, f]
        found = np.abs(values[row_of[starts]] - values[row_of[starts + 1]]) > CONSTANT_RANGE
        found &= not np.isnan(values).any()
        unsure = np.flatnonzero(~found)
        if unsure.size:
            size = counts[unsure]
            first = np.cumsum(size) - size
            held = values[row_of[np.arange(size.sum()) + np.repeat(starts[unsure] - first, size)]]
            found[unsure] = np.maximum.reduceat(held, first) - np.minimum.reduceat(held, first) > CONSTANT_RANGE
        varying[:, f] = found
    return varying


def grow_forest(x: np.ndarray, n_trees: int = 200, max_samples: int = 256,
                seed: int = 42) -> Forest:
    """Grow ``n_trees`` isolation trees on the rows of ``x`` (n rows, k features).

    Each tree draws ``psi = min(max_samples, n)`` distinct rows. A node splits
    on a feature drawn uniformly among those not constant in it, at a
    threshold uniform between that feature's minimum and maximum there. A
    node is a leaf when it holds one row, when every feature is constant in
    it, or at depth ``ceil(log2(max(psi, 2)))``. The draws come from one
    seeded generator consumed in a fixed order, so the same rows give the
    same trees.
    """
    x = np.ascontiguousarray(x, dtype=np.float64)
    n, k = x.shape
    psi = min(max_samples, n)
    depth_limit = int(np.ceil(np.log2(max(psi, 2))))
    n_nodes = 2 ** (depth_limit + 1) - 1
    rng = np.random.default_rng(seed)

    forest = empty_forest(n_trees, psi, depth_limit)
    feature, threshold, leaf_size = forest.feature, forest.threshold, forest.leaf_size
    if n == 0:
        return forest

    # Sampling without replacement: the psi smallest of n random keys per tree
    # (a partial selection; the order of rows within a tree does not matter).
    keys = rng.random((n_trees, n))
    if psi == n:
        sample = np.broadcast_to(np.arange(n), (n_trees, n))
    else:
        sample = np.argpartition(keys, psi - 1, axis=1)[:, :psi]
    # The rows of one node stand together in ``row_of``.
    row_of = sample.ravel()
    counts = np.full(n_trees, psi)
    tree_of, heap_of = np.arange(n_trees), np.zeros(n_trees, dtype=np.int64)
    by_feature = x.T.ravel()  # the values of feature f start at f * n
    repeated = np.flatnonzero(~(np.diff(np.sort(x, axis=0), axis=0) > CONSTANT_RANGE).all(axis=0))
    if psi == n:
        forest.own_lengths = np.zeros((n_trees, n))

    for depth in range(depth_limit + 1):
        split = (counts > 1) & (depth < depth_limit)
        varying = varying_features(x, repeated, row_of, (np.cumsum(counts) - counts)[split], counts[split])
        n_varying = varying.sum(axis=1)
        split[split] = n_varying > 0
        ends = np.flatnonzero(~split)
        leaf_size[tree_of[ends], heap_of[ends]] = counts[ends]
        inner = np.repeat(split, counts)
        if psi == n:
            held = np.repeat(tree_of[ends] * n, counts[ends]) + np.compress(~inner, row_of)
            forest.own_lengths.ravel()[held] = np.repeat(depth + average_path_length(counts[ends]), counts[ends])
        n_split = int(split.sum())
        if n_split == 0:
            break
        varying, n_varying = varying[n_varying > 0], n_varying[n_varying > 0]
        row_of = np.compress(inner, row_of)
        counts, tree_of, heap_of = counts[split], tree_of[split], heap_of[split]
        starts = np.cumsum(counts) - counts

        # Draws go to nodes by tree and then by heap index.
        place = (tree_of << depth) + heap_of + 1 - (1 << depth)
        taken = np.zeros(n_trees << depth, dtype=bool)
        taken[place] = True
        draw = np.cumsum(taken)[place] - 1
        u_feature = rng.random(n_split)[draw]
        u_threshold = rng.random(n_split)[draw]
        f = np.floor(u_feature * n_varying).astype(np.int64)
        some = np.flatnonzero(n_varying < k)
        f[some] = np.argmax(np.cumsum(varying[some], axis=1) > f[some, None], axis=1)
        values = by_feature.take(np.repeat(f * n, counts) + row_of)
        lo = np.minimum.reduceat(values, starts)
        thr = lo + u_threshold * (np.maximum.reduceat(values, starts) - lo)
        feature[tree_of, heap_of] = f
        threshold[tree_of, heap_of] = thr

        # All left children's rows come first, then those of the right ones.
        right = values >= np.repeat(thr, counts)
        n_right = np.add.reduceat(right.view(np.int8), starts, dtype=np.int64)
        row_of = np.concatenate([np.compress(~right, row_of), np.compress(right, row_of)])
        counts = np.concatenate([counts - n_right, n_right])
        reached = counts > 0
        counts, tree_of = counts[reached], np.tile(tree_of, 2)[reached]
        heap_of = np.concatenate([2 * heap_of + 1, 2 * heap_of + 2])[reached]

    return forest


def path_lengths(forest: Forest, x: np.ndarray) -> np.ndarray:
    """h per (tree, row): depth of the leaf reached plus c(rows the leaf held).

    All trees and rows walk down together, one level per step, with flat
    one-dimensional gathers into the node arrays and the feature matrix.
    """
    x = np.ascontiguousarray(x, dtype=np.float64)
    n, k = x.shape
    n_trees, n_nodes = forest.feature.shape
    feature = forest.feature.ravel().astype(np.int64)
    threshold = forest.threshold.ravel()
    base = (np.arange(n_trees, dtype=np.int64) * n_nodes)[:, None]
    row_base = (np.arange(n, dtype=np.int64) * k)[None, :]
    flat_x = x.ravel()
    node = np.zeros((n_trees, n), dtype=np.int64)
    depth = np.zeros((n_trees, n), dtype=np.float64)
    for _ in range(forest.depth_limit + 1):
        f = feature.take(base + node)
        internal = f >= 0
        if not internal.any():
            break
        value = flat_x.take(row_base + np.maximum(f, 0))
        right = value >= threshold.take(base + node)
        node = np.where(internal, 2 * node + 1 + right, node)
        depth += internal
    leaf_rows = forest.leaf_size.ravel().take(base + node)
    return depth + average_path_length(leaf_rows)


# Rows scored at once; bounds the (trees x rows) work arrays of a long series.
SCORE_CHUNK_ROWS = 8192


def raw_scores(forest: Forest, x: np.ndarray) -> np.ndarray:
    """``2^(-mean(h) / c(psi))`` per row, in (0, 1]; 0.5 for a one-row sample.

    Rows are scored in chunks, so memory stays bounded however long the
    series is.
    """
    n = x.shape[0]
    if n == 0:
        return np.zeros(0)
    if forest.sample_size <= 1:
        return np.full(n, 0.5)
    return _score(forest, np.concatenate([
        path_lengths(forest, x[start:start + SCORE_CHUNK_ROWS]).mean(axis=0)
        for start in range(0, n, SCORE_CHUNK_ROWS)]))


def _score(forest: Forest, mean_h: np.ndarray) -> np.ndarray:
    return np.power(2.0, -mean_h / average_path_length(float(forest.sample_size)))


def own_scores(forest: Forest, x: np.ndarray) -> np.ndarray:
    """``raw_scores`` of the rows ``x`` that the forest was grown on; a short series' rows need no second walk."""
    if forest.own_lengths is None or forest.sample_size <= 1:
        return raw_scores(forest, x)
    return _score(forest, forest.own_lengths.mean(axis=0))
