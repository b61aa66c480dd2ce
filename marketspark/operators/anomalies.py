"""Unusual-day detection: one seeded isolation forest per series.

Standardisation, the contamination quantile and the labels are Spark window
and column expressions. Only growing and walking the trees runs in Python. A
series of daily bars is bounded by the calendar, so one task does all of it.

The forest is also available as a table (``isolation_forest_fit``), one row
per series and tree with heap-indexed node arrays. With it, the rows of one
long series are scored by several tasks (``isolation_forest_score``), and
``flag_anomalies`` finds the threshold without sorting a whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketspark.functions.iforest import empty_forest, grow_forest, own_scores, raw_scores
from marketspark.functions.partitioning import by_series
from marketspark.operators.long_series import quantiles
from marketspark.schemas import ANOMALY_FEATURES
from marketspark.session import stored

KEYS = ("ticker",)
ORDER = "date"

N_TREES = 200
MAX_SAMPLES = 256
SEED = 42
CONTAMINATION = 0.05

Z_COLUMNS = [f"z_{c}" for c in ANOMALY_FEATURES]


def standardize_features(df: DataFrame, keys: Sequence[str] = KEYS,
                         features: Sequence[str] = tuple(ANOMALY_FEATURES)) -> DataFrame:
    """Adds ``z_<x> = (x - mean) / sd`` per series, sd the population deviation.

    Where a feature is constant in a series its deviation is 0 and the divisor
    is 1, giving 0. Only features present in ``df`` are standardised.
    """
    part = Window.partitionBy(*keys)
    cols = {}
    for c in features:
        if c not in df.columns:
            continue
        sd = F.stddev_pop(c).over(part)
        divisor = F.when(sd == 0, F.lit(1.0)).otherwise(sd)
        cols[f"z_{c}"] = (F.col(c) - F.avg(c).over(part)) / divisor
    return df.withColumns(cols)


def standardize_long_series(df: DataFrame, keys: Sequence[str] = KEYS,
                            features: Sequence[str] = tuple(ANOMALY_FEATURES)) -> DataFrame:
    """As ``standardize_features``, from means and deviations that every task adds its part to."""
    keys = list(keys)
    facts = df.groupBy(*keys).agg(*(agg(c).alias(f"_{name}_{c}") for c in features
                                    for name, agg in (("mean", F.avg), ("sd", F.stddev_pop))))
    rows = df.join(facts, keys)
    return rows.select(*df.columns, *(
        ((F.col(c) - F.col(f"_mean_{c}")) / F.when(F.col(f"_sd_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"_sd_{c}")))
        .alias(f"z_{c}") for c in features))


def drawn_rows(z: DataFrame, keys: Sequence[str], order: str, rows: int, seed: int) -> DataFrame:
    """About ``rows`` rows of each longer series, drawn by a hash of their place; shorter series whole.

    Trees that draw their samples from a random part many times their size
    draw each row of the series with equal chance.
    """
    keys = list(keys)
    sizes = z.groupBy(*keys).agg(F.count("*").alias("_n"))
    chance = F.pmod(F.xxhash64(F.lit(seed), *keys, order), F.lit(2 ** 40)) / F.lit(float(2 ** 40))
    return z.join(sizes, keys).where(chance * F.col("_n") < rows).drop("_n")


def _matrix(pdf: pd.DataFrame, columns: Sequence[str]) -> np.ndarray:
    return pdf[list(columns)].to_numpy(dtype=np.float64, na_value=np.nan)


FOREST_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType(), False),
    T.StructField("sample_size", T.LongType(), False),
    T.StructField("depth_limit", T.IntegerType(), False),
    T.StructField("leaves", T.LongType(), False),
    T.StructField("max_depth", T.IntegerType(), False),
    T.StructField("leaf_rows", T.LongType(), False),
])

# A tree's nodes by heap index; places no row reached are left out.
NODE_SCHEMA = T.StructType([
    T.StructField("node", T.ArrayType(T.IntegerType(), False), False),
    T.StructField("feature", T.ArrayType(T.ShortType(), False), False),
    T.StructField("threshold", T.ArrayType(T.DoubleType(), False), False),
    T.StructField("leaf_size", T.ArrayType(T.IntegerType(), False), False),
])


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


def isolation_forest_fit(z: DataFrame, keys: Sequence[str] = KEYS, order: str = ORDER,
                         features: Sequence[str] = tuple(Z_COLUMNS), n_trees: int = N_TREES,
                         max_samples: int = MAX_SAMPLES, seed: int = SEED, nodes: bool = True) -> DataFrame:
    """The forest table: one row per series and tree with its sizes and, unless ``nodes`` is off, its nodes.

    ``sample_size`` is psi, ``leaves`` counts leaves, ``max_depth`` is the
    deepest leaf and ``leaf_rows`` the rows held by leaves (equal to psi).
    The task that grows a series' forest gets no more rows than its trees
    can hold together, about ``n_trees * max_samples``.
    """
    keys = list(keys)
    features = list(features)
    schema = T.StructType(_key_fields(z, keys) + FOREST_SCHEMA.fields + (NODE_SCHEMA.fields if nodes else []))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable")
        forest = grow_forest(_matrix(pdf, features), n_trees, max_samples, seed)
        stats = forest.tree_stats()
        out = pd.DataFrame({
            "tree": np.arange(forest.n_trees, dtype=np.int32),
            "sample_size": np.full(forest.n_trees, forest.sample_size, dtype=np.int64),
            "depth_limit": np.full(forest.n_trees, forest.depth_limit, dtype=np.int32),
            "leaves": stats["leaves"],
            "max_depth": stats["max_depth"],
            "leaf_rows": stats["leaf_rows"],
        })
        if nodes:
            used = [np.flatnonzero(reached) for reached in (forest.feature >= 0) | (forest.leaf_size > 0)]
            out["node"] = [at.astype(np.int32) for at in used]
            for name in ("feature", "threshold", "leaf_size"):
                out[name] = [tree[at] for tree, at in zip(getattr(forest, name), used)]
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out[[f.name for f in schema.fields]]

    rows = drawn_rows(z.select(*keys, order, *features), keys, order, n_trees * max_samples, seed)
    return rows.groupBy(*keys).applyInPandas(fit, schema)


def isolation_forest_score(z: DataFrame, forest: DataFrame, keys: Sequence[str] = KEYS,
                           features: Sequence[str] = tuple(Z_COLUMNS), rows_a_task: int = 50_000) -> DataFrame:
    """Adds ``raw_score`` to each row of ``z`` from its series' forest in ``forest``.

    ``raw_score = 2^(-mean path length / c(psi))`` lies in (0, 1]; higher means
    easier to isolate. A series of more than ``rows_a_task`` rows is dealt out
    by hash to several tasks, each of which gets a copy of its forest.
    """
    keys = list(keys)
    features = list(features)
    schema = T.StructType(list(z.schema.fields)
                          + [T.StructField("raw_score", T.DoubleType(), True)])
    names = [f.name for f in schema.fields]

    def score(rows: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame({n: [] for n in names})
        if trees.empty:
            rows = rows.copy()
            rows["raw_score"] = np.nan
            return rows[names]
        trees = trees.sort_values("tree")
        forest = empty_forest(len(trees), int(trees["sample_size"].iloc[0]), int(trees["depth_limit"].iloc[0]))
        tree = np.repeat(np.arange(len(trees)), trees["node"].map(len))
        at = tree, np.concatenate(trees["node"].to_numpy())
        for name in ("feature", "threshold", "leaf_size"):
            getattr(forest, name)[at] = np.concatenate(trees[name].to_numpy())
        rows = rows.copy()
        rows["raw_score"] = raw_scores(forest, _matrix(rows, features))
        return rows[names]

    parts = z.groupBy(*keys).agg(F.ceil(F.count("*") / F.lit(rows_a_task)).alias("_parts"))
    dealt = z.join(parts, keys).withColumn("_part", F.pmod(F.xxhash64(*z.columns), "_parts")).drop("_parts")
    copies = (forest.join(parts, keys)
              .withColumn("_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_parts") - 1))).drop("_parts"))
    return dealt.groupBy(*keys, "_part").cogroup(copies.groupBy(*keys, "_part")).applyInPandas(score, schema)


def fit_and_score(z: DataFrame, keys: Sequence[str] = KEYS, order: str = ORDER,
                  features: Sequence[str] = tuple(Z_COLUMNS), n_trees: int = N_TREES,
                  max_samples: int = MAX_SAMPLES, seed: int = SEED) -> DataFrame:
    """Adds ``raw_score``, growing and using each series' forest in one task.

    Equal to ``isolation_forest_score(z, isolation_forest_fit(z))`` without
    materialising the forest table or a second exchange.
    """
    keys = list(keys)
    features = list(features)
    schema = T.StructType(list(z.schema.fields)
                          + [T.StructField("raw_score", T.DoubleType(), True)])
    names = [f.name for f in schema.fields]

    def fit_score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable").reset_index(drop=True)
        x = _matrix(pdf, features)
        forest = grow_forest(x, n_trees, max_samples, seed)
        pdf["raw_score"] = own_scores(forest, x)
        return pdf[names]

    return z.groupBy(*keys).applyInPandas(fit_score, schema)


def interpolated_quantile(values: np.ndarray, p: float) -> float:
    """The quantile at position ``(n - 1) * p`` of the sorted values, linearly interpolated.

    Written as ``(upper - pos) * lower_value + (pos - lower) * upper_value``,
    the form Spark's exact ``percentile`` uses, so the in-task flags equal
    ``flag_anomalies`` on the same scores.
    """
    v = np.sort(values[~np.isnan(values)])
    if v.size == 0:
        return float("nan")
    pos = (v.size - 1) * p
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    if v[lo] == v[hi]:  # exactly that value, which the weighted sum may miss
        return float(v[lo])
    return float((hi - pos) * v[lo] + (pos - lo) * v[hi])


def fit_score_flag(z: DataFrame, keys: Sequence[str] = KEYS, order: str = ORDER,
                   features: Sequence[str] = tuple(Z_COLUMNS), n_trees: int = N_TREES,
                   max_samples: int = MAX_SAMPLES, seed: int = SEED,
                   contamination: float = CONTAMINATION) -> DataFrame:
    """Adds ``raw_score``, ``anomaly_score`` and ``is_anomaly`` in one task per series.

    The same values as ``flag_anomalies(fit_and_score(z))``, without the
    exchange a window after the grouped map would need.
    """
    keys = list(keys)
    features = list(features)
    schema = T.StructType(list(z.schema.fields) + [
        T.StructField("raw_score", T.DoubleType(), True),
        T.StructField("anomaly_score", T.DoubleType(), True),
        T.StructField("is_anomaly", T.BooleanType(), True)])
    names = [f.name for f in schema.fields]

    def fit_score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable").reset_index(drop=True)
        x = _matrix(pdf, features)
        raw = own_scores(grow_forest(x, n_trees, max_samples, seed), x)
        score = raw - interpolated_quantile(raw, 1.0 - contamination)
        pdf["raw_score"] = raw
        pdf["anomaly_score"] = score
        pdf["is_anomaly"] = score > 0
        return pdf[names]

    return z.groupBy(*keys).applyInPandas(fit_score, schema)


def flag_anomalies(scored: DataFrame, keys: Sequence[str] = KEYS,
                   contamination: float = CONTAMINATION) -> DataFrame:
    """Adds ``anomaly_score = raw_score - q`` and ``is_anomaly = anomaly_score > 0``.

    ``q`` is the exact, linearly interpolated ``1 - contamination`` quantile
    of the series' raw scores, so with distinct scores a series of n rows has
    ``n - 1 - floor((1 - c)(n - 1))`` flags. ``scored`` is read twice.
    """
    keys = list(keys)
    flagged = scored.join(quantiles(scored, keys, "raw_score", 1.0 - contamination), keys, "left")
    return flagged.withColumn("anomaly_score", F.col("raw_score") - F.col("quantile")) \
        .withColumn("is_anomaly", F.col("anomaly_score") > 0).select(*scored.columns, "anomaly_score", "is_anomaly")


def anomaly_type() -> Column:
    """First matching rule; comparisons are strict, so boundary values fall through."""
    return (F.when(~F.coalesce(F.col("is_anomaly"), F.lit(False)), F.lit("normal"))
            .when(F.abs("ret_1d") > 0.03, F.lit("price_spike"))
            .when(F.abs("vol_zscore") > 2.5, F.lit("volume_surge"))
            .when((F.col("rsi") > 80) | (F.col("rsi") < 20), F.lit("rsi_extreme"))
            .otherwise(F.lit("multivariate")))


def classify_anomalies(flagged: DataFrame) -> DataFrame:
    """Adds ``anomaly_type``: normal, price_spike, volume_surge, rsi_extreme or multivariate."""
    return flagged.withColumn("anomaly_type", anomaly_type())


def detect_anomalies(features: DataFrame, keys: Sequence[str] = KEYS, order: str = ORDER,
                     contamination: float = CONTAMINATION, n_trees: int = N_TREES,
                     max_samples: int = MAX_SAMPLES, seed: int = SEED, long_series: bool = False,
                     partitions: int | None = None) -> DataFrame:
    """Feature rows plus ``anomaly_score``, ``is_anomaly`` and ``anomaly_type``.

    Standardise, fit and score one forest per series, flag at the
    contamination quantile and label. The rows are hash-partitioned by series
    once (an explicit count, kept by adaptive execution); standardisation
    windows and the forest task share that exchange. Other series never change a series'
    rows, and the same input gives the same output.

    With ``long_series``, several tasks share the rows of one series in every
    step, which takes more exchanges. ``partitions`` is as in ``by_series``.
    """
    out_cols = list(features.columns)
    if long_series:
        z = stored(standardize_long_series(stored(features), keys))
        forest = isolation_forest_fit(z, keys, order, n_trees=n_trees, max_samples=max_samples, seed=seed)
        flagged = flag_anomalies(stored(isolation_forest_score(z, forest, keys)), keys, contamination)
        return classify_anomalies(flagged).select(*out_cols, "anomaly_score", "is_anomaly", "anomaly_type")
    z = standardize_features(by_series(features, keys, partitions), keys)
    flagged = fit_score_flag(z, keys, order, Z_COLUMNS, n_trees, max_samples, seed,
                             contamination)
    return classify_anomalies(flagged).select(
        *out_cols, "anomaly_score", "is_anomaly", "anomaly_type")


def _walk_forward(rows: pd.DataFrame, months: int, contamination: float, n_trees: int, max_samples: int,
                  seed: int) -> pd.DataFrame:
    """One ticker's rows, in date order, scored month by month by forests of the months before."""
    month = rows["date"].to_numpy(dtype="datetime64[M]")
    x = _matrix(rows, ANOMALY_FEATURES)
    scored = []
    for current in np.unique(month):
        past = x[(month >= current - months) & (month < current)]
        if not len(past):
            continue
        centred = past - past[0]  # a constant feature has a deviation of exactly 0
        sd = centred.std(axis=0)
        sd[sd == 0] = 1.0
        mean = past[0] + centred.mean(axis=0)
        train = (past - mean) / sd
        forest = grow_forest(train, n_trees, max_samples, seed)
        threshold = interpolated_quantile(own_scores(forest, train), 1.0 - contamination)
        out = rows[month == current].copy()
        out["train_rows"] = len(past)
        out["anomaly_score"] = raw_scores(forest, (x[month == current] - mean) / sd) - threshold
        scored.append(out)
    return pd.concat(scored) if scored else rows.iloc[:0].assign(train_rows=0, anomaly_score=0.0)


def walk_forward_anomalies(features: DataFrame, months: int = 12, contamination: float = CONTAMINATION,
                           n_trees: int = N_TREES, max_samples: int = MAX_SAMPLES,
                           seed: int = SEED) -> DataFrame:
    """Labels each month's days by a forest grown on the ticker's ``months`` calendar months before it.

    Scaling and the flag threshold also come from those months alone, so no
    day is judged with knowledge of later ones and any share of a month may be
    flagged. Months without an earlier row are left out. One grouped-map task
    per ticker holds its series once instead of a copy per month it trains.
    """
    rows = by_series(features.select("ticker", "date", *ANOMALY_FEATURES), KEYS)
    schema = T.StructType(rows.schema.fields + [
        T.StructField("train_rows", T.LongType()), T.StructField("anomaly_score", T.DoubleType())])

    def per_ticker(pdf: pd.DataFrame) -> pd.DataFrame:
        return _walk_forward(pdf.sort_values("date", ignore_index=True), months, contamination, n_trees,
                             max_samples, seed)[schema.names]

    scored = rows.groupBy("ticker").applyInPandas(per_ticker, schema) \
        .withColumn("is_anomaly", F.col("anomaly_score") > 0)
    return classify_anomalies(scored).select(
        "ticker", "date", "train_rows", "anomaly_score", "is_anomaly", "anomaly_type")
