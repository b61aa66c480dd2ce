"""Isolation forest kernel, flags and labels."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import bar_rows, bars, data_dir
from marketspark.functions import iforest as kernel
from marketspark.functions.iforest import average_path_length, grow_forest, raw_scores
from marketspark.operators import anomalies as an
from marketspark.operators import indicators as ind


def expected_flags(n: int) -> int:
    return n - 1 - math.floor(19 * (n - 1) / 20)


def test_average_path_length():
    assert list(average_path_length(np.array([0, 1, 2]))) == [0.0, 0.0, 1.0]
    c3 = 2 * (math.log(2) + 0.5772156649) - 2 * 2 / 3
    assert average_path_length(3.0) == pytest.approx(c3)


def test_forest_shape_and_repeatability():
    x = np.random.default_rng(1).normal(size=(300, 7))
    a = grow_forest(x, n_trees=50, seed=42)
    b = grow_forest(x, n_trees=50, seed=42)
    assert a.sample_size == 256 and a.depth_limit == 8
    np.testing.assert_array_equal(a.feature, b.feature)
    np.testing.assert_array_equal(raw_scores(a, x), raw_scores(b, x))
    stats = a.tree_stats()
    assert (stats["leaf_rows"] == 256).all()
    assert (stats["max_depth"] <= 8).all()


def test_small_and_constant_samples():
    one = grow_forest(np.zeros((1, 7)))
    assert list(raw_scores(one, np.zeros((1, 7)))) == [0.5]
    flat = grow_forest(np.zeros((40, 7)), n_trees=10)
    assert (flat.tree_stats()["leaves"] == 1).all()
    scores = raw_scores(flat, np.zeros((40, 7)))
    assert np.all((scores > 0) & (scores <= 1))


@pytest.mark.parametrize("rows", [2, 40, 256, 300])
def test_own_scores_need_no_second_walk(rows, monkeypatch):
    x = np.random.default_rng(4).normal(size=(rows, 7)).round(1)  # many values are equal
    x[:, 2], x[1] = 3.0, x[0]
    forest = grow_forest(x, n_trees=60)
    want = raw_scores(forest, x)
    if rows <= 256:
        monkeypatch.setattr(kernel, "path_lengths", None)
    np.testing.assert_array_equal(kernel.own_scores(forest, x), want)


def test_planted_outliers_score_highest():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(251, 7))
    x[[60, 120, 200]] += 12.0
    s = raw_scores(grow_forest(x), x)
    assert set(np.argsort(s)[-3:]) == {60, 120, 200}


def test_detect_anomalies_flags_and_labels(spark):
    rng = np.random.default_rng(5)
    closes = [float(v) for v in 100 * np.exp(np.cumsum(rng.normal(0, 0.01, 251)))]
    for i in (80, 150, 220):
        closes[i] *= 1.2
    df = bars(spark, bar_rows("PLANT", closes) + bar_rows("OTHER", closes[::-1]))
    feats = ind.engineer_features(df)
    out = an.detect_anomalies(feats).cache()
    counts = {r["ticker"]: (r["n"], r["f"]) for r in
              out.groupBy("ticker").agg(F.count("*").alias("n"),
                                        F.count_if("is_anomaly").alias("f")).collect()}
    for n, f in counts.values():
        assert f == expected_flags(n)
    flagged = {r["date"] for r in out.where("ticker = 'PLANT' AND is_anomaly").collect()}
    dates = [r["date"] for r in out.where("ticker = 'PLANT'").orderBy("date").collect()]
    first = dates[0]
    assert {d for d in flagged if (d - first).days + 49 in (80, 81, 150, 151, 220, 221)}
    assert out.where("(is_anomaly AND anomaly_score <= 0) OR (NOT is_anomaly AND anomaly_score > 0)") \
        .count() == 0
    again = an.detect_anomalies(feats.where("ticker = 'PLANT'"))
    one = out.where("ticker = 'PLANT'").select("date", "anomaly_score").orderBy("date").collect()
    alone = again.select("date", "anomaly_score").orderBy("date").collect()
    assert one == alone


@pytest.mark.parametrize("ret,z,rsi,label", [
    (0.03, 2.5, 80.0, "multivariate"),
    (0.0301, 0.0, 50.0, "price_spike"),
    (0.03, 2.51, 50.0, "volume_surge"),
    (0.03, -2.51, 50.0, "volume_surge"),
    (0.03, 2.5, 80.01, "rsi_extreme"),
    (0.03, 2.5, 19.99, "rsi_extreme"),
    (0.03, 2.5, 20.0, "multivariate"),
])
def test_label_edges(spark, ret, z, rsi, label):
    df = spark.createDataFrame([(True, ret, z, rsi), (False, ret, z, rsi)],
                               "is_anomaly boolean, ret_1d double, vol_zscore double, rsi double")
    got = [r["anomaly_type"] for r in an.classify_anomalies(df).collect()]
    assert got == [label, "normal"]


def test_standardize_constant_feature(spark):
    df = spark.createDataFrame([("T", float(i), 5.0) for i in range(5)],
                               "ticker string, ret_1d double, rsi double")
    out = an.standardize_features(df, features=("ret_1d", "rsi")).collect()
    assert all(r["z_rsi"] == 0.0 for r in out)
    z = [r["z_ret_1d"] for r in out]
    assert sum(z) == pytest.approx(0.0) and np.std(z) == pytest.approx(1.0)


def test_fit_table_and_cogrouped_score_agree_with_fused(spark):
    rng = np.random.default_rng(9)
    closes = [float(v) for v in 100 * np.exp(np.cumsum(rng.normal(0, 0.01, 120)))]
    feats = ind.engineer_features(bars(spark, bar_rows("A", closes)))
    z = an.standardize_features(feats).select("ticker", "date", *an.Z_COLUMNS)
    forest = an.isolation_forest_fit(z)
    stats = forest.select("sample_size", "leaf_rows", "max_depth", "depth_limit").distinct() \
        .collect()
    assert all(r["sample_size"] == r["leaf_rows"] == 71 and r["max_depth"] <= r["depth_limit"]
               for r in stats)
    a = an.isolation_forest_score(z, forest).select("date", "raw_score").orderBy("date").collect()
    b = an.fit_and_score(z).select("date", "raw_score").orderBy("date").collect()
    assert a == b


def test_in_task_flags_equal_window_flags(spark):
    from marketspark.plans import runs

    feats = runs.run_engineer_features(spark, data_dir("sf0.01"))
    z = an.standardize_features(feats).select("ticker", "date", *an.Z_COLUMNS)
    fused = an.fit_score_flag(z).select("ticker", "date", "anomaly_score", "is_anomaly")
    windowed = an.flag_anomalies(an.fit_and_score(z)).select(
        "ticker", "date", "anomaly_score", "is_anomaly")
    assert sorted(fused.collect()) == sorted(windowed.collect())


def test_interpolated_quantile():
    v = np.arange(202, dtype=float)
    assert an.interpolated_quantile(v, 0.95) == pytest.approx(190.95)
    assert an.interpolated_quantile(np.array([3.0]), 0.95) == 3.0


def test_chunked_scoring_equals_whole(monkeypatch):

    x = np.random.default_rng(2).normal(size=(3000, 7))
    forest = grow_forest(x, n_trees=30)
    whole = raw_scores(forest, x)
    monkeypatch.setattr(kernel, "SCORE_CHUNK_ROWS", 257)
    np.testing.assert_array_equal(kernel.raw_scores(forest, x), whole)
