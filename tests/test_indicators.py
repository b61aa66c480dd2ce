"""Indicator and trend edge cases on small hand-built series."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import bar_rows, bars
from marketspark.functions.ema import ema, macd_columns
from marketspark.operators import indicators as ind
from marketspark.operators import reports as rep
from marketspark.operators import trends as tr


def by_date(df, column):
    return [r[column] for r in df.orderBy("date").select(column).collect()]


def test_ema_seed_and_recurrence():
    assert list(ema([1.0, 2.0, 3.0], 3)) == [1.0, 1.5, 2.25]
    cols = macd_columns([5.0] * 4)
    assert list(cols["macd_diff"]) == [0.0] * 4


def test_flat_series_gives_zero_indicators(spark):
    df = bars(spark, bar_rows("FLAT", [50.0] * 120, [1000] * 120))
    feats = ind.engineer_features(df)
    assert feats.count() == 120 - 49
    row = feats.agg(*[F.max(F.abs(c)).alias(c) for c in
                      ["ret_1d", "ret_20d", "rsi", "bb_width", "vol_zscore"]]).first()
    assert all(v == 0.0 for v in row)
    trend = tr.analyze_trends(feats).first()
    assert trend["annual_slope_pct"] == 0.0 and trend["r2"] == 1.0
    pos = rep.support_resistance(tr.analyze_trends(feats)).first()
    assert pos["position_in_range_pct"] is None


def test_ramp_slope_and_rsi(spark):
    df = bars(spark, bar_rows("RAMP", [100.0 + i for i in range(120)]))
    feats = ind.engineer_features(df)
    lin = tr.linear_trend(feats).first()
    assert lin["slope"] == pytest.approx(1.0) and lin["r2"] == pytest.approx(1.0)
    rsi = by_date(feats, "rsi")
    assert all(99.99 < v < 100.0 for v in rsi)


@pytest.mark.parametrize("n,kept", [(49, 0), (50, 1)])
def test_warm_up(spark, n, kept):
    closes = [100.0 + math.sin(i) for i in range(n)]
    assert ind.engineer_features(bars(spark, bar_rows("W", closes))).count() == kept


@pytest.mark.parametrize("n,has_range", [(68, False), (69, True)])
def test_range_needs_twenty_trimmed_rows(spark, n, has_range):
    closes = [100.0 + math.sin(i) for i in range(n)]
    row = tr.support_resistance_levels(ind.engineer_features(bars(spark, bar_rows("R", closes))))
    got = row.first()
    assert (got["support"] is not None) == has_range


@pytest.mark.parametrize("n,above", [(98, False), (99, True)])
def test_trimmed_fifty_row_mean(spark, n, above):
    closes = [100.0 + i for i in range(n)]
    row = tr.bullish_factors(ind.engineer_features(bars(spark, bar_rows("M", closes)))).first()
    assert row["above_sma50"] is above


def test_long_series_range_ignores_warm_up_low(spark):
    closes = [100.0 + (i % 5) for i in range(400)]
    closes[60] = 10.0
    feats = ind.engineer_features(bars(spark, bar_rows("L", closes)))
    row = tr.support_resistance_levels(feats).first()
    assert row["support"] == 100.0


def test_percentile_rank_ties(spark):
    df = spark.createDataFrame(
        [("T", i, x) for i, x in enumerate([None, 1.0, 2.0, 2.0, 3.0])],
        "ticker string, date int, x double")
    out = df.withColumn("pr", ind.percentile_rank_of("x")).orderBy("date")
    assert [r["pr"] for r in out.collect()] == [None, 0.25, 0.625, 0.625, 1.0]


def test_rsi_first_move_is_null(spark):
    closes = [100.0 + (i % 3) for i in range(16)]
    out = ind.rsi(bars(spark, bar_rows("R", closes)))
    values = by_date(out, "rsi")
    assert values[:14] == [None] * 14 and values[14] is not None


def test_zero_close_nulls_returns(spark):
    closes = [100.0] * 10
    closes[5] = 0.0
    out = by_date(ind.returns(bars(spark, bar_rows("Z", closes))), "ret_1d")
    assert out[5] == -1.0 and out[6] is None


def test_macd_crossover_rows(spark):
    rows = [("X", i, d) for i, d in enumerate([-1.0, 0.0, 1.0, -1.0, 2.0])]
    feats = spark.createDataFrame(rows, "ticker string, date int, macd_diff double") \
        .withColumn("rsi", F.lit(50.0)).withColumn("ret_1d", F.lit(0.0))
    got = sorted(r["date"] for r in rep.macd_crossovers(feats).collect())
    assert got == [1, 4]


@pytest.mark.parametrize("ret,regime", [(0.05, "SIDEWAYS"), (0.0500001, "BULL"),
                                        (-0.05, "SIDEWAYS"), (-0.0500001, "BEAR")])
def test_regime_edges(spark, ret, regime):
    df = spark.createDataFrame([(ret,)], "ret_20d double")
    assert df.select(tr.regime_expr()).first()[0] == regime


@pytest.mark.parametrize("factors,signal", [(2, "SELL"), (3, "HOLD"), (4, "BUY")])
def test_signal_edges(spark, factors, signal):
    df = spark.createDataFrame([(factors,)], "bullish_factors bigint")
    assert df.select(tr.signal_expr()).first()[0] == signal


def test_indicators_match_pandas_model(spark):
    rng = np.random.default_rng(7)
    closes = [float(x) for x in 100 * np.exp(np.cumsum(rng.normal(0, 0.02, 150)))]
    volumes = [int(v) for v in rng.integers(1000, 5000, 150)]
    feats = ind.add_indicators(bars(spark, bar_rows("P", closes, volumes))).orderBy("date")
    got = feats.select("ret_1d", "vol_10d", "rsi", "bb_width", "macd_diff").toPandas()
    import pandas as pd
    s = pd.Series(closes)
    ret = s.pct_change()
    np.testing.assert_allclose(got["ret_1d"][1:], ret[1:], rtol=1e-12)
    np.testing.assert_allclose(got["vol_10d"][10:], ret.rolling(10).std()[10:], rtol=1e-9)
    d = s.diff()
    g = d.clip(lower=0).rolling(14).mean()
    l_ = (-d.clip(upper=0)).rolling(14).mean()
    np.testing.assert_allclose(got["rsi"][14:], (100 - 100 / (1 + g / (l_ + 1e-9)))[14:],
                               rtol=1e-9)
    bb = 2 * s.rolling(20).std() / (s.rolling(20).mean() + 1e-9)
    np.testing.assert_allclose(got["bb_width"][19:], bb[19:], rtol=1e-9)
    line = s.ewm(span=12, adjust=False).mean() - s.ewm(span=26, adjust=False).mean()
    diff = line - line.ewm(span=9, adjust=False).mean()
    np.testing.assert_allclose(got["macd_diff"], diff, rtol=1e-7, atol=1e-9)
