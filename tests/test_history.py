"""Past signals and month-by-month anomaly labels against the plain definitions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from builders import bar_rows, bars
from marketspark.operators.anomalies import walk_forward_anomalies
from marketspark.operators.history import signal_backtest, signal_history
from marketspark.operators.indicators import engineer_features
from marketspark.operators.trends import analyze_trends

DAYS = 430  # more than a year of bars on every calendar day


@pytest.fixture(scope="module")
def series(spark):
    # Made-up prices: a random walk, a flat series, one with a zero and a missing volume, a short one.
    rng = random.Random(3)
    walk = [100.0]
    for _ in range(DAYS - 1):
        walk.append(round(walk[-1] * (1 + rng.gauss(0, 0.02)), 2))
    odd = list(reversed(walk))[:120]
    odd[30] = 0.0
    volumes = [1000 + i % 7 for i in range(120)]
    volumes[70] = None
    rows = bar_rows("WALK", walk) + bar_rows("FLAT", [33.1] * 80) + bar_rows("ODD.TK", odd, volumes) \
        + bar_rows("SHORT", walk[:49])
    return bars(spark, rows).repartition(5).cache()


def test_signal_history_equals_a_run_over_each_day_s_own_window(spark, series):
    ends = series.select("ticker", F.col("date").alias("as_of"))
    windows = series.join(ends, "ticker").where("date <= as_of and date > add_months(as_of, -12)")
    keys = ("ticker", "as_of")
    features = engineer_features(windows, keys)
    complete = features.where("date = as_of").select(*keys)
    want = analyze_trends(features, keys).join(complete, list(keys), "left_semi") \
        .withColumnRenamed("as_of", "date")
    got = signal_history(series)
    assert got.columns == want.columns
    a, b = (sorted(map(tuple, df.collect())) for df in (got, want))
    assert len(a) > DAYS - 49 and [r[:2] for r in a] == [r[:2] for r in b]
    for x, y in zip(a, b):
        assert x == pytest.approx(y, abs=1e-9), (x, y)


def test_backtest_equals_returns_after_each_signal(spark, series):
    closes = {}
    for r in series.orderBy("date").collect():
        closes.setdefault(r["ticker"], []).append((r["date"], r["close"]))
    at = {t: {d: i for i, (d, _) in enumerate(rows)} for t, rows in closes.items()}
    gains = {}
    for r in signal_history(series).collect():
        rows, i = closes[r["ticker"]], at[r["ticker"]][r["date"]]
        for k in (1, 5, 20):
            if i + k < len(rows) and rows[i][1] and rows[i + k][1]:
                gains.setdefault((r["signal"], k), []).append((r["ticker"], rows[i + k][1] / rows[i][1] - 1))
    got = {(r["signal"], r["horizon"]): r for r in signal_backtest(series).collect()}
    assert got.keys() == gains.keys()
    for (signal, k), values in gains.items():
        r, every = got[signal, k], [g for (_, h), v in gains.items() if h == k for _, g in v]
        assert (r["signal_days"], r["tickers"]) == (len(values), len({t for t, _ in values}))
        assert r["mean_return"] == pytest.approx(sum(g for _, g in values) / len(values))
        assert r["hit_rate"] == pytest.approx(sum(g > 0 for _, g in values) / len(values))
        assert r["baseline_return"] == pytest.approx(sum(every) / len(every))


def test_walk_forward_labels_do_not_see_later_months(spark, series):
    features = engineer_features(series.where("ticker in ('WALK', 'FLAT')")).cache()
    got = {(r["ticker"], r["date"]): r for r in walk_forward_anomalies(features, n_trees=20).collect()}
    dates = sorted(r["date"] for r in features.where("ticker = 'WALK'").collect())
    month = lambda d: d.year * 12 + d.month
    for d in dates:
        past = sum(month(d) - 12 <= month(x) < month(d) for x in dates)
        assert (got["WALK", d]["train_rows"] == past) if past else ("WALK", d) not in got
    assert {r["anomaly_type"] == "normal" for r in got.values() if r["is_anomaly"]} <= {False}
    end = dt.date(2024, 12, 31)
    earlier = walk_forward_anomalies(features.where(F.col("date") <= end), n_trees=20).collect()
    assert earlier and all(got[r["ticker"], r["date"]] == r for r in earlier)
