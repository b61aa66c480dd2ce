"""Market-wide figures and jobs over several periods, intervals and file layouts."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from builders import bar_rows, bars, data_dir
from marketspark.operators.market import benchmark_comparison, market_breadth
from marketspark.plans.hourly import hourly_market_run, intraday_market_run, long_tickers
from marketspark.session import stored
from marketspark.sources.gaps import bar_gaps
from marketspark.sources.tables import read_table
from marketspark.sources.trades import bars_at_intervals, resample_bars


def test_gaps_are_judged_by_the_ticker_s_own_exchange(spark):
    df = bars(spark, bar_rows("FULL", [1.0] * 6) + bar_rows("A.TK", [1.0] * 4))
    date = F.col("date").cast("string")
    holes = df.where("ticker = 'FULL'").withColumn("ticker", F.lit("HOLE")) \
        .where(~date.isin("2024-01-02", "2024-01-03", "2024-01-05"))
    # Nobody on the other exchange trades on the third day, so nobody misses it.
    quiet = df.where((F.col("ticker") != "A.TK") | (date != "2024-01-03"))
    got = sorted(tuple(map(str, r)) for r in bar_gaps(quiet.unionByName(holes)).collect())
    assert got == [("HOLE", "2024-01-02", "2024-01-03", "2", "2024-01-01", "2024-01-04"),
                   ("HOLE", "2024-01-05", "2024-01-05", "1", "2024-01-04", "2024-01-06")]


def test_benchmark_comparison_values(spark):
    fund = [100.0, 110.0, 99.0, 108.9]  # +10 %, -10 %, +10 %
    twice = [100.0, 120.0, 96.0, 115.2]
    df = bars(spark, bar_rows("FUND", fund) + bar_rows("TWICE", twice) + bar_rows("FLAT", [5.0] * 4)
              + bar_rows("ONCE", fund[:2]))
    got = {r["ticker"]: r for r in benchmark_comparison(df, "FUND").collect()}
    assert got.keys() == {"TWICE", "FLAT", "ONCE"}
    assert got["TWICE"]["beta"] == pytest.approx(2) and got["TWICE"]["correlation"] == pytest.approx(1)
    assert got["TWICE"]["excess_return"] == pytest.approx(115.2 / 120 - 108.9 / 110)
    assert (got["FLAT"]["beta"], got["FLAT"]["correlation"]) == (0, None)
    assert (got["ONCE"]["days"], got["ONCE"]["beta"], got["ONCE"]["correlation"]) == (1, None, None)
    with pytest.raises(ValueError, match="NONE"):
        benchmark_comparison(df, "NONE")


def test_breadth_counts(spark):
    rows = [("A", "2024-01-01", 0.01, 0.06, 0.1, True), ("B", "2024-01-01", -0.03, -0.06, -0.1, False),
            ("C", "2024-01-01", 0.0, 0.05, 0.0, False)]
    df = spark.createDataFrame(rows, "ticker string, date string, ret_1d double, ret_20d double, "
                                     "price_vs_sma50 double, is_anomaly boolean")
    row = market_breadth(df).first()
    assert tuple(row)[1:7] == (3, 1, 1, 1, 1, 1) and row["anomalies"] == 1
    assert row["mean_return"] == pytest.approx(-0.02 / 3)


def test_intraday_run_at_one_hour_equals_the_hourly_run(spark):
    trades = read_table(spark, data_dir("odd"), "trades")
    hourly = hourly_market_run(trades)
    got = intraday_market_run(trades, ["15m", "1h"]).where("interval = '1h'").select(hourly.columns)
    assert sorted(got.collect()) == sorted(hourly.collect())
    with pytest.raises(ValueError, match="2h"):
        intraday_market_run(trades, ["1h", "2h"])


@pytest.fixture(scope="module")
def made_up_trades(spark):
    """A trade about every minute of four days for LONG and of two hours for SHRT; every tenth comes twice."""
    def ticker(name, minutes):
        return spark.range(minutes).select(
            F.col("id").alias("trade_id"), F.lit(name).alias("ticker"),
            F.timestamp_micros(F.lit(1_780_272_000_000_000) + F.col("id") * 61_000_000).alias("ts"),
            F.round(F.lit(100.0) + F.sin(F.col("id") / 50) * 9 + F.rand(5), 2).alias("price"),
            (F.pmod(F.xxhash64("id"), F.lit(500)) + 1).cast("double").alias("size"))
    trades = ticker("LONG", 5_760).union(ticker("SHRT", 120))
    trades = trades.union(trades.where("trade_id % 10 = 0")).withColumn("received_at", F.col("ts"))
    return trades.persist()


def test_only_trades_are_shuffled_to_build_bars(made_up_trades):
    bars = bars_at_intervals(made_up_trades, ["1m", "1h", "1d"])
    assert bars._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    for interval in ("1m", "1h", "1d"):
        want = resample_bars(made_up_trades, interval)
        got = bars.where(F.col("interval") == interval).select(want.columns)
        assert sorted(got.collect()) == sorted(want.collect())


def test_short_series_are_not_stored_and_long_ones_give_the_same(spark, made_up_trades, monkeypatch):
    kept = []
    monkeypatch.setattr("marketspark.operators.anomalies.stored", lambda df: kept.append(df) or stored(df))
    whole = sorted(intraday_market_run(made_up_trades, ["1m", "1h"]).collect())
    assert not kept and [(r["ticker"], r["interval"]) for r in whole] == [("LONG", "1h"), ("LONG", "1m"), ("SHRT", "1m")]
    assert [r["ticker"] for r in long_tickers(made_up_trades, "1m", 1_000).collect()] == ["LONG"]
    assert sorted(intraday_market_run(made_up_trades, ["1m", "1h"], long_series=1_000).collect()) == whole and kept
