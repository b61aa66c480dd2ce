"""Values of the flag reports, worked out by hand on a few made-up processed rows."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from builders import data_dir
from marketspark.operators import reports as rep
from marketspark.operators import summaries as summ
from marketspark.plans.daily import daily_market_run, offline_csv_run
from marketspark.plans.hourly import hourly_market_run
from marketspark.plans.replay import newest_earlier_load
from marketspark.sources.tables import read_table
from marketspark.sources.trades import resample_bars


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def processed(spark):
    rows = [  # ticker, date, close, ret_1d, vol_10d, vol_zscore, rsi, score, flagged, type
        ("A", day("2025-01-30"), 10.004, 0.05, 0.01234, 1.0, 50.0, 0.30, True, "price_spike"),
        ("A", day("2025-01-31"), 11.0, 0.07, 0.02, 2.0, 55.5, 0.10, True, "price_spike"),
        ("A", day("2025-02-03"), 12.0, 0.00, 0.02, 0.0, 60.0, -0.10, False, "normal"),
        ("A", day("2025-02-04"), 13.0, 0.01, 0.02, 3.0, 61.0, 0.20, True, "volume_surge"),
        ("B", day("2025-02-03"), 20.0, 0.00, 0.02, 0.0, 40.0, -0.20, False, "normal"),
        ("C", day("2025-02-03"), 30.0, -0.04, 0.03, 0.5, 20.0, 0.20, True, "price_spike"),
    ]
    return spark.createDataFrame(
        rows, "ticker string, date date, close double, ret_1d double, vol_10d double, vol_zscore double, "
              "rsi double, anomaly_score double, is_anomaly boolean, anomaly_type string").cache()


def values(df):
    return [tuple(row) for row in df.collect()]


def test_flag_counts_and_recent_dates(processed):
    assert sorted(values(summ.anomaly_type_counts(processed))) == [
        ("A", "price_spike", 2), ("A", "volume_surge", 1), ("C", "price_spike", 1)]
    assert sorted(values(summ.recent_anomaly_dates(processed, k=2))) == [
        ("A", [day("2025-01-31"), day("2025-02-04")]), ("B", []), ("C", [day("2025-02-03")])]
    assert sorted(values(summ.recent_anomaly_events(processed, k=2))) == [
        ("A", 1, day("2025-02-04"), "volume_surge"), ("A", 2, day("2025-01-31"), "price_spike"),
        ("C", 1, day("2025-02-03"), "price_spike")]


def test_chart_series(processed):
    got = sorted(values(summ.chart_series(summ.chart_window(processed.where("ticker = 'A'"), n=3))))
    assert got == [("A", day("2025-01-31"), 11.0, 11.0, 2.0), ("A", day("2025-02-03"), 12.0, None, 2.0),
                   ("A", day("2025-02-04"), 13.0, 13.0, 2.0)]


def test_flag_reports(processed):
    assert values(rep.top_anomalies(processed, k=3)) == [
        ("A", day("2025-01-30"), "price_spike", 5.0, 1.0, 50.0, 0.3),
        ("A", day("2025-02-04"), "volume_surge", 1.0, 3.0, 61.0, 0.2),
        ("C", day("2025-02-03"), "price_spike", -4.0, 0.5, 20.0, 0.2)]
    assert values(rep.monthly_anomaly_counts(processed)) == [
        ("A", "2025-01", 2, 2, 100.0), ("A", "2025-02", 1, 2, 50.0), ("B", "2025-02", 0, 1, 0.0),
        ("C", "2025-02", 1, 1, 100.0)]
    assert values(rep.anomaly_type_breakdown(processed)) == [
        ("A", "price_spike", 2, 6.0, 1.5), ("A", "volume_surge", 1, 1.0, 3.0), ("C", "price_spike", 1, -4.0, 0.5)]


def test_newest_earlier_load_across_months(spark):
    at = lambda text: dt.datetime.fromisoformat(text)
    wanted = spark.createDataFrame(
        [(1, "A", at("2025-01-01T00:00")), (2, "A", at("2025-01-05T00:00")), (3, "A", at("2025-03-02T00:00")),
         (4, "A", at("2025-03-09T00:00")), (5, "B", at("2025-03-09T00:00")), (6, "A", None)],
        "request_id bigint, ticker string, requested_at timestamp")
    loads = spark.createDataFrame(
        [("A", 10, at("2025-01-05T00:00")), ("A", 11, at("2025-01-04T00:00")), ("A", 12, at("2025-03-08T00:00")),
         ("A", 9, at("2025-03-08T00:00"))], "ticker string, load_id bigint, loaded_at timestamp")
    assert sorted(values(newest_earlier_load(wanted, loads).select("request_id", "load_id"))) == [
        (1, None), (2, 11), (3, 10), (4, 12), (5, None), (6, None)]


def test_jobs_for_named_tickers_and_intervals(spark, tmp_root):
    root = data_dir("sf0.01")
    inputs = [read_table(spark, root, name) for name in ("run_requests", "bar_downloads", "bar_files")]
    every = {row["ticker"]: row["rows"] for row in offline_csv_run(spark, *inputs, os.path.join(tmp_root, "all")).collect()}
    ticker = min(every)
    one = offline_csv_run(spark, *inputs, os.path.join(tmp_root, "one"), tickers=[f" {ticker.lower()}"])
    assert [(row["ticker"], row["rows"]) for row in one.collect()] == [(ticker, every[ticker])]
    shorter = daily_market_run(spark, *inputs, os.path.join(tmp_root, "short"), period="6mo", tickers=[ticker])
    assert shorter.first()["rows"] < every[ticker]

    trades = read_table(spark, root, "trades")
    bars = {row["ticker"]: row["count"] for row in resample_bars(trades, "15m").groupBy("ticker").count().collect()}
    got = {row["ticker"]: row["rows"] for row in hourly_market_run(trades, "15m").collect()}
    assert got == {name: n - 49 for name, n in bars.items() if n >= 50}
