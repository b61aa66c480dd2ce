"""Sinks, end-to-end jobs and plan shape."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from builders import bars, data_dir
from marketspark.operators.summaries import chart_window, ticker_summary
from marketspark.plans import runs
from marketspark.plans.daily import NoTickerLoaded, daily_market_run
from marketspark.sources.tables import read_table


@pytest.fixture(scope="module")
def processed(spark):
    return runs.run_detect_anomalies(spark, data_dir("sf0.01")).cache()


def test_daily_run_fails_without_bars(spark, tmp_root):
    root = data_dir("sf0.01")
    requests = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 6), "1y", ["NOPE"])],
        "request_id bigint, requested_at timestamp, period string, symbols array<string>")
    with pytest.raises(NoTickerLoaded):
        daily_market_run(spark, requests, read_table(spark, root, "bar_downloads"),
                         read_table(spark, root, "bar_files"), tmp_root)


def test_publish_manifest_and_rerun(spark, tmp_root):
    from marketspark.plans.daily import publish_zones

    root = data_dir("sf0.01")
    inputs = [read_table(spark, root, t) for t in ("run_requests", "bar_downloads", "bar_files")]
    first = {(r["zone"], r["item"]): r["rows"]
             for r in publish_zones(spark, *inputs, tmp_root).collect()}
    summaries = first[("json", "summary")]
    assert summaries >= 1 and first[("json", "chart")] <= 60 * summaries
    assert {z for z, _ in first} == {"raw", "processed", "json"}
    again = {(r["zone"], r["item"]): r["rows"]
             for r in publish_zones(spark, *inputs, tmp_root).collect()}
    assert again == first


def test_replay_sources_and_counts(spark):
    out = runs.run_replay_scheduled_runs(spark, data_dir("sf0.01")).collect()
    assert {r["source"] for r in out} <= {"live", "cached", "failed"}
    for r in out:
        if r["bars"] < 50:
            assert r["signal"] is None
        if r["source"] == "failed":
            assert r["bars"] == 0
    per_request = {}
    for r in out:
        per_request.setdefault(r["request_id"], []).append(r)
    for rows in per_request.values():
        assert all(x["tickers_processed"] == sum(y["signal"] is not None for y in rows)
                   for x in rows)


def test_plan_has_no_row_udf_and_pushes_filters(spark):
    root = data_dir("sf0.01")
    plan = runs.run_detect_anomalies(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    assert "FlatMapGroupsInPandas" in plan
    scan = runs.run_resample_bars(spark, root)._jdf.queryExecution().executedPlan().toString()
    read_schema = scan.split("ReadSchema: ")[1].split(">")[0]
    assert "received_at" not in read_schema and "price" in read_schema
    pushed = scan.split("PushedFilters: ")[1].split("]")[0]
    assert "IsNotNull(price)" in pushed and "GreaterThan(price,0.0)" in pushed


def test_hourly_chart_window(spark):
    root = data_dir("sf0.01")
    chart = runs.run_hourly_chart_window(spark, root).cache()
    per = {r["ticker"]: r["n"] for r in chart.groupBy("ticker").agg(F.count("*").alias("n")).collect()}
    hourly = {r["ticker"]: r["rows"] for r in runs.run_hourly_market_run(spark, root).collect()}
    assert set(per) == set(hourly)
    assert all(per[t] == min(60, hourly[t]) for t in per)
    assert chart.columns == ["ticker", "bar_start", "close", "ret1d", "rsi", "vol10d", "anomaly",
                             "type"]


def test_summary_reader_accepts_multi_line_json_lines(spark, tmp_root):
    from marketspark.sources.results import read_summary_any

    # Made-up summary records for three tickers, one numeric-looking.
    trend = {"annual_slope_pct": 1.0, "r2": 0.5, "regime": "BULL", "support": 1.0,
             "resistance": 2.0, "current_price": 1.5, "rsi": 50.0, "macd_diff": 0.1,
             "momentum_score": 0.6, "signal": "BUY", "bullish_factors": 4}
    rows = [{"ticker": t, "trend": trend,
             "anomalies": {"total": 1, "pct_of_days": 5.0, "by_type": {"price_spike": 1},
                           "recent_anomaly_dates": ["2025-01-02"]},
             "rows": 20, "date_range": {"start": "2025-01-01", "end": "2025-02-01"}}
            for t in ["A", "B", "0700"]]
    folder = os.path.join(tmp_root, "lines")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.json"), "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in rows) + "\n")
    got = read_summary_any(spark, folder).collect()
    assert sorted(r["ticker"] for r in got) == ["0700", "A", "B"]
    assert all(r["anomalies"]["by_type"] == {"price_spike": 1} for r in got)
