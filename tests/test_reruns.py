"""Reruns and streams give what a first run over the same input gives. All bars and trades are made up."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import data_dir, download_rows, downloads
from marketspark.operators.anomalies import interpolated_quantile
from marketspark.schemas import TRADE_SCHEMA
from marketspark.sources.tables import read_table
from marketspark.sources.universe import period_months_col
from marketspark.streaming.trade_bars import hourly_bars, streaming_trade_bars

LOADED = dt.datetime(2025, 1, 6, 9)


def market(spark, lengths: dict[str, int], requested: list[str]):
    rng = np.random.default_rng(1)
    rows = []
    for ticker, length in lengths.items():
        closes = 100 + rng.normal(size=100).cumsum()
        rows += download_rows(1, LOADED, ticker, [(dt.date(2024, 9, 1) + dt.timedelta(days=i), float(closes[i]))
                                                  for i in range(length)])
    requests = spark.createDataFrame([(1, LOADED, "1y", requested)],
                                     "request_id bigint, requested_at timestamp, period string, symbols array<string>")
    return requests, downloads(spark, rows), read_table(spark, data_dir("sf0.001"), "bar_files").where("false")


def test_unknown_period_is_an_error(spark):
    periods = spark.createDataFrame([("10y",)], "period string")
    with pytest.raises(Exception, match="unknown period 10y"):
        periods.select(period_months_col(F.col("period"))).collect()


@pytest.mark.parametrize("files_per_batch", [1, 10])
def test_bars_do_not_depend_on_batches(spark, tmp_root, files_per_batch):
    day = dt.datetime(2026, 6, 1, 14)
    hour = dt.timedelta(hours=1)
    deliveries = [(i, "AAAA", day + i * dt.timedelta(hours=7), 10.0 + i, 5, day + i * dt.timedelta(hours=7, seconds=1)) for i in range(20)]
    deliveries += [(3, "AAAA", day + 21 * hour, 13.0, 5, day + 90 * hour),         # late replay of a counted trade
                   (50, "AAAA", day + 400 * hour, 99.0, 5, day),                   # far in the future
                   (4, "BBBB", day + 300 * hour, 7.0, 1, day + 300 * hour)]        # another trade under a used id
    trades = spark.createDataFrame(deliveries, TRADE_SCHEMA)
    landing = os.path.join(tmp_root, "landing")
    for part in (deliveries[20:], deliveries[:7], deliveries[7:20]):
        spark.createDataFrame(part, TRADE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    got = streaming_trade_bars(spark, landing, os.path.join(tmp_root, "out"), files_per_batch)
    assert sorted(got.collect()) == sorted(hourly_bars(trades).collect())
    assert got.agg(F.sum("trades")).first()[0] == 22


@pytest.mark.parametrize("rows", [25, 47, 253])
def test_quantile_of_equal_scores_is_that_score(rows):
    assert interpolated_quantile(np.full(rows, 0.4421), 0.95) == 0.4421
