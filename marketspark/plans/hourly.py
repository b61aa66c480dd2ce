"""The market analysis on intraday bars built from trades, hourly unless another interval is given.

Trades are resampled to OHLCV bars (see ``sources.trades``), and the
daily operators run unchanged with ``bar_start`` as the order column: windows
count bars, the warm-up is 50 bars, the annualisation factor stays 252 and
the range covers the last 252 rows. There is no lookback cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.partitioning import by_series
from marketspark.operators.anomalies import detect_anomalies
from marketspark.operators.indicators import engineer_features
from marketspark.operators.summaries import chart_window
from marketspark.operators.trends import judged_trends, measured_trends, rounded_trend_columns, trend_inputs
from marketspark.schemas import ANOMALY_FEATURES, TREND_COLUMNS
from marketspark.session import stored
from marketspark.sources.trades import (INTERVAL_MICROS, bars_at_intervals, interval_micros, resample_bars,
                                        valid_trades)

ORDER = "bar_start"
KEYS = ("ticker",)

#: Bars of a series that one task analyses; several tasks share a longer one.
LONG_SERIES = 50_000


def as_series(bars: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Trade bars in the daily bar layout; dividends and splits are NULL."""
    return bars.select(
        *keys, "bar_start", "open", "high", "low", "close", "volume",
        F.lit(None).cast("double").alias("dividends"),
        F.lit(None).cast("double").alias("stock_splits"),
        F.lit(None).cast("double").alias("capital_gains"))


def hourly_market_run(trades: DataFrame, interval: str = "1h") -> DataFrame:
    """Per ticker with at least 50 bars of ``interval``: trimmed bar count and span, trend
    record fields and the number of flagged bars."""
    return intraday_digest(engineer_features(as_series(resample_bars(trades, interval)), order=ORDER))


def long_tickers(trades: DataFrame, interval: str, bars: int) -> DataFrame:
    """Tickers that may have more than ``bars`` bars of ``interval``.

    A series has no more bars than trades, and no more than its time span holds.
    """
    span = F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))
    most = F.least(F.count("*"), F.floor(span / F.lit(interval_micros(interval))) + 2)
    return valid_trades(trades).groupBy("ticker").agg(most.alias("most")).where(F.col("most") > bars).select("ticker")


def intraday_market_run(trades: DataFrame, intervals: Sequence[str] = tuple(INTERVAL_MICROS),
                        long_series: int = LONG_SERIES) -> DataFrame:
    """The digest of ``hourly_market_run`` per ticker and interval, for any of the bar intervals.

    An unknown interval is an error that names it. One task analyses a whole
    series, which moves its rows least. Years of one-minute bars are too many
    for that: tickers that may have more than ``long_series`` bars are analysed
    by several tasks each, which store and shuffle their rows several times.
    """
    keys = ("ticker", "interval")
    intervals = list(dict.fromkeys(intervals))

    def analysed(some: DataFrame, shared: bool) -> DataFrame:
        bars = as_series(bars_at_intervals(some, intervals), keys)
        return intraday_digest(engineer_features(bars, keys, ORDER, long_series=shared), keys, shared)

    long = stored(long_tickers(trades, min(intervals, key=interval_micros), long_series))
    if long.isEmpty():
        return analysed(trades, False)
    return analysed(trades.join(long, "ticker", "left_anti"), False).unionByName(
        analysed(trades.join(long, "ticker", "left_semi"), True))


def intraday_digest(features: DataFrame, keys: Sequence[str] = KEYS, long_series: bool = False) -> DataFrame:
    """Per series: number and span of its analysed bars, trend record fields and flagged bars.

    Rows get their place in the series before the forest sees them, and carry
    only what it and the trend need, so what is left to shuffle afterwards is
    a row per series.
    """
    needed = dict.fromkeys([*keys, ORDER, "close", "ret_20d", "momentum", *ANOMALY_FEATURES])
    placed = trend_inputs(by_series(features.select(*needed), keys), keys, ORDER)
    flagged = F.coalesce(F.col("is_anomaly"), F.lit(False))
    facts = judged_trends(measured_trends(detect_anomalies(placed, keys, ORDER, long_series=long_series), keys, ORDER, [
        F.count_if(flagged).alias("flags"),
        F.min(ORDER).alias("first_bar"),
        F.max(ORDER).alias("last_bar"),
    ]))
    by_name = dict(zip(TREND_COLUMNS, rounded_trend_columns()))
    return facts.select(
        *keys, F.col("n").cast("bigint").alias("rows"), "first_bar", "last_bar",
        by_name["annual_slope_pct"], by_name["r2"], by_name["regime"], by_name["support"],
        by_name["resistance"], by_name["current_price"], by_name["signal"],
        by_name["bullish_factors"], F.col("flags").cast("bigint").alias("anomaly_total"))


def intraday_processed(trades: DataFrame, interval: str = "1h") -> DataFrame:
    """Bars of ``interval`` with indicators and anomaly labels, ordered by ``bar_start``."""
    bars = as_series(resample_bars(trades, interval))
    return detect_anomalies(engineer_features(bars, order=ORDER), order=ORDER)


def hourly_chart_window(trades: DataFrame, n: int = 60, interval: str = "1h") -> DataFrame:
    """Each ticker's last ``n`` analysed bars, rounded for charting, as ``chart_window``."""
    chart = chart_window(intraday_processed(trades, interval), order=ORDER, n=n)
    return chart.withColumnRenamed("date", "bar_start")
