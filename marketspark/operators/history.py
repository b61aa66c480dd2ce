"""What a daily run would have said on every past day, and whether it would have paid.

Each day has its own lookback window, in which exponential means, percentile
ranks and the trend start afresh. Indicators with a fixed number of rows do
not depend on where the window starts once they are full, so they are computed
once per bar with Spark windows. Only the figures that do depend on it are
computed per day, in one grouped-map task per ticker, whose series is bounded
by the calendar; copying each bar into the 250 windows that hold it would
multiply the data instead.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketspark.functions.columns import safe_div, series_window
from marketspark.functions.ema import restarted_macd_diff
from marketspark.functions.partitioning import by_series
from marketspark.operators.indicators import complete_row, fixed_indicators
from marketspark.operators.trends import (
    RANGE_MIN_ROWS, RANGE_ROWS, judged_trends, rounded_trend_columns)
from marketspark.schemas import INDICATOR_COLUMNS
from marketspark.sources.universe import DEFAULT_PERIOD, period_months

WARM_UP = 49            # rows before a series' first complete row
HORIZONS = (1, 5, 20)   # rows after a signal at which its return is taken

# Indicators that depend on where a window starts.
RESTARTED = ["macd_diff", "momentum"]
# A return or volatility is known this many rows after its window's first.
RANKED = {"ret_5d": 5, "ret_20d": 20, "vol_10d": 10}

WINDOW_FIGURES = ["slope", "r2", "support", "resistance", "sma50", "macd_diff", "momentum"]


def percentile_in(values: np.ndarray) -> float:
    """Average-rank percentile of the last value among all known ones."""
    known = values[~np.isnan(values)]
    below, up_to = (known < values[-1]).sum(), (known <= values[-1]).sum()
    return (below + 1 + up_to) / 2.0 / known.size


def trend_of(close: np.ndarray) -> tuple[float, float, float, float, float]:
    """Slope, r2, support, resistance and 50-row mean of a window's complete rows."""
    n = close.size
    rise = close - close[0]  # exactly 0 throughout for a flat series
    rise_dev, at = rise - rise.mean(), np.arange(n) - (n - 1) / 2.0
    xx, xy, yy = at @ at, at @ rise_dev, rise_dev @ rise_dev
    slope = xy / xx if n > 1 else 0.0
    r2 = np.nan if n == 1 else 1.0 if yy == 0 else xy * xy / (xx * yy)
    recent = close[-RANGE_ROWS:]
    low, high = (recent.min(), recent.max()) if n >= RANGE_MIN_ROWS else (np.nan, np.nan)
    # Added up in row order, as a Spark window does.
    return slope, r2, low, high, np.cumsum(close[-50:])[-1] / 50.0 if n >= 50 else np.nan


def window_figures(series: pd.DataFrame) -> pd.DataFrame:
    """The figures of each day's own window, for the days whose own row is complete in it.

    ``series`` holds one ticker's bars in date order; ``after`` is the last
    day before a row's window.
    """
    dates = series["date"].to_numpy(dtype="datetime64[D]")
    starts = np.searchsorted(dates, series["after"].to_numpy(dtype="datetime64[D]"), side="right")
    complete = np.flatnonzero(series["complete"].to_numpy(dtype=bool))
    close = series["close"].to_numpy(dtype=np.float64, na_value=np.nan)
    ranked = {c: series[c].to_numpy(dtype=np.float64, na_value=np.nan) for c in RANKED}
    macd_diff = restarted_macd_diff(close, starts)
    days = complete[complete - starts[complete] >= WARM_UP]
    figures = np.empty((days.size, len(WINDOW_FIGURES)))
    for row, day in enumerate(days):
        start = starts[day]
        kept = complete[np.searchsorted(complete, start + WARM_UP):np.searchsorted(complete, day) + 1]
        pr = {c: percentile_in(x[start + RANKED[c]:day + 1]) for c, x in ranked.items()}
        momentum = 0.4 * pr["ret_5d"] + 0.4 * pr["ret_20d"] + 0.2 * (1.0 - pr["vol_10d"])
        figures[row] = *trend_of(close[kept]), macd_diff[day], momentum
    out = series.iloc[days].reset_index(drop=True)
    out[WINDOW_FIGURES] = figures
    return out


def daily_trend_facts(bars: DataFrame, period: str | None = DEFAULT_PERIOD,
                      passthrough: Sequence[str] = ()) -> DataFrame:
    """Unrounded trend record per ticker and past day, with the bars' ``passthrough`` columns."""
    indicators = fixed_indicators(by_series(bars, ["ticker"]))
    fixed = [c for c in INDICATOR_COLUMNS if c not in RESTARTED]
    series = indicators.select(
        "ticker", "date", "close", "ret_5d", "ret_20d", "vol_10d", "rsi", *passthrough,
        complete_row(fixed).alias("complete"),
        F.add_months("date", -period_months(period)).alias("after"))
    kept = [f for f in series.schema.fields if f.name not in ("complete", "after")]
    schema = T.StructType(kept + [T.StructField(c, T.DoubleType()) for c in WINDOW_FIGURES])

    def per_ticker(pdf: pd.DataFrame) -> pd.DataFrame:
        return window_figures(pdf.sort_values("date", ignore_index=True))[schema.names]

    figures = series.groupBy("ticker").applyInPandas(per_ticker, schema)
    return judged_trends(figures.withColumnRenamed("close", "current_price"))


def signal_history(bars: DataFrame, period: str | None = DEFAULT_PERIOD) -> DataFrame:
    """The rounded trend record and signal of every ticker as of each past trading day.

    A day's row depends on no later bar (later dividend adjustments of prices
    aside). Days with fewer than 50 bars in their window have none.
    """
    return daily_trend_facts(bars, period).select("ticker", "date", *rounded_trend_columns())


def signal_backtest(bars: DataFrame, period: str | None = DEFAULT_PERIOD,
                    horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Mean return and hit rate after each past signal, per signal and horizon in rows.

    ``baseline_return`` is the mean after any signal at that horizon. Days
    without a later close, or with a close of 0, do not count. No costs.
    """
    w = series_window(["ticker"], "date")
    later = {f"after_{k}": F.lead("close", k).over(w) for k in horizons}
    facts = daily_trend_facts(by_series(bars, ["ticker"]).withColumns(later), period, list(later))
    outcomes = facts.select("ticker", "signal", F.explode(F.array(*[
        F.struct(F.lit(k).cast("int").alias("horizon"),
                 (safe_div(F.when(F.col(f"after_{k}") != 0, F.col(f"after_{k}")), "current_price")
                  - F.lit(1.0)).alias("gain")) for k in horizons])).alias("o")) \
        .select("ticker", "signal", "o.*").where("gain is not null")
    per_ticker = outcomes.groupBy("ticker", "signal", "horizon").agg(
        F.count(F.lit(1)).alias("days"), F.sum("gain").alias("gain"), F.count_if(F.col("gain") > 0).alias("hits"))
    per_signal = per_ticker.groupBy("signal", "horizon").agg(
        F.sum("days").alias("signal_days"), F.count(F.lit(1)).alias("tickers"),
        F.sum("gain").alias("gain"), F.sum("hits").alias("hits"))
    any_signal = Window.partitionBy("horizon")  # one row per signal
    return per_signal.select(
        "signal", "horizon", F.col("signal_days").cast("bigint"), F.col("tickers").cast("bigint"),
        (F.col("gain") / F.col("signal_days")).alias("mean_return"),
        (F.col("hits") / F.col("signal_days")).alias("hit_rate"),
        (F.sum("gain").over(any_signal) / F.sum("signal_days").over(any_signal)).alias("baseline_return"))
