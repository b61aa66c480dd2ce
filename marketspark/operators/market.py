"""Tickers against the whole market: comparison with a benchmark, and breadth per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.functions.columns import safe_div
from marketspark.operators.indicators import returns
from marketspark.operators.trends import regime_expr
from marketspark.sources.universe import DEFAULT_PERIOD, lookback_period


def benchmark_comparison(bars: DataFrame, benchmark: str, period: str | None = DEFAULT_PERIOD) -> DataFrame:
    """Beta, correlation and excess return of every other ticker over the benchmark's last ``period``.

    Compared are the days on which both have a daily return. ``beta`` and
    ``correlation`` are NULL for a single day or where a variance they divide
    by is 0; ``excess_return`` is NULL where a first close is 0. A benchmark
    without bars is an error.
    """
    last = bars.where(F.col("ticker") == benchmark).agg(F.max("date")).first()[0]
    if last is None:
        raise ValueError(f"benchmark {benchmark!r} has no bars")
    recent = lookback_period(returns(bars), period, as_of=last.isoformat()) \
        .where("ret_1d is not null").select("ticker", "date", "close", "ret_1d")
    # One row per day of the period, whatever the number of tickers.
    market = F.broadcast(recent.where(F.col("ticker") == benchmark).select(
        "date", F.col("close").alias("market_close"), F.col("ret_1d").alias("market_ret")))
    both = recent.where(F.col("ticker") != benchmark).join(market, "date")

    def growth(close: str) -> Column:
        return safe_div(F.max_by(close, "date"), F.min_by(close, "date")) - F.lit(1.0)

    shared = F.covar_pop("ret_1d", "market_ret")
    return both.groupBy("ticker").agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        safe_div(shared, F.var_pop("market_ret")).alias("beta"),
        safe_div(shared, F.stddev_pop("ret_1d") * F.stddev_pop("market_ret")).alias("correlation"),
        (growth("close") - growth("market_close")).alias("excess_return"))


def market_breadth(processed: DataFrame) -> DataFrame:
    """Per day: tickers rising, falling, above their 50-day mean, in each regime, and flagged."""
    regime = regime_expr()

    def tickers(test: Column) -> Column:
        return F.count_if(test).cast("bigint")

    return processed.groupBy("date").agg(
        F.count(F.lit(1)).cast("bigint").alias("tickers"),
        tickers(F.col("ret_1d") > 0).alias("advancing"),
        tickers(F.col("ret_1d") < 0).alias("declining"),
        tickers(F.col("price_vs_sma50") > 0).alias("above_sma50"),
        tickers(regime == "BULL").alias("bull"),
        tickers(regime == "BEAR").alias("bear"),
        F.avg("ret_1d").alias("mean_return"),
        tickers(F.col("is_anomaly")).alias("anomalies"))
