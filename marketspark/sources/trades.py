"""OHLCV bars built from individual trades.

Trades are the largest table, and one benchmark fund holds about a tenth of
them. Bars are therefore built in two aggregation levels: first one row per
trade, which removes replayed deliveries and spreads the hot fund evenly
over partitions; then per (ticker, bucket), where a partial
aggregate on the map side shrinks each partition to at most one row per bar
before the second, small exchange.

Buckets are computed on microseconds since the epoch, so they are UTC
buckets whatever the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bar interval tokens and their length in microseconds.
INTERVAL_MICROS = {
    "1m": 60_000_000,
    "5m": 300_000_000,
    "15m": 900_000_000,
    "30m": 1_800_000_000,
    "1h": 3_600_000_000,
    "1d": 86_400_000_000,
}
DEFAULT_INTERVAL = "1d"

# What makes a trade: deliveries equal in all of these are one trade, others are not.
TRADE_KEY = ["trade_id", "ticker", "ts", "price", "size"]


def interval_micros(interval: str) -> int:
    if interval not in INTERVAL_MICROS:
        raise ValueError(
            f"unknown interval {interval!r}; valid intervals: {', '.join(INTERVAL_MICROS)}")
    return INTERVAL_MICROS[interval]


def bucket_start(ts: str | Column, interval: str) -> Column:
    """Start of the UTC bucket holding ``ts``."""
    step = F.lit(interval_micros(interval))
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(us - F.pmod(us, step))


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(us / F.lit(INTERVAL_MICROS["1d"])).cast("int"))


def valid_trades(trades: DataFrame) -> DataFrame:
    """Trades with a positive price and a size."""
    return trades.where(F.col("price").isNotNull() & (F.col("price") > 0)
                        & F.col("size").isNotNull())


def distinct_trades(trades: DataFrame, interval: str) -> DataFrame:
    """Every valid trade once, however often it was delivered, with its ``bar_start``.

    Rows that share a trade id but differ in ticker, time, price or size are different trades.
    """
    return valid_trades(trades).select(*TRADE_KEY).distinct() \
        .withColumn("bar_start", bucket_start("ts", interval))


def bars_from_distinct_trades(trades: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """OHLCV per ``keys`` and bar_start from already de-duplicated trades.

    Open is the earliest trade (ties: smallest id, then price), close the latest (ties:
    largest id, then price).
    """
    agg = trades.groupBy(*keys, "bar_start").agg(
        F.min(F.struct("ts", "trade_id", "price")).alias("first"),
        F.max(F.struct("ts", "trade_id", "price")).alias("last"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("size").cast("bigint").alias("volume"),
        F.count(F.lit(1)).cast("bigint").alias("trades"),
    )
    return agg.select(
        *keys, "bar_start",
        F.col("first.price").alias("open"), "high", "low",
        F.col("last.price").alias("close"), "volume", "trades")


def resample_bars(trades: DataFrame, interval: str = DEFAULT_INTERVAL) -> DataFrame:
    """OHLCV bars at ``interval`` (1m, 5m, 15m, 30m, 1h or 1d) from trades.

    ``trades`` counts distinct trades; ``received_at`` and input order do
    not matter.
    """
    return bars_from_distinct_trades(distinct_trades(trades, interval))


def bars_at_intervals(trades: DataFrame, intervals: Sequence[str]) -> DataFrame:
    """The bars of ``resample_bars`` at each interval, told apart by an ``interval`` column.

    Trades are read once, for the shortest interval. Every interval divides
    the longer ones, so the other bars are merged from those. A ticker's trades
    within one bar of the longest interval meet in one task, so all bars are
    built where the trades are and only the trades are shuffled.
    """
    span = ["ticker", "span"]
    near = trades.withColumn("span", bucket_start("ts", max(intervals, key=interval_micros))).repartition(*span)
    distinct = valid_trades(near).select(*TRADE_KEY, "span").distinct() \
        .withColumn("bar_start", bucket_start("ts", min(intervals, key=interval_micros)))
    shortest = bars_from_distinct_trades(distinct, span)
    starts = F.explode(F.array(*[
        F.struct(F.lit(i).alias("interval"), bucket_start("bar_start", i).alias("start")) for i in intervals]))
    return shortest.select("*", starts.alias("to")).groupBy(*span, "to.interval", "to.start").agg(
        F.min_by("open", "bar_start").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "bar_start").alias("close"), F.sum("volume").alias("volume"),
        F.sum("trades").alias("trades")).withColumnRenamed("start", "bar_start").drop("span")


def trade_quality_report(trades: DataFrame, accept_after_end_hours: int = 1) -> DataFrame:
    """Delivery quality of the trade feed per ticker and UTC day of execution.

    ``deliveries`` counts delivered messages, ``invalid`` those without a
    positive price or a size, ``trades`` the distinct valid trades, ``replays``
    the extra deliveries of those trades, and ``late_trades`` the trades
    whose earliest delivery arrived more than ``accept_after_end_hours``
    after the end of their hour bar, which the hourly stream drops. Two
    aggregates (by trade, then by ticker and day) joined on the key.
    """
    day = utc_day("ts")
    valid = (F.col("price").isNotNull() & (F.col("price") > 0) & F.col("size").isNotNull())
    delivered = trades.groupBy("ticker", day.alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        F.count_if(~F.coalesce(valid, F.lit(False))).cast("bigint").alias("invalid"))
    deadline_us = (F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(INTERVAL_MICROS["1h"]))
                   + F.lit(INTERVAL_MICROS["1h"] * (1 + accept_after_end_hours)))
    first = valid_trades(trades).groupBy(*TRADE_KEY).agg(
        F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("copies"))
    per_trade = first.select(
        "ticker", utc_day("ts").alias("day"), "copies",
        (F.unix_micros("received_at") > deadline_us).alias("late"))
    judged = per_trade.groupBy("ticker", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("trades"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("replays"),
        F.count_if("late").cast("bigint").alias("late_trades"))
    out = delivered.join(judged, ["ticker", "day"], "left")
    return out.select(
        "ticker", "day", "deliveries", "invalid",
        F.coalesce("trades", F.lit(0)).cast("bigint").alias("trades"),
        F.coalesce("replays", F.lit(0)).cast("bigint").alias("replays"),
        F.coalesce("late_trades", F.lit(0)).cast("bigint").alias("late_trades"))
