"""Trading days missing from a ticker's daily bars.

Indicators count rows, so a missing day silently stretches every window over
it. The days an exchange traded are known from its other tickers' bars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exchange_of(ticker: str) -> Column:
    """The ticker's suffix from its last dot on; tickers without a dot share the empty one."""
    name = F.col(ticker)
    return F.when(name.contains("."), F.concat(F.lit("."), F.substring_index(name, ".", -1))) \
        .otherwise(F.lit(""))


def trading_days(bars: DataFrame) -> DataFrame:
    """Days on which any ticker of an exchange has a bar, numbered, with the days beside them.

    One row per exchange and day, so its size is bounded by the calendar.
    """
    days = bars.select(exchange_of("ticker").alias("exchange"), "date").distinct()
    w = Window.partitionBy("exchange").orderBy("date")
    return days.select("exchange", "date", F.row_number().over(w).alias("day"),
                       F.lag("date").over(w).alias("day_before"), F.lead("date").over(w).alias("day_after"))


def bar_gaps(bars: DataFrame) -> DataFrame:
    """Unbroken stretches of trading days on which a ticker has no bar, between two it has.

    ``missing_from`` and ``missing_to`` are the first and last missed day,
    ``days`` their number, ``bar_before`` and ``bar_after`` the bars around
    them. Days before a ticker's first or after its last bar are no gaps.
    """
    own = bars.select("ticker", "date", exchange_of("ticker").alias("exchange")) \
        .join(trading_days(bars), ["exchange", "date"])
    w = Window.partitionBy("ticker").orderBy("date")
    missed = F.col("day") - F.lag("day").over(w) - 1
    return own.select(
        "ticker",
        F.lag("day_after").over(w).alias("missing_from"),
        F.col("day_before").alias("missing_to"),
        missed.cast("bigint").alias("days"),
        F.lag("date").over(w).alias("bar_before"),
        F.col("date").alias("bar_after")).where("days > 0")
