"""Rolling windows, exponential means, ranks and quantiles of series that may be too long for one task.

Years of one-minute bars of a single ticker are a million rows. Here such a
series is cut into blocks of time or of value. Blocks are worked on in
parallel, and what passes from one block to the next is a row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketspark.functions.partitioning import by_series

FAST, SLOW, SIGNAL = 12, 26, 9
#: Rows of a series whose rolling windows one task computes.
PART_ROWS = 20_000


def kept(span: int) -> float:
    """The share of the last mean that an exponential mean of ``span`` rows keeps in the next one."""
    return 1.0 - 2.0 / (span + 1.0)


def time_block(df: DataFrame, order: str) -> Column:
    """The year of a daily row or the day of an intraday one: at most 1,440 rows, down to one-minute bars."""
    daily = isinstance(df.schema[order].dataType, T.DateType)
    return F.date_trunc("year" if daily else "day", order)


def in_parts(df: DataFrame, keys: Sequence[str], order: str, look_back: int,
             windows: Callable[[DataFrame, list[str]], DataFrame], part_rows: int = PART_ROWS) -> DataFrame:
    """``windows(rows, keys)`` over parts of each series instead of whole series.

    ``windows`` adds columns that depend on a row and the ``look_back`` rows
    before it. Each part also gets that many rows of the part before, which
    are dropped afterwards, so every frame is as full as in the whole series.
    A row's place in its series follows from the row counts of time blocks.
    """
    if not 0 <= look_back <= part_rows:
        raise ValueError(f"a part of {part_rows} rows cannot hold the {look_back} rows before the next one")
    spread = [*keys, "_block"]
    rows = df.withColumn("_block", time_block(df, order))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*spread).agg(F.count("*").alias("_rows")).select(
        *spread, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*spread).orderBy(order)) - 1
    placed = rows.withColumn("_place", place).join(before, spread).withColumn("_place", F.col("_place") + F.col("_before"))
    own = F.floor(F.col("_place") / part_rows)
    also_next = F.col("_place") % part_rows >= part_rows - look_back
    parts = placed.withColumn("_own", own).withColumn(
        "_part", F.explode(F.when(also_next, F.array("_own", F.col("_own") + 1)).otherwise(F.array("_own"))))
    done = windows(by_series(parts.drop("_block", "_before", "_place"), [*keys, "_part"]), [*keys, "_part"])
    return done.where("_part = _own").drop("_part", "_own")


def exponential_means(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Adds ``ema_12, ema_26, macd_line, macd_signal, macd_diff`` of close.

    Each mean is ``kept * last + (1 - kept) * close``, seeded with the first
    close, so a block of rows turns the means before it into those after it by
    one linear step. First every block computes its means as if those before
    it were 0. Then the steps are applied one after another, a row per block,
    which gives the means before every block, and their fading share is added
    to its rows. The results equal the plain recursion but for rounding.
    """
    keys = list(keys)
    spread = [*keys, "_block"]
    rows = df.withColumn("_block", time_block(df, order)).repartition(*spread)
    here = Window.partitionBy(*spread).orderBy(order)
    rows = rows.withColumn("_k", F.row_number().over(here).cast("double"))

    def fade(span: int) -> Column:
        return F.pow(F.lit(kept(span)), F.col("_k"))

    def from_zero(x: Column, span: int) -> Column:
        return fade(span) * F.sum(x * F.lit(1.0 - kept(span)) / fade(span)).over(here)

    rows = rows.withColumns({"_fast": from_zero(F.col("close"), FAST), "_slow": from_zero(F.col("close"), SLOW)})
    rows = rows.withColumn("_signal", from_zero(F.col("_fast") - F.col("_slow"), SIGNAL))

    last = F.max_by(F.struct("_fast", "_slow", "_signal", "_k"), "_k").alias("last")
    blocks = rows.groupBy(*spread).agg(F.min_by("close", order).alias("first"), last).select(*spread, "first", "last.*")
    before = ["_fast_before", "_slow_before", "_signal_before"]
    fields = [blocks.schema[name] for name in spread] + [T.StructField(name, T.DoubleType()) for name in before]

    def pass_on(steps: pd.DataFrame) -> pd.DataFrame:
        steps = steps.sort_values("_block", ignore_index=True)
        fast = slow = float(steps["first"].iloc[0])
        signal = 0.0
        states = []
        for fast_end, slow_end, signal_end, k in steps[["_fast", "_slow", "_signal", "_k"]].to_numpy():
            states.append((fast, slow, signal))
            signal = signal_end + kept(SIGNAL) ** k * signal + echo(FAST, k) * fast - echo(SLOW, k) * slow
            fast, slow = fast_end + kept(FAST) ** k * fast, slow_end + kept(SLOW) ** k * slow
        return steps[spread].assign(**dict(zip(before, np.array(states).T)))

    def signal_of(name: str, span: int) -> Column:
        return echo(span, F.col("_k"), F.pow) * F.col(name)

    # The hint keeps the rows where they are: if they were broadcast to the states, one task would get a whole series.
    states = blocks.groupBy(*keys).applyInPandas(pass_on, T.StructType(fields)).hint("shuffle_hash")
    rows = rows.join(states, spread)
    fast = F.col("_fast") + fade(FAST) * F.col("_fast_before")
    slow = F.col("_slow") + fade(SLOW) * F.col("_slow_before")
    signal = (F.col("_signal") + fade(SIGNAL) * F.col("_signal_before")
              + signal_of("_fast_before", FAST) - signal_of("_slow_before", SLOW))
    rows = rows.withColumns({"ema_12": fast, "ema_26": slow, "macd_line": fast - slow, "macd_signal": signal})
    return rows.withColumn("macd_diff", F.col("macd_line") - F.col("macd_signal")).drop(
        "_block", "_k", "_fast", "_slow", "_signal", *before)


def echo(span: int, k, power=pow):
    """The part of a mean of 1 that the signal line holds ``k`` rows later, when all closes since were 0."""
    mean, line = kept(span), kept(SIGNAL)
    return (power(F.lit(mean) if power is F.pow else mean, k) - power(F.lit(line) if power is F.pow else line, k)) \
        * ((1.0 - line) * mean / (mean - line))


def value_block(x: str) -> Column:
    """A number that never falls as ``x`` rises: 64 blocks for each power of two, and one for 0."""
    size = F.floor((F.log2(F.abs(x)) + F.lit(1100.0)) * F.lit(64.0))
    return F.when(F.col(x) > 0, size).when(F.col(x) < 0, -size).otherwise(F.lit(0)).cast("int")


def value_positions(df: DataFrame, keys: Sequence[str], x: str) -> DataFrame:
    """Per series and distinct value of ``x``: the rows ``below`` it, its own ``peers`` and the ``total``.

    Equal values are counted before anything is sorted, and values are sorted
    within their block only. How many rows lie in the blocks below follows
    from the blocks' counts, whose number does not grow with the series.
    """
    keys = list(keys)
    counts = (df.where(F.col(x).isNotNull()).groupBy(*keys, value_block(x).alias("_block"), x)
              .agg(F.count("*").alias("peers")))
    series = Window.partitionBy(*keys)
    blocks = counts.groupBy(*keys, "_block").agg(F.sum("peers").alias("_rows"))
    blocks = blocks.select(*keys, "_block", F.sum("_rows").over(series).alias("total"), (
        F.sum("_rows").over(series.orderBy("_block").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_rows"))
        .alias("_before"))
    within = Window.partitionBy(*keys, "_block").orderBy(x).rowsBetween(Window.unboundedPreceding, 0)
    return (counts.repartition(*keys, "_block").withColumn("_up_to", F.sum("peers").over(within))
            .join(blocks, [*keys, "_block"])
            .select(*keys, x, (F.col("_before") + F.col("_up_to") - F.col("peers")).alias("below"), "peers", "total"))


def percentile_ranks(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Adds ``pr_<x>``: the mean position of a value's peers among the series' non-null values, over their number."""
    keys = list(keys)
    for x in columns:
        mean_position = (2 * F.col("below") + F.col("peers") + 1).cast("double") / F.lit(2.0)
        ranks = value_positions(df.select(*keys, x), keys, x).select(
            *keys, x, (mean_position / F.col("total")).alias(f"pr_{x}"))
        df = df.join(ranks, [*keys, x], "left")
    return df


def quantiles(df: DataFrame, keys: Sequence[str], x: str, p: float) -> DataFrame:
    """Per series, the exact quantile of ``x`` at position ``(n - 1) * p``, linearly interpolated, as ``quantile``."""
    position = (F.col("total") - 1) * F.lit(p)

    def value_at(place: Column) -> Column:
        held = (F.col("below") <= place) & (place < F.col("below") + F.col("peers"))
        return F.max(F.when(held, F.col(x)))

    found = value_positions(df.select(*keys, x), keys, x).groupBy(*keys).agg(
        F.max(position).alias("at"), value_at(F.floor(position)).alias("low"), value_at(F.ceil(position)).alias("high"))
    # The weighted sum of two equal values may miss them by a rounding error.
    between = (F.ceil("at") - F.col("at")) * F.col("low") + (F.col("at") - F.floor("at")) * F.col("high")
    return found.select(*keys, F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(between).alias("quantile"))
