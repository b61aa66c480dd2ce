"""Technical indicators over each series of bars.

A series is all rows sharing ``keys`` (by default one ticker), in ``order``.
Windows count rows, not calendar days, and include the current row. Rolling
statistics are NULL until their frame is full.

Plan shape: every window here partitions by ``keys``, so one exchange on the
keys serves all of them, the exponential means' grouped map and the isolation
forest that follows. A series is bounded by the calendar (about 250 daily bars
a year), so no single window partition grows with the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketspark.functions.columns import EPSILON, full, safe_div, series_window
from marketspark.functions.ema import macd_columns
from marketspark.functions.partitioning import by_series
from marketspark.operators.long_series import exponential_means, in_parts, percentile_ranks
from marketspark.schemas import BAR_COLUMNS, INDICATOR_COLUMNS
from marketspark.session import stored

KEYS = ("ticker",)
ORDER = "date"

#: Earlier rows that the longest rolling window reads.
LOOK_BACK = 49
EMA_COLUMNS = ["ema_12", "ema_26", "macd_line", "macd_signal", "macd_diff"]


def returns(df: DataFrame, keys: Sequence[str] = KEYS, order: str = ORDER) -> DataFrame:
    """``ret_1d``, ``ret_5d``, ``ret_20d``: close over the close 1, 5 or 20 rows earlier, minus 1.

    NULL when there is no such row or its close is 0.
    """
    w = series_window(keys, order)
    return df.withColumns({
        f"ret_{k}d": safe_div(F.col("close"), F.lag("close", k).over(w)) - F.lit(1.0)
        for k in (1, 5, 20)
    })


def rolling_volatility(df: DataFrame, keys: Sequence[str] = KEYS,
                       order: str = ORDER) -> DataFrame:
    """``vol_10d``, ``vol_30d``: sample deviation of ``ret_1d`` over full 10- and 30-row frames."""
    return df.withColumns({
        f"vol_{n}d": full(F.stddev_samp, "ret_1d", n, keys, order) for n in (10, 30)
    })


def volume_zscore(df: DataFrame, keys: Sequence[str] = KEYS, order: str = ORDER) -> DataFrame:
    """``vol_zscore = (volume - mean20) / (sd20 + 1e-9)`` over a full 20-row frame."""
    mean = full(F.avg, "volume", 20, keys, order)
    sd = full(F.stddev_samp, "volume", 20, keys, order)
    return df.withColumn("vol_zscore", safe_div(F.col("volume") - mean, sd + F.lit(EPSILON)))


def rsi(df: DataFrame, keys: Sequence[str] = KEYS, order: str = ORDER,
        n: int = 14) -> DataFrame:
    """Relative strength from simple ``n``-row means of up and down moves (no smoothing).

    The first move of a series is NULL, so the index starts after ``n`` moves.
    """
    move = F.col("close") - F.lag("close", 1).over(series_window(keys, order))
    gain = F.when(move > 0, move).when(move.isNotNull(), F.lit(0.0))
    loss = F.when(move < 0, -move).when(move.isNotNull(), F.lit(0.0))
    tmp = df.withColumns({"_gain": gain, "_loss": loss})
    g = full(F.avg, "_gain", n, keys, order)
    l_ = full(F.avg, "_loss", n, keys, order)
    value = F.lit(100.0) - safe_div(F.lit(100.0), F.lit(1.0) + safe_div(g, l_ + F.lit(EPSILON)))
    return tmp.withColumn("rsi", value).drop("_gain", "_loss")


def sma(df: DataFrame, keys: Sequence[str] = KEYS, order: str = ORDER,
        windows: Sequence[int] = (20, 50)) -> DataFrame:
    """``sma_<n>``: mean close over full ``n``-row frames."""
    return df.withColumns({f"sma_{n}": full(F.avg, "close", n, keys, order) for n in windows})


def bollinger_width(df: DataFrame, keys: Sequence[str] = KEYS, order: str = ORDER) -> DataFrame:
    """``bb_width = 2 * sd20 / (sma20 + 1e-9)``: half the usual four-sigma band, relative."""
    sma20 = full(F.avg, "close", 20, keys, order)
    sd20 = full(F.stddev_samp, "close", 20, keys, order)
    return df.withColumn("bb_width", safe_div(F.lit(2.0) * sd20, sma20 + F.lit(EPSILON)))


def price_vs_sma(df: DataFrame, keys: Sequence[str] = KEYS, order: str = ORDER) -> DataFrame:
    """``price_vs_sma50 = (close - sma50) / (sma50 + 1e-9)``, a fraction."""
    sma50 = full(F.avg, "close", 50, keys, order)
    return df.withColumn("price_vs_sma50",
                         safe_div(F.col("close") - sma50, sma50 + F.lit(EPSILON)))


def percentile_rank_of(x: str, keys: Sequence[str] = KEYS):
    """Average-rank percentile of ``x`` among the series' non-NULL values, in (0, 1].

    Ties share the mean of their positions: ``(first + last position) / 2``,
    where the last position is the count up to and including all peers.
    """
    part = Window.partitionBy(*keys)
    ordered = part.orderBy(F.col(x).asc_nulls_last())
    first = F.rank().over(ordered)
    last = F.count(x).over(ordered)
    return F.when(F.col(x).isNotNull(),
                  (first + last).cast("double") / F.lit(2.0) / F.count(x).over(part))


def percentile_rank(df: DataFrame, keys: Sequence[str] = KEYS,
                    columns: Sequence[str] = ("ret_5d", "ret_20d", "vol_10d")) -> DataFrame:
    """``pr_<x>`` for each column, over the series' whole history (later rows included)."""
    return percentile_ranks(df, keys, columns)


def momentum(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """``0.4 * pr(ret_5d) + 0.4 * pr(ret_20d) + 0.2 * (1 - pr(vol_10d))``."""
    return df.withColumn("momentum", _momentum(*(percentile_rank_of(x, keys) for x in ("ret_5d", "ret_20d", "vol_10d"))))


def _momentum(week: Column, month: Column, volatility: Column) -> Column:
    return F.lit(0.4) * week + F.lit(0.4) * month + F.lit(0.2) * (F.lit(1.0) - volatility)


def _macd_schema(df: DataFrame, keep: Sequence[str]) -> T.StructType:
    fields = list(df.schema.fields)
    fields += [T.StructField(c, T.DoubleType(), True) for c in keep]
    return T.StructType(fields)


def macd(df: DataFrame, keys: Sequence[str] = KEYS, order: str = ORDER,
         keep: Sequence[str] = tuple(EMA_COLUMNS)) -> DataFrame:
    """Adds the EMA columns in ``keep`` (``ema_12``, ``ema_26``, ``macd_line``,
    ``macd_signal``, ``macd_diff``) in one grouped-map pass per series.

    EMAs are seeded with the first close and have no warm-up. The function
    sorts each group itself, since group order is not guaranteed.
    """
    keep = list(keep)
    schema = _macd_schema(df, keep)
    names = [f.name for f in schema.fields]

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable").reset_index(drop=True)
        values = macd_columns(pdf["close"].astype("float64").tolist())
        for c in keep:
            pdf[c] = values[c]
        return pdf[names]

    return df.groupBy(*keys).applyInPandas(per_series, schema)


def ema(df: DataFrame, keys: Sequence[str] = KEYS, order: str = ORDER) -> DataFrame:
    """``ema_12`` and ``ema_26`` of close."""
    return exponential_means(df, keys, order).select(*df.columns, "ema_12", "ema_26")


def fixed_indicators(bars: DataFrame, keys: Sequence[str] = KEYS, order: str = ORDER) -> DataFrame:
    """The nine indicators that look back over a fixed number of rows (at most 50).

    The same formulas as the single-indicator functions above, grouped into
    layers by what each value depends on, so Spark plans one window operator
    per layer instead of one per indicator.
    """
    w = series_window(keys, order)
    close, volume = F.col("close"), F.col("volume")
    layer1 = bars.select(
        "*",
        *[F.lag("close", k).over(w).alias(f"_close_{k}") for k in (1, 5, 20)],
        full(F.avg, "close", 20, keys, order).alias("_sma20"),
        full(F.stddev_samp, "close", 20, keys, order).alias("_sd20"),
        full(F.avg, "close", 50, keys, order).alias("_sma50"),
        full(F.avg, "volume", 20, keys, order).alias("_vmean20"),
        full(F.stddev_samp, "volume", 20, keys, order).alias("_vsd20"),
    )
    move = close - F.col("_close_1")
    layer2 = layer1.select(
        "*",
        *[(safe_div(close, F.col(f"_close_{k}")) - F.lit(1.0)).alias(f"ret_{k}d")
          for k in (1, 5, 20)],
        F.when(move > 0, move).when(move.isNotNull(), F.lit(0.0)).alias("_gain"),
        F.when(move < 0, -move).when(move.isNotNull(), F.lit(0.0)).alias("_loss"),
    )
    layer3 = layer2.select(
        "*",
        full(F.stddev_samp, "ret_1d", 10, keys, order).alias("vol_10d"),
        full(F.stddev_samp, "ret_1d", 30, keys, order).alias("vol_30d"),
        full(F.avg, "_gain", 14, keys, order).alias("_g14"),
        full(F.avg, "_loss", 14, keys, order).alias("_l14"),
        safe_div(volume - F.col("_vmean20"), F.col("_vsd20") + F.lit(EPSILON)).alias("vol_zscore"),
        safe_div(F.lit(2.0) * F.col("_sd20"), F.col("_sma20") + F.lit(EPSILON)).alias("bb_width"),
        safe_div(close - F.col("_sma50"), F.col("_sma50") + F.lit(EPSILON)).alias("price_vs_sma50"),
    )
    rsi_value = F.lit(100.0) - safe_div(
        F.lit(100.0), F.lit(1.0) + safe_div(F.col("_g14"), F.col("_l14") + F.lit(EPSILON)))
    layer4 = layer3.select("*", rsi_value.alias("rsi"))
    return layer4.drop(*[c for c in layer4.columns if c.startswith("_") and c not in bars.columns])


def add_indicators(bars: DataFrame, keys: Sequence[str] = KEYS, order: str = ORDER,
                   long_series: bool = False) -> DataFrame:
    """All eleven indicators on the untrimmed series.

    The windows run first and the exponential means' grouped map last, so all
    of them share the single exchange on ``keys`` below them. With
    ``long_series``, rolling windows, ranks and exponential means of one series
    are instead spread over several tasks, at the price of more exchanges.
    """
    if long_series:
        names = ("ret_5d", "ret_20d", "vol_10d")
        fixed = in_parts(bars, keys, order, LOOK_BACK, lambda rows, part: fixed_indicators(rows, part, order))
        ranked = percentile_ranks(stored(fixed), keys, names)
        rows = ranked.withColumn("momentum", _momentum(*(F.col(f"pr_{x}") for x in names)))
        return exponential_means(rows.drop(*(f"pr_{x}" for x in names)), keys, order).drop(*EMA_COLUMNS[:-1])
    return macd(momentum(fixed_indicators(bars, keys, order), keys), keys, order, keep=("macd_diff",))


def complete_row(indicators: Sequence[str] = tuple(INDICATOR_COLUMNS)) -> Column:
    """Whether prices, volume and ``indicators`` are all known; other columns do not matter."""
    return reduce(and_, [F.col(c).isNotNull() for c in ("open", "high", "low", "close", "volume", *indicators)])


def engineer_features(bars: DataFrame, keys: Sequence[str] = KEYS, order: str = ORDER,
                      passthrough: Sequence[str] = (), long_series: bool = False,
                      partitions: int | None = None) -> DataFrame:
    """Indicators on the whole series, then only complete rows; ``long_series`` as in ``add_indicators``,
    ``partitions`` as in ``by_series``.

    A row is kept when open, high, low, close, volume and all eleven
    indicators are non-NULL; dividends, stock splits and capital gains never
    cause a drop. The 50-row mean sets the warm-up, so a series keeps at most
    its row count minus 49.
    """
    bar_cols = [c for c in BAR_COLUMNS if c not in keys and c not in ("date", order)]
    extra = [c for c in passthrough if c not in keys and c != order and c not in bar_cols]
    base = bars.select(*keys, order, *bar_cols, *extra)
    df = add_indicators(base if long_series else by_series(base, keys, partitions), keys, order, long_series)
    return df.where(complete_row()).select(*keys, order, *bar_cols, *extra, *INDICATOR_COLUMNS)
