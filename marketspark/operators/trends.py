"""Per-series trend, latest readings, regime and trade signal.

Everything here comes from one window pass (row position, series length and
the 50-row mean of trimmed closes) followed by one ``groupBy`` aggregate. The
window partitions by the series keys, so the aggregate reuses its partitioning
and adds no exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.columns import full, round_half_up, safe_div, true_or_false

KEYS = ("ticker",)
ORDER = "date"

TRADING_DAYS = 252          # annualisation factor, whatever the bar interval
RANGE_ROWS = 252            # rows in the support / resistance range
RANGE_MIN_ROWS = 20         # fewer trimmed rows leave the range undefined
REGIME_BAND = 0.05          # ret_20d beyond +-5% is a bull or bear market

FACTOR_NAMES = [
    "rsi_below_70", "macd_positive", "momentum_above_055",
    "trend_positive", "regime_bull", "above_sma50",
]


def trend_inputs(features: DataFrame, keys: Sequence[str] = KEYS,
                 order: str = ORDER) -> DataFrame:
    """Adds ``pos`` (0-based row position), ``n_rows`` and ``sma50_trimmed``."""
    w = Window.partitionBy(*keys).orderBy(order)
    return features.withColumns({
        "pos": (F.row_number().over(w) - 1).cast("double"),
        "n_rows": F.count(F.lit(1)).over(Window.partitionBy(*keys)),
        "sma50_trimmed": full(F.avg, "close", 50, keys, order),
    })


def _latest(order: str) -> Column:
    return F.max_by(F.struct(
        F.col(order).alias("date"),
        F.col("close").alias("current_price"),
        "ret_20d", "rsi", "macd_diff", "momentum",
        F.col("sma50_trimmed").alias("sma50"),
    ), F.col(order))


def trend_aggregates(features: DataFrame, keys: Sequence[str] = KEYS,
                     order: str = ORDER, extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per series: n, slope, r2, support, resistance and the latest readings.

    Unrounded. The slope of a single row is 0 and its r2 NULL; a flat series
    has slope 0 and r2 1. ``extra_aggs`` are computed in the same aggregate.
    """
    return measured_trends(trend_inputs(features, keys, order), keys, order, extra_aggs)


def measured_trends(df: DataFrame, keys: Sequence[str] = KEYS, order: str = ORDER,
                    extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """``trend_aggregates`` of rows that already have the columns of ``trend_inputs``."""
    in_range = F.col("pos") >= F.col("n_rows") - F.lit(RANGE_ROWS)
    enough = F.count(F.lit(1)) >= RANGE_MIN_ROWS
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.regr_slope("close", "pos"), F.lit(0.0)).alias("slope"),
        F.regr_r2("close", "pos").alias("r2"),
        F.when(enough, F.min(F.when(in_range, F.col("close")))).alias("support"),
        F.when(enough, F.max(F.when(in_range, F.col("close")))).alias("resistance"),
        _latest(order).alias("latest"),
        *extra_aggs,
    )
    extra = [c for c in agg.columns if c not in (*keys, "n", "slope", "r2", "support",
                                                  "resistance", "latest")]
    return agg.select(*keys, "n", "slope", "r2", "support", "resistance", "latest.*", *extra)


def annualized_slope_expr() -> Column:
    """``slope * 252 / current_price * 100``; NULL for a zero price."""
    return safe_div(F.col("slope") * F.lit(float(TRADING_DAYS)), F.col("current_price")) \
        * F.lit(100.0)


def regime_expr(ret_20d: Column | None = None) -> Column:
    r = F.col("ret_20d") if ret_20d is None else ret_20d
    return (F.when(r > REGIME_BAND, F.lit("BULL"))
            .when(r < -REGIME_BAND, F.lit("BEAR"))
            .otherwise(F.lit("SIDEWAYS")))


def factor_exprs() -> dict[str, Column]:
    """The six bullish tests on unrounded values; a test on NULL is false."""
    return {
        "rsi_below_70": true_or_false(F.col("rsi") < 70),
        "macd_positive": true_or_false(F.col("macd_diff") > 0),
        "momentum_above_055": true_or_false(F.col("momentum") > 0.55),
        "trend_positive": true_or_false(F.col("annual_slope_pct") > 0),
        "regime_bull": true_or_false(F.col("regime") == "BULL"),
        "above_sma50": true_or_false(F.col("current_price") > F.col("sma50")),
    }


def signal_expr() -> Column:
    f = F.col("bullish_factors")
    return (F.when(f >= 4, F.lit("BUY"))
            .when(f <= 2, F.lit("SELL"))
            .otherwise(F.lit("HOLD")))


def trend_facts(features: DataFrame, keys: Sequence[str] = KEYS,
                order: str = ORDER, extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Unrounded trend record per series, with each bullish test as a column."""
    return judged_trends(trend_aggregates(features, keys, order, extra_aggs))


def judged_trends(measured: DataFrame) -> DataFrame:
    """Adds annual slope, regime, the bullish tests, their count and the signal to measured trends."""
    df = measured.withColumn("annual_slope_pct", annualized_slope_expr()) \
        .withColumn("regime", regime_expr())
    df = df.withColumns(factor_exprs())
    count = sum((F.col(c).cast("bigint") for c in FACTOR_NAMES[1:]),
                F.col(FACTOR_NAMES[0]).cast("bigint"))
    return df.withColumn("bullish_factors", count).withColumn("signal", signal_expr())


def rounded_trend_columns() -> list[Column]:
    """The eleven fields of the trend record with their published rounding."""
    return [
        round_half_up("annual_slope_pct", 2).alias("annual_slope_pct"),
        round_half_up("r2", 4).alias("r2"),
        F.col("regime"),
        round_half_up("support", 2).alias("support"),
        round_half_up("resistance", 2).alias("resistance"),
        round_half_up("current_price", 2).alias("current_price"),
        round_half_up("rsi", 1).alias("rsi"),
        round_half_up("macd_diff", 4).alias("macd_diff"),
        round_half_up("momentum", 3).alias("momentum_score"),
        F.col("signal"),
        F.col("bullish_factors").cast("bigint").alias("bullish_factors"),
    ]


def analyze_trends(features: DataFrame, keys: Sequence[str] = KEYS,
                   order: str = ORDER) -> DataFrame:
    """The eleven-field trend record per series (the flat summary the reports read)."""
    return trend_facts(features, keys, order).select(*keys, *rounded_trend_columns())


def linear_trend(features: DataFrame, keys: Sequence[str] = KEYS,
                 order: str = ORDER) -> DataFrame:
    return trend_aggregates(features, keys, order).select(*keys, "n", "slope", "r2")


def latest_snapshot(features: DataFrame, keys: Sequence[str] = KEYS,
                    order: str = ORDER) -> DataFrame:
    return trend_aggregates(features, keys, order).select(
        *keys, "date", "current_price", "ret_20d", "rsi", "macd_diff", "momentum", "sma50")


def annualized_slope(features: DataFrame, keys: Sequence[str] = KEYS,
                     order: str = ORDER) -> DataFrame:
    return trend_facts(features, keys, order).select(*keys, "annual_slope_pct")


def market_regime(features: DataFrame, keys: Sequence[str] = KEYS,
                  order: str = ORDER) -> DataFrame:
    return trend_facts(features, keys, order).select(*keys, "ret_20d", "regime")


def support_resistance_levels(features: DataFrame, keys: Sequence[str] = KEYS,
                              order: str = ORDER) -> DataFrame:
    return trend_aggregates(features, keys, order).select(*keys, "support", "resistance")


def bullish_factors(features: DataFrame, keys: Sequence[str] = KEYS,
                    order: str = ORDER) -> DataFrame:
    return trend_facts(features, keys, order).select(
        *keys, *FACTOR_NAMES, F.col("bullish_factors").cast("bigint"))


def trade_signal(features: DataFrame, keys: Sequence[str] = KEYS,
                 order: str = ORDER) -> DataFrame:
    return trend_facts(features, keys, order).select(
        *keys, F.col("bullish_factors").cast("bigint"), "signal")
