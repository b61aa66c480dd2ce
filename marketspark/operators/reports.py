"""The eight reports over a run's processed rows and flat summary.

Top-k reports end in ``orderBy(...).limit(k)``, which Spark plans as a
per-partition top-k followed by a final merge (``TakeOrderedAndProject``), so
no stage sorts the whole table. ``ticker`` and ``date`` are added as final
sort keys wherever a limit could cut through a tie.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.columns import round_half_up


def _pct(c: str, places: int) -> Column:
    return round_half_up(F.col(c) * F.lit(100.0), places)


def top_anomalies(processed: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` flagged rows with the highest anomaly score across all tickers."""
    return (processed.where(F.col("is_anomaly"))
            .orderBy(F.col("anomaly_score").desc(), "ticker", "date")
            .limit(k)
            .select("ticker", "date", "anomaly_type",
                    _pct("ret_1d", 2).alias("daily_return_pct"),
                    round_half_up("vol_zscore", 2).alias("volume_zscore"),
                    round_half_up("rsi", 1).alias("rsi"),
                    round_half_up("anomaly_score", 4).alias("anomaly_score")))


def monthly_anomaly_counts(processed: DataFrame) -> DataFrame:
    """Flagged days, trading days and anomaly rate per ticker and calendar month."""
    flagged = F.coalesce(F.col("is_anomaly"), F.lit(False))
    agg = processed.groupBy("ticker", F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.count_if(flagged).cast("bigint").alias("anomaly_days"),
        F.count(F.lit(1)).cast("bigint").alias("total_trading_days"))
    return agg.select(
        "ticker", "month", "anomaly_days", "total_trading_days",
        round_half_up(F.col("anomaly_days").cast("double") * F.lit(100.0)
                      / F.col("total_trading_days"), 1).alias("anomaly_rate_pct"),
    ).orderBy("ticker", "month")


def anomaly_type_breakdown(processed: DataFrame) -> DataFrame:
    """Count, mean return and mean volume z-score per ticker and type over flagged rows."""
    agg = processed.where(F.col("is_anomaly")).groupBy("ticker", "anomaly_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("occurrences"),
        F.avg("ret_1d").alias("_ret"),
        F.avg("vol_zscore").alias("_z"))
    return agg.select(
        "ticker", "anomaly_type", "occurrences",
        _pct("_ret", 2).alias("avg_daily_return_pct"),
        round_half_up("_z", 2).alias("avg_volume_zscore"),
    ).orderBy("ticker", F.col("occurrences").desc(), "anomaly_type")


def signal_regime_distribution(summary_view: DataFrame) -> DataFrame:
    """Regime, signal, factors, trend, RSI and price per ticker, steepest trend first."""
    return summary_view.select(
        "ticker", "regime", "signal", "bullish_factors", "annual_slope_pct", "rsi",
        "current_price",
    ).orderBy(F.col("annual_slope_pct").desc_nulls_last(), "ticker")


def volatility_ranking(processed: DataFrame) -> DataFrame:
    """Tickers by average 10-day volatility, with peak volatility, mean RSI and flags."""
    flagged = F.coalesce(F.col("is_anomaly"), F.lit(False))
    agg = processed.groupBy("ticker").agg(
        F.avg("vol_10d").alias("_avg_vol"),
        F.max("vol_10d").alias("_max_vol"),
        F.avg("rsi").alias("_avg_rsi"),
        F.count_if(flagged).cast("bigint").alias("anomaly_count"),
        F.count(F.lit(1)).cast("bigint").alias("total_days"))
    return agg.select(
        "ticker",
        _pct("_avg_vol", 3).alias("avg_vol_10d_pct"),
        _pct("_max_vol", 3).alias("max_vol_10d_pct"),
        round_half_up("_avg_rsi", 1).alias("avg_rsi"),
        "anomaly_count", "total_days",
    ).orderBy(F.col("avg_vol_10d_pct").desc_nulls_last(), "ticker")


def momentum_leaders(features: DataFrame, k: int = 100, threshold: float = 0.70) -> DataFrame:
    """The ``k`` most recent rows with momentum above ``threshold``, across all tickers."""
    return (features.where(F.col("momentum") > threshold)
            .select("ticker", "date",
                    round_half_up("momentum", 3).alias("momentum_score"),
                    _pct("ret_5d", 2).alias("ret_5d_pct"),
                    _pct("ret_20d", 2).alias("ret_20d_pct"),
                    round_half_up("rsi", 1).alias("rsi"))
            .orderBy(F.col("date").desc(), F.col("momentum_score").desc(), "ticker")
            .limit(k))


def support_resistance(summary_view: DataFrame) -> DataFrame:
    """Where each price sits in its support-to-resistance range, highest first."""
    width = F.col("resistance") - F.col("support")
    position = F.when(width != 0, (F.col("current_price") - F.col("support")) * F.lit(100.0)
                      / width)
    return summary_view.select(
        "ticker", "current_price", "support", "resistance",
        round_half_up(position, 1).alias("position_in_range_pct"),
        "signal", "regime",
    ).orderBy(F.col("position_in_range_pct").desc_nulls_last(), "ticker")


def macd_crossovers(features: DataFrame, k: int = 200) -> DataFrame:
    """The ``k`` newest rows where ``macd_diff`` turns from negative to non-negative.

    The previous row is the previous trimmed row, so a ticker's first row is
    never a crossover.
    """
    prev = F.lag("macd_diff").over(Window.partitionBy("ticker").orderBy("date"))
    crossed = features.where(F.col("macd_diff").isNotNull()).withColumn("_prev", prev) \
        .where((F.col("_prev") < 0) & (F.col("macd_diff") >= 0))
    return (crossed.orderBy(F.col("date").desc(), "ticker")
            .limit(k)
            .select("ticker", "date",
                    round_half_up("macd_diff", 4).alias("macd_diff"),
                    round_half_up("rsi", 1).alias("rsi"),
                    _pct("ret_1d", 2).alias("daily_return_pct")))


# Reports by key: each takes the ``processed`` and ``summary`` views of a run.
REPORTS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "top_anomalies": lambda processed, summary: top_anomalies(processed),
    "monthly_anomaly_counts": lambda processed, summary: monthly_anomaly_counts(processed),
    "anomaly_type_breakdown": lambda processed, summary: anomaly_type_breakdown(processed),
    "signal_regime_distribution":
        lambda processed, summary: signal_regime_distribution(summary),
    "volatility_ranking": lambda processed, summary: volatility_ranking(processed),
    "momentum_leaders": lambda processed, summary: momentum_leaders(processed),
    "support_resistance": lambda processed, summary: support_resistance(summary),
    "macd_crossovers": lambda processed, summary: macd_crossovers(processed),
}


def named_report(key: str, processed: DataFrame, summary_view: DataFrame) -> DataFrame:
    """Run one report by its key; an unknown key raises ``ValueError`` naming the valid ones."""
    if key not in REPORTS:
        raise ValueError(f"unknown report {key!r}; valid reports: {', '.join(sorted(REPORTS))}")
    return REPORTS[key](processed, summary_view)
