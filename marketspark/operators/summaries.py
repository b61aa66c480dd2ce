"""Per-ticker summaries and dashboard tables over processed rows.

The nested summary is computed in a single aggregate per series: trend
statistics, flag counts, counts per anomaly type (a fixed set of four labels)
and the five most recent flagged dates all come from one ``groupBy`` that
reuses the window's partitioning, so building it needs no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.columns import round_half_up
from marketspark.operators.trends import FACTOR_NAMES, rounded_trend_columns, trend_facts
from marketspark.schemas import ANOMALY_TYPES
from marketspark.session import shared_dir

KEYS = ("ticker",)
ORDER = "date"

RECENT_FLAGS = 5
CHART_ROWS = 60


def anomaly_aggregates(order: str = ORDER, recent: int = RECENT_FLAGS) -> list[Column]:
    """Aggregate expressions for flag statistics over one series' processed rows.

    The recent-date list holds only flagged dates, at most 5% of a series
    whose length is bounded by the calendar, and is cut to ``recent``.
    """
    flagged = F.coalesce(F.col("is_anomaly"), F.lit(False))
    per_type = [F.count_if(flagged & (F.col("anomaly_type") == t)) for t in ANOMALY_TYPES]
    by_type = F.map_filter(
        F.map_from_arrays(F.array(*[F.lit(t) for t in ANOMALY_TYPES]), F.array(*per_type)),
        lambda _, v: v > 0)
    dates = F.array_sort(F.collect_list(F.when(flagged, F.col(order))))
    recent_dates = F.slice(dates, F.greatest(F.size(dates) - (recent - 1), F.lit(1)), recent)
    return [
        F.count_if(flagged).alias("total"),
        by_type.alias("by_type"),
        recent_dates.alias("recent_anomaly_dates"),
        F.min(order).alias("start_date"),
        F.max(order).alias("end_date"),
    ]


def summary_facts(processed: DataFrame, keys: Sequence[str] = KEYS,
                  order: str = ORDER) -> DataFrame:
    """Unrounded trend facts plus flag statistics, one row per series."""
    df = trend_facts(processed, keys, order, extra_aggs=anomaly_aggregates(order))
    return df.withColumn("pct_of_days", round_half_up(
        F.col("total").cast("double") * F.lit(100.0) / F.col("n").cast("double"), 1))


def summary_from_facts(facts: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    trend = F.struct(*rounded_trend_columns())
    anomalies = F.struct(
        F.col("total").cast("bigint").alias("total"),
        F.col("pct_of_days").alias("pct_of_days"),
        F.col("by_type").alias("by_type"),
        F.col("recent_anomaly_dates").alias("recent_anomaly_dates"),
    )
    date_range = F.struct(F.col("start_date").alias("start"), F.col("end_date").alias("end"))
    return facts.select(
        *keys, trend.alias("trend"), anomalies.alias("anomalies"),
        F.col("n").cast("bigint").alias("rows"), date_range.alias("date_range"))


def ticker_summary(processed: DataFrame, keys: Sequence[str] = KEYS,
                   order: str = ORDER) -> DataFrame:
    """The nested summary record per series: trend, anomalies, rows and date range."""
    return summary_from_facts(summary_facts(processed, keys, order), keys)


def flat_summary(summary: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The summary view the reports read: keys and the trend fields, flat."""
    return summary.select(*keys, "trend.*")


def anomaly_rate(processed: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Rows, flagged rows and their share in percent (one place) per series."""
    flagged = F.coalesce(F.col("is_anomaly"), F.lit(False))
    agg = processed.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                       F.count_if(flagged).alias("total"))
    return agg.select(
        *keys, F.col("rows").cast("bigint"), F.col("total").cast("bigint"),
        round_half_up(F.col("total").cast("double") * F.lit(100.0) / F.col("rows"), 1)
        .alias("pct_of_days"))


def anomaly_type_counts(processed: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Flagged rows per series and anomaly type; types without flags are absent."""
    return processed.where(F.col("is_anomaly")).groupBy(*keys, "anomaly_type") \
        .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))


def recent_anomaly_dates(processed: DataFrame, keys: Sequence[str] = KEYS,
                         order: str = ORDER, k: int = RECENT_FLAGS) -> DataFrame:
    """The last ``k`` flagged dates per series, oldest first; empty when none."""
    agg = processed.groupBy(*keys).agg(*anomaly_aggregates(order, k))
    return agg.select(*keys, "recent_anomaly_dates")


def date_coverage(processed: DataFrame, keys: Sequence[str] = KEYS,
                  order: str = ORDER) -> DataFrame:
    """Row count and first and last date per series."""
    return processed.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min(order).alias("start_date"), F.max(order).alias("end_date"))


def chart_window(processed: DataFrame, keys: Sequence[str] = KEYS, order: str = ORDER,
                 n: int = CHART_ROWS) -> DataFrame:
    """The last ``n`` rows per series, rounded for charting.

    A descending ``row_number`` filter is planned as a per-partition group
    limit, so only ``n`` rows per series reach the window operator.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    last = processed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return last.select(
        *keys, F.col(order).alias("date"),
        round_half_up("close", 2).alias("close"),
        round_half_up("ret_1d", 4).alias("ret1d"),
        round_half_up("rsi", 1).alias("rsi"),
        round_half_up("vol_10d", 4).alias("vol10d"),
        F.col("is_anomaly").alias("anomaly"),
        F.col("anomaly_type").alias("type"),
    )


def chart_series(chart: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Close only on flagged days, and volatility as a percentage (three places)."""
    return chart.select(
        *keys, "date", "close",
        F.when(F.col("anomaly"), F.col("close")).alias("anomaly_close"),
        round_half_up(F.col("vol10d") * F.lit(100.0), 3).alias("vol_pct"),
    )


def kpi_snapshot(summary: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Headline figures per series with an RSI zone judged on the rounded RSI."""
    rsi = F.col("trend.rsi")
    zone = (F.when(rsi > 70, F.lit("overbought"))
            .when(rsi < 30, F.lit("oversold"))
            .otherwise(F.lit("neutral")))
    return summary.select(
        *keys,
        F.col("trend.signal").alias("signal"),
        F.col("trend.bullish_factors").alias("bullish_factors"),
        F.col("trend.current_price").alias("current_price"),
        F.col("trend.regime").alias("regime"),
        F.col("trend.annual_slope_pct").alias("annual_slope_pct"),
        round_half_up("trend.r2", 3).alias("r2"),
        rsi.alias("rsi"),
        zone.alias("rsi_zone"),
        F.col("trend.support").alias("support"),
        F.col("trend.resistance").alias("resistance"),
        F.col("anomalies.total").alias("anomaly_total"),
        F.col("anomalies.pct_of_days").alias("pct_of_days"),
        F.col("rows"),
        F.col("date_range.start").alias("start_date"),
        F.col("date_range.end").alias("end_date"),
    )


def portfolio_overview(trends: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Price, annual trend, its direction (up when >= 0) and the signal."""
    slope = F.col("annual_slope_pct")
    direction = F.when(slope >= 0, F.lit("up")).when(slope < 0, F.lit("down"))
    return trends.select(*keys, "current_price", "annual_slope_pct",
                         direction.alias("direction"), "signal")


def recent_anomaly_events(processed: DataFrame, keys: Sequence[str] = KEYS,
                          order: str = ORDER, k: int = RECENT_FLAGS) -> DataFrame:
    """The ``k`` most recent flagged days per series, newest first (rank 1), each with
    its own anomaly type.

    These are exactly the dates of the summary's recent list; the type comes
    from the same processed row, so dates older than the chart window keep
    their real label. The rank filter is planned as a per-partition group
    limit.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    flagged = processed.where(F.col("is_anomaly"))
    ranked = flagged.withColumn("event_rank", F.row_number().over(w)) \
        .where(F.col("event_rank") <= k)
    return ranked.select(*keys, F.col("event_rank").cast("int"), F.col(order).alias("date"),
                         "anomaly_type")


def signal_factor_breakdown(facts: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One pass / fail row per series and bullish test; passes sum to the factor count."""
    return facts.select(*keys, *FACTOR_NAMES).unpivot(
        list(keys), FACTOR_NAMES, "factor", "passed")


def run_digest(summary: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Signal, regime, annual trend and flag count per series, with the series total.

    The summary (one row per series) is checkpointed, so that counting it for
    the total does not analyse every series again.
    """
    shared_dir(summary.sparkSession)
    summary = summary.checkpoint()
    total = summary.select(F.count(F.lit(1)).cast("bigint")).scalar()
    return summary.select(
        *keys,
        F.col("trend.signal").alias("signal"),
        F.col("trend.regime").alias("regime"),
        F.col("trend.annual_slope_pct").alias("annual_slope_pct"),
        F.col("anomalies.total").alias("anomaly_count"),
        total.alias("tickers_processed"),
    )
