"""The market analysis of the same tickers over several lookback periods, to compare their signals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.partitioning import by_series
from marketspark.operators.anomalies import detect_anomalies
from marketspark.operators.indicators import engineer_features
from marketspark.operators.trends import rounded_trend_columns, trend_facts
from marketspark.plans.daily import RunInputs, named, universe_series
from marketspark.schemas import BAR_COLUMNS
from marketspark.session import shared_dir
from marketspark.sources.universe import PERIOD_MONTHS, period_months

SERIES = ("ticker", "period")


def period_series(series: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Each bar once for every period, ending at its ticker's last bar, that holds it."""
    last = F.max("date").over(Window.partitionBy("ticker"))
    holding = F.array_compact(F.array(*[
        F.when(F.col("date") > F.add_months("_last", -period_months(p)), F.lit(p)) for p in periods]))
    return by_series(series, ["ticker"]).withColumn("_last", last) \
        .withColumn("period", F.explode(holding)).drop("_last")


def multi_period_run(requests: DataFrame, downloads: DataFrame, files: DataFrame,
                     tickers: Sequence[str] | None = None,
                     periods: Sequence[str] = tuple(PERIOD_MONTHS)) -> DataFrame:
    """Source, bar counts, trend record fields and flagged days per ticker and lookback period.

    ``tickers`` names the symbols instead of those in ``requests``. A period
    too short for any indicator row has NULL results, a ticker without bars is
    'failed', and an unknown period is an error that names it.
    """
    periods = list(dict.fromkeys(periods))
    for period in periods:
        period_months(period)
    shared_dir(downloads.sparkSession)
    universe, series = universe_series(RunInputs(named(requests, tickers), downloads, files))
    series = period_series(series, periods).checkpoint()  # counted and analysed below
    bars = series.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("bars"), F.max("source").alias("source"))
    processed = detect_anomalies(engineer_features(series.select(*BAR_COLUMNS, "period"), SERIES), SERIES)
    facts = trend_facts(processed, SERIES, extra_aggs=[F.count_if("is_anomaly").alias("anomaly_total")]) \
        .select(*SERIES, F.col("n").alias("rows"), *rounded_trend_columns(), "anomaly_total")
    wanted = universe.withColumn("period", F.explode(F.lit(periods)))
    return wanted.join(bars, list(SERIES), "left").join(facts, list(SERIES), "left").select(
        *SERIES, F.coalesce("source", F.lit("failed")).alias("source"),
        F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        "signal", "bullish_factors", "regime", "annual_slope_pct", "r2", "support", "resistance",
        "current_price", F.col("anomaly_total").cast("bigint"))
