"""Reload a run's saved outputs as named tables.

The summary may be JSON lines (one object per ticker, as this engine writes
it) or a single JSON object keyed by ticker (an older layout). Both are read
with explicit schemas, so a numeric-looking ticker stays a string.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketspark.functions.columns import round_half_up
from marketspark.operators.summaries import flat_summary, kpi_snapshot
from marketspark.schemas import CHART_DOCUMENT_SCHEMA, SUMMARY_SCHEMA
from marketspark.sinks.writers import read_chart_json, read_processed, read_summary_json

# The value of one ticker in the keyed layout: the summary without its ticker.
_KEYED_VALUE = T.StructType([f for f in SUMMARY_SCHEMA.fields if f.name != "ticker"])


class MissingOutput(FileNotFoundError):
    """A run output that should exist does not."""


def is_keyed(spark: SparkSession, path: str) -> bool:
    """Whether an output is one JSON object keyed by ticker, not JSON lines with a ``ticker`` each."""
    first = spark.read.text(path).where(F.trim("value") != "") \
        .select(F.get_json_object("value", "$.ticker").isNull().alias("keyed")).first()
    return first is not None and first["keyed"]


def read_keyed(spark: SparkSession, path: str, value: T.DataType) -> DataFrame:
    """``ticker`` and its ``value`` of an object keyed by ticker, which can only be read whole."""
    return spark.read.text(path, wholetext=True).select(F.explode(F.from_json(
        "value", T.MapType(T.StringType(), value), {"dateFormat": "yyyy-MM-dd"})).alias("ticker", "value"))


def read_summary_any(spark: SparkSession, path: str) -> DataFrame:
    """Summary rows from JSON lines or from objects keyed by ticker."""
    if not is_keyed(spark, path):
        return read_summary_json(spark, path)
    return read_keyed(spark, path, _KEYED_VALUE).select("ticker", "value.*").select(*SUMMARY_SCHEMA.names)


def read_chart_any(spark: SparkSession, path: str) -> DataFrame:
    """Chart documents from JSON lines or from objects that map a ticker to its rows."""
    if not is_keyed(spark, path):
        return read_chart_json(spark, path)
    return read_keyed(spark, path, CHART_DOCUMENT_SCHEMA["rows"].dataType).withColumnRenamed("value", "rows")


def _load(what: str, path: str, reader):
    try:
        df = reader()
        df.schema  # resolves the path now, so a missing output fails here
        return df
    except AnalysisException as exc:
        raise MissingOutput(f"missing output '{what}' at {path}") from exc


def read_results(spark: SparkSession, processed_path: str, summary_path: str) -> DataFrame:
    """Register ``processed`` and ``summary`` as temporary views; return the flat summary view.

    A missing output raises ``MissingOutput`` naming it.
    """
    processed = _load("processed", processed_path, lambda: read_processed(spark, processed_path))
    summary = _load("summary", summary_path, lambda: read_summary_any(spark, summary_path))
    processed.createOrReplaceTempView("processed")
    summary.createOrReplaceTempView("summary")
    return flat_summary(summary)


def dashboard_rebuild(spark: SparkSession, summary_path: str, chart_path: str) -> DataFrame:
    """Every ticker's dashboard data from a run's saved summary and chart alone.

    Headline figures, one array per chart line (``anomaly_closes`` only on
    flagged days) and the recent flagged days, newest first, with their type;
    a day older than the chart is 'multivariate'. A missing output raises
    ``MissingOutput`` naming it.
    """
    summary = _load("summary", summary_path, lambda: read_summary_any(spark, summary_path))
    chart = _load("chart", chart_path, lambda: read_chart_any(spark, chart_path))
    headline = kpi_snapshot(summary).select(
        "ticker", "signal", "bullish_factors", "current_price", "regime", "annual_slope_pct", "rsi", "rsi_zone")
    flagged = summary.select("ticker", F.reverse(F.array_sort(
        F.coalesce("anomalies.recent_anomaly_dates", F.array().cast("array<date>")))).alias("flagged"))
    # Rows are structs that start with their date, so they sort by it.
    rows = chart.select("ticker", F.array_sort("rows").alias("rows"))
    joined = headline.join(flagged, "ticker").join(rows, "ticker", "left").withColumn(
        "rows", F.coalesce("rows", F.array().cast(CHART_DOCUMENT_SCHEMA["rows"].dataType)))

    def event(day):
        own = F.filter("rows", lambda r: r["date"] == day)
        return F.struct(day.alias("date"), F.coalesce(
            F.get(own, F.lit(0))["type"], F.lit("multivariate")).alias("type"))

    return joined.select(
        *headline.columns,
        F.col("rows.date").alias("dates"), F.col("rows.close").alias("closes"),
        F.transform("rows", lambda r: F.when(r["anomaly"], r["close"])).alias("anomaly_closes"),
        F.col("rows.rsi").alias("rsis"),
        F.transform("rows", lambda r: round_half_up(r["vol10d"] * F.lit(100.0), 3)).alias("vol_pcts"),
        F.transform("flagged", event).alias("events"))
