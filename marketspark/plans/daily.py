"""The daily market job and its offline variant.

Plan shape of one run, every step a Spark job over all tickers at once:

1. resolve the universe from the run requests;
2. take each ticker's series from downloads or its cache file, and write it to
   the raw zone (partitioned by ticker);
3. cut the lookback of the checkpointed series, derive the indicators
   (one exchange by ticker, shared by the windows and the grouped maps) and
   flag unusual days; write the processed zone;
4. read the processed zone back and build the summary and chart documents.

Each stage reads what the previous stage stored, so a lost executor only
re-runs the current stage, and no stage recomputes the forest of another. A run
replaces its zones as a whole: tickers of earlier runs do not stay behind.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.operators.anomalies import detect_anomalies
from marketspark.operators.indicators import engineer_features
from marketspark.operators.summaries import chart_window, ticker_summary
from marketspark.schemas import BAR_COLUMNS
from marketspark.session import shared_dir
from marketspark.sinks.writers import (
    read_processed, read_summary_json, write_chart_json, write_processed, write_raw,
    write_summary_json, zone_manifest, zone_paths,
)
from marketspark.sources.downloads import normalize_bars
from marketspark.sources.universe import (
    DEFAULT_PERIOD, cached_bars, ingest_report, lookback_period, resolve_universe,
    source_fallback,
)


class NoTickerLoaded(RuntimeError):
    """Raised when none of the requested tickers has any bar in any source."""


@dataclass
class RunInputs:
    requests: DataFrame
    downloads: DataFrame
    files: DataFrame


def universe_series(inputs: RunInputs, prefer: str = "live") -> tuple[DataFrame, DataFrame]:
    """The universe and each universe ticker's whole series with its ``source``.

    The universe filter is applied to the raw inputs, before any shuffle.
    """
    universe = resolve_universe(inputs.requests)
    downloads = inputs.downloads.join(
        universe.withColumnRenamed("ticker", "_t"),
        F.upper(F.trim(inputs.downloads["ticker"])) == F.col("_t"), "left_semi")
    live = normalize_bars(downloads)
    cached = cached_bars(inputs.files, universe)
    return universe, source_fallback(live, cached, prefer=prefer)


def analyse(series: DataFrame, period: str | None = DEFAULT_PERIOD) -> DataFrame:
    """Lookback cut, indicators and anomaly labels for every series."""
    cut = lookback_period(series, period)
    return detect_anomalies(engineer_features(cut))


def market_run(spark: SparkSession, inputs: RunInputs, root: str, prefer: str = "live",
               write_chart: bool = True, period: str | None = DEFAULT_PERIOD) -> DataFrame:
    """Run the market job and write its zones under ``root``; returns the summary.

    ``prefer`` chooses the source tried first ('live' downloads, or 'cached'
    files for the offline run). Fails with ``NoTickerLoaded`` when no
    requested ticker has a bar.
    """
    shared_dir(spark)
    paths = zone_paths(root)
    universe, series = universe_series(inputs, prefer)
    series = series.checkpoint()
    ingest_report(universe, series).write.mode("overwrite").parquet(paths["ingest"])
    if series.isEmpty():
        raise NoTickerLoaded("no requested ticker has bars in any source")
    write_raw(series, paths["raw"], replace_all=True)

    write_processed(analyse(series.select(*BAR_COLUMNS), period), paths["processed"],
                    replace_all=True)

    stored = read_processed(spark, paths["processed"])
    write_summary_json(ticker_summary(stored), paths["summary"])
    if write_chart:
        write_chart_json(chart_window(stored), paths["chart"])
    return read_summary_json(spark, paths["summary"])


def named(requests: DataFrame, tickers: Sequence[str] | None) -> DataFrame:
    """``requests``, or a single one for ``tickers`` when they are given."""
    if tickers is None:
        return requests
    return requests.sparkSession.createDataFrame([(list(tickers),)], "symbols array<string>")


def daily_market_run(spark: SparkSession, requests: DataFrame, downloads: DataFrame,
                     files: DataFrame, root: str, period: str | None = DEFAULT_PERIOD,
                     tickers: Sequence[str] | None = None) -> DataFrame:
    """The daily job: live downloads first, cached files as fallback, all four zones.

    ``tickers`` names the symbols to analyse instead of those in ``requests``.
    """
    return market_run(spark, RunInputs(named(requests, tickers), downloads, files), root,
                      prefer="live", period=period)


def offline_csv_run(spark: SparkSession, requests: DataFrame, downloads: DataFrame,
                    files: DataFrame, root: str, period: str | None = DEFAULT_PERIOD,
                    tickers: Sequence[str] | None = None) -> DataFrame:
    """The offline job: cached files first, downloads as fallback, no chart output."""
    return market_run(spark, RunInputs(named(requests, tickers), downloads, files), root,
                      prefer="cached", write_chart=False, period=period)


def ingest_of_run(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(zone_paths(root)["ingest"])


def publish_zones(spark: SparkSession, requests: DataFrame, downloads: DataFrame,
                  files: DataFrame, root: str) -> DataFrame:
    """Run the daily job under ``root`` and return the manifest of its zones."""
    daily_market_run(spark, requests, downloads, files, root)
    return zone_manifest(spark, root)


def processed_of_run(spark: SparkSession, root: str) -> DataFrame:
    return read_processed(spark, zone_paths(root)["processed"])
