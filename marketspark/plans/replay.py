"""Replay every scheduled run on exactly the bars it had.

Each (request, symbol) is its own series, keyed by ``(request_id, ticker)``:
the rows of the load the run itself downloaded, else those of the newest
earlier load of that ticker (its cache), else nothing. The newest earlier
load is found with an as-of window over the ticker's requests and loads in
time order, month by month, not by pairing every request with every load, so
the benchmark fund named in every request costs sorted passes, not a product.

All series are then analysed together by the same operators as the daily
job, with the series key ``(request_id, ticker)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.operators.anomalies import detect_anomalies
from marketspark.operators.indicators import engineer_features
from marketspark.operators.trends import trend_facts
from marketspark.functions.columns import round_half_up
from marketspark.sources.downloads import latest_versions, valid_download_rows
from marketspark.sources.universe import lookback_by_column, period_months_col, requested_symbols
from marketspark.schemas import LOADED_BAR_COLUMNS
from marketspark.session import shared_dir

SERIES = ("request_id", "ticker")
MIN_BARS = 50


def bars_per_load(downloads: DataFrame) -> DataFrame:
    """Valid rows of each load, one per (load_id, ticker, date), the usual winner rule."""
    rows = valid_download_rows(downloads)
    return latest_versions(rows, ["load_id", "ticker", "date"])


def load_catalog(downloads: DataFrame) -> DataFrame:
    """Which loads delivered valid rows of which ticker: one row per (ticker, load).

    A three-column distinct with a map-side partial aggregate, much smaller
    than the rows themselves.
    """
    return valid_download_rows(downloads).select("ticker", "load_id", "loaded_at").distinct()


def newest_earlier_load(wanted: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per wanted ``(request_id, ticker)``: the ticker's newest load finished before ``requested_at``.

    Loads and requests of a ticker are sorted together within each month, and
    a month without an earlier load of its own takes the newest of the months
    before. So a ticker in every request is spread over as many tasks as it
    has months.
    """
    load = F.struct(F.col("loaded_at").alias("at"), "load_id")
    events = wanted.select("ticker", F.col("requested_at").alias("at"), "request_id", F.lit(None).alias("load")) \
        .unionByName(catalog.where("loaded_at is not null").select(
            "ticker", F.col("loaded_at").alias("at"), F.lit(None).cast("bigint").alias("request_id"),
            load.alias("load"))) \
        .withColumn("month", F.date_trunc("month", "at"))
    # At the same instant requests come first: a load counts only when strictly earlier.
    so_far = Window.partitionBy("ticker", "month").orderBy("at", F.col("load").isNotNull(), "load.load_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    months_before = Window.partitionBy("ticker").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("ticker", "month").agg(F.max("load").alias("newest")) \
        .select("ticker", "month", F.max("newest").over(months_before).alias("carried"))
    found = events.withColumn("load", F.when(F.col("request_id").isNotNull(), F.max("load").over(so_far))) \
        .where("request_id is not null")
    return found.join(carried, ["ticker", "month"], "left").select(
        "request_id", "ticker", F.coalesce("load.load_id", "carried.load_id").alias("load_id"))


def chosen_loads(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per (request_id, ticker): the load the run analyses and its source.

    'live' when the run's own load (load_id = request_id) has rows for the
    ticker, else 'cached' with the ticker's newest load finished before the
    request, else 'failed'. ``catalog`` is ``load_catalog`` of the downloads.
    """
    wanted = requested_symbols(requests)
    meta = catalog
    own = wanted.join(meta.select("ticker", F.col("load_id").alias("request_id")),
                      ["ticker", "request_id"], "left_semi")
    own = own.select("request_id", "ticker", F.col("request_id").alias("load_id"),
                     F.lit("live").alias("source"))

    cached = newest_earlier_load(wanted.join(own, ["request_id", "ticker"], "left_anti"), meta)

    result = wanted.select("request_id", "ticker", "period").join(
        own.withColumnRenamed("load_id", "own_load").drop("source"),
        ["request_id", "ticker"], "left").join(
        cached.withColumnRenamed("load_id", "cache_load"), ["request_id", "ticker"], "left")
    return result.select(
        "request_id", "ticker", "period",
        F.coalesce("own_load", "cache_load").alias("load_id"),
        F.when(F.col("own_load").isNotNull(), F.lit("live"))
        .when(F.col("cache_load").isNotNull(), F.lit("cached"))
        .otherwise(F.lit("failed")).alias("source"))


def replay_series(requests: DataFrame, downloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Chosen loads per (request, ticker) and the bars of each such series, period-cut.

    The chosen-load table (one row per requested symbol) is checkpointed,
    since both the series and the final digest read it.
    """
    shared_dir(requests.sparkSession)
    chosen = chosen_loads(requests, load_catalog(downloads)).checkpoint()
    loads = bars_per_load(downloads)
    bars = loads.join(chosen.where(F.col("load_id").isNotNull())
                      .select("request_id", "ticker", "load_id", "period"),
                      ["load_id", "ticker"])
    cut = lookback_by_column(bars, period_months_col(F.col("period")), SERIES)
    cols = [c for c in LOADED_BAR_COLUMNS if c != "ticker"]
    return chosen, cut.select("request_id", "ticker", *cols)


def replay_scheduled_runs(requests: DataFrame, downloads: DataFrame) -> DataFrame:
    """The per-ticker digest each run reported, recomputed from what it downloaded.

    Series with fewer than 50 bars have NULL signal, regime, trend and flag
    count; ``tickers_processed`` counts a request's tickers with a signal.
    """
    chosen, series = replay_series(requests, downloads)
    counts = series.groupBy(*SERIES).agg(F.count(F.lit(1)).cast("bigint").alias("bars"))
    processed = detect_anomalies(engineer_features(series, keys=SERIES), keys=SERIES)
    flagged = F.coalesce(F.col("is_anomaly"), F.lit(False))
    facts = trend_facts(processed, SERIES, extra_aggs=[F.count_if(flagged).alias("flags")])
    digest = facts.select(
        *SERIES, "signal", "regime",
        round_half_up("annual_slope_pct", 2).alias("annual_slope_pct"),
        F.col("flags").cast("bigint").alias("anomaly_count")).checkpoint()  # read twice below
    out = chosen.select(*SERIES, "source").join(counts, list(SERIES), "left") \
        .join(digest, list(SERIES), "left")
    # Counted before joining, as one request may name any number of tickers.
    processed_tickers = digest.where("signal is not null").groupBy("request_id") \
        .agg(F.count(F.lit(1)).alias("tickers_processed"))
    return out.join(processed_tickers, "request_id", "left").select(
        *SERIES, "source",
        F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars"),
        "signal", "regime", "annual_slope_pct", "anomaly_count",
        F.coalesce("tickers_processed", F.lit(0)).cast("bigint").alias("tickers_processed"))
