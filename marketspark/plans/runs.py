"""Ready-made runs over a data folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds the input tables as ``<root>/<name>.parquet`` (run_requests,
bar_downloads, bar_files, trades). Runs that write outputs put them in a new
folder under the session's shared checkpoint folder. Every run reads the
whole input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketspark.operators import anomalies as an
from marketspark.operators import history
from marketspark.operators import indicators as ind
from marketspark.operators import market
from marketspark.operators import reports as rep
from marketspark.operators import summaries as summ
from marketspark.operators import trends as tr
from marketspark.operators.long_series import exponential_means
from marketspark.plans.daily import daily_market_run, offline_csv_run, publish_zones
from marketspark.plans.hourly import hourly_chart_window, hourly_market_run, intraday_market_run
from marketspark.plans.periods import multi_period_run
from marketspark.plans.replay import replay_scheduled_runs
from marketspark.session import scratch_path, stored
from marketspark.sinks import writers
from marketspark.sources.csv_files import scan_bars_csv
from marketspark.sources.downloads import bar_revision_report, merge_bar_loads, normalize_bars
from marketspark.sources.gaps import bar_gaps
from marketspark.sources.quarantine import quarantine_bad_bars
from marketspark.sources.results import dashboard_rebuild, read_results
from marketspark.sources.tables import read_table
from marketspark.sources.trades import resample_bars, trade_quality_report
from marketspark.sources import universe as uni

# The fund that every scheduled request names, which tickers are compared with.
BENCHMARK = "XQZVF"


def _downloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bar_downloads")


def _bars(spark: SparkSession, root: str) -> DataFrame:
    return normalize_bars(_downloads(spark, root))


def _features(spark: SparkSession, root: str) -> DataFrame:
    return ind.engineer_features(_bars(spark, root))


def _processed(spark: SparkSession, root: str) -> DataFrame:
    return an.detect_anomalies(_features(spark, root))


def _fallback(spark: SparkSession, root: str) -> DataFrame:
    live = _bars(spark, root)
    cached = uni.cached_bars(read_table(spark, root, "bar_files"))
    return uni.source_fallback(live, cached)


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, root, "run_requests"), _downloads(spark, root),
            read_table(spark, root, "bar_files"))


# --- sources ---------------------------------------------------------------

def run_normalize_bars(spark: SparkSession, root: str) -> DataFrame:
    return _bars(spark, root)


def run_scan_bars_csv(spark: SparkSession, root: str) -> DataFrame:
    return scan_bars_csv(read_table(spark, root, "bar_files"))


def run_quarantine_bad_bars(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_bad_bars(_downloads(spark, root), read_table(spark, root, "bar_files"))


def run_select_universe(spark: SparkSession, root: str) -> DataFrame:
    universe = uni.resolve_universe(read_table(spark, root, "run_requests"))
    return uni.select_universe(_bars(spark, root), universe)


def run_lookback_period(spark: SparkSession, root: str) -> DataFrame:
    return uni.lookback_period(_bars(spark, root), "1y")


def run_resample_bars(spark: SparkSession, root: str) -> DataFrame:
    return resample_bars(read_table(spark, root, "trades"), "1d")


def run_trade_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return trade_quality_report(read_table(spark, root, "trades"))


def run_source_fallback(spark: SparkSession, root: str) -> DataFrame:
    return _fallback(spark, root)


def run_ingest_report(spark: SparkSession, root: str) -> DataFrame:
    requests, downloads, files = _inputs(spark, root)
    universe = uni.resolve_universe(requests)
    live = uni.select_universe(normalize_bars(downloads), universe)
    cached = uni.cached_bars(files, universe)
    return uni.ingest_report(universe, uni.source_fallback(live, cached))


def run_merge_bar_loads(spark: SparkSession, root: str) -> DataFrame:
    return merge_bar_loads(spark, _downloads(spark, root), scratch_path(spark, "current-bars"))


def run_bar_revision_report(spark: SparkSession, root: str) -> DataFrame:
    return bar_revision_report(_downloads(spark, root))


def run_bar_gaps(spark: SparkSession, root: str) -> DataFrame:
    return bar_gaps(_bars(spark, root))


# --- indicators ------------------------------------------------------------

def _indicator(spark: SparkSession, root: str, fn, columns: list[str]) -> DataFrame:
    return fn(_bars(spark, root)).select("ticker", "date", *columns)


def run_returns(spark: SparkSession, root: str) -> DataFrame:
    return _indicator(spark, root, ind.returns, ["ret_1d", "ret_5d", "ret_20d"])


def run_rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    return _indicator(spark, root, lambda b: ind.rolling_volatility(ind.returns(b)),
                      ["vol_10d", "vol_30d"])


def run_volume_zscore(spark: SparkSession, root: str) -> DataFrame:
    return _indicator(spark, root, ind.volume_zscore, ["vol_zscore"])


def run_rsi(spark: SparkSession, root: str) -> DataFrame:
    return _indicator(spark, root, ind.rsi, ["rsi"])


def run_sma(spark: SparkSession, root: str) -> DataFrame:
    return _indicator(spark, root, ind.sma, ["sma_20", "sma_50"])


def run_bollinger_width(spark: SparkSession, root: str) -> DataFrame:
    return _indicator(spark, root, ind.bollinger_width, ["bb_width"])


def run_ema(spark: SparkSession, root: str) -> DataFrame:
    bars = _bars(spark, root).select("ticker", "date", "close")
    return ind.ema(bars).select("ticker", "date", "ema_12", "ema_26")


def run_macd(spark: SparkSession, root: str) -> DataFrame:
    bars = _bars(spark, root).select("ticker", "date", "close")
    return exponential_means(bars, ind.KEYS, ind.ORDER).select("ticker", "date", "macd_line", "macd_signal", "macd_diff")


def run_price_vs_sma(spark: SparkSession, root: str) -> DataFrame:
    return _indicator(spark, root, ind.price_vs_sma, ["price_vs_sma50"])


def run_percentile_rank(spark: SparkSession, root: str) -> DataFrame:
    rows = stored(_indicator(spark, root, lambda b: ind.rolling_volatility(ind.returns(b)),
                             ["ret_5d", "ret_20d", "vol_10d"]))
    return ind.percentile_rank(rows).select("ticker", "date", "pr_ret_5d", "pr_ret_20d", "pr_vol_10d")


def run_momentum(spark: SparkSession, root: str) -> DataFrame:
    return _indicator(spark, root,
                      lambda b: ind.momentum(ind.rolling_volatility(ind.returns(b))),
                      ["momentum"])


def run_engineer_features(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root)


# --- anomalies -------------------------------------------------------------

def run_standardize_features(spark: SparkSession, root: str) -> DataFrame:
    return an.standardize_features(_features(spark, root)).select(
        "ticker", "date", *an.Z_COLUMNS)


def run_isolation_forest_fit(spark: SparkSession, root: str) -> DataFrame:
    z = stored(an.standardize_features(_features(spark, root)).select("ticker", "date", *an.Z_COLUMNS))
    return an.isolation_forest_fit(z, nodes=False).select(
        "ticker", "tree", "sample_size", "depth_limit", "leaves", "max_depth", "leaf_rows")


def run_isolation_forest_score(spark: SparkSession, root: str) -> DataFrame:
    z = stored(an.standardize_features(_features(spark, root)).select("ticker", "date", *an.Z_COLUMNS))
    return an.isolation_forest_score(z, an.isolation_forest_fit(z)).select(
        "ticker", "date", "raw_score")


def run_flag_anomalies(spark: SparkSession, root: str) -> DataFrame:
    z = an.standardize_features(_features(spark, root)).select("ticker", "date", *an.Z_COLUMNS)
    return an.flag_anomalies(stored(an.fit_and_score(z))).select(
        "ticker", "date", "anomaly_score", "is_anomaly")


def run_classify_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return _processed(spark, root).select("ticker", "date", "is_anomaly", "anomaly_type")


def run_detect_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return _processed(spark, root)


def run_walk_forward_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return an.walk_forward_anomalies(_features(spark, root))


# --- trends ----------------------------------------------------------------

def run_linear_trend(spark: SparkSession, root: str) -> DataFrame:
    return tr.linear_trend(_features(spark, root))


def run_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return tr.latest_snapshot(_features(spark, root))


def run_annualized_slope(spark: SparkSession, root: str) -> DataFrame:
    return tr.annualized_slope(_features(spark, root))


def run_market_regime(spark: SparkSession, root: str) -> DataFrame:
    return tr.market_regime(_features(spark, root))


def run_support_resistance_levels(spark: SparkSession, root: str) -> DataFrame:
    return tr.support_resistance_levels(_features(spark, root))


def run_bullish_factors(spark: SparkSession, root: str) -> DataFrame:
    return tr.bullish_factors(_features(spark, root))


def run_trade_signal(spark: SparkSession, root: str) -> DataFrame:
    return tr.trade_signal(_features(spark, root))


def run_analyze_trends(spark: SparkSession, root: str) -> DataFrame:
    return tr.analyze_trends(_features(spark, root))


def run_signal_history(spark: SparkSession, root: str) -> DataFrame:
    return history.signal_history(_bars(spark, root))


def run_signal_backtest(spark: SparkSession, root: str) -> DataFrame:
    return history.signal_backtest(_bars(spark, root))


# --- the whole market ------------------------------------------------------

def run_benchmark_comparison(spark: SparkSession, root: str) -> DataFrame:
    return market.benchmark_comparison(_bars(spark, root), BENCHMARK)


def run_market_breadth(spark: SparkSession, root: str) -> DataFrame:
    return market.market_breadth(_processed(spark, root))


# --- summaries and dashboard tables ----------------------------------------

def run_anomaly_rate(spark: SparkSession, root: str) -> DataFrame:
    return summ.anomaly_rate(_processed(spark, root))


def run_anomaly_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return summ.anomaly_type_counts(_processed(spark, root))


def run_recent_anomaly_dates(spark: SparkSession, root: str) -> DataFrame:
    return summ.recent_anomaly_dates(_processed(spark, root))


def run_date_coverage(spark: SparkSession, root: str) -> DataFrame:
    return summ.date_coverage(_features(spark, root))


def run_ticker_summary(spark: SparkSession, root: str) -> DataFrame:
    return summ.ticker_summary(_processed(spark, root))


def run_chart_window(spark: SparkSession, root: str) -> DataFrame:
    return summ.chart_window(_processed(spark, root))


def run_chart_series(spark: SparkSession, root: str) -> DataFrame:
    return summ.chart_series(summ.chart_window(_processed(spark, root)))


def run_kpi_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return summ.kpi_snapshot(summ.ticker_summary(_processed(spark, root)))


def run_portfolio_overview(spark: SparkSession, root: str) -> DataFrame:
    return summ.portfolio_overview(tr.analyze_trends(_features(spark, root)))


def run_recent_anomaly_events(spark: SparkSession, root: str) -> DataFrame:
    return summ.recent_anomaly_events(_processed(spark, root))


def run_signal_factor_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return summ.signal_factor_breakdown(tr.trend_facts(_features(spark, root)))


def run_run_digest(spark: SparkSession, root: str) -> DataFrame:
    return summ.run_digest(summ.ticker_summary(_processed(spark, root)))


# --- reports ---------------------------------------------------------------

def run_top_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return rep.top_anomalies(_processed(spark, root))


def run_monthly_anomaly_counts(spark: SparkSession, root: str) -> DataFrame:
    return rep.monthly_anomaly_counts(_processed(spark, root))


def run_anomaly_type_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return rep.anomaly_type_breakdown(_processed(spark, root))


def run_signal_regime_distribution(spark: SparkSession, root: str) -> DataFrame:
    return rep.signal_regime_distribution(tr.analyze_trends(_features(spark, root)))


def run_volatility_ranking(spark: SparkSession, root: str) -> DataFrame:
    return rep.volatility_ranking(_processed(spark, root))


def run_momentum_leaders(spark: SparkSession, root: str) -> DataFrame:
    return rep.momentum_leaders(_features(spark, root))


def run_support_resistance(spark: SparkSession, root: str) -> DataFrame:
    return rep.support_resistance(tr.analyze_trends(_features(spark, root)))


def run_macd_crossovers(spark: SparkSession, root: str) -> DataFrame:
    return rep.macd_crossovers(_features(spark, root))


# --- sinks -----------------------------------------------------------------

def run_write_raw(spark: SparkSession, root: str) -> DataFrame:
    path = scratch_path(spark, "raw")
    writers.write_raw(_fallback(spark, root), path)
    return writers.read_raw(spark, path)


def run_write_processed(spark: SparkSession, root: str) -> DataFrame:
    path = scratch_path(spark, "processed")
    writers.write_processed(_processed(spark, root), path)
    return writers.read_processed(spark, path)


def run_write_summary_json(spark: SparkSession, root: str) -> DataFrame:
    path = scratch_path(spark, "summary")
    writers.write_summary_json(summ.ticker_summary(_processed(spark, root)), path)
    return writers.read_summary_json(spark, path)


def run_write_chart_json(spark: SparkSession, root: str) -> DataFrame:
    path = scratch_path(spark, "chart")
    writers.write_chart_json(summ.chart_window(_processed(spark, root)), path)
    return writers.read_chart_json(spark, path)


# --- jobs ------------------------------------------------------------------

def run_daily_market_run(spark: SparkSession, root: str) -> DataFrame:
    return daily_market_run(spark, *_inputs(spark, root), scratch_path(spark, "daily"))


def run_offline_csv_run(spark: SparkSession, root: str) -> DataFrame:
    return offline_csv_run(spark, *_inputs(spark, root), scratch_path(spark, "offline"))


def run_publish_zones(spark: SparkSession, root: str) -> DataFrame:
    return publish_zones(spark, *_inputs(spark, root), scratch_path(spark, "zones"))


def run_read_results(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "daily")
    daily_market_run(spark, *_inputs(spark, root), out)
    paths = writers.zone_paths(out)
    return read_results(spark, paths["processed"], paths["summary"])


def run_named_report(spark: SparkSession, root: str, key: str = "top_anomalies") -> DataFrame:
    out = scratch_path(spark, "daily")
    daily_market_run(spark, *_inputs(spark, root), out)
    paths = writers.zone_paths(out)
    view = read_results(spark, paths["processed"], paths["summary"])
    return rep.named_report(key, spark.table("processed"), view)


def run_dashboard_rebuild(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "daily")
    daily_market_run(spark, *_inputs(spark, root), out)
    paths = writers.zone_paths(out)
    return dashboard_rebuild(spark, paths["summary"], paths["chart"])


def run_multi_period_run(spark: SparkSession, root: str) -> DataFrame:
    return multi_period_run(*_inputs(spark, root))


def run_replay_scheduled_runs(spark: SparkSession, root: str) -> DataFrame:
    return replay_scheduled_runs(read_table(spark, root, "run_requests"), _downloads(spark, root))


def run_hourly_market_run(spark: SparkSession, root: str) -> DataFrame:
    return hourly_market_run(read_table(spark, root, "trades"))


def run_intraday_market_run(spark: SparkSession, root: str) -> DataFrame:
    return intraday_market_run(read_table(spark, root, "trades"))


def run_hourly_chart_window(spark: SparkSession, root: str) -> DataFrame:
    return hourly_chart_window(read_table(spark, root, "trades"))
