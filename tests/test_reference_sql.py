"""Each query with a plain-SQL statement of its result matches it, run in DuckDB."""

from __future__ import annotations

import pytest

from compare import compare, duckdb_connection
from builders import data_dir
from marketspark.operators import reference_sql as O
from marketspark.plans import runs
from marketspark.sources import reference_sql as S

CASES = {
    "normalize_bars": (S.NORMALIZE_BARS_SQL, ["ticker", "date"]),
    "select_universe": (S.SELECT_UNIVERSE_SQL, ["ticker", "date"]),
    "lookback_period": (S.LOOKBACK_PERIOD_SQL, ["ticker", "date"]),
    "resample_bars": (S.RESAMPLE_BARS_SQL, ["ticker", "bar_start"]),
    "trade_quality_report": (S.TRADE_QUALITY_REPORT_SQL, ["ticker", "day"]),
    "scan_bars_csv": (S.SCAN_BARS_CSV_SQL, ["path", "line"]),
    "quarantine_bad_bars": (S.QUARANTINE_BAD_BARS_SQL, ["source", "ref", "line", "raw"]),
    "source_fallback": (S.SOURCE_FALLBACK_SQL, ["ticker", "date"]),
    "ingest_report": (S.INGEST_REPORT_SQL, ["ticker"]),
    "merge_bar_loads": (S.MERGE_BAR_LOADS_SQL, ["ticker", "date"]),
    "bar_revision_report": (S.BAR_REVISION_REPORT_SQL, ["ticker", "date"]),
    "bar_gaps": (S.BAR_GAPS_SQL, ["ticker", "missing_from"]),
    "benchmark_comparison": (O.BENCHMARK_COMPARISON_SQL, ["ticker"]),
    "returns": (O.RETURNS_SQL, ["ticker", "date"]),
    "rolling_volatility": (O.ROLLING_VOLATILITY_SQL, ["ticker", "date"]),
    "volume_zscore": (O.VOLUME_ZSCORE_SQL, ["ticker", "date"]),
    "rsi": (O.RSI_SQL, ["ticker", "date"]),
    "sma": (O.SMA_SQL, ["ticker", "date"]),
    "bollinger_width": (O.BOLLINGER_WIDTH_SQL, ["ticker", "date"]),
    "ema": (O.EMA_SQL, ["ticker", "date"]),
    "macd": (O.MACD_SQL, ["ticker", "date"]),
    "price_vs_sma": (O.PRICE_VS_SMA_SQL, ["ticker", "date"]),
    "percentile_rank": (O.PERCENTILE_RANK_SQL, ["ticker", "date"]),
    "momentum": (O.MOMENTUM_SQL, ["ticker", "date"]),
    "engineer_features": (O.ENGINEER_FEATURES_SQL, ["ticker", "date"]),
    "standardize_features": (O.STANDARDIZE_FEATURES_SQL, ["ticker", "date"]),
    "date_coverage": (O.DATE_COVERAGE_SQL, ["ticker"]),
    "linear_trend": (O.LINEAR_TREND_SQL, ["ticker"]),
    "latest_snapshot": (O.LATEST_SNAPSHOT_SQL, ["ticker"]),
    "annualized_slope": (O.ANNUALIZED_SLOPE_SQL, ["ticker"]),
    "market_regime": (O.MARKET_REGIME_SQL, ["ticker"]),
    "support_resistance_levels": (O.SUPPORT_RESISTANCE_LEVELS_SQL, ["ticker"]),
    "bullish_factors": (O.BULLISH_FACTORS_SQL, ["ticker"]),
    "trade_signal": (O.TRADE_SIGNAL_SQL, ["ticker"]),
    "analyze_trends": (O.ANALYZE_TRENDS_SQL, ["ticker"]),
    "signal_regime_distribution": (O.SIGNAL_REGIME_DISTRIBUTION_SQL, ["ticker"]),
    "support_resistance": (O.SUPPORT_RESISTANCE_SQL, ["ticker"]),
    "portfolio_overview": (O.PORTFOLIO_OVERVIEW_SQL, ["ticker"]),
    "signal_factor_breakdown": (O.SIGNAL_FACTOR_BREAKDOWN_SQL, ["ticker", "factor"]),
    "momentum_leaders": (O.MOMENTUM_LEADERS_SQL, ["ticker", "date"]),
    "macd_crossovers": (O.MACD_CROSSOVERS_SQL, ["ticker", "date"]),
    "anomaly_rate": (O.ANOMALY_RATE_SQL, ["ticker"]),
    "volatility_ranking": (O.VOLATILITY_RANKING_SQL, ["ticker"]),
    "kpi_snapshot": (O.KPI_SNAPSHOT_SQL, ["ticker"]),
    "run_digest": (O.RUN_DIGEST_SQL, ["ticker"]),
    "hourly_market_run": (O.HOURLY_MARKET_RUN_SQL, ["ticker"]),
}

ORDERED = {"signal_regime_distribution", "support_resistance", "momentum_leaders",
           "macd_crossovers", "volatility_ranking"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = data_dir(request.param)
    return path, duckdb_connection(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, folder, name):
    path, con = folder
    sql, key = CASES[name]
    df = getattr(runs, f"run_{name}")(spark, path)
    problems = compare(df, con, sql, key, rel=1e-9, abs_=1e-9, ordered=name in ORDERED)
    assert not problems, problems
