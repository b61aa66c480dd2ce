"""Reference SQL (DuckDB dialect) for indicators, trends and feature-based reports.

These queries restate the formulas over ``bar_downloads`` (and ``trades`` for
the hourly run) in plain SQL and are run by the tests in DuckDB to check the
Spark operators. Which days the isolation forest flags follows its draws and
has no reference query; how many it flags is fixed by the contamination rule
when raw scores are distinct, so flag counts are stated by that rule.
"""

from marketspark.sources.reference_sql import NORMALIZED_BARS_CTE

# Exponential mean of a growing list, seeded with its first element.
_EMA_12 = "list_reduce(list(close) OVER w_all, lambda acc, x: (1 - 2.0 / 13) * acc + (2.0 / 13) * x)"
_EMA_26 = "list_reduce(list(close) OVER w_all, lambda acc, x: (1 - 2.0 / 27) * acc + (2.0 / 27) * x)"
_SIGNAL = ("list_reduce(list(macd_line) OVER w_all, "
           "lambda acc, x: (1 - 2.0 / 10) * acc + (2.0 / 10) * x)")


def _full(agg: str, x: str, n: int) -> str:
    return (f"CASE WHEN count({x}) OVER (w ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) = {n} "
            f"THEN {agg}({x}) OVER (w ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) END")


def _pr(x: str) -> str:
    return (f"CASE WHEN {x} IS NOT NULL THEN "
            f"(rank() OVER (PARTITION BY ticker ORDER BY {x} ASC NULLS LAST) "
            f"+ count({x}) OVER (PARTITION BY ticker ORDER BY {x} ASC NULLS LAST)) "
            f"/ 2.0 / count({x}) OVER (PARTITION BY ticker) END")


INDICATOR_LAYERS_CTE = f"""
emas AS (
    SELECT *, {_EMA_12} AS ema_12, {_EMA_26} AS ema_26
    FROM bars
    WINDOW w_all AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
lines AS (SELECT *, ema_12 - ema_26 AS macd_line FROM emas),
macds AS (
    SELECT *, {_SIGNAL} AS macd_signal
    FROM lines
    WINDOW w_all AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
step1 AS (
    SELECT *, macd_line - macd_signal AS macd_diff,
           close / nullif(lag(close, 1) OVER w, 0) - 1 AS ret_1d,
           close / nullif(lag(close, 5) OVER w, 0) - 1 AS ret_5d,
           close / nullif(lag(close, 20) OVER w, 0) - 1 AS ret_20d,
           close - lag(close, 1) OVER w AS move,
           {_full('avg', 'close', 20)} AS sma_20,
           {_full('avg', 'close', 50)} AS sma_50,
           {_full('stddev_samp', 'close', 20)} AS sd_20,
           {_full('avg', 'volume', 20)} AS vmean_20,
           {_full('stddev_samp', 'volume', 20)} AS vsd_20
    FROM macds
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
step2 AS (
    SELECT *,
           {_full('stddev_samp', 'ret_1d', 10)} AS vol_10d,
           {_full('stddev_samp', 'ret_1d', 30)} AS vol_30d,
           {_full('avg', 'gain', 14)} AS g14,
           {_full('avg', 'loss', 14)} AS l14
    FROM (SELECT *, CASE WHEN move > 0 THEN move WHEN move IS NOT NULL THEN 0.0 END AS gain,
                    CASE WHEN move < 0 THEN -move WHEN move IS NOT NULL THEN 0.0 END AS loss
          FROM step1)
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
indicators AS (
    SELECT ticker, date, open, high, low, close, volume, dividends, stock_splits, capital_gains,
           ret_1d, ret_5d, ret_20d, vol_10d, vol_30d,
           (volume - vmean_20) / (vsd_20 + 1e-9) AS vol_zscore,
           100 - 100 / (1 + g14 / (l14 + 1e-9)) AS rsi,
           2 * sd_20 / (sma_20 + 1e-9) AS bb_width,
           macd_diff, macd_line, macd_signal, ema_12, ema_26, sma_20, sma_50,
           (close - sma_50) / (sma_50 + 1e-9) AS price_vs_sma50,
           {_pr('ret_5d')} AS pr_ret_5d,
           {_pr('ret_20d')} AS pr_ret_20d,
           {_pr('vol_10d')} AS pr_vol_10d
    FROM step2
),
untrimmed AS (
    SELECT *, 0.4 * pr_ret_5d + 0.4 * pr_ret_20d + 0.2 * (1 - pr_vol_10d) AS momentum
    FROM indicators
),
features AS (
    SELECT ticker, date, open, high, low, close, volume, dividends, stock_splits, capital_gains,
           ret_1d, ret_5d, ret_20d, vol_10d, vol_30d, vol_zscore, rsi, bb_width, macd_diff,
           price_vs_sma50, momentum
    FROM untrimmed
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
      AND volume IS NOT NULL AND ret_1d IS NOT NULL AND ret_5d IS NOT NULL
      AND ret_20d IS NOT NULL AND vol_10d IS NOT NULL AND vol_30d IS NOT NULL
      AND vol_zscore IS NOT NULL AND rsi IS NOT NULL AND bb_width IS NOT NULL
      AND macd_diff IS NOT NULL AND price_vs_sma50 IS NOT NULL AND momentum IS NOT NULL
)"""

INDICATORS_CTE = NORMALIZED_BARS_CTE + ",\n" + INDICATOR_LAYERS_CTE


def _indicator_sql(columns: str) -> str:
    return f"WITH {INDICATORS_CTE}\nSELECT ticker, date, {columns} FROM untrimmed"


RETURNS_SQL = _indicator_sql("ret_1d, ret_5d, ret_20d")
ROLLING_VOLATILITY_SQL = _indicator_sql("vol_10d, vol_30d")
VOLUME_ZSCORE_SQL = _indicator_sql("vol_zscore")
RSI_SQL = _indicator_sql("rsi")
SMA_SQL = _indicator_sql("sma_20, sma_50")
BOLLINGER_WIDTH_SQL = _indicator_sql("bb_width")
EMA_SQL = _indicator_sql("ema_12, ema_26")
MACD_SQL = _indicator_sql("macd_line, macd_signal, macd_diff")
PRICE_VS_SMA_SQL = _indicator_sql("price_vs_sma50")
PERCENTILE_RANK_SQL = _indicator_sql("pr_ret_5d, pr_ret_20d, pr_vol_10d")
MOMENTUM_SQL = _indicator_sql("momentum")
ENGINEER_FEATURES_SQL = f"WITH {INDICATORS_CTE}\nSELECT * FROM features"

_Z = ", ".join(
    f"(x.{c} - avg(x.{c}) OVER p) / CASE WHEN stddev_pop(x.{c}) OVER p = 0 THEN 1 "
    f"ELSE stddev_pop(x.{c}) OVER p END AS z_{c}"
    for c in ["ret_1d", "ret_5d", "vol_10d", "vol_zscore", "rsi", "bb_width", "macd_diff"])

STANDARDIZE_FEATURES_SQL = f"""WITH {INDICATORS_CTE}
SELECT ticker, date, {_Z}
FROM features x
WINDOW p AS (PARTITION BY ticker)"""

DATE_COVERAGE_SQL = f"""WITH {INDICATORS_CTE}
SELECT ticker, count(*)::BIGINT AS rows, min(date) AS start_date, max(date) AS end_date
FROM features GROUP BY ticker"""


def _round(x: str, d: int) -> str:
    return f"floor(({x}) * {10 ** d}.0 + 0.5) / {10 ** d}.0"


TREND_LAYERS_CTE = """
positioned AS (
    SELECT *, (row_number() OVER w - 1)::DOUBLE AS pos, count(*) OVER (PARTITION BY ticker) AS n_rows,
           CASE WHEN count(close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) = 50
                THEN avg(close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS sma50
    FROM features
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
aggregated AS (
    SELECT ticker, count(*) AS n,
           coalesce(regr_slope(close, pos), 0.0) AS slope, regr_r2(close, pos) AS r2,
           CASE WHEN count(*) >= 20 THEN min(close) FILTER (WHERE pos >= n_rows - 252) END AS support,
           CASE WHEN count(*) >= 20 THEN max(close) FILTER (WHERE pos >= n_rows - 252) END AS resistance,
           arg_max(date, date) AS date, arg_max(close, date) AS current_price,
           arg_max(ret_20d, date) AS ret_20d, arg_max(rsi, date) AS rsi,
           arg_max(macd_diff, date) AS macd_diff, arg_max(momentum, date) AS momentum,
           arg_max(sma50, date) AS sma50
    FROM positioned GROUP BY ticker
),
sloped AS (
    SELECT *, slope * 252 / nullif(current_price, 0) * 100 AS annual_slope_pct,
           CASE WHEN ret_20d > 0.05 THEN 'BULL' WHEN ret_20d < -0.05 THEN 'BEAR'
                ELSE 'SIDEWAYS' END AS regime
    FROM aggregated
),
factored AS (
    SELECT *, coalesce(rsi < 70, false) AS rsi_below_70,
           coalesce(macd_diff > 0, false) AS macd_positive,
           coalesce(momentum > 0.55, false) AS momentum_above_055,
           coalesce(annual_slope_pct > 0, false) AS trend_positive,
           coalesce(regime = 'BULL', false) AS regime_bull,
           coalesce(current_price > sma50, false) AS above_sma50
    FROM sloped
),
facts AS (
    SELECT *, (rsi_below_70::INT + macd_positive::INT + momentum_above_055::INT
               + trend_positive::INT + regime_bull::INT + above_sma50::INT)::BIGINT
              AS bullish_factors
    FROM factored
),
signals AS (
    SELECT *, CASE WHEN bullish_factors >= 4 THEN 'BUY' WHEN bullish_factors <= 2 THEN 'SELL'
                   ELSE 'HOLD' END AS signal
    FROM facts
)"""

TREND_FACTS_CTE = INDICATORS_CTE + ",\n" + TREND_LAYERS_CTE

LINEAR_TREND_SQL = f"WITH {TREND_FACTS_CTE}\nSELECT ticker, n::BIGINT AS n, slope, r2 FROM signals"
LATEST_SNAPSHOT_SQL = f"""WITH {TREND_FACTS_CTE}
SELECT ticker, date, current_price, ret_20d, rsi, macd_diff, momentum, sma50 FROM signals"""
ANNUALIZED_SLOPE_SQL = f"WITH {TREND_FACTS_CTE}\nSELECT ticker, annual_slope_pct FROM signals"
MARKET_REGIME_SQL = f"WITH {TREND_FACTS_CTE}\nSELECT ticker, ret_20d, regime FROM signals"
SUPPORT_RESISTANCE_LEVELS_SQL = f"""WITH {TREND_FACTS_CTE}
SELECT ticker, support, resistance FROM signals"""
BULLISH_FACTORS_SQL = f"""WITH {TREND_FACTS_CTE}
SELECT ticker, rsi_below_70, macd_positive, momentum_above_055, trend_positive, regime_bull,
       above_sma50, bullish_factors FROM signals"""
TRADE_SIGNAL_SQL = f"WITH {TREND_FACTS_CTE}\nSELECT ticker, bullish_factors, signal FROM signals"

ROUNDED_TRENDS_CTE = f"""
trends AS (
    SELECT ticker,
           {_round('annual_slope_pct', 2)} AS annual_slope_pct,
           {_round('r2', 4)} AS r2,
           regime,
           {_round('support', 2)} AS support,
           {_round('resistance', 2)} AS resistance,
           {_round('current_price', 2)} AS current_price,
           {_round('rsi', 1)} AS rsi,
           {_round('macd_diff', 4)} AS macd_diff,
           {_round('momentum', 3)} AS momentum_score,
           signal, bullish_factors
    FROM signals
)"""

TRENDS_CTE = TREND_FACTS_CTE + ",\n" + ROUNDED_TRENDS_CTE

ANALYZE_TRENDS_SQL = f"WITH {TRENDS_CTE}\nSELECT * FROM trends"

SIGNAL_REGIME_DISTRIBUTION_SQL = f"""WITH {TRENDS_CTE}
SELECT ticker, regime, signal, bullish_factors, annual_slope_pct, rsi, current_price
FROM trends ORDER BY annual_slope_pct DESC NULLS LAST, ticker"""

SUPPORT_RESISTANCE_SQL = f"""WITH {TRENDS_CTE}
SELECT ticker, current_price, support, resistance,
       {_round('(current_price - support) * 100 / nullif(resistance - support, 0)', 1)}
           AS position_in_range_pct,
       signal, regime
FROM trends ORDER BY position_in_range_pct DESC NULLS LAST, ticker"""

PORTFOLIO_OVERVIEW_SQL = f"""WITH {TRENDS_CTE}
SELECT ticker, current_price, annual_slope_pct,
       CASE WHEN annual_slope_pct >= 0 THEN 'up' WHEN annual_slope_pct < 0 THEN 'down' END
           AS direction,
       signal
FROM trends"""

SIGNAL_FACTOR_BREAKDOWN_SQL = f"""WITH {TREND_FACTS_CTE}
UNPIVOT (SELECT ticker, rsi_below_70, macd_positive, momentum_above_055, trend_positive,
                regime_bull, above_sma50 FROM signals)
ON rsi_below_70, macd_positive, momentum_above_055, trend_positive, regime_bull, above_sma50
INTO NAME factor VALUE passed"""

MOMENTUM_LEADERS_SQL = f"""WITH {INDICATORS_CTE}
SELECT ticker, date, {_round('momentum', 3)} AS momentum_score,
       {_round('ret_5d * 100', 2)} AS ret_5d_pct, {_round('ret_20d * 100', 2)} AS ret_20d_pct,
       {_round('rsi', 1)} AS rsi
FROM features WHERE momentum > 0.70
ORDER BY date DESC, momentum_score DESC, ticker
LIMIT 100"""

MACD_CROSSOVERS_SQL = f"""WITH {INDICATORS_CTE},
lagged AS (
    SELECT *, lag(macd_diff) OVER (PARTITION BY ticker ORDER BY date) AS prev_diff FROM features
)
SELECT ticker, date, {_round('macd_diff', 4)} AS macd_diff, {_round('rsi', 1)} AS rsi,
       {_round('ret_1d * 100', 2)} AS daily_return_pct
FROM lagged WHERE prev_diff < 0 AND macd_diff >= 0
ORDER BY date DESC, ticker
LIMIT 200"""


# With distinct raw scores a series of n rows has exactly this many flags.
_FLAGS = "(n - 1 - floor(19 * (n - 1) / 20))::BIGINT"

ANOMALY_RATE_SQL = f"""WITH {INDICATORS_CTE},
counted AS (SELECT ticker, count(*) AS n FROM features GROUP BY ticker)
SELECT ticker, n::BIGINT AS rows, {_FLAGS} AS total,
       {_round(f"{_FLAGS} * 100.0 / n", 1)} AS pct_of_days
FROM counted"""

VOLATILITY_RANKING_SQL = f"""WITH {INDICATORS_CTE},
counted AS (
    SELECT ticker, count(*) AS n, avg(vol_10d) AS avg_vol, max(vol_10d) AS max_vol,
           avg(rsi) AS avg_rsi
    FROM features GROUP BY ticker
)
SELECT ticker, {_round("avg_vol * 100", 3)} AS avg_vol_10d_pct,
       {_round("max_vol * 100", 3)} AS max_vol_10d_pct, {_round("avg_rsi", 1)} AS avg_rsi,
       {_FLAGS} AS anomaly_count, n::BIGINT AS total_days
FROM counted
ORDER BY avg_vol_10d_pct DESC NULLS LAST, ticker"""

KPI_SNAPSHOT_SQL = f"""WITH {TRENDS_CTE},
counted AS (SELECT ticker, count(*) AS n, min(date) AS start_date, max(date) AS end_date
            FROM features GROUP BY ticker)
SELECT t.ticker, t.signal, t.bullish_factors, t.current_price, t.regime, t.annual_slope_pct,
       {_round("t.r2", 3)} AS r2, t.rsi,
       CASE WHEN t.rsi > 70 THEN 'overbought' WHEN t.rsi < 30 THEN 'oversold'
            ELSE 'neutral' END AS rsi_zone,
       t.support, t.resistance, {_FLAGS} AS anomaly_total,
       {_round(f"{_FLAGS} * 100.0 / n", 1)} AS pct_of_days,
       n::BIGINT AS rows, c.start_date, c.end_date
FROM trends t JOIN counted c USING (ticker)"""

RUN_DIGEST_SQL = f"""WITH {TRENDS_CTE},
counted AS (SELECT ticker, count(*) AS n FROM features GROUP BY ticker)
SELECT t.ticker, t.signal, t.regime, t.annual_slope_pct, {_FLAGS} AS anomaly_count,
       (SELECT count(*) FROM trends)::BIGINT AS tickers_processed
FROM trends t JOIN counted c USING (ticker)"""

# Hourly bars from trades, in the daily bar layout with bar_start as the day column.
_HOURLY_BARS_CTE = """
valid_trades AS (
    SELECT DISTINCT ticker, trade_id, ts, price, size
    FROM trades
    WHERE price IS NOT NULL AND price > 0 AND size IS NOT NULL
),
bars AS (
    SELECT ticker, to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS date,
           arg_min(price, (ts, trade_id, price)) AS open, max(price) AS high, min(price) AS low,
           arg_max(price, (ts, trade_id, price)) AS close, sum(size)::BIGINT AS volume,
           NULL::DOUBLE AS dividends, NULL::DOUBLE AS stock_splits, NULL::DOUBLE AS capital_gains
    FROM valid_trades GROUP BY ALL
)"""

HOURLY_MARKET_RUN_SQL = f"""WITH {_HOURLY_BARS_CTE}, {INDICATOR_LAYERS_CTE}, {TREND_LAYERS_CTE},
{ROUNDED_TRENDS_CTE},
counted AS (SELECT ticker, count(*) AS n, min(date) AS first_bar, max(date) AS last_bar
            FROM features GROUP BY ticker)
SELECT t.ticker, n::BIGINT AS rows, c.first_bar, c.last_bar, t.annual_slope_pct, t.r2, t.regime,
       t.support, t.resistance, t.current_price, t.signal, t.bullish_factors,
       {_FLAGS} AS anomaly_total
FROM trends t JOIN counted c USING (ticker)"""


# Tickers against the benchmark fund over its last year.
BENCHMARK_COMPARISON_SQL = f"""WITH {NORMALIZED_BARS_CTE},
moves AS (SELECT ticker, date, close, close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS ret
          FROM bars),
fund AS (SELECT * FROM moves WHERE ticker = 'XQZVF'),
kept AS (
    SELECT m.ticker, m.date, m.close, m.ret, f.close AS fund_close, f.ret AS fund_ret
    FROM moves m JOIN fund f USING (date)
    WHERE m.ticker <> 'XQZVF' AND m.ret IS NOT NULL AND f.ret IS NOT NULL
      AND date > ((SELECT max(date) FROM fund) - INTERVAL 12 MONTH)::DATE
)
SELECT ticker, count(*)::BIGINT AS days, regr_slope(ret, fund_ret) AS beta, corr(ret, fund_ret) AS correlation,
       arg_max(close, date) / nullif(arg_min(close, date), 0)
       - arg_max(fund_close, date) / nullif(arg_min(fund_close, date), 0) AS excess_return
FROM kept GROUP BY ticker"""
