"""Column lists and explicit schemas of every table the engine reads or writes.

Schemas are declared, never inferred: a numeric-looking ticker such as
``000412.TK`` must stay a string, and JSON output must read back with the
same types it was written with.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Daily bar columns, in output order.
BAR_COLUMNS = [
    "ticker", "date", "open", "high", "low", "close", "volume",
    "dividends", "stock_splits", "capital_gains",
]

BAR_TYPES = {
    "ticker": T.StringType(),
    "date": T.DateType(),
    "open": T.DoubleType(),
    "high": T.DoubleType(),
    "low": T.DoubleType(),
    "close": T.DoubleType(),
    "volume": T.LongType(),
    "dividends": T.DoubleType(),
    "stock_splits": T.DoubleType(),
    "capital_gains": T.DoubleType(),
}

# Normalised download rows also carry the load that delivered them.
LOADED_BAR_COLUMNS = BAR_COLUMNS + ["load_id", "loaded_at"]

# The eleven indicators of the feature table, in output order.
INDICATOR_COLUMNS = [
    "ret_1d", "ret_5d", "ret_20d", "vol_10d", "vol_30d", "vol_zscore",
    "rsi", "bb_width", "macd_diff", "price_vs_sma50", "momentum",
]

FEATURE_COLUMNS = BAR_COLUMNS + INDICATOR_COLUMNS

# The seven features the isolation forest sees.
ANOMALY_FEATURES = [
    "ret_1d", "ret_5d", "vol_10d", "vol_zscore", "rsi", "bb_width", "macd_diff",
]

PROCESSED_COLUMNS = FEATURE_COLUMNS + ["anomaly_score", "is_anomaly", "anomaly_type"]

# Anomaly labels other than 'normal', in rule order.
ANOMALY_TYPES = ["price_spike", "volume_surge", "rsi_extreme", "multivariate"]


def struct_of(columns: list[str], types: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(c, types[c], True) for c in columns])


BAR_SCHEMA = struct_of(BAR_COLUMNS, BAR_TYPES)

PROCESSED_TYPES = dict(BAR_TYPES)
PROCESSED_TYPES.update({c: T.DoubleType() for c in INDICATOR_COLUMNS})
PROCESSED_TYPES.update({
    "anomaly_score": T.DoubleType(),
    "is_anomaly": T.BooleanType(),
    "anomaly_type": T.StringType(),
})
PROCESSED_SCHEMA = struct_of(PROCESSED_COLUMNS, PROCESSED_TYPES)

TREND_FIELDS = [
    ("annual_slope_pct", T.DoubleType()),
    ("r2", T.DoubleType()),
    ("regime", T.StringType()),
    ("support", T.DoubleType()),
    ("resistance", T.DoubleType()),
    ("current_price", T.DoubleType()),
    ("rsi", T.DoubleType()),
    ("macd_diff", T.DoubleType()),
    ("momentum_score", T.DoubleType()),
    ("signal", T.StringType()),
    ("bullish_factors", T.LongType()),
]
TREND_COLUMNS = [name for name, _ in TREND_FIELDS]
TREND_STRUCT = T.StructType([T.StructField(n, t, True) for n, t in TREND_FIELDS])

ANOMALY_STATS_STRUCT = T.StructType([
    T.StructField("total", T.LongType(), True),
    T.StructField("pct_of_days", T.DoubleType(), True),
    T.StructField("by_type", T.MapType(T.StringType(), T.LongType(), True), True),
    T.StructField("recent_anomaly_dates", T.ArrayType(T.DateType(), True), True),
])

DATE_RANGE_STRUCT = T.StructType([
    T.StructField("start", T.DateType(), True),
    T.StructField("end", T.DateType(), True),
])

SUMMARY_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType(), True),
    T.StructField("trend", TREND_STRUCT, True),
    T.StructField("anomalies", ANOMALY_STATS_STRUCT, True),
    T.StructField("rows", T.LongType(), True),
    T.StructField("date_range", DATE_RANGE_STRUCT, True),
])

FLAT_SUMMARY_SCHEMA = T.StructType(
    [T.StructField("ticker", T.StringType(), True)] + list(TREND_STRUCT.fields)
)

CHART_ROW_STRUCT = T.StructType([
    T.StructField("date", T.DateType(), True),
    T.StructField("close", T.DoubleType(), True),
    T.StructField("ret1d", T.DoubleType(), True),
    T.StructField("rsi", T.DoubleType(), True),
    T.StructField("vol10d", T.DoubleType(), True),
    T.StructField("anomaly", T.BooleanType(), True),
    T.StructField("type", T.StringType(), True),
])

CHART_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType(), True),
    T.StructField("rows", T.ArrayType(CHART_ROW_STRUCT, True), True),
])

# Raw download rows as delivered by the quote provider.
DOWNLOAD_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType(), True),
    T.StructField("loaded_at", T.TimestampType(), True),
    T.StructField("ticker", T.StringType(), True),
    T.StructField("bar_time", T.StringType(), True),
    T.StructField("open", T.DoubleType(), True),
    T.StructField("high", T.DoubleType(), True),
    T.StructField("low", T.DoubleType(), True),
    T.StructField("close", T.DoubleType(), True),
    T.StructField("volume", T.LongType(), True),
    T.StructField("dividends", T.DoubleType(), True),
    T.StructField("stock_splits", T.DoubleType(), True),
    T.StructField("capital_gains", T.DoubleType(), True),
])

TRADE_SCHEMA = T.StructType([
    T.StructField("trade_id", T.LongType(), True),
    T.StructField("ticker", T.StringType(), True),
    T.StructField("ts", T.TimestampType(), True),
    T.StructField("price", T.DoubleType(), True),
    T.StructField("size", T.LongType(), True),
    T.StructField("received_at", T.TimestampType(), True),
])

OHLCV_BAR_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType(), True),
    T.StructField("bar_start", T.TimestampType(), True),
    T.StructField("open", T.DoubleType(), True),
    T.StructField("high", T.DoubleType(), True),
    T.StructField("low", T.DoubleType(), True),
    T.StructField("close", T.DoubleType(), True),
    T.StructField("volume", T.LongType(), True),
    T.StructField("trades", T.LongType(), True),
])
