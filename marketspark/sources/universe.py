"""Which tickers a run covers, which bars it sees, and where they came from.

The universe is resolved from the symbols people typed into run requests. It
grows with the number of tickers, so it is joined with ``left_semi`` and
Spark decides from the measured size whether to broadcast it (adaptive
execution re-plans a shuffle join as a broadcast join when the runtime size
is under the threshold).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.columns import clean_symbol
from marketspark.functions.partitioning import by_series
from marketspark.schemas import BAR_COLUMNS
from marketspark.sources.csv_files import scan_bars_csv, ticker_of_path

# Lookback tokens and their length in calendar months.
PERIOD_MONTHS = {"1mo": 1, "3mo": 3, "6mo": 6, "1y": 12, "2y": 24, "5y": 60}
DEFAULT_PERIOD = "1y"


def requested_symbols(requests: DataFrame) -> DataFrame:
    """One row per request and distinct cleaned symbol (trimmed, upper-cased, blanks dropped)."""
    exploded = requests.select(
        "request_id", "requested_at", "period", F.explode("symbols").alias("symbol"))
    cleaned = exploded.select("request_id", "requested_at", "period",
                              clean_symbol("symbol").alias("ticker"))
    return cleaned.where(F.col("ticker").isNotNull() & (F.col("ticker") != "")).distinct()


def resolve_universe(requests: DataFrame) -> DataFrame:
    """Every symbol named in any request, cleaned, once: a one-column ``ticker`` table."""
    symbols = requests.select(F.explode("symbols").alias("symbol"))
    cleaned = symbols.select(clean_symbol("symbol").alias("ticker"))
    return cleaned.where(F.col("ticker").isNotNull() & (F.col("ticker") != "")).distinct()


def select_universe(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """The bars whose ticker is in the universe, unchanged."""
    return bars.join(universe.select("ticker"), "ticker", "left_semi")


def period_months(period: str | None) -> int:
    token = DEFAULT_PERIOD if period is None else period
    if token not in PERIOD_MONTHS:
        raise ValueError(f"unknown period {period!r}; valid periods: {', '.join(PERIOD_MONTHS)}")
    return PERIOD_MONTHS[token]


def period_months_col(period: Column) -> Column:
    """Months of a period column; NULL means the default; an unknown token is an error."""
    mapping = F.create_map(*[x for k, v in PERIOD_MONTHS.items() for x in (F.lit(k), F.lit(v))])
    months = F.element_at(mapping, F.coalesce(period, F.lit(DEFAULT_PERIOD)))
    unknown = F.raise_error(F.concat(F.lit("unknown period "), period))
    return F.coalesce(months, unknown.cast("int"))


def lookback_period(bars: DataFrame, period: str | None = DEFAULT_PERIOD,
                    as_of: str | None = None, keys: Sequence[str] = ("ticker",),
                    order: str = "date") -> DataFrame:
    """The trailing ``period`` of each series: ``as_of - months < date <= as_of``.

    ``as_of`` is each series' latest date unless one date is given for all.
    Subtracting months keeps the day of month, or the month's last day. The
    rows are partitioned by series here, so the indicators that usually
    follow reuse this exchange.
    """
    months = period_months(period)
    if as_of:
        cut = bars.withColumn("_as_of", F.to_date(F.lit(as_of)))
    else:
        cut = by_series(bars, keys).withColumn(
            "_as_of", F.max(order).over(Window.partitionBy(*keys)))
    return cut.where((F.col(order) > F.add_months("_as_of", -months))
                     & (F.col(order) <= F.col("_as_of"))).drop("_as_of")


def lookback_by_column(bars: DataFrame, months: Column, keys: Sequence[str],
                       order: str = "date") -> DataFrame:
    """Like ``lookback_period`` with a per-row month count, ending at each series' last bar."""
    cut = by_series(bars, keys).withColumn(
        "_as_of", F.max(order).over(Window.partitionBy(*keys))).withColumn("_months", months)
    return cut.where((F.col(order) > F.add_months("_as_of", -F.col("_months")))
                     & (F.col(order) <= F.col("_as_of"))).drop("_as_of", "_months")


def chosen_cache_files(files: DataFrame) -> DataFrame:
    """The one file used per ticker: latest ``modified_at``, then greatest path."""
    meta = files.select("path", "modified_at", ticker_of_path("path").alias("ticker"))
    w = Window.partitionBy("ticker").orderBy(F.col("modified_at").desc(), F.col("path").desc())
    return meta.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1) \
        .select("ticker", "path")


def cached_bars(files: DataFrame, tickers: DataFrame | None = None) -> DataFrame:
    """One bar per (ticker, date) from each ticker's chosen cache file.

    Only lines with a close count; a date repeated in the file keeps its
    later line. Only the chosen files are parsed.
    """
    chosen = chosen_cache_files(files)
    if tickers is not None:
        chosen = chosen.join(tickers.select("ticker"), "ticker", "left_semi")
    used = files.join(chosen.select("path"), "path", "left_semi")
    rows = scan_bars_csv(used).where(F.col("close").isNotNull())
    later = F.max(F.struct("line", *BAR_COLUMNS[2:])).alias("v")
    return rows.groupBy("ticker", "date").agg(later) \
        .select("ticker", "date", *[F.col(f"v.{c}").alias(c) for c in BAR_COLUMNS[2:]])


def source_fallback(live: DataFrame, cached: DataFrame, prefer: str = "live") -> DataFrame:
    """Each ticker's whole series from one source, never mixed by date.

    With ``prefer='live'`` a ticker with any live bar takes its live series,
    else its cached one; ``prefer='cached'`` reverses the order. Adds
    ``source`` ('live' or 'cached').
    """
    first, second = (live, cached) if prefer == "live" else (cached, live)
    first_name, second_name = ("live", "cached") if prefer == "live" else ("cached", "live")
    a = first.select(*BAR_COLUMNS).withColumn("source", F.lit(first_name))
    b = second.select(*BAR_COLUMNS).withColumn("source", F.lit(second_name))
    b = b.join(a.select("ticker").distinct(), "ticker", "left_anti")
    return a.unionByName(b)


def ingest_report(universe: DataFrame, series: DataFrame) -> DataFrame:
    """Per universe symbol: bars loaded, first and last date, and live / cached / failed."""
    stats = series.groupBy("ticker").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max("source").alias("source"))
    return universe.select("ticker").join(stats, "ticker", "left").select(
        "ticker",
        F.coalesce(F.col("source"), F.lit("failed")).alias("status"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        "first_date", "last_date")
