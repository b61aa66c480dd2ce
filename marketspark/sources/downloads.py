"""Daily bars from quote downloads: validation, de-duplication and load merging.

A (ticker, day) bar is delivered by many overlapping downloads, and a later
download may carry revised (re-adjusted) prices. The newest load's version is
the current bar. Keys are (ticker, date), so the benchmark fund that appears in
every download is spread over many shuffle partitions by its dates, and the
winner is picked by a partial (map-side) ``max`` aggregate before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketspark.functions.columns import day_of_stamp
from marketspark.schemas import BAR_COLUMNS, BAR_TYPES, LOADED_BAR_COLUMNS
from marketspark.sinks.buckets import Snapshot

_OPTIONAL = ["dividends", "stock_splits", "capital_gains"]
_VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]


def column_or_null(df: DataFrame, name: str, dtype: T.DataType) -> Column:
    """The column cast to ``dtype``, or a typed NULL when the source lacks it."""
    if name in df.columns:
        return F.col(name).cast(dtype).alias(name)
    return F.lit(None).cast(dtype).alias(name)


def typed_download_rows(downloads: DataFrame) -> DataFrame:
    """Download rows with a cleaned ticker and the exchange-local ``date``.

    ``date`` is NULL when ``bar_time`` is NULL or unreadable.
    """
    return downloads.select(
        F.upper(F.trim(F.col("ticker"))).alias("ticker"),
        day_of_stamp("bar_time").alias("date"),
        *[column_or_null(downloads, c, BAR_TYPES[c]) for c in BAR_COLUMNS[2:]],
        F.col("load_id").cast("bigint").alias("load_id"),
        F.col("loaded_at").cast("timestamp").alias("loaded_at"),
    )


def valid_download_rows(downloads: DataFrame) -> DataFrame:
    """Rows with a readable day and a close; everything else is quarantined."""
    return typed_download_rows(downloads).where(
        F.col("date").isNotNull() & F.col("close").isNotNull())


def _version_key() -> Column:
    """Ordering of competing versions of one bar: newest load, then greatest values.

    Struct comparison puts NULL lowest, as the volume tie-break requires; the
    remaining fields only separate exact repeats, which then count once.
    """
    return F.struct(
        "loaded_at", "load_id", "close", "volume", "open", "high", "low",
        *_OPTIONAL,
    )


def latest_versions(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The winning version of each key among valid download rows."""
    best = F.max(_version_key()).alias("v")
    return rows.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"v.{c}").alias(c) for c in LOADED_BAR_COLUMNS if c not in keys])


def normalize_bars(downloads: DataFrame) -> DataFrame:
    """One clean, typed row per (ticker, date), the newest load's version winning.

    Rows without a readable ``bar_time`` day or without a close are dropped;
    zero closes and NULL open/high/low/volume are kept as delivered. Input row
    order and repeated rows do not change the result.
    """
    rows = valid_download_rows(downloads)
    return latest_versions(rows, ["ticker", "date"]).select(*LOADED_BAR_COLUMNS)


def download_rejects(downloads: DataFrame) -> DataFrame:
    """Rejected download rows with the reason: ``no_date`` first, then ``no_close``."""
    day = day_of_stamp("bar_time")
    reason = (F.when(day.isNull(), F.lit("no_date"))
              .when(F.col("close").isNull(), F.lit("no_close")))
    return downloads.select(
        F.lit("bar_downloads").alias("source"),
        F.col("load_id").cast("string").alias("ref"),
        F.col("ticker").alias("ticker"),
        F.lit(None).cast("bigint").alias("line"),
        F.col("bar_time").alias("raw"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------------------
# Merging loads into a current-bars table
# ---------------------------------------------------------------------------

BAR_STATE_SCHEMA = T.StructType(
    [T.StructField(c, BAR_TYPES[c], True) for c in BAR_COLUMNS]
    + [T.StructField("load_id", T.LongType(), True), T.StructField("loaded_at", T.TimestampType(), True)])

MERGE_STATE_SCHEMA = T.StructType(BAR_STATE_SCHEMA.fields + [
    T.StructField("load_ids", T.ArrayType(T.LongType(), True), True),
    T.StructField("first_loaded_at", T.TimestampType(), True),
    T.StructField("delivered", T.StructType([BAR_STATE_SCHEMA[c] for c in _VALUE_COLUMNS]), True),
    T.StructField("revised", T.BooleanType(), True),
])


def merge_versions(current: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """The winning version of each bar among a stored table and download rows."""
    rows = valid_download_rows(new_rows).select(*LOADED_BAR_COLUMNS)
    if current is not None:
        rows = current.select(*LOADED_BAR_COLUMNS).unionByName(rows)
    return latest_versions(rows, ["ticker", "date"]).select(*LOADED_BAR_COLUMNS)


def merge_loads(current: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """Like ``merge_versions``, also remembering how each bar was delivered.

    ``current`` is a previous result of this function (or None). Merging
    loads in any order, or merging one load again, gives the same table.
    ``load_ids`` is the set of loads that delivered the bar, ``delivered`` the
    least of the delivered values, and ``revised`` tells whether they differ.
    """
    rows = valid_download_rows(new_rows).select(
        *LOADED_BAR_COLUMNS, F.lit(None).cast("array<bigint>").alias("load_ids"),
        F.col("loaded_at").alias("first_loaded_at"), F.struct(*_VALUE_COLUMNS).alias("delivered"),
        F.lit(False).alias("revised"))
    if current is not None:
        rows = current.unionByName(rows)
    # A stored bar is one row, so at most one row of a key has earlier load ids.
    earlier = F.coalesce(F.any_value("load_ids", F.lit(True)), F.array().cast("array<bigint>"))
    merged = rows.groupBy("ticker", "date").agg(
        F.max(_version_key()).alias("v"),
        F.array_sort(F.array_union(earlier, F.collect_set("load_id"))).alias("load_ids"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.min("delivered").alias("delivered"),
        (F.bool_or("revised") | (F.min("delivered") != F.max("delivered"))).alias("revised"))
    return merged.select(
        "ticker", "date", *[F.col(f"v.{c}").alias(c) for c in LOADED_BAR_COLUMNS[2:]],
        "load_ids", "first_loaded_at", "delivered", "revised")


def current_bars(state: DataFrame) -> DataFrame:
    """The public view of a merge state: bars plus delivery and revision facts."""
    return state.select(
        *LOADED_BAR_COLUMNS,
        F.size("load_ids").cast("bigint").alias("loads"),
        "first_loaded_at",
        "revised",
    )


def merge_bar_loads(spark: SparkSession, downloads: DataFrame, path: str) -> DataFrame:
    """Upsert the loads of ``downloads`` into the current-bars table at ``path``; returns its bars.

    The table is created when missing. Only the buckets of delivered tickers
    are read and written, and readers see all of a merge or nothing of it.
    """
    table = Snapshot.latest(spark, path)
    buckets = table.touched(valid_download_rows(downloads))
    if buckets:
        merged = merge_loads(table.read("bars", MERGE_STATE_SCHEMA, buckets), downloads)
        table = table.replaced("bars", merged, buckets).commit()
    return current_bars(table.read("bars", MERGE_STATE_SCHEMA))


def bar_revision_report(downloads: DataFrame) -> DataFrame:
    """Bars whose delivered prices changed between downloads, one row per (ticker, date).

    Later downloads re-adjust history after a dividend or distribution, so a
    bar can arrive with several different values. For every bar delivered
    with more than one distinct open/high/low/close/volume: ``versions``
    counts the distinct value sets, ``loads`` the loads that delivered it,
    ``first_close`` is the close of the earliest delivery (then smallest load
    id), ``current_close`` the close of the winning version (as in
    ``normalize_bars``) and ``close_change`` their relative difference. One
    aggregate per key, with map-side partial aggregation; the sets it gathers
    are bounded by how often a bar is downloaded.
    """
    # As text, equal values are equal set members, NULL included.
    rows = valid_download_rows(downloads).withColumn("values", F.to_json(F.struct(*_VALUE_COLUMNS)))
    agg = rows.groupBy("ticker", "date").agg(
        F.size(F.collect_set("values")).alias("versions"),
        F.size(F.collect_set("load_id")).alias("loads"),
        F.min(F.struct("loaded_at", "load_id", "close")).alias("first"),
        F.max(_version_key()).alias("current"),
    )
    revised = agg.where(F.col("versions") > 1)
    return revised.select(
        "ticker", "date",
        F.col("versions").cast("bigint"), F.col("loads").cast("bigint"),
        F.col("first.close").alias("first_close"),
        F.col("current.close").alias("current_close"),
        (F.try_divide(F.col("current.close"), F.col("first.close")) - F.lit(1.0))
        .alias("close_change"),
        F.col("first.loaded_at").alias("first_loaded_at"),
        F.col("current.loaded_at").alias("current_loaded_at"),
    )
