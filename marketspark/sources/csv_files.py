"""Cached daily-bar CSV files, stored one file per row (``path``, ``body``).

Each file is split into lines and fields with built-in array functions, so the
parsing is vectorised JVM code and a file never leaves its task. Columns are
found by header name, never by position, because the fund files carry an
extra ``Capital Gains`` column and index-like files carry only OHLCV.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.functions.columns import day_of_stamp
from marketspark.schemas import BAR_COLUMNS

# CSV header names of the cached files and the columns they fill.
HEADER_NAMES = {
    "date": "Date",
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "volume": "Volume",
    "dividends": "Dividends",
    "stock_splits": "Stock Splits",
    "capital_gains": "Capital Gains",
}

_DOUBLE_FIELDS = ["open", "high", "low", "close", "dividends", "stock_splits", "capital_gains"]
_FILE_SUFFIX = r"_raw\.csv$"


def ticker_of_path(path: str | Column) -> Column:
    """The file name (last path segment) without ``_raw.csv``, upper-cased."""
    p = F.col(path) if isinstance(path, str) else path
    name = F.element_at(F.split(p, "/"), -1)
    return F.upper(F.regexp_replace(name, _FILE_SUFFIX, ""))


def read_cache_folder(spark, folder: str, pattern: str = "*_raw.csv") -> DataFrame:
    """A folder of cached CSV files as the ``(path, body, modified_at)`` table.

    Each file becomes one row (files are read whole; one file is one
    ticker's series), with its path and modification time taken from the
    file metadata.
    """
    text = spark.read.text(folder, wholetext=True, pathGlobFilter=pattern)
    return text.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("modified_at"))


def file_lines(files: DataFrame) -> DataFrame:
    """One row per non-empty data line: ``path``, ``ticker``, ``modified_at``, ``line``, ``text``.

    Lines end in LF or CRLF. ``line`` is the 1-based position among the file's
    non-empty data lines. The header's column positions are found once per
    file, before the lines are exploded, as ``i_<column>`` (0 when absent)
    with ``width`` the header's field count.
    """
    lines = F.transform(F.split(F.col("body"), "\n"), lambda s: F.regexp_replace(s, "\r$", ""))
    per_file = files.select(
        "path", "modified_at",
        ticker_of_path("path").alias("ticker"),
        F.split(F.element_at(lines, 1), ",").alias("header"),
        F.filter(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(1))),
                 lambda s: s != "").alias("data"),
    )
    per_file = per_file.select(
        "path", "modified_at", "ticker", "data",
        F.size("header").alias("width"),
        *[F.array_position(F.col("header"), F.lit(label)).cast("int").alias(f"i_{name}")
          for name, label in HEADER_NAMES.items()],
    )
    positions = ["width"] + [f"i_{name}" for name in HEADER_NAMES]
    return per_file.select(
        "path", "modified_at", "ticker", *positions,
        F.posexplode("data").alias("pos", "text"),
    ).select(
        "path", "modified_at", "ticker", *positions,
        (F.col("pos") + 1).cast("bigint").alias("line"), "text")


def parsed_lines(files: DataFrame) -> DataFrame:
    """Every data line with its typed bar columns and a rejection ``reason`` (NULL when kept).

    A line is ``malformed`` when its field count differs from the header's or
    a non-empty numeric field does not parse (volume must be a whole number);
    otherwise ``no_date`` when the first ten characters of Date are not a
    valid ``yyyy-MM-dd`` date, and ``no_close`` when Close is empty. An empty
    field is NULL. Fields, parsed values and the reason are separate
    projections, so each field is parsed once.
    """
    lines = file_lines(files).withColumn("fields", F.split("text", ","))

    def raw(name: str):
        idx = F.col(f"i_{name}")
        value = F.when(idx > 0, F.try_element_at(F.col("fields"), idx))
        return F.when(value != "", value).alias(f"s_{name}")

    texts = lines.select("ticker", "path", "line", "modified_at", "text",
                         (F.size("fields") == F.col("width")).alias("same_width"),
                         *[raw(name) for name in HEADER_NAMES])
    typed = texts.select(
        "*",
        day_of_stamp("s_date").alias("date"),
        *[F.col(f"s_{c}").try_cast("double").alias(c) for c in _DOUBLE_FIELDS],
        F.col("s_volume").try_cast("bigint").alias("volume"),
    )
    bad_number = F.lit(False)
    for name in _DOUBLE_FIELDS + ["volume"]:
        bad_number = bad_number | (F.col(f"s_{name}").isNotNull() & F.col(name).isNull())
    reason = (F.when(~F.col("same_width"), F.lit("malformed"))
              .when(bad_number, F.lit("malformed"))
              .when(F.col("date").isNull(), F.lit("no_date"))
              .when(F.col("close").isNull(), F.lit("no_close")))
    return typed.select(
        "ticker", "date", *BAR_COLUMNS[2:],
        "path", "line", "modified_at", "text", reason.alias("reason"))


def scan_bars_csv(files: DataFrame) -> DataFrame:
    """Bars of every cached file: one row per well-formed line with a valid date.

    Lines with an empty close are kept (with a NULL close); repeated dates
    are kept. The key is (path, line).
    """
    rows = parsed_lines(files)
    keep = F.col("reason").isNull() | (F.col("reason") == "no_close")
    return rows.where(keep).select(*BAR_COLUMNS, "path", "line")


def file_rejects(files: DataFrame) -> DataFrame:
    """Rejected file lines with the reason, in the quarantine layout."""
    rows = parsed_lines(files).where(F.col("reason").isNotNull())
    return rows.select(
        F.lit("bar_files").alias("source"),
        F.col("path").alias("ref"),
        "ticker", "line",
        F.col("text").alias("raw"),
        "reason")
