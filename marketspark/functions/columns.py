"""Column expressions shared by every operator.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

EPSILON = 1e-9

# White space stripped from symbols typed by people: spaces, tabs and line ends.
_EDGE_SPACE = r"^\s+|\s+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def series_window(keys: Sequence[str], order: str) -> WindowSpec:
    """Rows of one series (one value of ``keys``) in ``order``."""
    return Window.partitionBy(*keys).orderBy(order)


def trailing(keys: Sequence[str], order: str, n: int) -> WindowSpec:
    """The current row and the ``n - 1`` rows before it; rows, not calendar days."""
    return series_window(keys, order).rowsBetween(-(n - 1), 0)


def full(agg: Callable[[Column], Column], x: str | Column, n: int,
         keys: Sequence[str], order: str) -> Column:
    """``agg(x)`` over a trailing ``n``-row frame, NULL until it holds ``n`` non-NULL values.

    Spark evaluates partial frames at the start of a series; a rolling
    statistic is only defined once the frame is full.
    """
    w = trailing(keys, order, n)
    return F.when(F.count(col(x)).over(w) == n, agg(col(x)).over(w))


def round_half_up(x: str | Column, places: int) -> Column:
    """``floor(x * 10^d + 0.5) / 10^d`` in doubles; NULL stays NULL.

    Spark's ``round`` works on the decimal value and another engine's on the
    binary one, so a single explicit rule keeps every output reproducible.
    """
    scale = float(10 ** places)
    return (F.floor(col(x) * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale))


def safe_div(a: str | Column, b: str | Column) -> Column:
    """Division that yields NULL for a zero divisor instead of failing under ANSI mode."""
    return F.try_divide(col(a), col(b))


def clean_symbol(x: str | Column) -> Column:
    """Trim surrounding white space and upper-case a ticker symbol."""
    return F.upper(F.regexp_replace(col(x), _EDGE_SPACE, ""))


def day_of_stamp(x: str | Column) -> Column:
    """The exchange-local day written in a ``yyyy-MM-dd ...`` stamp.

    Only the first ten characters are read, so the day never shifts with the
    stamp's offset or the session time zone; anything else gives NULL.
    """
    return F.try_to_date(F.substring(col(x), 1, 10), "yyyy-MM-dd")


def true_or_false(test: Column) -> Column:
    """A test on a NULL value counts as false."""
    return F.coalesce(test, F.lit(False))
