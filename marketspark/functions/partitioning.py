"""Partitioning of series before the per-series operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def shuffle_partitions(df: DataFrame) -> int:
    """The session's shuffle partition count, or the default parallelism when it is not a number."""
    value = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    try:
        return int(value)
    except (TypeError, ValueError):
        return df.sparkSession.sparkContext.defaultParallelism


def by_series(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Hash-partition rows by the series keys into ``partitions``, by default the session's shuffle partition count.

    The windows and grouped maps that follow partition by the same keys, so
    this is the only exchange they need. The count is given explicitly so
    that adaptive execution keeps it: per-series work (exponential means,
    isolation forests) is CPU-bound but small in bytes, and merging
    partitions by byte size would run it in a handful of tasks.
    """
    return df.repartition(partitions or shuffle_partitions(df), *keys)
