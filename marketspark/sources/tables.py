"""Reading the input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = ("run_requests", "bar_downloads", "bar_files", "trades")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))
