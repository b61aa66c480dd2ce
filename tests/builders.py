"""The test data folders, and small hand-built inputs (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from marketspark.schemas import BAR_SCHEMA, DOWNLOAD_SCHEMA

START = dt.date(2024, 1, 1)


def data_dir(scale: str) -> str:
    """A folder of input tables under ``TEST_DATA_DIR`` (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def bar_rows(ticker: str, closes, volumes=None, start: dt.date = START):
    volumes = volumes or [1000 + (i % 7) * 10 for i in range(len(closes))]
    rows = []
    for i, (c, v) in enumerate(zip(closes, volumes)):
        day = start + dt.timedelta(days=i)
        rows.append((ticker, day, c, c, c, c, v, 0.0, 0.0, None))
    return rows


def bars(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, BAR_SCHEMA)


def download_rows(load_id: int, loaded_at: dt.datetime, ticker: str, days_closes, offset="-05:00"):
    return [
        (load_id, loaded_at, ticker, f"{d.isoformat()} 00:00:00{offset}", c, c, c, c, 100, 0.0, 0.0,
         None)
        for d, c in days_closes
    ]


def downloads(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, DOWNLOAD_SCHEMA)
