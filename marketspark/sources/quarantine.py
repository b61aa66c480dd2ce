"""Rows and lines rejected on the way in, with the reason for each."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketspark.sources.csv_files import file_rejects
from marketspark.sources.downloads import download_rejects


def quarantine_bad_bars(downloads: DataFrame, files: DataFrame) -> DataFrame:
    """Every rejected download row and cache-file line; repeats stay.

    Columns: source ('bar_downloads' or 'bar_files'), ref (load id or path),
    ticker, line (NULL for downloads), raw text and reason ('no_date',
    'no_close' or 'malformed').
    """
    return download_rejects(downloads).unionByName(file_rejects(files))
