"""Hourly bars from a stream of trade deliveries.

A trade counts when its first delivery arrives within an hour of its bar's
end. Every micro-batch adds the first deliveries it saw to a log; the bars are
computed from the log. The first of the first deliveries is the same however
the stream was cut into batches, no trade is ever forgotten, and a trade
with a time far in the future changes nothing but its own bar.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.schemas import TRADE_SCHEMA
from marketspark.sources.trades import TRADE_KEY, bucket_start, resample_bars, valid_trades

INTERVAL = "1h"
ACCEPT_AFTER_END = "1 hour"
_BAR_SECONDS = 3600


def with_deadline(trades: DataFrame) -> DataFrame:
    """Trades with their hour ``bar_start`` and ``deadline``."""
    keyed = trades.withColumn("bar_start", bucket_start("ts", INTERVAL))
    return keyed.withColumn("deadline", F.col("bar_start") + F.expr(
        f"INTERVAL {_BAR_SECONDS} SECONDS") + F.expr(f"INTERVAL {ACCEPT_AFTER_END}"))


def first_deliveries(trades: DataFrame) -> DataFrame:
    """Each valid trade once, with the time of its earliest delivery."""
    return valid_trades(trades).groupBy(*TRADE_KEY).agg(F.min("received_at").alias("received_at"))


def counted_trades(trades: DataFrame) -> DataFrame:
    """The trades that count: those whose first delivery meets its deadline."""
    return with_deadline(first_deliveries(trades)).where(F.col("received_at") <= F.col("deadline"))


def hourly_bars(trades: DataFrame) -> DataFrame:
    """Hourly bars of the trades that count."""
    return resample_bars(counted_trades(trades).select(
        *[c for c in trades.columns if c not in ("received_at", "batch_id")]), INTERVAL)


def read_trade_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Trades arriving as Parquet files in ``landing``, oldest file first."""
    return (spark.readStream.schema(TRADE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true")
            .parquet(landing))


def _log_deliveries(log: str):
    """Add one micro-batch's first delivery of each valid trade to the log.

    Rows are spread by trade, so a large batch is written by many tasks; a
    batch that is run again replaces its own rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (first_deliveries(batch).select(*[f.name for f in TRADE_SCHEMA.fields])
         .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id")
         .parquet(log))
    return write


def start_trade_bars(spark: SparkSession, landing: str, log: str, checkpoint: str,
                     files_per_batch: int = 1, available_now: bool = True):
    """Start the stream from ``landing`` into the delivery log; returns the query handle."""
    writer = (read_trade_stream(spark, landing, files_per_batch).writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_log_deliveries(log)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_bars(spark: SparkSession, log: str) -> DataFrame:
    """The hourly bars of everything delivered so far."""
    return hourly_bars(spark.read.parquet(log))


def streaming_trade_bars(spark: SparkSession, landing: str, root: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Run the stream over everything in ``landing`` and return the current hourly bars.

    ``root`` holds the delivery log (``deliveries/``) and the stream checkpoint
    (``checkpoint/``); running again resumes from the checkpoint.
    """
    log = os.path.join(root, "deliveries")
    query = start_trade_bars(spark, landing, log, os.path.join(root, "checkpoint"), files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_bars(spark, log)
