"""Exact duplicates: one document stays of each group of texts that differ only in white space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketspark.llm.text import SPACES, stored, whole_text
from marketspark.sources.tables import read_table


def exact_duplicates(docs: DataFrame, hot_digests: int = 4096, counters: int = 65_536) -> DataFrame:
    """Per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when their characters other than ASCII white space are; a
    null text is an empty one. The longest original stays (in code points),
    then the smallest ``doc_id``; a missing ``doc_id`` loses ties. Where rows
    repeat a ``doc_id`` and text, one of them is kept. An empty table gives
    an empty result.

    Only digests move, never texts. A Misra-Gries sketch of ``counters``
    counters names up to ``hot_digests`` frequent digests. Their groups are
    counted exactly with a map-side partial aggregate, and the winners, at
    most ``hot_digests`` rows, are broadcast, so the copies of a text that
    fills a third of the table are settled where they lie. The groups that
    remain are small enough to be shuffled by digest.
    """
    text = whole_text()
    rows = stored(docs.select(
        "doc_id", F.char_length(text).alias("chars"),
        F.sha2(F.regexp_replace(text, SPACES, ""), 256).alias("text_sha256"),
        F.monotonically_increasing_id().alias("row")))
    # Bitwise complements turn "smallest id" into a maximum without overflow.
    best = F.max(F.struct("chars", F.bitwise_not("doc_id").alias("not_id"),
                          F.bitwise_not("row").alias("not_row")))
    sketch = F.expr(f"approx_top_k(text_sha256, {hot_digests}, {counters})")
    frequent = rows.agg(sketch.alias("top")).select(F.explode("top.item").alias("text_sha256"))
    winners = stored(rows.join(F.broadcast(frequent), "text_sha256").groupBy("text_sha256")
                     .agg(best.alias("best"), F.count("*").alias("group_size"))
                     .where("group_size > 1"))
    hot = rows.join(F.broadcast(winners), "text_sha256")
    group = Window.partitionBy("text_sha256")
    rest = (rows.join(F.broadcast(winners), "text_sha256", "left_anti")
            .withColumns({"best": best.over(group), "group_size": F.count("*").over(group)}))
    return hot.unionByName(rest).select(
        "doc_id", F.bitwise_not("best.not_id").alias("keep_id"), "group_size",
        (F.col("row") == F.bitwise_not("best.not_row")).alias("kept"), "text_sha256")


def run_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, root, "documents"))
