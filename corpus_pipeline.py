"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)``, where ``docs`` is what the stage
before it kept, read from files, and ``root`` holds the other input tables.
All stages but the last return the columns of ``documents``.

The stages that drop documents judge rows, not ids: rows are numbered as they
lie in the files, so rows that repeat a ``doc_id`` or lack one are judged by
their own text. Of equal texts the longest original stays, then the first
row; of near duplicates the first row. Null texts count as empty ones, which
are copies of each other. An empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm.decontamination import benchmark_leaks
from marketspark.llm.exact_dedup import exact_duplicates
from marketspark.llm.packing import packed_pieces, tokenizer_path
from marketspark.llm.simhash_dedup import simhash_duplicates
from marketspark.llm.toxicity import score_toxicity, train_toxicity
from marketspark.session import scratch_path, stored
from marketspark.sources.tables import read_table


#: Up to so many dropped rows, their numbers are sent to all tasks (about 100 MB) and no text is shuffled.
BROADCAST_ROWS = 2_000_000


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with their row's number as ``doc_id``; the same for every reading of the same files."""
    return docs.withColumn("doc_id", F.monotonically_increasing_id())


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose number in ``numbered`` is no ``doc_id`` of ``dropped``."""
    dropped = stored(dropped.select(F.col("doc_id").alias("_row")).distinct())
    if dropped.count() <= BROADCAST_ROWS:
        dropped = F.broadcast(dropped)
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without the documents that the toxicity model rejects."""
    labelled = read_table(spark, root, "documents")
    model = train_toxicity(labelled, read_table(spark, root, "labels"))
    return without(docs, score_toxicity(numbered(docs), model).where("predicted = 1"))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without(docs, exact_duplicates(numbered(docs)).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without(docs, simhash_duplicates(numbered(docs)).where("doc_id <> component_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without the documents that contain benchmark passages."""
    return without(docs, benchmark_leaks(numbered(docs), read_table(spark, root, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The remaining documents as pieces of training sequences."""
    return packed_pieces(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``, each written and read again before the next."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
