"""Benchmark leaks: documents that contain passages of evaluation texts, also with some words replaced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm.text import stored, whole_text
from marketspark.sources.tables import read_table

#: Word positions each mask looks at; the others may hold any word. Wherever one
#: word of 9, two of 10, three of 15 or four of 20 are replaced, one mask fits
#: somewhere between them, so no passage with four fifths of its words is missed.
MASKS = ((0, 1, 3, 4, 5), (0, 1, 3, 6, 7), (0, 1, 4, 6, 8))
#: Words an item needs to be looked for with words replaced, and to be looked for at all.
SHORTEST_ITEM, SHORTEST_QUOTE = 9, 5


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased runs of letters and digits, in order."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def with_seeds(rows: DataFrame) -> DataFrame:
    """One row per place in ``words`` and mask: ``at`` and ``seed``, null where the mask reaches past the end."""
    shortest = min(mask[-1] for mask in MASKS) + 1
    places = F.when(F.size("words") >= shortest, F.sequence(F.lit(0), F.size("words") - shortest))
    seeds = F.array(*(F.when(F.col("at") + mask[-1] < F.size("words"),
                             F.xxhash64(F.lit(i), *(F.get("words", F.col("at") + offset) for offset in mask)))
                      for i, mask in enumerate(MASKS)))
    return rows.withColumn("at", F.explode(places)).withColumn("seed", F.explode(seeds))


def quoted_items(docs: DataFrame, items: DataFrame, broadcast_rows: int) -> DataFrame:
    """Leaks of items of five to eight words, which must stand in a document word for word."""
    short = items.where(F.size("words").between(SHORTEST_QUOTE, SHORTEST_ITEM - 1)).select(
        "item_id", F.size("words").alias("length"), F.xxhash64("words").alias("quote")).distinct()
    lengths = [row["length"] for row in short.select("length").distinct().collect()]
    if short.count() <= broadcast_rows:
        short = F.broadcast(short)

    def quotes(length: int) -> Column:
        places = F.when(F.size("words") >= length, F.sequence(F.lit(0), F.size("words") - length))
        return F.transform(F.coalesce(places, F.array().cast("array<int>")), lambda at: F.struct(
            at.alias("at"), F.lit(length).alias("length"), F.xxhash64(F.slice("words", at + 1, length)).alias("quote")))

    none = F.array().cast("array<struct<at:int,length:int,quote:bigint>>")
    found = docs.select("doc_id", F.explode(F.concat(none, *map(quotes, lengths))).alias("place")).select("doc_id", "place.*")
    return found.join(short, ["length", "quote"]).groupBy("doc_id", "item_id").agg(
        F.min("at").alias("first_word"), F.lit(1.0).alias("best_share"))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 20, least_share: float = 0.8,
                    broadcast_rows: int = 1_000_000) -> DataFrame:
    """Pairs ``doc_id, item_id`` of a document and a benchmark item it leaks, with
    ``first_word`` (the first word that agrees in the first matching passage, words
    from 0) and ``best_share`` (the largest share of words that agree).

    An item leaks when ``window`` consecutive words of it, or all words of a
    shorter item, stand in the document with at least ``least_share`` of them
    unchanged and in place. Words cut off where the document starts or ends
    count as replaced. Items of five to eight words must be quoted word for
    word; shorter ones, like "yes" or "in the year", stand in many clean texts
    and never match. Null texts are empty; rows that repeat a ``doc_id`` give
    one row for all of them.

    Spaced seeds find the places: each mask hashes five of up to nine
    consecutive words, and equal hashes of a document and an item lead to a
    comparison of every window around them. The masks miss nothing with the
    default ``window`` and ``least_share``; a lower share may need more of them.
    The item side is broadcast while it has at most ``broadcast_rows`` seeds
    (under 300 MB); a larger one is joined by a shuffle.
    """
    benchmark = benchmark.select("item_id", word_hashes(whole_text()).alias("words"))
    docs = docs.select("doc_id", word_hashes(whole_text()).alias("words"))
    items = with_seeds(benchmark.where(F.size("words") >= SHORTEST_ITEM)).where("seed is not null")
    # Passages overlap, so that each holds all windows around the seeds in its middle.
    start = F.greatest(F.lit(0), (F.floor(F.col("at") / window).cast("int") - 1) * window)
    items = items.select("seed", "item_id", start.alias("start"), (F.col("at") - start).alias("lead"),
                         F.slice("words", start + 1, 3 * window).alias("passage"))
    items = items.withColumn("passage_id", F.xxhash64("item_id", "start", "passage"))
    seeds = items.select("seed", "passage_id", "lead").distinct()
    passages = items.select("passage_id", "item_id", "passage").distinct()
    if seeds.count() <= broadcast_rows:
        seeds, passages = F.broadcast(seeds), F.broadcast(passages)
    begin = F.col("at") - F.col("lead")
    # Stored, so that the comparison below runs on hits alone and never in the join over all places.
    hits = stored(with_seeds(docs).join(seeds, "seed")
                  .select("doc_id", "passage_id", begin.alias("begin"),
                          F.slice("words", F.greatest(begin, F.lit(0)) + 1, 3 * window).alias("found")).distinct())
    cut = F.greatest(-F.col("begin"), F.lit(0))
    same = F.transform("passage", lambda word, i: F.coalesce(F.get("found", i - cut) == word, F.lit(False)))
    length = F.least(F.size("same"), F.lit(window))

    def compared(at: Column) -> Column:
        part = F.slice("same", at + 1, length)
        return F.struct((F.size(F.filter(part, lambda equal: equal)) / length).alias("share"),
                        (F.col("begin") + at + F.array_position(part, True) - 1).cast("int").alias("first_word"))

    windows = F.transform(F.sequence(F.lit(0), F.size("same") - length), compared)
    leaks = (hits.join(passages, "passage_id").select("doc_id", "item_id", "begin", same.alias("same"))
            .select("doc_id", "item_id", F.explode(F.filter(windows, lambda w: w["share"] >= least_share)).alias("window"))
            .groupBy("doc_id", "item_id")
            .agg(F.min("window.first_word").alias("first_word"), F.max("window.share").alias("best_share")))
    if benchmark.where(F.size("words").between(SHORTEST_QUOTE, SHORTEST_ITEM - 1)).isEmpty():
        return leaks
    return leaks.unionByName(quoted_items(docs, benchmark, broadcast_rows))


def run_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Leaks of the benchmark's items into all documents."""
    return benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
