"""Near duplicates: documents whose word shingles give almost the same 64-bit fingerprint."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm.components import connected_components
from marketspark.llm.text import stored, whole_text
from marketspark.sources.tables import read_table

HASH_SEED = 42
#: Shingles whose bits are counted at once; bounds memory for very long texts.
CHUNK = 65_536


def simhash(text: bytes, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit number.

    A bit is set when it is set in over half of the hashes of all word
    shingles, repeats included. A text shorter than a shingle is one shingle;
    a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    ones = np.zeros(64, np.int64)
    for start in range(0, total, CHUNK):
        part = np.fromiter(hashes, ">u8", min(CHUNK, total - start))
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint of the whole text (null: empty)."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(prints, pa.int64())], ["doc_id", "print"])

    return (docs.select(F.col("doc_id").cast("bigint"), whole_text().cast("binary").alias("text"))
            .mapInArrow(of, "doc_id bigint, print bigint"))


def reference_prints(count: int) -> list[int]:
    """Evenly mixed reference fingerprints, the same in every run."""
    return [xxhash.xxh64_intdigest(str(i), HASH_SEED) - 2**63 for i in range(count)]


def differing(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def close_pairs(prints: DataFrame, max_bits: int, references: int = 12, crowd: int = 16) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` (0 to 2) bits.

    The distances of every fingerprint to ``references`` fixed reference
    fingerprints are computed once. Two fingerprints can only be close if
    none of these coordinates differs by more than ``max_bits``, so a pair is
    discarded by its largest coordinate difference and only survivors are
    compared bit by bit.

    Which pairs meet at all: of ``max_bits + 2`` segments of the 64 bits, a
    close pair agrees on two at least, so fingerprints meet where two
    segments are equal. Where more than ``crowd`` fingerprints meet, as in a
    large family of near copies, their pairs would grow with its square.
    These fingerprints take every value within one bit of themselves as a
    reference instead: whoever shares one is close by the triangle
    inequality, no close pair lacks one, and at most 65 fingerprints can
    share it.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError(f"max_bits must be 0, 1 or 2, not {max_bits}")
    one = F.lit(1).cast("bigint")
    edges = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    masks = [sum(1 << bit for bit in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    signed = lambda mask: mask - 2**64 if mask >= 2**63 else mask  # as a bigint
    keys = F.array(*(F.struct(F.lit(i).alias("part"), F.col("print").bitwiseAND(F.lit(signed(a | b))).alias("bits"))
                     for i, (a, b) in enumerate(combinations(masks, 2))))
    table = prints.select("print", F.array(*(
        differing(F.col("print"), F.lit(r)).cast("tinyint") for r in reference_prints(references))).alias("far"))
    met = table.withColumn("key", F.explode(keys))
    sizes = met.groupBy("key").count().where("count > 1")
    met = stored(met.join(sizes, "key"))

    few = met.where(F.col("count") <= crowd)
    x, y = few.alias("x"), few.alias("y")
    apart = [F.abs(F.col("x.far")[i] - F.col("y.far")[i]) <= max_bits for i in range(references)]
    close = F.lit(True)
    for check in [*apart, differing(F.col("x.print"), F.col("y.print")) <= max_bits]:
        close = close & check
    compared = (x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.print") < F.col("y.print")) & close)
                .select(F.col("x.print").alias("a"), F.col("y.print").alias("b")))

    crowded = met.where(F.col("count") > crowd).select("print").distinct()
    flips = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda bit: F.struct(
        F.lit(1).alias("off"), F.col("print").bitwiseXOR(F.call_function("shiftleft", one, bit)).alias("at")))
    shared = (crowded.select("print", F.explode(F.concat(
        F.array(F.struct(F.lit(0).alias("off"), F.col("print").alias("at"))), flips)).alias("near"))
        .groupBy("near.at").agg(F.collect_list(F.struct("near.off", "print")).alias("members"))
        .where(F.size("members") > 1)
        .select(F.array_min("members").alias("first"), F.explode("members").alias("member"))
        .where((F.col("first.print") != F.col("member.print"))
               & (F.col("first.off") + F.col("member.off") <= max_bits))
        .select(F.col("first.print").alias("a"), F.col("member.print").alias("b")))
    return compared.unionByName(shared)


def simhash_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in ``max_bits`` bits
    or fewer; ``component_id`` is the smallest ``doc_id`` reachable over
    links, the document's own included. Null texts count as empty, and texts
    without words are linked to each other. Documents without a ``doc_id``
    take part but never name a component unless it has no other member.
    Equal fingerprints are reduced to one before any pair is formed.
    """
    rows = stored(fingerprints(docs, shingle_words))
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    links = connected_components(close_pairs(prints.select("print"), max_bits))
    member = prints.join(links.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print"))
    names = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = member.join(names, "component").select("print", "component_id")
    return rows.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def run_simhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components over all documents."""
    return simhash_duplicates(read_table(spark, root, "documents"))
