"""Packing of tokenised documents into training sequences with a controlled mixture of sources."""

from __future__ import annotations

import os
from bisect import bisect_right
from collections import deque
from collections.abc import Iterator
from pathlib import Path
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketspark.llm.text import stored, whole_text
from marketspark.sources.tables import read_table

SEQUENCE_TOKENS = 2048
#: Tokens interleaved by one task; bounds its memory (four bytes a token).
BLOCK_TOKENS = 1 << 21
#: Tokens of one mixture window, in which every source gets its share.
WINDOW_TOKENS = 1 << 16
#: Queues for the sources with most documents, besides those that are given a weight, and for all others together.
LARGE_QUEUES, SHARED_QUEUES = 1000, 256
#: Words whose ids a Python worker remembers (about 200 MB).
CACHED_WORDS = 750_000


class WordEncoder:
    """Token ids of texts, remembered per word in ``known``.

    The tokenizer splits at white space before anything else, so the ids of a
    text are those of its words in order, and most words repeat. Ids are
    little-endian and unsigned, two bytes wide where the vocabulary allows.
    """

    def __init__(self, tokenizer_json: str, end_id: int, known: dict[str, bytes]):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.kind = id_type(self.tokenizer.get_vocab_size())
        self.end = np.array([end_id], self.kind).tobytes()
        self.known = known

    def word(self, word: str) -> bytes:
        """Ids of one word; closing commas and full stops after a letter are tokens of their own."""
        if word not in self.known:
            plain = word.lower() if word.isascii() else word
            # Lower-casing may end a letter in a combining mark, which joins the punctuation.
            if plain[-1:] in (",", ".") and plain.lower()[-2:-1].isalpha():
                ids = self.word(plain[:-1]) + self.word(plain[-1])
            elif plain.isascii() and plain.isalpha():
                ids = np.array([token.id for token in self.tokenizer.model.tokenize(plain)], self.kind).tobytes()
            else:
                ids = np.array(self.tokenizer.encode(plain, add_special_tokens=False).ids, self.kind).tobytes()
            self.known[word] = ids
        return self.known[word]

    def encode(self, text: str) -> bytes:
        """Ids of the text and the end id."""
        words = text.replace("\n", " ").split(" ")
        parts = list(map(self.known.get, words))
        if None in parts:
            parts = [self.word(word) if part is None else part for word, part in zip(words, parts)]
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
        return b"".join(parts) + self.end


def id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


class Shares:
    """How many tokens of each queue have been served once ``t`` tokens are served in all.

    Queues are served in proportion to their weights; when one runs dry, the
    others share its part. Each queue's curve is a line between whole numbers.
    """

    def __init__(self, totals: list[int], weights: list[float]):
        left, served = np.array(totals, float), np.zeros(len(totals))
        self.times, curve = [0.0], [served.copy()]
        while (left > 0).any():
            active = left > 0
            weight = np.where(active, weights, 0.0)
            if not weight.any():
                weight = active.astype(float)
            share = weight / weight.sum()
            step = np.min(left[share > 0] / share[share > 0])
            gone = np.minimum(left, np.rint(step * share))
            gone[(share > 0) & (left <= step * share * (1 + 1e-12))] = left[(share > 0) & (left <= step * share * (1 + 1e-12))]
            left, served = left - gone, served + gone
            self.times.append(self.times[-1] + step)
            curve.append(served.copy())
        self.curves = np.array(curve).T

    def served(self, queue: int, part: int, parts: int) -> int:
        """Tokens of ``queue`` in the first ``part`` of ``parts`` equal blocks."""
        if part >= parts:
            return int(self.curves[queue][-1])
        return int(np.interp(self.times[-1] * part / parts, self.times, self.curves[queue]))


def interleave(pieces: pd.DataFrame, window: int = WINDOW_TOKENS, most: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int]]:
    """Deficit round-robin: the order in which a block's pieces are served, as
    ``(row, first token, tokens)``.

    In each window a queue's credit grows by its share of the window; it
    serves packets of at most ``most`` tokens while its credit covers them
    and carries the rest into the next window.
    """
    queues: dict[int, deque[tuple[int, int, int]]] = {}
    for row, (queue, tokens) in enumerate(zip(pieces["queue"], pieces["tokens"])):
        queues.setdefault(queue, deque()).extend(
            (row, start, min(most, tokens - start)) for start in range(0, tokens, most))
    size = pieces.groupby("queue")["tokens"].sum()
    quantum = {queue: window * int(size[queue]) / int(size.sum()) for queue in queues}
    credit = dict.fromkeys(queues, 0.0)
    order = []
    while queues:
        for queue in list(queues):
            waiting = queues[queue]
            credit[queue] += quantum[queue]
            while waiting and waiting[0][2] <= credit[queue]:
                credit[queue] -= waiting[0][2]
                order.append(waiting.popleft())
            if not waiting:
                del queues[queue]
    return order


def sequence_ends(tokens: int, size: int) -> list[int]:
    """Ends of full sequences, then of ever smaller powers of two, which need no padding."""
    ends = list(range(size, tokens + 1, size))
    at = tokens - tokens % size
    for power in reversed(range((size - 1).bit_length())):
        if (tokens - at) >> power:
            at += 1 << power
            ends.append(at)
    return ends


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, weights: dict[str, float] | None = None,
                   sequence_tokens: int = SEQUENCE_TOKENS, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Pieces of documents laid into training sequences, one row per piece.

    Columns: ``doc_id``, ``source``'s ``queue`` number, ``start`` (the
    document's tokens before the piece), ``length``, ``doc_tokens`` (with the
    end id), ``sequence_id``, ``offset`` (in the sequence, without gaps) and
    ``ids`` (little-endian unsigned 32-bit). Every token lies in one piece.
    Sequences hold ``sequence_tokens`` tokens; the last ones of a block are
    powers of two long, so nothing needs padding. A null or empty text is its
    end id alone, a null source is a source, an empty table gives no rows.

    Documents wait in queues. Every source that ``weights`` names and the
    ``LARGE_QUEUES`` largest others have one of their own; what remains is
    dealt to ``SHARED_QUEUES`` more by a hash of the source. The mixture
    follows ``weights`` (sources not named weigh nothing until the others run
    dry), or the queues' shares of all tokens, which keeps small sources that
    share a queue at their own share too. The queues are cut where their shares
    say that each block of ``block_tokens`` ends, so a block starts without
    debts and blocks can be filled in parallel, whatever a source's size;
    within a block, deficit round-robin keeps the mixture window by window.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    kind = id_type(Tokenizer.from_str(tokenizer_json).get_vocab_size())
    width = int(kind[-1])
    # Starts empty; a Python worker keeps its copy, and what it learned, from task to task.
    remembered = spark.sparkContext.broadcast({})
    weights = weights or {}
    others = docs.where(~F.coalesce(F.col("source").isin(list(weights)), F.lit(False)))
    names = [*weights, *(row["source"] for row in others.groupBy("source").count()
                         .orderBy(F.desc("count"), "source").limit(LARGE_QUEUES).collect() if row["source"] not in weights)]
    numbers = {name: i for i, name in enumerate(names)}
    queues_in_all = len(names) + SHARED_QUEUES

    def queue_of(source: str | None) -> int:
        number = numbers.get(source)
        return len(names) + crc32((source or "").encode()) % SHARED_QUEUES if number is None else number

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = WordEncoder(tokenizer_json, end_id, remembered.value), TaskContext.get().partitionId()
        seen = [0] * queues_in_all
        for batch in batches:
            queues = [queue_of(source) for source in batch.column("source").to_pylist()]
            ids = [encoder.encode(text.as_py()) for text in batch.column("text")]
            before = []
            for queue, found in zip(queues, ids):
                before.append(seen[queue])
                seen[queue] += len(found) // width
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array([part] * len(ids), pa.int32()),
                 pa.array(queues, pa.int32()), pa.array(before, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "part", "queue", "before", "ids"])

    tokens = stored(docs.select(F.col("doc_id").cast("bigint"), "source", whole_text().alias("text"))
                    .mapInArrow(tokenize, "doc_id bigint, part int, queue int, before bigint, ids binary"))
    sums = stored(tokens.groupBy("queue", "part").agg(F.sum(F.octet_length("ids") / width).cast("bigint").alias("tokens")))
    totals = [0] * queues_in_all
    for row in sums.groupBy("queue").sum("tokens").collect():
        totals[row[0]] = row[1]
    shares = Shares(totals, [weights.get(n, 0.0) for n in names] + [0.0] * SHARED_QUEUES if weights else totals)
    blocks = max(1, round(sum(totals) / block_tokens))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, queue, at, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "queue", "at", "ids"))):
                count, start = len(ids) // width, 0
                block = bisect_right(range(1, blocks), at, key=lambda b: shares.served(queue, b, blocks))
                while start < count:
                    end = min(count, shares.served(queue, block + 1, blocks) - at)
                    if end > start:
                        rows.append((block, queue, at + start, doc_id, start, end - start, count, ids[width * start:width * end]))
                        start = end
                    block += 1
            yield pa.RecordBatch.from_pylist([dict(zip(dealt.names, row)) for row in rows], dealt)

    dealt = pa.schema([("block", pa.int64()), ("queue", pa.int32()), ("at", pa.int64()), ("doc_id", pa.int64()),
                       ("start", pa.int64()), ("tokens", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())])

    def fill(key: tuple[int], pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["queue", "at"], ignore_index=True)
        ends = iter(sequence_ends(int(pieces["tokens"].sum()), sequence_tokens))
        sequence, begin, at, end = 0, 0, 0, next(ends)
        rows = []
        table = list(zip(pieces["doc_id"], pieces["queue"], pieces["start"], pieces["doc_tokens"], pieces["ids"]))
        for row, first, count in interleave(pieces, most=sequence_tokens):
            doc_id, queue, start, doc_tokens, ids = table[row]
            while count:
                if at == end:
                    sequence, begin, end = sequence + 1, at, next(ends)
                take = min(count, end - at)
                rows.append((doc_id, queue, start + first, take, doc_tokens, (key[0] << 20) + sequence, at - begin,
                             np.frombuffer(ids, kind, take, width * first).astype("<u4").tobytes()))
                first, count, at = first + take, count - take, at + take
        out = pd.DataFrame(rows, columns=["doc_id", "queue", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
        return out.astype({"doc_id": "Int64"})

    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = sums.select("queue", "part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("begin"))
    placed = tokens.join(begins, ["queue", "part"]).select(
        "doc_id", "queue", (F.col("begin") + F.col("before")).alias("at"), "ids")
    types = "block bigint, queue int, at bigint, doc_id bigint, start bigint, tokens bigint, doc_tokens bigint, ids binary"
    return placed.mapInArrow(deal, types).groupBy("block").applyInPandas(
        fill, "doc_id bigint, queue int, start bigint, length bigint, doc_tokens bigint, "
              "sequence_id bigint, offset bigint, ids binary")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """The packing without the ids themselves: ``ids_crc32`` is their checksum."""
    return pack_documents(docs, tokenizer_file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def run_pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packed_pieces(read_table(spark, root, "documents"), tokenizer_path())
