"""Toxicity scores from how much better a dictionary of toxic text compresses a document."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm.text import whole_text
from marketspark.sources.tables import read_table

#: Bytes compared at once.
WINDOW = 64
#: Ends both dictionaries and opens every window. A window is then never
#: stored uncompressed, so even one short match with a dictionary shows.
ANCHOR = bytes(random.Random(0).choices(range(65, 91), k=64))
SETTINGS = dict(window_log=14, hash_log=14, chain_log=14, search_log=6, min_match=5,
                strategy=zstd.STRATEGY_GREEDY, write_content_size=False)
THRESHOLD = 0.3


def normal(text: str) -> bytes:
    return b" " + b" ".join(text.lower().encode("utf-8", "replace").split())


def beginnings(text: bytes) -> set[bytes]:
    """How the words of a text begin, four to ten bytes long: inflected forms share some."""
    return {b" " + word[:n] for word in text.split() for n in range(4, min(10, len(word)) + 1)}


def ordinary_dictionary(texts: list[bytes], size: int = 4096) -> bytes:
    """Trained on passages of ordinary texts, or those passages themselves where they are too few to train on."""
    samples = [text[i:i + 512] for text in texts for i in range(0, len(text), 512)][:40_000]
    try:
        return zstd.train_dictionary(size, samples, k=50, d=6).as_bytes()
    except zstd.ZstdError:
        return b"".join(samples)[-size:]


def toxic_dictionary(toxic: list[bytes], ordinary: list[bytes], size: int = 600) -> bytes:
    """The word beginnings that set toxic texts apart, the most frequent ones last.

    A beginning counts when it is 20 times as frequent as in ordinary texts;
    of nested ones the longest stays that keeps half of the occurrences.
    """
    seen, normal_seen = (Counter(start for text in side for start in beginnings(text)) for side in (toxic, ordinary))
    telling = {start: n for start, n in seen.items() if n >= max(2, len(toxic) / 300)
               and n / len(toxic) > 20 * normal_seen[start] / len(ordinary)}
    longer = Counter()
    for start, n in telling.items():
        longer[start[:-1]] = max(longer[start[:-1]], n)
    kept = [start for start, n in telling.items() if longer[start] < n / 2]
    return b"".join(sorted(kept, key=lambda start: (telling[start], start)))[-size:]


@dataclass
class ToxicityModel:
    """Two dictionaries and the weights that turn their window lengths into a probability."""

    toxic: bytes
    ordinary: bytes
    weights: list[float] = field(default_factory=lambda: [0.0] * 6)
    centre: list[float] = field(default_factory=lambda: [0.0] * 5)
    spread: list[float] = field(default_factory=lambda: [1.0] * 5)

    def compressors(self) -> list[zstd.ZstdCompressor]:
        """With the ordinary dictionary alone, and with the toxic one before it."""
        settings = zstd.ZstdCompressionParameters(**SETTINGS)
        return [zstd.ZstdCompressor(compression_params=settings, dict_data=zstd.ZstdCompressionDict(
            first + self.ordinary + ANCHOR, dict_type=zstd.DICT_TYPE_RAWCONTENT))
            for first in (bytes(len(self.toxic)), self.toxic)]

    def score(self, features: np.ndarray) -> np.ndarray:
        x = (features - self.centre) / self.spread
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[1:] + self.weights[0], -30, 30)))


def saved_bytes(text: str, compressors: list[zstd.ZstdCompressor]) -> list[float]:
    """Features of a whole text: bytes that the toxic dictionary saves per window
    (mean, largest, shares of windows over two thresholds) and the text's length."""
    data, (plain, toxic) = normal(text), compressors
    saved = np.fromiter((len(plain.compress(window)) - len(toxic.compress(window))
                         for window in (ANCHOR + data[i:i + WINDOW] for i in range(0, len(data), WINDOW))), float)
    return [saved.mean(), saved.max(), (saved >= 2).mean(), (saved >= 3).mean(), np.log(len(saved))]


def fit(texts: list[str], toxic: list[int], toxic_share: float) -> ToxicityModel:
    """Train both dictionaries on one half of the texts and calibrate on the other.

    ``toxic_share`` is the share of toxic documents to expect.
    """
    data = [normal(text) for text in texts]
    sides = [[t for t, label in zip(data[::2], toxic[::2]) if label == side] for side in (0, 1)]
    if not all(sides) or len(set(toxic[1::2])) < 2:
        return ToxicityModel(b"", b"", [float(np.log(toxic_share / (1 - toxic_share))) if 0 < toxic_share < 1 else -5.0] + [0.0] * 5)
    model = ToxicityModel(toxic_dictionary(sides[1], sides[0]), ordinary_dictionary(sides[0]))
    compressors = model.compressors()
    x = np.array([saved_bytes(text, compressors) for text in texts[1::2]])
    y = np.array(toxic[1::2], float)
    model.centre, model.spread = x.mean(0).tolist(), (x.std(0) + 1e-6).tolist()
    x = np.column_stack([np.ones(len(x)), (x - model.centre) / model.spread])
    weight = np.where(y == 1, toxic_share / y.mean(), (1 - toxic_share) / (1 - y.mean()))
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps of a ridge logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + 0.1 * np.eye(len(w)), x.T @ (weight * (y - p)) - 0.1 * w)
    model.weights = w.tolist()
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def train_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 4000, longest: int = 20_000) -> ToxicityModel:
    """Fit on up to ``per_label`` toxic and twice as many ordinary documents of at most ``longest`` characters.

    Both limits bound what reaches the driver (under 300 MB). Documents are
    drawn evenly by a hash of their id, never from the held-out ones.
    """
    known = labels.select("doc_id", "toxic").where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
    count = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    drawn = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label * (2 - label))
             for label in (0, 1)]
    rows = (docs.select("doc_id", whole_text().alias("text")).where(F.char_length("text") <= longest)
            .join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").select("doc_id", "text", "toxic").collect())
    rows.sort(key=lambda row: (row["doc_id"], row["text"]))
    return fit([row["text"] for row in rows], [row["toxic"] for row in rows],
               count.get(1, 0) / max(1, sum(count.values())))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Per document: ``doc_id, held_out, score`` (probability of toxic text) and ``predicted`` (0 or 1).

    Whole texts are scored, in windows; nothing but the text is looked at. A
    null text is empty, and an empty text gets the score of a short text
    without any match.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            features = [saved_bytes(text.as_py(), compressors) for text in batch.column("text")]
            scores = model.score(np.array(features).reshape(-1, 5))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text")).mapInArrow(
        score, "doc_id bigint, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def run_score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """All documents scored by a model of the labelled ones."""
    docs = read_table(spark, root, "documents")
    return score_toxicity(docs, train_toxicity(docs, read_table(spark, root, "labels")))
