"""A hierarchical Pitman-Yor language model that scores documents.

Each language has a restaurant of words. They share a parent over all training
words, which is mixed with one that spells words: a hierarchy of restaurants over symbols, one per context of up to
four preceding symbols, in which a context's parent is the context without its
oldest symbol. New words thus cost what their spelling costs.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm.text import stored, whole_text
from marketspark.sources.tables import read_table

SYMBOLS = 32
CONTEXT = 4
#: N-grams and the bytes behind symbols are counted in one table; the latter start here.
SPELLINGS = SYMBOLS ** (CONTEXT + 1)
#: The end of a text among the words, where no word is empty, and its byte in the spelling.
END, END_BYTE = b"", b"\0"
#: Words whose counts every task holds; rarer ones are looked up by a join.
FREQUENT = 200_000
DISCOUNT, STRENGTH = 0.6, 1.0
#: Bytes of text whose n-grams are counted at once; bounds a task's memory.
COUNTED_BYTES = 1 << 22
#: Languages with a restaurant of their own; the others use the shared parent.
LANGUAGES = 64
#: Part of the shared word restaurant's predictions in the mixture with the spelling.
WORD_SHARE = 0.7

SYMBOL = np.full(256, 27, np.int64)  # punctuation and control characters
SYMBOL[97:123] = np.arange(26)
SYMBOL[32], SYMBOL[48:58], SYMBOL[128:192], SYMBOL[192:], SYMBOL[0] = 26, 28, 29, 30, 31


def words_of(text: bytes) -> list[bytes]:
    return text.lower().split()


def spelled(words: list[bytes]) -> np.ndarray:
    """The bytes of a text: a space, every word with a space after it, and the end."""
    return np.frombuffer(b" ".join([b"", *words, b""]).replace(END_BYTE, b"\1") + END_BYTE, np.uint8)


def codes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte but the first: its symbol with the four before it, and the byte with its symbol and the two before it."""
    symbol = SYMBOL[data]
    padded = np.concatenate([np.full(CONTEXT - 1, SYMBOL[32]), symbol])
    count = len(symbol) - 1
    grams = sum(padded[place:place + count] * SYMBOLS ** (CONTEXT - place) for place in range(CONTEXT + 1))
    return grams, grams % SYMBOLS ** 3 * 256 + data[1:]


def seat(customers: np.ndarray, prior: np.ndarray, others: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables that the customers of each dish take, given the tables of the other dishes.

    The first opens a table; later ones open another with the restaurant's
    probability for it. They come in batches that double, so a dish with a
    billion customers takes thirty steps.
    """
    tables, seated = np.ones(len(customers)), np.ones(len(customers))
    while (waiting := customers > seated).any():
        batch = np.where(waiting, np.minimum(seated, customers - seated), 0)
        opens = prior * (STRENGTH + DISCOUNT * (others + tables))
        tables += rng.binomial(batch.astype(np.int64), np.clip(opens / (opens + seated - DISCOUNT * tables), 0, 1))
        seated += batch
    return tables


def predictive(customers: np.ndarray, tables: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Probabilities of all symbols in restaurants (rows) with the given parents."""
    total = customers.sum(-1, keepdims=True)
    spare = STRENGTH + DISCOUNT * tables.sum(-1, keepdims=True)
    return (customers - DISCOUNT * tables + spare * parent) / (STRENGTH + total)


def sample_restaurants(grams: np.ndarray, counts: np.ndarray, root: np.ndarray, burn_in: int, samples: int,
                       seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gibbs sampling of all restaurants whose contexts end in one symbol.

    ``grams`` hold three older context symbols and the next symbol. Every
    sweep seats each dish anew given all other tables, from the longest
    contexts up, as each table is a customer of the parent. Returns the
    contexts seen, their predictive probabilities and those of all shorter
    contexts of two older symbols, averaged over the samples.
    """
    rng = np.random.default_rng(seed)
    levels, cells = [], grams
    for depth in range(CONTEXT - 1, -1, -1):  # cells of each level: context symbols and dish
        levels.append(np.unique(cells % SYMBOLS ** (depth + 1)))
        cells = levels[-1]
    customers = [counts.astype(float)] + [np.zeros(len(cells)) for cells in levels[1:]]
    tables = [np.ones(len(cells)) for cells in levels]
    chances = [root[cells % SYMBOLS] for cells in levels]
    up = [np.searchsorted(levels[i + 1], levels[i] % SYMBOLS ** (CONTEXT - 1 - i)) for i in range(len(levels) - 1)]
    seen = np.unique(levels[0] // SYMBOLS)
    total, short = np.zeros((len(seen), SYMBOLS)), np.zeros((SYMBOLS ** 2, SYMBOLS))
    for sweep in range(burn_in + samples):
        for i, cells in enumerate(levels):
            if i:
                customers[i] = np.bincount(up[i - 1], tables[i - 1], len(cells))
            place = np.unique(cells // SYMBOLS, return_inverse=True)[1]
            others = np.bincount(place, tables[i])[place] - tables[i]
            tables[i] = seat(customers[i], chances[i], others, rng)
        parent = root[None, :]
        for i in range(len(levels) - 1, -1, -1):
            contexts = SYMBOLS ** (CONTEXT - 1 - i)
            parent = np.tile(parent, (contexts // len(parent), 1))
            chances[i] = parent[levels[i] // SYMBOLS, levels[i] % SYMBOLS]
            dense = np.zeros((2, contexts * SYMBOLS))
            dense[:, levels[i]] = customers[i], tables[i]
            parent = predictive(*dense.reshape(2, contexts, SYMBOLS), parent)
            if sweep >= burn_in and i == 1:
                short += parent / samples
        if sweep >= burn_in:
            total += parent[seen] / samples
    return seen, total, short


@dataclass
class Spelling:
    """Log10 probabilities of symbols by context, and of bytes by their symbol and the two before it."""

    row: np.ndarray
    chances: np.ndarray
    bytes: np.ndarray

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Log10 probability of each word as spelled after those before it, and of the end."""
        data = spelled(words)
        grams, spellings = codes(data)
        scores = self.chances[self.row[grams // SYMBOLS], grams % SYMBOLS] + self.bytes[spellings]
        starts = np.cumsum([0, *(len(word) + 1 for word in words)])
        return np.add.reduceat(scores, starts, dtype=float)


def training(doc_id: Column) -> Column:
    """Whether the model learns from a document."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 != 1


def count_corpus(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``word, lang, count`` and ``gram, count`` over whole training texts with ``lang`` as a number."""
    def gram_counts(grams: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for offset, part in enumerate(zip(*grams)):
            gram, n = np.unique(np.concatenate(part), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(gram), pa.binary()), pa.nulls(len(gram), pa.int32()),
                 pa.array(gram.astype(np.int64) + offset * SPELLINGS), pa.array(n)], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: dict[int, Counter[bytes]] = defaultdict(Counter)
            grams, size = [], 0
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                found = words_of(text.as_py())
                words[lang].update(found)
                words[lang][END] += 1
                grams.append(tuple(part.astype(np.int32) for part in codes(spelled(found))))
                size += len(grams[-1][0])
                if size > COUNTED_BYTES:
                    yield from gram_counts(grams)
                    grams, size = [], 0
            yield from gram_counts(grams)
            for lang, counts in words.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(counts.keys(), pa.binary()), pa.array(np.full(len(counts), lang), pa.int32()),
                     pa.nulls(len(counts), pa.int64()), pa.array(counts.values(), pa.int64())], names)

    names = ["word", "lang", "gram", "count"]
    counts = stored(docs.where(training(F.col("doc_id"))).select("lang", whole_text().cast("binary").alias("text"))
                    .mapInArrow(count, "word binary, lang int, gram bigint, count bigint")
                    .groupBy("word", "lang", "gram").agg(F.sum("count").alias("count")))
    return counts.where("word is not null").drop("gram"), counts.where("gram is not null").select("gram", "count")


def learn_spelling(grams: DataFrame, burn_in: int = 5, samples: int = 5) -> Spelling:
    """Sample the symbol restaurants, one task per last context symbol.

    What comes back is bounded by the 32 symbols: at most 32^4 contexts of 32
    probabilities (134 MB), however large the corpus.
    """
    below = grams.where(F.col("gram") < SPELLINGS)
    root = np.full(SYMBOLS, 0.5)
    for row in below.groupBy((F.col("gram") % SYMBOLS).alias("symbol")).agg(F.sum("count").alias("n")).collect():
        root[row["symbol"]] += row["n"]
    root /= root.sum()

    def sample(key: tuple[int], cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("gram")
        gram = cells["gram"].to_numpy()
        # The last context symbol is the group's; the cells keep the older ones.
        own = gram // SYMBOLS ** 2 * SYMBOLS + gram % SYMBOLS
        seen, chances, short = sample_restaurants(own, cells["count"].to_numpy(), root, burn_in, samples, int(key[0]))
        return pd.DataFrame({"last": [key[0]], "seen": [seen.astype("<i4").tobytes()],
                             "chances": [np.log10(chances).astype("<f4").tobytes()],
                             "short": [np.log10(short).astype("<f4").tobytes()]})

    last = (F.expr(f"gram div {SYMBOLS}") % SYMBOLS).alias("last")
    parts = (below.select(last, "gram", "count").repartition(SYMBOLS, "last").groupBy("last")
             .applyInPandas(sample, "last bigint, seen binary, chances binary, short binary").collect())
    contexts = SYMBOLS ** CONTEXT
    row = np.full(contexts, SYMBOLS ** 3, np.int32)
    chances = [np.tile(np.log10(root).astype("f4"), (SYMBOLS ** 3 + 1, 1))]
    size = len(chances[0])
    for part in parts:
        older = np.arange(SYMBOLS ** 3)
        row[older * SYMBOLS + part["last"]] = older % SYMBOLS ** 2 * SYMBOLS + part["last"]
        chances[0][np.arange(SYMBOLS ** 2) * SYMBOLS + part["last"]] = np.frombuffer(part["short"], "<f4").reshape(-1, SYMBOLS)
        seen = np.frombuffer(part["seen"], "<i4")
        row[seen * SYMBOLS + part["last"]] = size + np.arange(len(seen))
        chances.append(np.frombuffer(part["chances"], "<f4").reshape(-1, SYMBOLS))
        size += len(seen)
    count = np.zeros((SYMBOLS ** 2, SYMBOLS, 256), "f4")
    spelled_bytes = grams.where(F.col("gram") >= SPELLINGS).toArrow()
    count.reshape(-1)[spelled_bytes["gram"].to_numpy() - SPELLINGS] = spelled_bytes["count"].to_numpy()
    count += 0.5 * (SYMBOL[None, None, :] == np.arange(SYMBOLS)[None, :, None])
    with np.errstate(divide="ignore", invalid="ignore"):
        spelling = np.log10(count / count.sum(-1, keepdims=True))
    return Spelling(row, np.concatenate(chances), spelling.astype("f4").reshape(-1))


def score_documents(docs: DataFrame, frequent: int = FREQUENT, word_share: float = WORD_SHARE) -> DataFrame:
    """Per document: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    Tokens are the lower-cased words (A to Z) and one end. ``score`` is the
    model's log10 probability of the text, ``base_score`` that of word
    frequencies with half a count added; ``n_known`` counts tokens seen in
    training, ``train_tokens`` all of training's. Whole texts are learned
    and scored; a null text is empty and has only its end.

    ``lang``, where the table has it, names the restaurant that a document's
    words are drawn from. The ``frequent`` commonest words go to every task. Tokens of other words
    meet their counts in a join, so no task holds the vocabulary.
    """
    spark = docs.sparkSession
    names = [] if "lang" not in docs.columns else [row["lang"] for row in docs.where("lang is not null").groupBy("lang").count()
                                                   .orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()]
    number = F.coalesce(F.array_position(F.array(*map(F.lit, names)), F.col("lang")), F.lit(0)) if names else F.lit(0)
    docs = docs.select(F.col("doc_id").cast("bigint"), number.cast("int").alias("lang"), "text")
    by_lang, grams = count_corpus(docs)
    spelling = spark.sparkContext.broadcast(vars(learn_spelling(grams)))
    words = stored(by_lang.groupBy("word").agg(
        F.sum("count").alias("count"), F.map_from_entries(F.collect_list(F.struct("lang", "count"))).alias("by_lang")))
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    langs = [F.coalesce(F.try_element_at("by_lang", F.lit(lang)), F.lit(0)) for lang in range(len(names) + 1)]
    common = words.orderBy(F.desc("count"), "word").limit(frequent).select("word", F.array("count", *langs).alias("counts")).toArrow()
    counts = common["counts"].combine_chunks().flatten().to_numpy().reshape(-1, len(names) + 2).astype("f4")
    known_words = spark.sparkContext.broadcast(({word: i for i, word in enumerate(common["word"].to_pylist())}, counts))
    floor, spare = total + 0.5 * (distinct + 1), 1.0 - word_share
    # How each language's restaurant weighs its own customers and its parent; number 0 has only the parent.
    customer, parent = [0.0] * (len(names) + 1), [1.0] * (len(names) + 1)
    for row in by_lang.where("lang > 0").groupBy("lang").agg(F.sum("count").alias("n"), F.count("*").alias("tables")).collect():
        customer[row["lang"]] = 1 / (STRENGTH + row["n"])
        parent[row["lang"]] = (STRENGTH + DISCOUNT * row["tables"]) / (STRENGTH + row["n"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (numbers, counts), model = known_words.value, Spelling(**spelling.value)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows, langs, words, spellings, sums = [], [], [], [], []
            for doc_id, lang, text in zip(batch.column("doc_id").to_pylist(), batch.column("lang").to_pylist(), batch.column("text")):
                found = words_of(text.as_py())
                spelled_as = model.word_scores(found)
                found.append(END)
                place = np.fromiter((numbers.get(word, -1) for word in found), np.int64, len(found))
                away = np.flatnonzero(place < 0)
                here = place >= 0
                count, own = counts[place[here], 0].astype(float), counts[place[here], lang + 1]
                shared = word_share * count / total + spare * 10.0 ** spelled_as[here]
                chance = np.maximum(own - DISCOUNT, 0) * customer[lang] + parent[lang] * shared
                row += 1
                # A key with a space is no word, so this row meets none in the join.
                sums.append((row, b" %d" % row, doc_id, len(found), int(here.sum()),
                             np.log10((count + 0.5) / floor).sum(), np.log10(chance).sum()))
                rows.append(np.full(len(away), row))
                langs.append(np.full(len(away), lang))
                words.extend(found[i] for i in away)
                spellings.append(spelled_as[away])
            columns = list(zip(*sums)) or [()] * 7
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns[:2], types[:2]), *(pa.nulls(len(sums), kind) for kind in types[2:4]),
                                              *map(pa.array, columns[2:], types[4:])], schema.names)
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, (np.concatenate(rows), words, np.concatenate(langs), np.concatenate(spellings)), types[:4]),
                 *(pa.nulls(len(words), kind) for kind in types[4:])], schema.names)

    schema = pa.schema([("row", pa.int64()), ("word", pa.binary()), ("lang", pa.int32()), ("spelled_as", pa.float64()),
                        ("doc_id", pa.int64()), ("tokens", pa.int64()), ("known", pa.int64()), ("base", pa.float64()),
                        ("model", pa.float64())])
    types = schema.types
    scored = docs.select("doc_id", "lang", whole_text().cast("binary").alias("text")).mapInArrow(
        score, "row bigint, word binary, lang int, spelled_as double, doc_id bigint, tokens bigint, known bigint, base double, model double")
    count, rare = F.coalesce("count", F.lit(0)), F.col("spelled_as").isNotNull()
    own = F.coalesce(F.try_element_at("by_lang", F.col("lang")), F.lit(0))
    shared = word_share * count / max(total, 1) + spare * F.pow(F.lit(10.0), "spelled_as")
    chance = (F.greatest(own - DISCOUNT, F.lit(0.0)) * F.get(F.array(*map(F.lit, customer)), F.col("lang"))
              + F.get(F.array(*map(F.lit, parent)), F.col("lang")) * shared)
    base = F.when(rare, F.log10((count + 0.5) / floor)).otherwise(F.col("base"))
    model = F.when(rare, F.log10(chance)).otherwise(F.col("model"))
    known = F.when(rare, (count > 0).cast("bigint")).otherwise(F.col("known"))
    return (scored.join(words, "word", "left")
            .groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.sum("tokens").alias("n_tokens"), F.sum(known).alias("n_known"),
                                F.sum(base).alias("base_score"), F.sum(model).alias("score"))
            .select("doc_id", (~training(F.col("doc_id"))).alias("held_out"), "n_tokens", "n_known",
                    F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score"))


def run_score_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents scored by a model of the training ones."""
    return score_documents(read_table(spark, root, "documents"))
