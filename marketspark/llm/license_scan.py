"""Licenses that documents state: exact phrases, blocks with most words of a known notice, and quoted license texts."""

from __future__ import annotations

import math
import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm.decontamination import benchmark_leaks
from marketspark.llm.text import stored, whole_text
from marketspark.sources.tables import read_table

#: Phrases that name a license by themselves, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Notices as commonly printed, in lower-case words: label, the words in a row
#: that tell the license from others, and the notice.
NOTICES = [
    ("mit", "mit", "released under the mit license"),
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "apache", "licensed under the apache license version 2 0"),
    ("gpl", "gnu general", "free software under the terms of the gnu general public license"),
    ("gpl", "gnu general", "licensed under the gnu general public license version 3"),
    ("bsd", "bsd", "released under the bsd license"),
    ("bsd", "source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl-2", "mozilla", "subject to the terms of the mozilla public license version 2 0"),
    ("mpl-2", "mozilla", "licensed under the mozilla public license version 2 0"),
    ("cc-by-nc", "by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "by sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "attribution noncommercial",
     "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-sa", "attribution sharealike",
     "licensed under a creative commons attribution sharealike 4 0 international license"),
    *(("cc-by", f"by {version}", f"licensed under cc by {version} 0") for version in (2, 3, 4)),
    *(("cc-by", f"attribution {version}",
       f"licensed under a creative commons attribution {version} 0 international license") for version in (2, 3, 4)),
]

#: License texts by file name, with their labels.
TEXTS = {"mit": "mit", "apache-2": "apache-2", "gpl-2": "gpl", "gpl-3": "gpl", "bsd": "bsd", "mpl-2": "mpl-2"}


def license_paragraphs() -> list[tuple[str, str]]:
    """``label, text`` of all paragraphs of the license texts that are longer than a heading or a short remark."""
    folder = Path(__file__).with_name("licenses")
    return [(label, paragraph) for name, label in TEXTS.items()
            for paragraph in re.split(r"\n\s*\n", (folder / f"{name}.txt").read_text(encoding="utf-8"))
            if len(re.findall(r"\w+", paragraph)) >= 15]


def spaced_words(text: Column) -> Column:
    """The lower-cased words of a text with one space before, between and after them."""
    return F.concat(F.lit(" "), F.ltrim(F.regexp_replace(F.concat(F.lower(text), F.lit(" ")),
                                                         r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")))


def spaces(text: Column) -> Column:
    return (F.char_length(text) - F.char_length(F.replace(text, F.lit(" ")))).cast("bigint")


def notice_matches(texts: DataFrame, containment: float) -> DataFrame:
    """``doc_id, label, share`` where a block of text holds at least ``containment`` of a notice's words.

    An exact set-similarity join. The notices' words are ordered by how rare
    they are in all texts. Whatever misses at most a given number of a
    notice's words has one of its rarest ones (prefix filter), so only places
    of these words are looked at. The block around such a place is as long as
    the notice to either side (length and position filter) and is compared in
    full; it must also hold the words that tell the license from others. The
    notices are a fixed list, small enough to broadcast.
    """
    spark = texts.sparkSession
    notices = [(i, label, sorted(set(notice.split())), len(notice.split()), f" {telling} ")
               for i, (label, telling, notice) in enumerate(NOTICES)]
    table = spark.createDataFrame(notices, "notice int, label string, words array<string>, reach int, telling string")
    every = F.broadcast(table.select(F.explode("words").alias("word")).distinct())
    counted = texts.select(F.explode("words").alias("word")).join(every, "word").groupBy("word").count()
    rarity = {row["word"]: row["count"] for row in counted.collect()}
    prefixes = [(i, word) for i, _, words, *_ in notices
                for word in sorted(words, key=lambda w: (rarity.get(w, 0), w))[:len(words) - math.ceil(containment * len(words)) + 1]]
    rare = spark.createDataFrame(prefixes, "notice int, word string").join(
        table.withColumnRenamed("words", "notice_words"), "notice")
    places = (texts.select("doc_id", "words", F.posexplode("words").alias("at", "word")).join(F.broadcast(rare), "word")
              .select("doc_id", "notice", "label", "notice_words", "telling",
                      F.slice("words", F.greatest(F.lit(1), F.col("at") + 1 - F.col("reach")), 2 * F.col("reach") + 1).alias("block")))
    # Stored, so that blocks are compared for these places alone and never inside the join.
    found = stored(places.distinct())
    share = F.size(F.array_intersect("notice_words", "block")) / F.size("notice_words")
    told = F.contains(F.concat(F.lit(" "), F.array_join("block", " "), F.lit(" ")), F.col("telling"))
    return found.where(told).select("doc_id", "label", share.alias("share")).where(F.col("share") >= containment)


def quoted_texts(docs: DataFrame, least_share: float) -> DataFrame:
    """``doc_id, label, share`` where a document quotes a paragraph of a license text, or 40 words of a longer one.

    Licenses share phrases of up to 20 words, so shorter quotes don't tell them
    apart. Where paragraphs of two licenses match the same place, the closer one counts.
    """
    paragraphs = docs.sparkSession.createDataFrame(
        [(i, label, text) for i, (label, text) in enumerate(license_paragraphs())], "item_id int, label string, text string")
    quotes = benchmark_leaks(docs, paragraphs, window=40, least_share=least_share)
    quotes = (quotes.join(F.broadcast(paragraphs), "item_id").groupBy("doc_id")
              .agg(F.collect_list(F.struct("label", F.col("best_share").alias("share"), "first_word")).alias("quotes")))
    closest = F.filter("quotes", lambda q: ~F.exists("quotes", lambda other: (
        (other["label"] != q["label"]) & (other["share"] > q["share"]) & (F.abs(other["first_word"] - q["first_word"]) < 40))))
    return quotes.select("doc_id", F.inline(closest)).drop("first_word")


def license_statements(docs: DataFrame, containment: float = 0.8) -> DataFrame:
    """Per document: ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``.

    ``n_base`` counts the places of all phrases; ``first_word`` and
    ``last_word`` are the first and last word at which one starts, null
    without any. ``labels`` adds those of notices and license texts found by
    similarity, and ``score`` is the best share of one found, 1 for a phrase. Whole texts
    are read; a null text has no words. Rows that share a ``doc_id`` share the
    labels found by similarity.
    """
    text = docs.select("doc_id", spaced_words(whole_text()).alias("text"))
    matched = (notice_matches(text.select("doc_id", F.split("text", " ").alias("words")), containment)
               .unionByName(quoted_texts(docs, containment))
               .groupBy("doc_id").agg(F.collect_set("label").alias("found"), F.max("share").alias("share")))
    n_words = spaces(F.col("text")) - 1
    columns, firsts, lasts, counts, labels = {}, [], [], [], []
    for i, (phrase, label) in enumerate(PHRASES.items()):
        # The space after a phrase stays, as it may open the next one.
        parts = F.when(F.contains("text", F.lit(f" {phrase} ")), F.split("text", f" {phrase}(?= )", -1))
        columns[f"parts{i}"] = parts
        column = F.col(f"parts{i}")
        counts.append(F.when(column.isNotNull(), F.size(column) - 1).otherwise(0))
        firsts.append(spaces(column[0]))
        lasts.append(F.col("n_words") - (spaces(F.element_at(column, -1)) - 1) - len(phrase.split()))
        labels.append(F.when(column.isNotNull(), F.lit(label)))
    base = text.select("doc_id", n_words.alias("n_words"), *(value.alias(name) for name, value in columns.items()))
    base = base.select("doc_id", "n_words", sum(counts[1:], counts[0]).cast("bigint").alias("n_base"),
                       F.least(*firsts).alias("first_word"), F.greatest(*lasts).alias("last_word"),
                       F.array_sort(F.array_compact(F.array(*labels))).alias("base"))
    none = F.array().cast("array<string>")
    return base.join(matched, "doc_id", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("found", none))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def run_license_statements(spark: SparkSession, root: str) -> DataFrame:
    """Licenses stated in all documents."""
    return license_statements(read_table(spark, root, "documents"))
