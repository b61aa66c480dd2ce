"""Personal data in text: known formats, and identifiers found by the contexts that known ones stand in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketspark.llm.text import stored, whole_text
from marketspark.sources.tables import read_table

#: Java patterns by kind. Possessive repeats keep long runs of characters
#: linear; an address starts where a run of its characters or the last match ends.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Words with a digit or an at sign: what may identify someone.
IDENTIFIER = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
#: The last one or two words of a text.
LAST_WORDS = r"(?<!\S)(\S++(?:\s++\S++)?+)\s*+$"
#: Contexts that every task knows; the others are looked up by a join.
FREQUENT = 100_000
CONTEXT = "context"
KINDS = [*FORMATS, CONTEXT]


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The check sum of card numbers: every second digit from the right counts twice."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(number, place, F.lit(1)).cast("int")
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when((F.char_length(number) - place) % 2 == 1, twice).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.char_length(number)), F.lit(0), add) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    number = digits(value)
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", ""))
        return F.forall(parts, lambda part: (F.char_length(part) <= 3) & (F.lpad(part, 3, "0") <= "255"))
    if kind == "card":
        return F.char_length(number).between(14, 19) & passes_luhn(number)
    if kind == "phone":
        return F.char_length(number).between(10, 15)
    return F.lit(True)


def match(kind: int, i: Column | int = 0, gap: Column | str = "", value: Column | str = "") -> Column:
    """A match: its number among those of its kind, its length and that of the text before it, and what its kind needs."""
    value, gap, word = F.lit(value), F.lit(gap), kind == len(FORMATS)
    return F.struct(
        F.lit(kind).alias("kind"), F.lit(i).alias("i"), F.char_length(gap).alias("gap"), F.char_length(value).alias("length"),
        (value if word else F.lit(None).cast("string")).alias("value"),
        (F.regexp_extract(gap, LAST_WORDS, 1) if word else F.lit(None).cast("string")).alias("words"),
        (valid(KINDS[kind], value) if 0 <= kind < len(FORMATS) else F.lit(False)).alias("good"))


def matches(kind: int, text: Column, pattern: str) -> Column:
    """An array of all matches from left to right."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    # After the last match comes a gap without a value.
    return F.transform(F.filter(pairs, lambda pair: pair["value"].isNotNull()),
                       lambda pair, i: match(kind, i, pair["gap"], pair["value"]))


def trusted_contexts(graph: DataFrame, rounds: int, support: int, least: float, frequent: int = FREQUENT) -> DataFrame:
    """``context, value`` edges of ``graph(context, value, seed)`` that lead to new identifiers.

    Seeds are trusted. A context is trusted as far as the different values in
    it are, once it has ``support`` of them. Contexts trusted by ``least`` speak
    together for a value, unless they are under a quarter of its contexts: small
    numbers stand everywhere and would carry trust to chapters and years. This
    is repeated ``rounds`` times.
    """
    edges = stored(graph.groupBy("context", "value").agg(F.max(F.col("seed").cast("double")).alias("seed")))
    trust = edges.select("context", "value", "seed", F.col("seed").alias("trust"))
    for _ in range(rounds):
        contexts = stored(trust.groupBy("context").agg(F.avg("trust").alias("context_trust"), F.count("*").alias("values"))
                          .where(F.col("values") >= support))
        # Contexts of many values meet them by a broadcast, so that no task gets all values of one.
        common = F.broadcast(contexts.orderBy(F.desc("values"), "context").limit(frequent).drop("values"))
        others = contexts.drop("values").join(common, "context", "left_anti")
        linked = edges.join(common, "context").unionByName(edges.join(common, "context", "left_anti").join(others, "context"))
        speaks = F.col("context_trust") >= least
        doubt = F.exp(F.sum(F.when(speaks, F.log(1.0 - F.least("context_trust", F.lit(0.999)))).otherwise(0.0)))
        together = F.when(4 * F.count_if(speaks) >= F.count("*"), 1.0 - doubt).otherwise(0.0)
        values = linked.groupBy("value").agg(F.greatest(F.max("seed"), together).alias("trust"))
        trust = stored(linked.join(values, "value").select("context", "value", "seed", "trust", "context_trust"))
    return trust.where(F.col("context_trust") >= least).select("context", "value")


def placed_matches(docs: DataFrame) -> DataFrame:
    """``row, doc_id, kind, start, end, value, context, good`` of every match, and a row of kind -1 for each document.

    Places are sums over the matches before, in code points, so the work
    grows with a text's length only. ``context`` holds the two words before
    an identifier, of any length, and ``good`` tells valid known formats.
    """
    text, document = F.col("text"), F.array(match(-1))
    found = F.concat(document, *(matches(kind, text, pattern) for kind, pattern in enumerate([*FORMATS.values(), IDENTIFIER])))
    rows = (docs.select("doc_id", F.monotonically_increasing_id().alias("row"), whole_text().alias("text"))
            .select("doc_id", "row", F.explode(F.when(text.rlike("[0-9@]"), found).otherwise(document)).alias("match"))
            .select("doc_id", "row", "match.*").repartition("row"))
    word = F.col("kind") == len(FORMATS)
    before = Window.partitionBy("row", "kind").orderBy("i")
    start = F.sum(F.col("gap") + F.col("length")).over(before) - F.col("length")
    words = F.concat_ws(" ", F.lag("value", 2).over(before), F.lag("words").over(before), F.lag("value").over(before), "words")
    rows = rows.select("doc_id", "row", "kind", "length", "value", "good", start.alias("start"), words.alias("words"))
    value = F.regexp_replace("value", r"""[.,;:!?)"']+$""", "")
    return rows.select("doc_id", "row", "kind", "good", "start", value.alias("value"),
                       (F.col("start") + F.when(word, F.char_length(value)).otherwise(F.col("length"))).alias("end"),
                       F.regexp_replace(F.lower(F.regexp_extract("words", LAST_WORDS, 1)), r"\s+", " ").alias("context"))


def personal_data(docs: DataFrame, rounds: int = 2, support: int = 5, least: float = 0.8) -> DataFrame:
    """Per document: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``.

    ``spans`` lists ``kind:start:end`` by start, joined by commas;
    ``base_sha256`` is the checksum of that list without spans of kind
    ``context``. Whole texts are read; a null text is empty. Every row is a
    document of its own, also if it repeats another or has no ``doc_id``.

    Known formats are the seeds. The two words before an identifier are its
    context, whatever the identifier looks like; contexts in which mostly known
    identifiers stand point to unknown ones of any form.
    """
    word, known = F.col("kind") == len(FORMATS), F.col("good")
    # An identifier is a seed if a known span that starts before its end also ends after its start.
    so_far = Window.partitionBy("row").orderBy(F.when(word, F.col("end")).otherwise(F.col("start")), F.when(word, 0).otherwise(1))
    reach = F.max(F.when(known, F.col("end"))).over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    rows = stored(placed_matches(docs).where(known | word | (F.col("kind") < 0))
                  .withColumn("seed", F.coalesce(reach > F.col("start"), F.lit(False))))

    words = rows.where(word & (F.col("start") < F.col("end")) & (F.col("context") != "")).select(
        "row", "kind", "start", "end", "value", "context", "seed")
    new = words.where("not seed").join(trusted_contexts(words, rounds, support, least), ["context", "value"])
    spans = rows.where(~word).select("row", "doc_id", "kind", "start", "end").unionByName(
        new.select("row", "kind", "start", "end"), allowMissingColumns=True)

    names = F.array(*map(F.lit, KINDS))
    span = F.struct("start", "kind", F.concat_ws(":", F.get(names, F.col("kind")), F.col("start").cast("string"),
                                                 F.col("end").cast("string")).alias("span"))

    def joined(chosen: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.when(chosen, span))), lambda s: s["span"]), ",")

    return spans.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), *(F.count_if(F.col("kind") == i).alias(f"n_{kind}") for i, kind in enumerate(FORMATS)),
        F.sha2(joined((F.col("kind") >= 0) & ~word), 256).alias("base_sha256"), joined(F.col("kind") >= 0).alias("spans")).drop("row")


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data(read_table(spark, root, "documents"))
