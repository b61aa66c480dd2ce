"""Secrets in text: known formats, and literals that reach names which speak of secrets."""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm.text import whole_text
from marketspark.sources.tables import read_table

#: Pattern, group whose length counts, and its least length, by kind.
FORMATS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
NAMED = "named"

#: How much a part of a name says that its value is secret.
SENSITIVE = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "pass": 2, "secret": 3, "credential": 3, "credentials": 3,
    "token": 2, "auth": 1, "bearer": 2, "private": 1, "signing": 1, "encryption": 1, "access": 1, "api": 1, "key": 1,
}
SENSITIVE_NAME = re.compile("|".join(SENSITIVE), re.IGNORECASE)

STRING = r"""(?:\"{3}(?:(?!\"{3}).)*\"{3}|'{3}(?:(?!'{3}).)*'{3}|"[^"\n]*"|'[^'\n]*')"""

#: The parts of source and configuration text that tie a value to a name. Names start
#: where a run of their characters does, and repeats are possessive: a long run is read once.
SYNTAX = re.compile(rf"""
    (?<![A-Za-z0-9_.-])[0-9.-]*+(?P<name>[A-Za-z_][A-Za-z0-9_.-]*+)
    (?: ["']?[ \t]*(?:=>|:=|[=:])[ \t]*                                     # name = value, "name": value, name: value
        (?P<value>(?:{STRING}|[^\s"',;()+]+)(?:[ \t]*\+[ \t]*(?:{STRING}|[A-Za-z_][A-Za-z0-9_.]*))*)
      | \([ \t]*(?P<given>{STRING})[ \t]*\)                                  # set_name("value")
    )""", re.VERBOSE | re.DOTALL)
OPERAND = re.compile(rf"({STRING})|([^\s\"'+]+)", re.DOTALL)
#: A line of its own that opens a section of indented or bracketed settings: ``credentials:`` or ``[credentials]``.
SECTION = re.compile(r"""^([ \t]*+)(?:-[ \t]+)?(?:\[([^\]\n]+)\]|["']?([A-Za-z_][A-Za-z0-9_.-]*+)["']?[ \t]*:[ \t]*[{|>]?)[ \t]*$""",
                     re.MULTILINE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Literal:
    """What a name holds: texts of the document and other literals, joined.

    Only places, sizes and counts are kept, so a name may stand for any
    length, also where text is appended to itself again and again.
    """

    def __init__(self, parts: list[Literal | tuple[int, int]], text: str):
        self.parts = parts
        self.size, self.counts = 0, Counter()
        for part in parts:
            if isinstance(part, Literal):
                self.size += part.size
                self.counts += part.counts
            else:
                self.size += part[1] - part[0]
                self.counts.update(text[slice(*part)])

    def places(self, seen: set[int]) -> Iterator[tuple[int, int]]:
        """Where its texts stand, leaving out literals in ``seen``."""
        todo = [self]
        while todo:
            literal = todo.pop()
            if id(literal) not in seen:
                seen.add(id(literal))
                for part in literal.parts:
                    if isinstance(part, Literal):
                        todo.append(part)
                    else:
                        yield part


def sections(text: str) -> Iterator[tuple[int, int, str]]:
    """Sections of settings as start, end and name; an indented one ends where the indentation does."""
    open_ones: list[tuple[int, int, str]] = []
    for line in re.finditer(r"^([ \t]*+)(?=\S).*$", text, re.MULTILINE):
        indent, bracket = len(line[1]), SECTION.match(line[0])
        while open_ones and (indent <= open_ones[-1][0] if open_ones[-1][0] >= 0 else bracket and bracket[2]):
            _, start, name = open_ones.pop()
            yield start, line.start(), name
        if bracket:
            open_ones.append((-1 if bracket[2] else indent, line.end(), bracket[2] or bracket[3]))
    for _, start, name in open_ones:
        yield start, len(text), name


def assignments(text: str) -> Iterator[tuple[str, int, Literal]]:
    """Every name of a text that gets a value, where it stands and the literal that it gets.

    Quoted strings (also over several lines), bare configuration values,
    arguments of a call like ``set_name("...")``, joined strings and names
    assigned before are followed, so ``a = "x1"; password = a + "y2"`` gives
    ``password`` a literal from two places. In ``key="name" value="..."`` the
    value belongs to the name.
    """
    known: dict[str, Literal] = {}
    key = None
    for found in SYNTAX.finditer(text):
        group = "value" if found["value"] else "given"
        parts: list[Literal | tuple[int, int]] = []
        for part in OPERAND.finditer(found[group]):
            start, end = (found.start(group) + at for at in part.span())
            if part[1]:
                quotes = 3 if part[1][:3] in ('"""', "'''") and len(part[1]) >= 6 else 1
                parts.append((start + quotes, end - quotes))
            else:
                parts.append(known.get(part[0], (start, end)))
        literal = Literal(parts, text)
        name = found["name"]
        if name.lower() in ("key", "name", "id") and literal.size < 100:
            key = "".join(text[slice(*place)] for place in literal.places(set()))
        elif name.lower() == "value" and key:
            name, key = key, None
        known[name] = literal
        yield name, found.start(), literal


def secrecy(name: str, literal: Literal) -> float:
    """How sure a literal is a secret: what its name says and how random it looks.

    Literals with spaces are prose, except for names that speak of phrases.
    """
    parts = [part.lower() for part in NAME_PART.findall(name)]
    said = sum(SENSITIVE.get(part, 0) for part in parts)
    if not said or literal.size < 8 or (literal.counts[" "] and not {"passphrase", "phrase"} & {*parts}):
        return 0.0
    entropy = -sum(n / literal.size * math.log2(n / literal.size) for n in literal.counts.values())
    mixed = any(c.isdigit() for c in literal.counts) and any(c.isalpha() for c in literal.counts)
    return said + entropy / 2 + mixed


def scan_secrets(text: str, least: float = 4.0) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by start and then kind.

    Known formats keep their whole matches. A literal is added as ``named``
    when its name and look score at least ``least`` and no known format
    already covers a part of it.
    """
    spans = [(kind, *found.span()) for kind, (pattern, group, least_length) in FORMATS.items()
             for found in pattern.finditer(text) if len(found[group]) >= least_length]
    if SENSITIVE_NAME.search(text):
        ahead = sorted((part for part in sections(text) if SENSITIVE_NAME.search(part[2])), reverse=True)
        around: list[tuple[int, int, str]] = []
        new, seen = set(), set()
        for name, at, literal in assignments(text):
            while ahead and ahead[-1][0] <= at:
                around.append(ahead.pop())
            while around and around[-1][1] <= at:
                around.pop()
            section = around[-1][2] if around else ""
            if secrecy(f"{section} {name}", literal) >= least:
                new.update(literal.places(seen))
        starts = sorted(start for _, start, _ in spans)
        reach = list(accumulate((end for _, _, end in sorted(spans, key=lambda span: span[1])), max))
        for start, end in new:
            before = bisect_left(starts, end)
            if end > start and not (before and reach[before - 1] > start):
                spans.append((NAMED, start, end))
    kinds = [*FORMATS, NAMED]
    return sorted(spans, key=lambda span: (span[1], kinds.index(span[0]), span[2]))


def secrets(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` and ``spans``.

    ``spans`` lists ``kind:start:end``, joined by commas; ``base_sha256`` is
    the checksum of that list without the ``named`` ones. Whole texts are
    read; a null text is empty and has no spans. Rows that repeat stay.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                spans = scan_secrets(text.as_py())
                shown = ["%s:%d:%d" % span for span in spans]
                base = ",".join(s for s, span in zip(shown, spans) if span[0] != NAMED)
                count = Counter(kind for kind, _, _ in spans)
                rows.append((doc_id.as_py(), *(count[kind] for kind in FORMATS),
                             hashlib.sha256(base.encode()).hexdigest(), ",".join(shown)))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    schema = pa.schema([("doc_id", pa.int64()), *((f"n_{kind}", pa.int64()) for kind in FORMATS),
                        ("base_sha256", pa.string()), ("spans", pa.string())])
    return docs.select(F.col("doc_id").cast("bigint"), whole_text().alias("text")).mapInArrow(
        scan, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string")


def run_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents."""
    return secrets(read_table(spark, root, "documents"))
