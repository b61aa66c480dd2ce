"""Small tables with odd rows, made up for these tests."""

from __future__ import annotations

import random

import pytest

SPACES = " \t\n\x0b\x0c\r"


def invented(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, copies, near copies, one very long text and ordinary ones."""
    rng = random.Random(3)
    texts = [None, "", " \t\r\n ", "one", "two words", " ", "İSTANBUL ǅ K"]
    for _ in range(40):
        text = invented(rng, rng.randint(5, 200))
        texts += [text] * rng.choice([1, 1, 2, 7])
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        texts.append("\n".join(words))
        texts.append("  " + text.upper())
    texts.append(invented(rng, 30_000))
    return texts


@pytest.fixture(scope="session")
def docs(spark, odd_texts):
    """The texts with a column that clashes with the operators' own, and repeated and missing ids."""
    rows = [(i, text, f"s{i % 3}" if i % 7 else None, "x") for i, text in enumerate(odd_texts)]
    rows += [rows[8], rows[8], (None, "no id", None, "x")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, row string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
