"""Small document tables for the corpus operators, with odd rows among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int, words: int = 400) -> str:
    """``n`` made-up words from a vocabulary of ``words``, in sentences."""
    draw = random.Random(seed)
    syllables = ["ka", "lo", "mi", "tér", "un", "sha", "ver", "di", "ou", "ra"]
    vocabulary = ["".join(random.Random(k).choices(syllables, k=1 + k % 4)) for k in range(words)]
    return " ".join(draw.choice(vocabulary) + ("." if draw.random() < 0.1 else "") for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Nulls, blanks, marks without letters, one very long text, copies and other scripts."""
    long = prose(7, 30_000)
    return [None, "", " \n\t ", "a", "...", "12 345", "Ünï cödé 漢字 🙂 é", "x" * 5000, long, long, "tab\tand\x1cseparator", "two\n\nsections\nhere", None]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts with a repeated row, and columns named like those that operators add."""
    rows = [(k, t, None if k % 3 else "en", "made up", len(t or "")) for k, t in enumerate(odd_texts)]
    docs = spark.createDataFrame(rows + rows[3:4], SCHEMA)
    return docs.selectExpr("*", "'mine' AS ids", "'mine' AS lang_pred", "1 AS n_removed", "2 AS shard", "'mine' AS component_id", "'mine' AS key", "'mine' AS length")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
