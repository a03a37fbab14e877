"""Periodic runs against a plain search over all periods and starts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from conftest import prose

from lapsekit.llm import periodic
from lapsekit.llm.words import text_buffers, text_words, word_hashes


def plain_runs(words: list[str], min_words: int = 24) -> list[tuple[int, int, int]]:
    """All runs by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        begin = 0
        while begin + period < len(words):
            end = begin + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - begin >= max(min_words, 3 * period):
                found.setdefault((begin, end), period)
            begin = max(begin + 1, end - period + 1)
    return sorted((begin, end, period) for (begin, end), period in found.items())


def made_up_words(seed: int) -> list[str]:
    """Random words of a small alphabet with planted periods, cut short and grown into each other."""
    draw = random.Random(seed)
    words = [str(draw.randrange(seed % 7 + 2)) for _ in range(draw.randrange(400))]
    for _ in range(draw.randrange(5)):
        period = [str(draw.randrange(seed % 5 + 1)) for _ in range(draw.randrange(1, 60))]
        at, length = draw.randrange(len(words) + 1), draw.randrange(len(period) * 6)
        words[at:at] = (period * 6)[:length]
    return words


@pytest.mark.parametrize("seed", range(150))
def test_finds_the_same_runs_as_a_plain_search(seed):
    words = made_up_words(seed)
    numbers = np.array([int(hashlib.md5(w.encode()).hexdigest()[:16], 16) for w in words], np.uint64)
    assert periodic.find_runs(numbers, 24) == plain_runs(words)


def plain_report(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = plain_runs(words)
    kept = [w for i, w in enumerate(words) if not any(b + q <= i < e for b, e, q in runs)]
    top = min(runs, key=lambda r: (-(r[1] - r[0]) / r[2], r[0], r[2]), default=None)
    lines = "".join(f"{b},{e - b},{q}\n" for b, e, q in runs)
    best = (None,) * 4 if top is None else (top[0], top[1] - top[0], top[2], 1000 * (top[1] - top[0]) // top[2])
    return len(runs), *best, *(hashlib.sha256(x.encode()).hexdigest() for x in (lines, " ".join(kept)))


def test_report_equals_a_plain_search(spark, odd_texts):
    texts = [t for t in odd_texts if len(t or "") < 10_000]
    texts += [" ".join(made_up_words(seed)) for seed in range(40)] + ["so \t it\ngoes " * 9, prose(3, 50) + " la" * 30 + "\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r[0]: tuple(r)[1:] for r in periodic.run_report(docs).collect()}
    assert got == {k: plain_report(t) for k, t in enumerate(texts)}


def test_keeps_rows_and_columns(odd_docs, no_docs):
    found = periodic.collapse_runs(odd_docs.withColumn("runs", odd_docs.key))
    assert found.columns == [*odd_docs.columns, "runs"]
    before, after = (sorted(map(str, d.drop("runs").collect())) for d in (odd_docs, found))
    assert before == after
    assert periodic.collapse_runs(no_docs).count() == 0


def test_a_very_long_loop_is_cut_to_one_period(spark):
    part = prose(5, 40_000, words=3000)
    docs = spark.createDataFrame([(1, f"{part} " * 5)], "doc_id long, text string")
    row = periodic.collapse_runs(docs).first()
    assert row["text"].split() == part.split() and [tuple(r) for r in row["runs"]] == [(0, 200_000, 40_000)]


def test_long_texts_are_hashed_in_parts(odd_texts):
    data, bounds = text_buffers(pa.array([*odd_texts, " " * 3000, "x" * 9000 + " y"]))
    whole, parts = word_hashes(data, bounds), text_words(data, bounds, size=1000)
    assert all((a == b).all() for a, b in zip(whole, parts, strict=True))
