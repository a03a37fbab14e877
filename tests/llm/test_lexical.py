"""Ranked search against a plain scoring of every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from conftest import prose

from lapsekit.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in TERM.findall(text or "")]


def plain_search(docs: list[tuple], text: str | None, k: int) -> list[tuple[int, int | None, int]]:
    held = [(i, Counter(plain_terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    scores = []
    for i, counts in held:
        score, norm = 0, 10 + 90 * counts.total() * n_docs // max(n_terms, 1)
        for term in set(plain_terms(text)) & set(counts):
            df = sum(term in c for _, c in held)
            score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * counts[term] // (1000 * counts[term] + 8 * norm))
        if score:
            scores.append((-score, i is None, i or 0, i))
    return [(rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scores)[:k], 1)]


@pytest.fixture(params=[16_000_000, 3_000], ids=["one block", "many blocks"])
def block_bytes(request, monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK_BYTES", request.param)


def test_finds_the_same_documents_as_plain_scoring(spark, odd_texts, block_bytes):
    texts = [t for t in odd_texts if len(t or "") < 10_000] + [prose(k, 20 + 7 * k % 300, words=150) for k in range(150)] + [prose(3, 60, words=150)] * 15
    docs = [(None if k == 40 else 1000 - k, t) for k, t in enumerate(texts)]
    asked = [(k, prose(500 + k, 25, words=150)) for k in range(12)] + [(50, None), (51, "..."), (52, "unknown"), (53, "KA ka Ünï 漢字"), (54, prose(3, 60, words=150)), (54, prose(3, 60, words=150))]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = lexical.search(lexical.build_index(table), spark.createDataFrame(asked, "item_id int, text string"), k=7)
    got = {}
    for r in found.orderBy("item_id", "rank").collect():
        got.setdefault(r["item_id"], []).append((r["rank"], r["doc_id"], r["score"]))
    assert got == {i: best for i, t in asked if (best := plain_search(docs, t, 7))}


def test_joint_maxima_bound_every_document(spark, block_bytes):
    docs = [(k, prose(k, 15, words=40)) for k in range(300)]
    index = lexical.build_index(spark.createDataFrame(docs, "doc_id long, text string"))
    assert len(index.joint) == min(lexical.PAIRED_TERMS, index.dictionary.count())
    single = {a: pairs[a] // 2 for a, pairs in index.joint.items()}
    tighter = sum(index.joint[a][b] < single[a] + single[b] for a in single for b in single)
    assert tighter > len(single) and all(index.joint[a][b] >= max(single[a], single[b]) for a in single for b in single)
    terms = sorted(single, key=single.get)
    bounds = lexical.score_bounds(terms, [single[t] for t in terms], index.joint)
    assert bounds == sorted(bounds) and bounds[-1] < sum(single.values())


def test_empty_tables(spark, no_docs):
    index = lexical.build_index(no_docs)
    asked = spark.createDataFrame([(1, "la")], "item_id int, text string")
    assert lexical.search(index, asked).count() == 0
    full = lexical.build_index(spark.createDataFrame([(1, "la")], "doc_id long, text string"))
    assert lexical.search(full, asked.limit(0)).count() == 0
