"""Byte-level BPE against tiktoken, and packing against a tokenizer and the capacity bound."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsekit.llm import bpe, packing


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def word_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_ids_equal_tiktoken_and_decode_to_the_text(odd_docs, odd_texts, ranks):
    reference = tiktoken.Encoding("reference", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode(bpe.encode(odd_docs, ranks), ranks).collect()
    assert len(rows) == len(odd_texts) + 1
    for row in rows:
        text = odd_texts[row["doc_id"]] or ""
        assert row["ids"] == reference.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_model_serialised_from_ranks_merges_by_rank():
    ranks = {bytes([b]): b for b in range(256)} | {b"bc": 256, b"ab": 257, b"abc": 258}
    encoder = bpe._Encoder(bpe.serialised_model(ranks), np.arange(259), r"\S+")
    reference = tiktoken.Encoding("small", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    for text in ("abcab", "abbc", "bcabcbc", "aabbcc"):
        assert np.frombuffer(encoder[text], "<i4").tolist() == reference.encode_ordinary(text)


def test_bpe_of_no_rows(no_docs, ranks):
    assert bpe.decode(bpe.encode(no_docs, ranks), ranks).collect() == []


def test_pieces_hold_the_tokenizers_ids(odd_docs, odd_texts, word_tokenizer):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_str(word_tokenizer)
    found = defaultdict(dict)
    rows = packing.token_pieces(odd_docs.where("doc_id != 3"), word_tokenizer, 1, 1000).collect()
    for row in rows:
        assert row["start"] == 1000 * row["piece"] and row["length"] == len(row["ids"]) // 4 <= 1000
        found[row["doc_id"]][row["piece"]] = np.frombuffer(row["ids"], "<u4").tolist()
    assert len(found) == len(odd_texts) - 1
    for doc, pieces in found.items():
        ids = reference.encode(odd_texts[doc] or "", add_special_tokens=False).ids
        assert [x for k in sorted(pieces) for x in pieces[k]] == [*ids, 1]


def seats(counts: dict[int, int], capacity: int) -> dict[int, list[tuple[int, int]]]:
    """Sequence -> (offset, length) of every piece by the plan's runs."""
    out = defaultdict(list)
    for length, runs in packing.plan(counts, capacity).groupby("length"):
        ends = [*runs["first"].tolist()[1:], counts[length]]
        for run, end in zip(runs.itertuples(), ends, strict=True):
            for k in range(end - run.first):
                out[run.sequence + k // run.each].append((run.offset + k % run.each * length, length))
    return out


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_plan_fills_sequences_without_gaps(lengths):
    used = seats(dict(Counter(lengths)), 30)
    assert sorted(x for s in used.values() for _, x in s) == sorted(lengths)
    for places in used.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 30
    assert len(used) <= 1.25 * -(-sum(lengths) // 30) + sum(x > 10 for x in lengths)


def test_large_pieces_pair_at_most_twice():
    used = seats({40: 3, 50: 2, 60: 2}, 100)
    assert sorted(sorted(x for _, x in s) for s in used.values()) == [[40], [40, 60], [40, 60], [50, 50]]


def test_packed_rows_keep_their_columns(spark, no_docs):
    pieces = spark.createDataFrame([(k, 0, 700 if k % 3 else 200, "kept", 9) for k in range(3000)], "doc_id long, piece int, length long, note string, offset int")
    rows = packing.pack(pieces, 1000).collect()
    by_sequence = defaultdict(list)
    for row in rows:
        assert row["note"] == "kept"
        by_sequence[row["sequence_id"]].append((row["offset"], row["length"]))
    assert len(rows) == 3000 and len(by_sequence) == 2000
    assert all(sorted(s) in ([(0, 700)], [(0, 700), (700, 200)]) for s in by_sequence.values())
    assert packing.pack(pieces.limit(0), 1000).count() == 0
