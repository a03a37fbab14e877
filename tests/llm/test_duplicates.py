"""SimHash, repeated passages, vectors and components against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from conftest import prose

from lapsekit.llm import embeddings, simhash, substrings
from lapsekit.llm.components import components
from lapsekit.llm.words import word_hashes


def smallest_reachable(nodes, links) -> dict:
    """Smallest node of each node's component."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    draw = random.Random(3)
    links = [(k, k + 1) for k in range(0, 300)] + [(1000, k) for k in range(1001, 1400)] + [(5000, 5000)]
    links += [(draw.randrange(2000, 2400), draw.randrange(2000, 2400)) for _ in range(250)]
    draw.shuffle(links)
    expected = smallest_reachable({n for x in links for n in x}, links)
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()}
    assert {n: found.get(n, n) for n in expected} == expected
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprints_up_to_four_bits_apart_share_a_key():
    draw = np.random.default_rng(5)
    values = draw.integers(0, 1 << 63, 4000, dtype=np.uint64) * np.uint64(2) + draw.integers(0, 2, 4000, dtype=np.uint64)
    other = values.copy()
    for _ in range(4):
        other ^= np.uint64(1) << draw.integers(0, 64, 4000, dtype=np.uint64)
    shared = [set() for _ in values]
    for place, key in zip(*simhash.keys_of(values), strict=True):
        shared[place].add(key)
    hit = np.zeros(len(values), bool)
    for place, key in zip(*simhash.keys_of(other), strict=True):
        hit[place] |= key in shared[place]
    assert hit.all()


def brute_groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    ids = sorted(prints)
    links = [(a, b) for k, a in enumerate(ids) for b in ids[k + 1:] if (prints[a] ^ prints[b]).bit_count() <= distance]
    return smallest_reachable(ids, links)


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_simhash_groups_equal_brute_force(spark, distance):
    """Texts with one to a few words changed, and a dense group of near copies."""
    texts = []
    for k in range(60):
        base = prose(k, 200).split()
        for copy in range(4):
            texts.append(" ".join(base[:copy * 3] + [f"new{k}"] * copy + base[copy * 3:]))
    dense = prose(999, 300).split()
    texts += [" ".join([*dense[:k], "other", *dense[k + 1:]]) for k in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = simhash.near_duplicates(docs, 4, distance).collect()
    prints = {r["doc_id"]: r["fingerprint"] % 2**64 for r in rows}
    assert prints == {k: simhash.fingerprint(t, 4) for k, t in enumerate(texts)}
    assert {r["doc_id"]: r["component_id"] for r in rows} == brute_groups(prints, distance)


def test_simhash_bits_are_majorities_of_shingle_hashes():
    import xxhash

    text = "One two  THREE\tfour five\nÉsix seven one two three four"
    words = ["one", "two", "three", "four", "five", "Ésix", "seven", "one", "two", "three", "four"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]), seed=42) for k in range(8)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 4)
    assert simhash.fingerprint(text, 4) == expected
    assert simhash.fingerprint("One Two", 4) == xxhash.xxh64_intdigest("one two", seed=42)


def test_simhash_of_odd_rows(odd_docs, odd_texts, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == len(odd_texts) + 1
    group = {r["doc_id"]: r["component_id"] for r in rows}
    assert group[0] == group[1] == group[2] == group[12] == 0 and group[8] == group[9] == 8
    assert simhash.near_duplicates(no_docs).count() == 0
    with pytest.raises(ValueError):
        simhash.near_duplicates(no_docs, distance=5)


WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def brute_removed(texts: list[str | None], length: int) -> list[list[bool]]:
    words = [WORDS.findall(t or "") for t in texts]
    seen = Counter(tuple(w[k:k + length]) for w in words for k in range(len(w) - length + 1))
    out = []
    for w in words:
        gone = [False] * len(w)
        for k in range(len(w) - length + 1):
            if seen[tuple(w[k:k + length])] > 1:
                gone[k:k + length] = [True] * length
        out.append(gone)
    return out


@pytest.mark.parametrize("length", [1, 2, 7, 20])
def test_repeated_passages_equal_brute_force(spark, length):
    shared = [prose(k, 30) for k in range(3)]
    texts = [None, "", "  ", "one", *[prose(100 + k, 60, 5000) for k in range(40)]]
    texts += [f"{prose(200 + k, 15, 5000)}\n{shared[k % 3]}\t {prose(300 + k, 9, 5000)} " for k in range(30)]
    texts += [f"{shared[0]} {shared[0]}", prose(1, 25) + " tail"]
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, n_removed long").repartition(6)
    rows = {r["doc_id"]: r for r in substrings.remove_repeated(docs, length).collect()}
    assert len(rows) == len(texts)
    for k, gone in enumerate(brute_removed(texts, length)):
        assert rows[k]["n_removed"] == sum(gone)
        assert WORDS.findall(rows[k]["text"] or "") == [w for w, g in zip(WORDS.findall(texts[k] or ""), gone, strict=True) if not g]
        if not any(gone):
            assert rows[k]["text"] == texts[k]


def test_repeated_passages_of_odd_rows(odd_docs, odd_texts, no_docs):
    rows = substrings.remove_repeated(odd_docs, 35).collect()
    assert len(rows) == len(odd_texts) + 1
    assert {r["doc_id"]: r["n_removed"] for r in rows if r["n_removed"]} == {8: 30_000, 9: 30_000}
    assert all(r["text"] == odd_texts[r["doc_id"]] for r in rows if not r["n_removed"])
    assert substrings.remove_repeated(no_docs, 35).count() == 0


def test_repeated_passages_of_missing_and_repeated_ids(spark):
    passage, own = prose(1, 40), [prose(10 + k, 30, 5000) for k in range(5)]
    rows = [(None, f"{passage} {own[0]}"), (None, f"{own[1]} {passage}"), (7, f"{own[2]} {passage}"), (7, f"{passage} {own[3]}"), (None, own[4])]
    left = substrings.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string"), 35).collect()
    assert sorted((r["text"].strip(), r["n_removed"]) for r in left) == sorted(zip(own, [40, 40, 40, 40, 0], strict=True))


def test_word_hashes_depend_on_the_word_alone():
    texts = [b"one two", b"", b"two one  \n", b" ", b"one"]
    found, first = word_hashes(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    assert first.tolist() == [0, 2, 2, 4, 4, 5]
    assert found[0] == found[3] == found[4] != found[1] == found[2]


def test_vector_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "TILE", 64)
    draw = np.random.default_rng(11)
    base = draw.normal(size=(120, 24))
    near = base[:60] + draw.normal(scale=0.06, size=(60, 24)) * np.linalg.norm(base[:60], axis=1, keepdims=True) / 5
    dense = base[0] * draw.uniform(0.1, 9, size=(80, 1)) + draw.normal(scale=0.05, size=(80, 24))
    vectors = np.vstack([base, near, dense, base[:5]])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None, *[1.0] * 23], [float("inf"), *[1.0] * 23], [3.0, 4.0], [6.0, 8.0], [1e-200, *[0.0] * 23]]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(1000 + k, v) for k, v in enumerate(odd)]
    found = {r["vec_id"]: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    expected = smallest_reachable(range(len(vectors)), zip(*np.nonzero(linked), strict=True)) | {1000 + k: 1000 + k for k in range(len(odd))} | {1007: 1006}
    assert {k: r["component_id"] for k, r in found.items()} == expected
    assert [found[k]["n_links"] for k in range(len(vectors))] == linked.sum(1).tolist()
    assert [found[1000 + k]["n_links"] for k in range(len(odd))] == [0, 0, 0, 0, 0, 0, 1, 1, 0]
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found.values())


@pytest.mark.parametrize("width", [5, 16, 70])
def test_bounds_lose_no_pair_of_any_width(width, monkeypatch):
    monkeypatch.setattr(embeddings, "CHUNK_BYTES", 8 * width * 50)
    draw = np.random.default_rng(width)
    centre = draw.normal(size=width)
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (centre + 0.3 * draw.normal(size=(n, width)) for n in (90, 130)))
    found = [embeddings._compared(embeddings._Side(a), embeddings._Side(b), slice(k, k + 40), 0.92) for k in (0, 40, 80)]
    expected = set(zip(*np.nonzero(a @ b.T >= 0.92), strict=True))
    assert {(i, j) for x, y in found for i, j in zip(x, y, strict=True)} == expected and 0 < len(expected) < 90 * 130


def test_vectors_without_an_id(spark):
    big = (1 << 53) + 1
    rows = [(None, [1.0, 0.0]), (big + 2, [1.0, 0.0]), (big, [2.0, 0.0]), (0, [0.0, 1.0]), (None, [-1.0, 0.0]), (None, [-2.0, 0.0]), (None, None), (5, [0.0, -1.0]), (5, [0.0, -1.0])]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (None, 2, big, False), (big + 2, 2, big, False), (big, 2, big, True), (0, 0, 0, True),
        (None, 1, None, True), (None, 1, None, False), (None, 0, None, True), (5, 1, 5, True), (5, 1, 5, False)]))


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embeddings.near_duplicates(none).count() == 0
    assert embeddings.near_duplicates(spark.createDataFrame([(1, None)], none.schema)).collect()[0].asDict() == {"vec_id": 1, "n_links": 0, "component_id": 1, "kept": True}
