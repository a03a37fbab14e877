"""SimHash near-duplicates, found through the Golay code.

A 64-bit fingerprint is read as three segments.  Fingerprints at most four
bits apart either agree on a whole segment, or differ by a single bit in each
of two segments.  The first case is found by the segments themselves.  For the
second, a segment is decoded to its nearest codeword of the binary Golay code
[23, 12], and to the few others within distance four: of two segments one bit
apart, each one's nearest codeword is among the other's.  Pairs that share a
key are then verified by their bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.components import components, star_links
from lapsekit.session import written_copy

MAX_DISTANCE = 4
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit, bits
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
CODE_BITS, CHECK_BITS, NEARBY = 23, 11, 6
SMALL_GROUP = 48
SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash over shingles of ``shingle`` words, A-Z lower-cased: a bit is set if most shingle hashes have it."""
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: ASCII letters and blanks only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    span = min(shingle, len(words)) - 1
    hash64 = xxhash.xxh64_intdigest
    hashes = np.array([hash64(joined[a:b], SEED) for a, b in zip(starts[:len(words) - span].tolist(), ends[span:].tolist(), strict=True)], ">u8")
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 100_000):
        ones += np.unpackbits(hashes[first:first + 100_000].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``fingerprint`` (64 bits as a signed long) of every whole text; null or no words: 0."""

    @F.pandas_udf("long")
    def computed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select(id_col, computed(text_col).alias("fingerprint"))


@cache
def _code() -> tuple[np.ndarray, np.ndarray]:
    """Syndromes of the 23 single bits, and for each syndrome the differences to the codewords nearby (unused: -1).

    The first difference leads to the nearest codeword.  Only words three bits
    off it have others within four bits, always five.
    """
    bit = []
    for k in range(CODE_BITS):
        rest = 1 << k
        while rest >> CHECK_BITS:
            rest ^= GENERATOR << (rest.bit_length() - 1 - CHECK_BITS)
        bit.append(rest)
    table = [[] for _ in range(1 << CHECK_BITS)]
    for weight in range(5):
        for places in combinations(range(CODE_BITS), weight):
            syndrome = 0
            for k in places:
                syndrome ^= bit[k]
            table[syndrome].append(sum(1 << k for k in places))
    return np.array(bit), np.array([x + [-1] * (NEARBY - len(x)) for x in table])


def codewords(values: np.ndarray) -> np.ndarray:
    """Index of the nearest codeword (first column) and of the others within four bits (-1: none)."""
    bit, table = _code()
    syndrome = np.zeros(len(values), np.int64)
    for k in range(CODE_BITS):
        syndrome ^= (values >> k & 1) * bit[k]
    away = table[syndrome]
    return np.where(away < 0, -1, (values[:, None] ^ away) >> CHECK_BITS)


def keys_of(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place in ``values``, key) pairs: two fingerprints at most four bits apart share a key."""
    parts = [(values >> np.uint64(first) & np.uint64((1 << bits) - 1)).astype(np.int64) for first, bits in SEGMENTS]
    every = np.arange(len(values))
    places, keys = [every] * len(parts), [k << 40 | part for k, part in enumerate(parts)]
    near = [codewords(part) for part in parts]
    for kind, (i, j) in enumerate(combinations(range(len(parts)), 2), len(parts)):
        for k in range(NEARBY):
            for a, b in {(k, 0), (0, k)}:
                found = (near[i][:, a] >= 0) & (near[j][:, b] >= 0)
                places.append(every[found])
                keys.append(kind << 40 | near[i][found, a] << 12 | near[j][found, b])
    return np.concatenate(places), np.concatenate(keys)


def _group_links(values: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected in one group, without visiting all of its pairs.

    Each value is compared with those not reached yet, so a dense group is used
    up after a few comparisons.
    """
    rest = values
    while len(rest):
        todo, rest = [rest[0]], rest[1:]
        while todo and len(rest):
            value = todo.pop()
            near = np.bitwise_count(rest ^ value) <= distance
            if near.any():
                yield np.full(int(near.sum()), value), rest[near]
                todo.extend(rest[near])
                rest = rest[~near]


def _links(keys: np.ndarray, values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows of equal key; rows are sorted by key."""
    values = values.view(np.uint64)  # numpy counts the bits of a negative number's absolute value
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(begins, append=len(keys))
    large = sizes > SMALL_GROUP
    found = [x for at, n in zip(begins[large], sizes[large], strict=True) for x in _group_links(values[at:at + n], distance)]
    size_of = np.repeat(np.where(large, 0, sizes), sizes)
    place = np.arange(len(keys)) - np.repeat(begins, sizes)
    rows = np.arange(len(keys))
    for step in range(1, SMALL_GROUP):
        rows = rows[place[rows] + step < size_of[rows]]
        if not len(rows):
            break
        near = rows[np.bitwise_count(values[rows] ^ values[rows + step]) <= distance]
        found.append((values[near], values[near + step]))
    if not found:
        found = [(values[:0], values[:0])]
    return star_links(*(np.concatenate(x).view(np.int64) for x in zip(*found, strict=True)))


def near_duplicates(docs: DataFrame, shingle: int = 5, distance: int = MAX_DISTANCE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id`` of every row.

    Fingerprints at most ``distance`` (0 to 4) bits apart are linked, and
    ``component_id`` is the smallest id reachable over links.  Texts without
    words share fingerprint zero and are linked like any others.  Equal
    fingerprints are compared once.  Other columns are ignored.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be 0 to {MAX_DISTANCE}")
    marked = written_copy(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    classes = written_copy(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "classes")

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64)
            places, keys = keys_of(values.view(np.uint64))
            yield pd.DataFrame({"key": keys, "fingerprint": values[places]})

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The last key of a batch waits for the next batch."""
        keys, values = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            keys, values = np.append(keys, batch["key"].to_numpy()), np.append(values, batch["fingerprint"].to_numpy())
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            a, b = _links(keys[:whole], values[:whole], distance)
            yield pd.DataFrame({"a": a, "b": b})
            keys, values = keys[whole:], values[whole:]
        a, b = _links(keys, values, distance)
        yield pd.DataFrame({"a": a, "b": b})

    links = (
        classes.select("fingerprint").mapInPandas(keyed, "key long, fingerprint long")
        .repartition("key").sortWithinPartitions("key").mapInPandas(linked, "a long, b long")
    )
    groups = classes.join(components(links), F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("component", "fingerprint"))
    smallest = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(groups.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(id_col, "fingerprint", "component_id")
