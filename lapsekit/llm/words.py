"""Hashes of white-space-separated words, computed for a whole column at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BYTES_AT_ONCE = 2_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_buffers(column: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and where each begins and the last ends (null: empty)."""
    if column.null_count:
        column = column.fill_null("")
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), ends.astype(np.int64)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts ``data[bounds[k]:bounds[k + 1]]``, and each text's first word (and the end).

    Words are runs of bytes other than blank and 9 to 13.  A word's hash is a
    polynomial of its bytes, mixed.
    """
    data = data[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = bounds[:-1][bounds[:-1] < len(data)]
    begins[inner] = solid[inner]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    first = starts[0]
    place = np.arange(first, len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    place *= solid[first:]  # long runs of blanks need no powers
    powers = np.multiply.accumulate(np.full(int(place.max()) + 1, BASE, np.uint64))
    terms = powers[place] * (data[first:] + np.uint64(1)) * solid[first:]
    return mixed(np.add.reduceat(terms, starts - first)), np.searchsorted(starts, bounds)


def portions(bounds: np.ndarray, size: int = BYTES_AT_ONCE) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with about ``size`` bytes each, a longer text alone."""
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, last
        first = last


def text_words(data: np.ndarray, bounds: np.ndarray, size: int = BYTES_AT_ONCE) -> tuple[np.ndarray, np.ndarray]:
    """:func:`word_hashes` in bounded memory: long texts are hashed in parts, cut at white space."""
    cuts = []
    for k in np.flatnonzero(np.diff(bounds) > size):
        at, end = int(bounds[k]) + size, int(bounds[k + 1])
        while at < end:
            near = data[at:min(end, at + 4096)]
            blank = np.flatnonzero((near == 32) | ((near >= 9) & (near <= 13)))
            if len(blank):
                cuts.append(at + int(blank[0]))
                at = cuts[-1] + size
            else:
                at += len(near)
    parts = np.sort(np.concatenate([bounds, np.array(cuts, np.int64)]))
    hashes, firsts, total = [np.zeros(0, np.uint64)], [], 0
    for a, b in portions(parts, size):
        found, first = word_hashes(data, parts[a:b + 1])
        hashes.append(found)
        firsts.append(first[:-1] + total)
        total += len(found)
    return np.concatenate(hashes), np.concatenate([*firsts, [total]])[np.searchsorted(parts, bounds)]
