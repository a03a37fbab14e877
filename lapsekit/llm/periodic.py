"""Stretches of text that repeat with a fixed period, word for word, as in logs, menus and looping model output.

A run is a stretch with smallest period q that holds at least three periods and
can't grow without breaking the period.  Short periods are found by comparing
every word with the one q words later.  Longer ones are found scale by scale:
at a scale for periods up to k, the least hash of k words within each small
window marks a place.  Inside a run those places come again after exactly one
period, so two neighbouring places with the same k words give the run's period
and a point inside it.  From there the run grows word by word to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.substrings import MULTIPLIER, cut_words
from lapsekit.llm.words import mixed, portions, text_buffers, text_words

REPEATS = 3
DIRECT_PERIODS = 8
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` consecutive values."""
    size = 1
    n = len(values) - width + 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[width - size:])


def _equal_for(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of ``a`` and ``b`` are equal."""
    at, step, n = 0, 64, min(len(a), len(b))
    while at < n:
        differ = a[at:min(at + step, n)] != b[at:min(at + step, n)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 2
    return n


def _short_periods(words: np.ndarray, min_words: int) -> Iterator[tuple[int, int, int]]:
    for period in range(1, DIRECT_PERIODS + 1):
        same = np.concatenate([[False], words[period:] == words[:-period], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        begins, ends = edges[::2], edges[1::2] + period
        for k in np.flatnonzero(ends - begins >= max(min_words, REPEATS * period)):
            yield int(begins[k]), int(ends[k]), period


def _long_periods(words: np.ndarray, min_words: int, longest: int) -> Iterator[tuple[int, int, int]]:
    """Runs with a period over ``DIRECT_PERIODS`` in texts of at most ``longest`` words."""
    steps = np.full(len(words), MULTIPLIER)
    steps[0] = 1
    powers = np.multiply.accumulate(steps)
    steps[1:] = pow(int(MULTIPLIER), -1, 1 << 64)
    inverse = np.multiply.accumulate(steps)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers, dtype=np.uint64)])
    place_bits = np.uint64(len(words).bit_length())
    shorter = DIRECT_PERIODS
    while REPEATS * (shorter + 1) <= longest:
        size = shorter * 3 // 2  # a window of places and the same one a period later fit into three periods
        grams = (sums[size:] - sums[:-size]) * inverse[:len(words) - size + 1]
        ranked = grams >> place_bits << place_bits | np.arange(len(grams), dtype=np.uint64)
        marked = _window_minima(ranked, shorter // 2 + 1) & np.uint64((1 << int(place_bits)) - 1)
        marked = marked[np.append(True, marked[1:] != marked[:-1])].astype(np.int64)
        order = marked[np.argsort(grams[marked], kind="stable")]
        lag = order[1:] - order[:-1]
        seeds = np.flatnonzero((grams[order[1:]] == grams[order[:-1]]) & (lag > shorter) & (lag <= size))
        done = {}
        for at, period in sorted(zip(order[:-1][seeds].tolist(), lag[seeds].tolist(), strict=True)):
            if at < done.get(period, 0):
                continue
            end = at + _equal_for(words[at:], words[at + period:]) + period
            begin = at - _equal_for(words[:at][::-1], words[:at + period][::-1])
            done[period] = end - period
            if end - begin >= max(min_words, REPEATS * period):
                yield begin, end, period
        shorter = size


def find_runs(words: np.ndarray, min_words: int, longest: int | None = None) -> list[tuple[int, int, int]]:
    """``(begin, end, period)`` of every run of at least ``min_words`` words, by begin and period.

    ``words`` are 64-bit word hashes.  Several texts may follow one another if a
    value that occurs nowhere else stands between them; ``longest`` is then the
    length of the longest text.
    """
    longest = len(words) if longest is None else longest
    if longest < min_words:
        return []
    periods = {}
    for found in (_short_periods(words, min_words), _long_periods(words, min_words, longest)):
        for begin, end, period in found:  # a multiple of the period finds the same stretch
            periods[begin, end] = min(period, periods.get((begin, end), period))
    return sorted((begin, end, period) for (begin, end), period in periods.items())


def _runs_by_text(data: np.ndarray, bounds: np.ndarray, min_words: int) -> dict[int, list[tuple[int, int, int]]]:
    """Runs of the texts ``data[bounds[k]:bounds[k + 1]]`` by text; texts without any are absent."""
    found = {}
    for a, b in portions(bounds):
        words, first = text_words(data, bounds[a:b + 1])
        borders = mixed(np.arange(1, b - a, dtype=np.uint64) << np.uint64(40))
        joined = np.insert(words, first[1:-1], borders)
        first = first[:-1] + np.arange(b - a)
        for begin, end, period in find_runs(joined, min_words, int(np.diff(first, append=len(joined) + 1).max()) - 1):
            text = int(np.searchsorted(first, begin, "right")) - 1
            found.setdefault(a + text, []).append((begin - int(first[text]), end - int(first[text]), period))
    return found


def _without_repeats(text: str, runs: list[tuple[int, int, int]]) -> str:
    """The text with the first period of each run only."""
    gone = np.zeros(max(end for _, end, _ in runs) + 1, np.int8)
    for begin, end, period in runs:
        gone[begin + period:end] = 1
    edges = np.flatnonzero(np.diff(gone, prepend=0))
    return cut_words(text, edges[::2], edges[1::2])


def collapse_runs(docs: DataFrame, min_words: int = 24, text_col: str = "text") -> DataFrame:
    """``docs`` with ``runs`` added and only the first period of each run kept in the text.

    A run has at least ``min_words`` words and three periods.  Words are what
    white space separates; ``start`` is a run's first word, from 0.  Runs are
    sorted by start, then period; they may overlap, and a word goes if any run
    repeats it.  Texts without runs stay as they are; null texts stay null and
    have no runs.  Rows are independent of each other, and other columns are
    kept, but for one named ``runs``.
    """

    @F.arrow_udf(f"struct<text: string, runs: {RUNS}>")
    def collapsed(texts: pa.Array) -> pa.Array:
        found = _runs_by_text(*text_buffers(texts), min_words)
        kept = texts
        if found:
            changed = pa.array([_without_repeats(texts[k].as_py(), found[k]) if k in found else None for k in range(len(texts))], texts.type)
            kept = pc.coalesce(changed, texts)
        flat = [run for k in sorted(found) for run in found[k]]
        begins, ends, periods = np.array(flat, np.int64).reshape(-1, 3).T
        ends_at = np.cumsum([0, *(len(found.get(k, ())) for k in range(len(texts)))]).astype(np.int32)
        structs = pa.StructArray.from_arrays([pa.array(x) for x in (begins, ends - begins, periods)], ["start", "length", "period"])
        return pa.StructArray.from_arrays([kept, pa.ListArray.from_arrays(pa.array(ends_at), structs)], ["text", "runs"])

    rows = docs.drop("runs").withColumn("_collapsed", collapsed(text_col))
    return rows.select(*[F.col("_collapsed.text").alias(c) if c == text_col else F.col(c) for c in rows.columns if c != "_collapsed"], F.col("_collapsed.runs"))


def most_repeated(runs: Column) -> Column:
    """The run with the most periods, compared exactly; ties go to the first start, then the shortest period."""

    def order(a: Column, b: Column) -> Column:
        gain = b["length"] * a["period"] - a["length"] * b["period"]
        by_place = F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
        return F.signum(F.when(gain != 0, gain).otherwise(by_place)).cast("int")

    return F.get(F.array_sort(runs, order), F.lit(0))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the most repeated one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text")).withColumn("top", most_repeated(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(F.lit(1000) * F.col("top.length") / F.col("top.period")).cast("long").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2(kept, 256).alias("collapsed_sha256"))
