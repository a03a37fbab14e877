"""Text quality on an ordered scale: a cumulative-link regression over hashed words.

All grades share one weight per word bucket; ordered thresholds divide the
scale: P(grade > k) = sigmoid(score - threshold_k).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.words import portions, text_buffers, word_hashes

BUCKETS = 1 << 16
MAX_RATED = 10_000


@dataclass(frozen=True)
class OrdinalModel:
    """``weights`` per word bucket and the increasing ``thresholds`` between ``grades``."""

    grades: tuple[int, ...]
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade above the k-th) for every score, one column per threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -500, 500)))


def _features(column: pa.StringArray, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(distinct word buckets of each text in turn, where each text's begin and the last's end)."""
    data, bounds = text_buffers(column)
    for a, b in portions(bounds):
        words, first = word_hashes(data, bounds[a:b + 1])
        doc = np.repeat(np.arange(b - a), np.diff(first))
        found = np.unique(doc * buckets + (words % np.uint64(buckets)).astype(np.int64))
        yield found % buckets, np.searchsorted(found, np.arange(b - a + 1) * buckets)


def _scores(weights: np.ndarray, used: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Sum of a text's weights over the root of their number; no word: 0."""
    sums = np.diff(np.append(0.0, np.cumsum(weights[used]))[begins])
    return sums / np.sqrt(np.maximum(np.diff(begins), 1))


def fit(rated: DataFrame, text_col: str = "text", grade_col: str = "grade", max_rated: int = MAX_RATED, buckets: int = BUCKETS, rounds: int = 300, rate: float = 0.05, penalty: float = 1e-4) -> OrdinalModel:
    """Learn from a hashed sample of about ``max_rated`` rated texts (all, if there are fewer).

    Rows without text or grade are left out; copies of a text with one grade count once, so that they can't exceed the bound.  With fewer than two grades the
    model has no threshold.
    """
    rows = rated.where(F.col(text_col).isNotNull() & F.col(grade_col).isNotNull()).select(F.col(grade_col).cast("int").alias("grade"), F.col(text_col).alias("text"))
    share = max_rated / max(rows.count(), 1)
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(min(share, 1) * 1_000_000)).dropDuplicates()

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [used[x:y].astype("<i4").tobytes() for used, begins in _features(batch.column(1), buckets) for x, y in zip(begins, begins[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["grade", "used"])

    table = rows.mapInArrow(featured, "grade int, used binary").toArrow().sort_by([("grade", "ascending"), ("used", "ascending")])
    grade = table["grade"].to_numpy()
    grades = np.unique(grade)
    texts = [np.frombuffer(x, "<i4") for x in table["used"].to_pylist()]
    weights = np.zeros(buckets)
    if len(grades) < 2:
        return OrdinalModel(tuple(grades.tolist()), weights, np.zeros(0))
    used, begins = np.concatenate(texts), np.cumsum([0, *map(len, texts)])
    above = grade[:, None] > grades[:-1]
    share_above = above.mean(0)
    thresholds = np.log((1 - share_above) / share_above)
    scale = np.repeat(1 / np.sqrt(np.maximum(np.diff(begins), 1)), np.diff(begins))
    state = [np.zeros(buckets), np.zeros(buckets)]
    for step in range(1, rounds + 1):
        tails = OrdinalModel((), weights, thresholds).tails(_scores(weights, used, begins))
        # neighbouring tails bound a grade's probability: d log P / d score = 1 - upper tail - lower tail
        upper = np.hstack([np.ones((len(grade), 1)), tails])[np.arange(len(grade)), above.sum(1)]
        lower = np.hstack([tails, np.zeros((len(grade), 1))])[np.arange(len(grade)), above.sum(1)]
        slope = 1 - upper - lower
        gradient = np.bincount(used, np.repeat(slope, np.diff(begins)) * scale, buckets) / len(grade) - penalty * weights
        state[0] += 0.1 * (gradient - state[0])
        state[1] += 0.001 * (gradient**2 - state[1])
        weights = weights + rate * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.999**step)) + 1e-8)
        thresholds = np.maximum.accumulate(thresholds + rate * (tails - above).mean(0))
    return OrdinalModel(tuple(grades.tolist()), weights, thresholds)


def grade(docs: DataFrame, model: OrdinalModel, at_least: int, min_tail: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``expected_grade``, ``tail`` (probability of grade ``at_least`` or more) and ``kept`` (``tail`` reaches ``min_tail``).

    Every whole text is read.  A null text or one without words scores 0, as
    the average text does.  Without thresholds the only grade is certain; a
    model without grades gives null, and keeps the row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(id_col, text_col)
    if not model.grades:
        return rows.select(id_col, F.lit(None).cast("double").alias("expected_grade"), F.lit(None).cast("double").alias("tail"), F.lit(True).alias("kept"))

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        steps, place = np.diff(known.grades), int(np.searchsorted(known.grades, at_least))
        for batch in batches:
            scores = np.concatenate([np.zeros(0), *(_scores(known.weights, *x) for x in _features(batch.column(1), len(known.weights)))])
            tails = np.hstack([np.ones((len(scores), 1)), known.tails(scores), np.zeros((len(scores), 1))])
            expected = known.grades[0] + tails[:, 1:-1] @ steps
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(expected), pa.array(tails[:, place]), pa.array(tails[:, place] >= min_tail)], [id_col, "expected_grade", "tail", "kept"])

    return rows.mapInArrow(graded, f"{id_col} {rows.schema[id_col].dataType.simpleString()}, expected_grade double, tail double, kept boolean")
