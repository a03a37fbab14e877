"""Best-fit packing of tokenised documents into sequences of a fixed capacity.

Pieces longer than a third of the capacity go at most two to a sequence: the
longest takes the longest partner that still fits.  Shorter pieces then fill
the tightest gap that holds them.  Pieces of one length are interchangeable,
so the plan is made from the number of pieces of each length (at most
``capacity`` numbers, whatever the size of the corpus) and the pieces take
their places by their number within their length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.numbering import numbered
from lapsekit.session import written_copy

REMEMBERED = 800_000
WORDS_AT_ONCE = 200
WORD_END = "</w>"
ASCII_BREAKS = re.compile(r"[^ \t\n\r]+")
SEPARATORS = re.compile("[\x1c-\x1f]")


class _Words(dict):
    """Word -> its ids as little-endian uint32 bytes.

    The tokenizer never joins characters across white space, so a text's ids
    are those of its words in turn, and a repeated word is encoded once.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        ends_word = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(ends_word.values()) + 1, bool)
        self.ends_word[[i for token, i in ends_word.items() if token.endswith(WORD_END)]] = True

    def learn(self, new: list[str]) -> None:
        """Words of letters alone end with the only word end among their tokens, so many are encoded as one text."""
        plain, other = [w for w in new if w.isalpha()], [w for w in new if not w.isalpha()]
        groups = [plain[k:k + WORDS_AT_ONCE] for k in range(0, len(plain), WORDS_AT_ONCE)]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False), strict=True):
            ids = np.array(found.ids, "<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) != len(group):  # a letter that turns into several characters when lower-cased
                other += group
                continue
            data, at = ids.tobytes(), 0
            for word, end in zip(group, (4 * ends).tolist(), strict=True):
                self[word] = data[at:end]
                at = end
        for word, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False), strict=True):
            self[word] = np.array(found.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        # str.split also breaks at \x1c-\x1f, which the tokenizer keeps as characters
        split = [ASCII_BREAKS.findall(t) if SEPARATORS.search(t) else t.split() for t in texts]
        needed = set().union(*split)
        new = list(needed.difference(self))
        if len(self) + len(new) > REMEMBERED:
            self.clear()
            new = list(needed)
        self.learn(new)
        return [b"".join(map(self.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _words(tokenizer: str) -> _Words:
    """Kept by a Python worker over its tasks."""
    return _Words(tokenizer)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut each document's tokens into pieces of at most ``capacity``.

    ``tokenizer`` is the JSON text of a white-space-dropping tokenizer; the
    document's ids end with ``end_id``.  Columns: ``id_col``, ``piece`` (from
    0), ``start``, ``length``, ``ids`` (little-endian unsigned 32-bit).  Null
    and empty texts give one piece that holds ``end_id`` alone; repeated rows
    give their pieces again; other columns are ignored.
    """
    rows = docs.select(id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        words = _words(shared.value)
        for whole in batches:
            for first in range(0, len(whole), 1000):
                batch = whole.slice(first, 1000)
                cut = [(k, at, ids[4 * at:4 * (at + capacity)]) for k, ids in enumerate(words.encode([t or "" for t in batch.column(1).to_pylist()])) for ids in [ids + end] for at in range(0, len(ids) // 4, capacity)]
                doc, at, ids = zip(*cut, strict=True)
                start = np.array(at, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc)), pa.array((start // capacity).astype(np.int32)), pa.array(start), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    [id_col, "piece", "start", "length", "ids"])
        words.clear()  # the worker may serve other operators next

    return rows.mapInArrow(pieces, f"{id_col} {rows.schema[id_col].dataType.simpleString()}, piece int, start long, length long, ids binary")


def plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for ``counts[length]`` pieces of each length, as runs.

    A run seats the pieces ``first`` and following of one length, ``each`` to a
    sequence, in the sequences from ``sequence`` on, starting at ``offset``.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    seated = np.zeros(capacity + 1, np.int64)
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # free tokens -> (first sequence, sequences)
    is_open = np.zeros(capacity + 1, bool)
    runs, opened = [], 0

    def seat(length: int, each: int, sequence: int, n: int, gap: int) -> None:
        runs.append((length, seated[length], each, sequence, capacity - gap))
        seated[length] += each * n
        left[length] -= each * n

    def leave(gap: int, sequence: int, n: int) -> None:
        if gap and n:
            gaps[gap].append((sequence, n))
            is_open[gap] = True

    third = capacity // 3
    for length in range(capacity, third, -1):
        while left[length]:
            fitting = np.flatnonzero(left[third + 1:min(length, capacity - length) + 1])
            partner = third + 1 + int(fitting[-1]) if len(fitting) else 0
            if partner == length and left[length] == 1:
                partner = third + 1 + int(fitting[-2]) if len(fitting) > 1 else 0
            n = int(left[length] // 2 if partner == length else min(left[length], left[partner]) if partner else left[length])
            seat(length, 1, opened, n, capacity)
            if partner:
                seat(partner, 1, opened, n, capacity - length)
            leave(capacity - length - partner, opened, n)
            opened += n
    for length in range(third, 0, -1):
        while n := int(left[length]):
            gap = length + int(is_open[length:].argmax())
            if not is_open[gap]:
                gap, new = capacity, -(-n // (capacity // length))
                leave(gap, opened, new)
                opened += new
            sequence, free = gaps[gap].pop()
            is_open[gap] = bool(gaps[gap])
            each = min(gap // length, n)
            used = min(free, n // each)
            seat(length, each, sequence, used, gap)
            leave(gap - each * length, sequence, used)
            leave(gap, sequence + used, free - used)
    return pd.DataFrame(runs, columns=["length", "first", "each", "sequence", "offset"]).sort_values(["length", "first"], ignore_index=True)


def pack(pieces: DataFrame, capacity: int = 4096, order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece (any table with a ``length`` from 1 to ``capacity``).

    ``pieces`` is written once to the shared checkpoint folder.  Columns named
    like the two new ones are replaced, all others kept; an empty table stays
    empty; equal rows take places of their own.
    """
    kept = written_copy(pieces.drop("sequence_id", "offset"), "pieces")
    runs = plan({r["length"]: r["count"] for r in kept.groupBy("length").count().collect()}, capacity)
    shared = kept.sparkSession.sparkContext.broadcast({c: runs[c].to_numpy(np.int64) for c in runs})

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        run, size, rank = shared.value, length.to_numpy(np.int64), number.to_numpy(np.int64)
        bits = np.int64(50)  # a length's numbers stay below 2**50
        at = np.searchsorted((run["length"] << bits) + run["first"], (size << bits) + rank, "right") - 1
        rank = rank - run["first"][at]
        return pd.DataFrame({"sequence_id": run["sequence"][at] + rank // run["each"][at], "offset": run["offset"][at] + rank % run["each"][at] * size})

    numbers = numbered(kept, "length", list(order), "_number")
    return numbers.withColumn("_place", place("length", "_number")).select(*kept.columns, "_place.sequence_id", "_place.offset")
