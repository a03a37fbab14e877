"""Removal of passages that occur more than once, word for word.

Every window of ``length`` words gets a Rabin-Karp hash.  Spark deals the
hashes into buckets by their value and counts them there; windows that occur
again anywhere are merged into maximal intervals, and those words go.

Equal hashes of one batch of documents travel once, so a passage that a third
of all documents share costs one row a batch.  Hashes travel sorted, as packed
differences: about eight bytes a window.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.llm.words import mixed, portions, text_buffers, word_hashes

MULTIPLIER = np.uint64(0xD1342543DE82EF95)
BATCH_BYTES = 24_000_000
CHARS_PER_BUCKET = 4_000_000
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ROWS = "bucket int, batch long, hashes binary, again binary, windows binary, docs binary"


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers as compressed byte planes of their differences."""
    steps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    return zstandard.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of every ``length`` consecutive word hashes, built from windows of 1, 2, 4, ... words."""
    done, out, power, size, factor = 0, None, words, 1, MULTIPLIER
    n = len(words) - length + 1
    shifted = np.uint64(1)
    with np.errstate(over="ignore"):
        while length >> done:
            if length >> done & 1:
                at = length & ((1 << done) - 1)
                part = power[at:at + n] * shifted
                out = part if out is None else out + part
                shifted = shifted * factor
            power = power[:-size] + power[size:] * factor if len(power) > size else power[:0]
            done, size, factor = done + 1, size * 2, factor * factor
    return mixed(out)


def _windows(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows inside single texts, the word each begins with, and each text's first word."""
    hashes, firsts, total = [], [], 0
    for a, b in portions(bounds):
        found, first = word_hashes(data, bounds[a:b + 1])
        hashes.append(found)
        firsts.append(first[:-1] + total)
        total += len(found)
    words, first = np.concatenate(hashes), np.concatenate([*firsts, [total]])
    if len(words) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), first
    n = len(words) - length + 1
    whole = np.ones(n + length, bool)
    for k in range(1, length):  # windows that reach over a text's end
        at = first[1:] - k
        whole[at[at >= 0]] = False
    begin = np.flatnonzero(whole[:n])
    return window_hashes(words, length)[begin], begin, first



def repeated_spans(docs: DataFrame, length: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``text_hash``, ``starts`` and ``ends``: maximal word intervals covered by windows that occur more than once.

    Documents without such a window have no row.  A row's own repeats count, and
    so do repeated rows, which get a row each.  ``docs`` should be a written
    table, so that a task run again after a lost executor sees the same order.
    """
    rows = docs.select(id_col, text_col, F.xxhash64(text_col).alias("text_hash"))
    chars = rows.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = max(2, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), chars // CHARS_PER_BUCKET)
    id_type = rows.schema[id_col].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            data, bounds = text_buffers(batch.column(1))
            for a, b in portions(bounds, BATCH_BYTES):
                batch_id += 1
                yield _batch_rows(*_windows(data, bounds[a:b + 1], length), [batch.column(k).slice(a, b - a) for k in (0, 2)], batch_id, buckets)

    def compared(table: pa.Table) -> pa.Table:
        """Windows of one bucket whose hash another batch has too; rows that carry documents pass."""
        own = table.filter(pc.is_valid(table["hashes"]))
        rest = table.filter(pc.is_null(table["hashes"])).select(["batch", "windows", "docs"])
        if not len(own):
            return rest
        hashes = [_unpacked(x) for x in own["hashes"].to_pylist()]
        every = np.concatenate(hashes)
        source = np.repeat(np.arange(len(hashes)), [len(x) for x in hashes])
        again = np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=len(h)) for x, h in zip(own["again"].to_pylist(), hashes, strict=True)]).astype(bool)
        order = np.argsort(every, kind="stable")
        same = every[order][1:] == every[order][:-1]
        shared = np.zeros(len(every), bool)
        shared[order[1:][same]] = shared[order[:-1][same]] = True
        shared &= ~again  # those repeat in their own batch, which knows
        found = []
        begins = np.cumsum([0, *map(len, hashes)])
        for k in np.unique(source[shared]):
            places = np.frombuffer(zstandard.decompress(own["windows"][int(k)].as_py()), "<u4").astype(np.int64)
            found.append((own["batch"][int(k)].as_py(), _packed(np.sort(places[shared[begins[k]:begins[k + 1]]])), None))
        batch, windows, nothing = zip(*found, strict=True) if found else ((), (), ())
        return pa.concat_tables([rest, pa.table([pa.array(batch, pa.int64()), pa.array(windows, pa.binary()), pa.array(nothing, pa.binary())], names=["batch", "windows", "docs"])])

    def merged(table: pa.Table) -> pa.Table:
        """Intervals of each document of one batch."""
        docs_of = next(x for x in table["docs"].to_pylist() if x)
        with pa.ipc.open_stream(docs_of) as stream:
            owners = stream.read_all().combine_chunks()
        first = owners["first"].to_numpy()
        begin = np.unique(np.concatenate([_unpacked(x).astype(np.int64) for x in table["windows"].to_pylist()]))
        if not len(begin):
            return pa.table([owners["id"].slice(0, 0), owners["hash"].slice(0, 0), pa.array([], pa.list_(pa.int32())), pa.array([], pa.list_(pa.int32()))], names=[id_col, "text_hash", "starts", "ends"])
        doc = np.searchsorted(first, begin, "right") - 1
        fresh = np.concatenate([[True], (begin[1:] > begin[:-1] + length) | (doc[1:] != doc[:-1])])
        last = np.flatnonzero(np.append(fresh[1:], True))
        starts, ends, doc = begin[fresh] - first[doc[fresh]], begin[last] + length - first[doc[fresh]], doc[fresh]
        used, cut = np.unique(doc, return_index=True)
        cut = pa.array(np.append(cut, len(doc)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(cut, pa.array(x.astype(np.int32))) for x in (starts, ends)]
        return pa.table([owners["id"].take(pa.array(used)), owners["hash"].take(pa.array(used)), *lists], names=[id_col, "text_hash", "starts", "ends"])

    return (
        rows.mapInArrow(hashed, ROWS)
        .groupBy("bucket").applyInArrow(compared, "batch long, windows binary, docs binary")
        .groupBy("batch").applyInArrow(merged, f"{id_col} {id_type}, text_hash long, starts array<int>, ends array<int>")
    )


def _batch_rows(hashes: np.ndarray, begin: np.ndarray, first: np.ndarray, keys: list[pa.Array], batch_id: int, buckets: int) -> pa.RecordBatch:
    """One row for each bucket with the batch's distinct hashes, and one with its documents and own repeats."""
    order = np.argsort(hashes, kind="stable")
    hashes, begin = hashes[order], begin[order]
    new = np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]
    heads = np.flatnonzero(new)
    again = np.diff(heads, append=len(hashes)) > 1
    known = np.sort(begin[np.repeat(again, np.diff(heads, append=len(hashes)))])
    hashes, places = hashes[heads], begin[heads].astype("<u4")
    width = np.uint64((1 << 64) // buckets + 1)
    cuts = np.searchsorted(hashes // width, np.arange(buckets + 1, dtype=np.uint64))
    full = np.flatnonzero(np.diff(cuts))
    spans = [slice(cuts[k], cuts[k + 1]) for k in full]
    owners = pa.record_batch([*keys, pa.array(first[:-1])], names=["id", "hash", "first"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, owners.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(owners)
    last = None
    return pa.RecordBatch.from_arrays([
        pa.array([*full.tolist(), batch_id % buckets], pa.int32()),
        pa.array([batch_id] * (len(full) + 1), pa.int64()),
        pa.array([*(_packed(hashes[s]) for s in spans), last], pa.binary()),
        pa.array([*(np.packbits(again[s]).tobytes() for s in spans), last], pa.binary()),
        pa.array([*(zstandard.compress(places[s].tobytes(), 1) for s in spans), _packed(known)], pa.binary()),
        pa.array([*[last] * len(full), sink.getvalue().to_pybytes()], pa.binary()),
    ], ["bucket", "batch", "hashes", "again", "windows", "docs"])


def cut_words(text: str, starts: np.ndarray, ends: np.ndarray) -> str:
    """The text without the words of the intervals; what stands between the others stays as it is."""
    words = [m.start() for m in WORD.finditer(text)] + [len(text)]
    out, at = [], 0
    for start, end in zip(starts, ends, strict=True):
        out.append(text[at:words[start]])
        at = words[end]
    return "".join([*out, text[at:]])


def remove_repeated(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the words that a repeated window of ``length`` words covers.

    All copies go, the first one too, and windows are judged on the input.
    ``n_removed`` tells how many words went (0: the text is unchanged).  Null
    texts stay null.  Ids may be missing or repeated: intervals return to their
    text by id and text hash, and equal texts have equal intervals.  Other
    columns are kept.
    """
    kept = docs.drop("n_removed", "_id", "_hash", "_starts", "_ends")
    spans = repeated_spans(docs, length, id_col, text_col).groupBy(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.first("starts").alias("_starts"), F.first("ends").alias("_ends"))

    @F.pandas_udf("text string, n_removed long")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        out = []
        for text, a, b in zip(texts, starts, ends, strict=True):
            if not text or a is None or not len(a):
                out.append((text, 0))
                continue
            n = len(WORD.findall(text))
            gone = np.zeros(n + 1, np.int8)
            for s, e in zip(a, b, strict=True):
                gone[min(s, n):min(e, n)] = 1
            edges = np.flatnonzero(np.diff(gone, prepend=0))
            out.append((cut_words(text, edges[::2], edges[1::2]), int(gone.sum())))
        return pd.DataFrame(out, columns=["text", "n_removed"])

    joined = kept.join(spans, F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_hash")), "left").withColumn("_cut", cut(text_col, "_starts", "_ends"))
    return joined.select(*[F.col("_cut.text").alias(c) if c == text_col else F.col(c) for c in kept.columns], F.col("_cut.n_removed"))
