"""Byte-level BPE encoding and decoding through a sentencepiece model made from a rank file.

A rank file lists tokens (base64 of their bytes) with their merge ranks.  Its
merge rule, "join the neighbours whose joined bytes have the lowest rank", is
the rule of a sentencepiece BPE model whose pieces score minus their rank, so
such a model is written directly, without training.  sentencepiece works on
characters: byte ``b`` stands as the character ``chr(256 + b)``.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 500_000
ROWS_AT_ONCE = 1000
BYTE_CHARS = {b: 256 + b for b in range(256)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file on the driver's disk."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protobuf field: bytes, varint or 32-bit float."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    head, number_of = (number << 3 | 2, len(value)) if isinstance(value, bytes) else (number << 3, value)
    out = bytearray([head])
    while number_of > 127:
        out.append(number_of & 127 | 128)
        number_of >>= 7
    out.append(number_of)
    return bytes(out) + (value if isinstance(value, bytes) else b"")


def serialised_model(ranks: dict[bytes, int]) -> bytes:
    """The vocabulary as a sentencepiece BPE model; a piece's id is its token's place in rank order."""
    normal, unknown, bpe = 1, 2, 2
    tokens = sorted(ranks, key=ranks.get)
    pieces = [_field(1, _field(1, _as_chars(t).encode()) + _field(2, float(-ranks[t])) + _field(3, normal)) for t in tokens]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = _field(2, _field(3, bpe))
    identity = _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return b"".join(pieces) + trainer + identity


def _as_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_CHARS)


class _Encoder(dict):
    """Pre-token -> its ids as little-endian int32 bytes, encoded on first sight."""

    def __init__(self, model: bytes, ids: np.ndarray, pattern: str):
        import regex
        import sentencepiece

        self.ids = ids
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(pattern).findall

    def __missing__(self, pretoken: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        chars = _as_chars(pretoken.encode())
        whole = self.model.piece_to_id(chars)
        found = [whole] if whole != len(self.ids) else self.model.encode(chars)
        self[pretoken] = out = self.ids[found].astype("<i4").tobytes()
        return out

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text)))


@lru_cache(maxsize=1)
def _encoder(model: bytes, ids: bytes, pattern: str) -> _Encoder:
    """Kept by a Python worker over its tasks."""
    return _Encoder(model, np.frombuffer(ids, "<i4"), pattern)


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``id_col`` and ``ids array<int>`` of every whole text.

    Each match of ``pattern`` is encoded on its own and no special tokens are
    recognised.  A null text counts as empty and has no ids; repeated rows are
    encoded each; other columns are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((serialised_model(ranks), np.array(sorted(ranks.values()), "<i4").tobytes(), pattern))
    rows = docs.select(id_col, text_col)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = _encoder(*shared.value)
        for batch in _slices(batches):
            found = [one.encode(t) if t else b"" for t in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype="<i4")
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], [id_col, "ids"])
        one.clear()  # the worker may serve other operators next

    return rows.mapInArrow(encoded, f"{id_col} {rows.schema[id_col].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids", out: str = "decoded") -> DataFrame:
    """Add ``out binary``: the bytes that the ids stand for.

    Each id is mapped back to its piece and each of the piece's characters to
    its byte.  A null list gives no bytes; an id outside the vocabulary is an
    error, since its bytes are unknown.
    """
    spark = encoded.sparkSession
    shared = spark.sparkContext.broadcast({i: t for t, i in ranks.items()})
    kept = encoded.drop(out)
    at = kept.columns.index(ids_col)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value
        for batch in _slices(batches):
            texts = [b"".join(map(token.__getitem__, ids.tolist())) for ids in _lists(batch.column(at))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, out])

    return kept.mapInArrow(decoded, StructType([*kept.schema.fields, StructField(out, BinaryType())]))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Few rows at a time, so that their Python objects take little memory."""
    for batch in batches:
        for first in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(first, ROWS_AT_ONCE)


def _lists(column: pa.ListArray) -> Iterator[np.ndarray]:
    values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    for k in range(len(column)):
        yield values[ends[k]:ends[k + 1]]
