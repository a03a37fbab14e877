"""Ranked search for the documents that share the most telling words with a query.

The index holds one row for each block of some thousand documents, with the
postings of all its terms.  A search visits every block once and skips whatever
can't reach a query's best documents: terms are taken by their highest impact,
and documents that hold only the weakest terms are never scored.  For the most
frequent terms, which make up that weak rest, the index also knows the highest
joint impact of each pair over all documents that hold both or one.  It is lower
than the sum of the two single maxima, so more is skipped.  Results are exact.

Terms are runs of ASCII letters, digits and all non-ASCII characters, with A-Z
in lower case, and are kept as 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.llm.words import portions, text_buffers, text_words
from lapsekit.session import written_copy

BLOCK_BYTES = 16_000_000
PAIRED_TERMS = 64
QUERIES_AT_ONCE = 10_000
UNIT, TF_WEIGHT, LENGTH_WEIGHT, FLOOR, SLOPE = 10**9, 1000, 8, 10, 90
POSTINGS = ("lengths", "terms", "starts", "docs", "counts")

TERM_BYTES = np.full(256, 32, np.uint8)
for _from, _to in ((48, 58), (97, 123), (128, 256)):
    TERM_BYTES[_from:_to] = np.arange(_from, _to)
TERM_BYTES[65:91] = np.arange(97, 123)


def _terms(texts: pa.Array, a: int = 0, b: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Term hashes of ``texts[a:b]`` in order, and where each text's begin and the last ends."""
    data, bounds = text_buffers(texts)
    bounds = bounds[a:None if b is None else b + 1]
    return text_words(TERM_BYTES[data[bounds[0]:bounds[-1]]], bounds - bounds[0])


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view(np.int64).ravel()


@dataclass(frozen=True)
class Index:
    """Written tables of an indexed collection."""

    blocks: DataFrame  #: one row a block: ``ids`` and packed ``POSTINGS``
    dictionary: DataFrame  #: ``term`` and ``df``, the number of documents that hold it
    documents: int  #: documents with a term
    terms: int  #: all their terms, with repeats
    joint: dict[int, dict[int, int]]  #: highest joint impact of frequent terms


class _Block:
    """Postings of one block; a document's impact for a term is its share of the score before the term's weight."""

    def __init__(self, row: dict, documents: int, terms: int):
        self.lengths, self.terms, self.starts, self.docs, self.counts = (_unpacked(row[c]) for c in POSTINGS)
        self.norms = FLOOR + SLOPE * self.lengths * documents // max(terms, 1)

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents (ascending places in the block) that hold ``term``, and their impacts."""
        k = int(np.searchsorted(self.terms, term))
        if k == len(self.terms) or self.terms[k] != term:
            return self.docs[:0], self.docs[:0]
        docs, counts = (x[self.starts[k]:self.starts[k + 1]] for x in (self.docs, self.counts))
        return docs, UNIT * counts // (TF_WEIGHT * counts + LENGTH_WEIGHT * self.norms[docs])


def term_weight(documents: int, df: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Index:
    """Index all documents; null texts have no terms, repeated rows count as documents of their own."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, bounds = text_buffers(batch.column(1))
            for a, b in portions(bounds, BLOCK_BYTES):
                words, first = _terms(batch.column(1), a, b)
                words, doc = words.view(np.int64), np.repeat(np.arange(b - a), np.diff(first))
                order = np.argsort(words, kind="stable")
                words, doc = words[order], doc[order]
                heads = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (doc[1:] != doc[:-1]))[:len(words)])
                begins = np.flatnonzero(np.append(True, words[heads][1:] != words[heads][:-1])[:len(heads)])
                columns = (np.diff(first), words[heads][begins], np.append(begins, len(heads)), doc[heads], np.diff(heads, append=len(words)))
                ids = pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), batch.column(0).slice(a, b - a))
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array([_packed(c)]) for c in columns), pa.array([int((np.diff(first) > 0).sum())]), pa.array([len(words)])],
                    ["ids", *POSTINGS, "n_docs", "n_terms"])

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, starts in zip(*(batch.column(c).to_pylist() for c in ("terms", "starts")), strict=True):
                yield pa.RecordBatch.from_arrays([pa.array(_unpacked(terms)), pa.array(np.diff(_unpacked(starts)))], ["term", "df"])

    blocks = written_copy(
        docs.select(id_col, text_col).mapInArrow(blocks_of, f"ids array<{id_type}>, {', '.join(f'{c} binary' for c in POSTINGS)}, n_docs long, n_terms long"), "index")
    dictionary = written_copy(blocks.select("terms", "starts").mapInArrow(frequencies, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")), "dictionary")
    documents, terms = blocks.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    frequent = {r["term"]: term_weight(documents, r["df"]) for r in dictionary.orderBy(F.desc("df"), "term").limit(PAIRED_TERMS).collect()}

    def joint_impacts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = _Block(row, documents, terms)
                impacts = np.zeros((len(frequent), len(block.lengths)), np.int64)
                for k, (term, weight) in enumerate(frequent.items()):
                    at, impact = block.postings(term)
                    impacts[k, at] = weight * impact
                best = np.stack([(impacts + one).max(axis=1) for one in impacts])
                keys = np.array(list(frequent), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(keys, len(keys))), pa.array(np.tile(keys, len(keys))), pa.array(best.ravel())], ["a", "b", "impact"])

    joint: dict[int, dict[int, int]] = {}
    if frequent:
        for a, b, impact in blocks.select(*POSTINGS).mapInArrow(joint_impacts, "a long, b long, impact long").groupBy("a", "b").agg(F.max("impact")).collect():
            joint.setdefault(a, {})[b] = impact
    return Index(blocks, dictionary, documents, terms, joint)


def score_bounds(terms: list[int], highest: list[int], joint: dict[int, dict[int, int]]) -> list[int]:
    """What the first 0, 1, 2, ... terms can add to a score at most, from single and joint maxima of neighbours."""
    bounds = [0]
    for k, (term, high) in enumerate(zip(terms, highest, strict=True)):
        single = bounds[k] + high
        pair = joint.get(terms[k - 1], {}).get(term) if k else None
        bounds.append(single if pair is None else min(single, bounds[k - 1] + pair))
    return bounds


def _candidates(lists: list[tuple[int, int, np.ndarray, np.ndarray]], joint: dict, least: int, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a block that score ``least`` or more, and their scores; ``lists`` holds (highest, term, docs, impacts) for each term."""
    lists = sorted(lists, key=lambda x: x[:2])
    bounds = score_bounds([x[1] for x in lists], [x[0] for x in lists], joint)
    weak = next((k for k, bound in enumerate(bounds) if bound >= least), len(bounds)) - 1  # these alone can't reach ``least``
    scores = np.zeros(n_docs, np.int64)
    for _, _, docs, impacts in lists[weak:]:
        scores[docs] += impacts
    found = np.flatnonzero(scores)
    for k in range(weak, -1, -1):
        found = found[scores[found] + bounds[k] >= least]
        if k and len(found):
            docs, impacts = lists[k - 1][2:]
            at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            scores[found] += np.where(docs[at] == found, impacts[at], 0)
    return found, scores[found]


def search(index: Index, queries: DataFrame, k: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents for each query.

    Equal scores rank by ascending document id, documents without an id last.  A
    query without a known term has no row; repeated query rows count once.
    Queries are searched some thousand at a time, so that any number fits.
    """
    rows = queries.select(id_col, text_col).distinct()
    packs = max(1, math.ceil(rows.count() / QUERIES_AT_ONCE))
    found = [written_copy(_search(index, rows.where(F.pmod(F.xxhash64(id_col, text_col), F.lit(packs)) == p), k, id_col, text_col), "found") for p in range(packs)]
    best = found[0]
    for more in found[1:]:
        best = best.unionByName(more)
    return best


def _search(index: Index, queries: DataFrame, k: int, id_col: str, text_col: str) -> DataFrame:
    asked = queries.orderBy(id_col, text_col).toArrow().combine_chunks()
    names, texts = (pa.chunked_array(asked[c]).combine_chunks() for c in (id_col, text_col))
    words, first = _terms(texts) if len(texts) else (np.zeros(0, np.uint64), np.zeros(1, np.int64))
    wanted = [np.unique(words[a:b].view(np.int64)).tolist() for a, b in zip(first[:-1], first[1:], strict=True)]
    vocabulary = queries.sparkSession.createDataFrame([(t,) for t in sorted({t for terms in wanted for t in terms})], "term long")
    weights = {r["term"]: term_weight(index.documents, r["df"]) for r in index.dictionary.join(F.broadcast(vocabulary), "term").collect()}
    documents, terms, joint = index.documents, index.terms, index.joint
    id_type = index.blocks.schema["ids"].dataType.elementType.simpleString()

    def best_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), None)] * len(wanted)
        for batch in batches:
            for row in range(len(batch)):
                block = _Block({c: batch.column(c)[row].as_py() for c in POSTINGS}, documents, terms)
                ids = batch.column("ids")[row].values
                lists = {}
                for term, weight in weights.items():
                    docs, impacts = block.postings(term)
                    if len(docs) and weight:
                        lists[term] = (weight * int(impacts.max()), term, docs, weight * impacts)
                for q, query in enumerate(wanted):
                    scores, known = best[q]
                    least = int(scores[-1]) if len(scores) == k else 1
                    docs, new = _candidates([lists[t] for t in query if t in lists], joint, least, len(ids))
                    if len(docs):
                        best[q] = _merged(scores, known, new, ids.take(pa.array(docs)), k)
        full = [(q, scores, known) for q, (scores, known) in enumerate(best) if len(scores)]
        if full:
            number = np.repeat([q for q, _, _ in full], [len(s) for _, s, _ in full])
            yield pa.RecordBatch.from_arrays(
                [pa.array(number), names.take(pa.array(number)), pa.concat_arrays([x for _, _, x in full]), pa.array(np.concatenate([s for _, s, _ in full]))],
                ["query", "name", "doc_id", "score"])

    name_type = queries.schema[id_col].dataType.simpleString()
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = index.blocks.select("ids", *POSTINGS).mapInArrow(best_of, f"query long, name {name_type}, doc_id {id_type}, score long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(F.col("name").alias(id_col), "rank", "doc_id", "score")


def _merged(scores: np.ndarray, ids: pa.Array | None, new_scores: np.ndarray, new_ids: pa.Array, k: int) -> tuple[np.ndarray, pa.Array]:
    """The ``k`` best of both, by descending score, then ascending id."""
    scores, ids = np.concatenate([scores, new_scores]), new_ids if ids is None else pa.concat_arrays([ids, new_ids])
    order = pc.sort_indices(pa.table([pa.array(scores), ids], names=["score", "id"]), sort_keys=[("score", "descending"), ("id", "ascending")])[:k]
    return scores[order.to_numpy()], ids.take(order)
