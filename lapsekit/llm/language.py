"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
CHARS_AT_ONCE = 300_000
UNDETERMINED = "und"


def _grams(texts: list[str], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(start of each text, bucket of each position) for each n-gram order.

    Texts are lower-cased and end with blanks.  The last positions, whose
    n-grams would reach into the next text, count as bucket 0, so a text's
    score does not depend on its neighbours.
    """
    padded = [t.lower() + " " * max(ORDERS) for t in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    lengths = np.array([len(t) for t in padded])
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    gram = np.zeros(len(codes), np.uint64)
    last = np.concatenate([starts + lengths - k for k in range(1, max(ORDERS))])
    for order in range(1, max(ORDERS) + 1):
        gram = gram * np.uint64(0x100000001B3) + np.roll(codes, 1 - order) + np.uint64(order)
        if order in ORDERS:
            found = ((gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64) % buckets
            found[last] = 0
            yield starts, found


def _chunks(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Parts of texts, about CHARS_AT_ONCE characters together, with the place of each part's text; only longer texts are cut."""
    places, parts, size = [], [], 0
    for k, text in enumerate(texts):
        for at in range(0, max(len(text), 1), CHARS_AT_ONCE):
            places.append(k)
            parts.append(text[at:at + CHARS_AT_ONCE])
            size += len(parts[-1])
            if size >= CHARS_AT_ONCE:
                yield places, parts
                places, parts, size = [], [], 0
    if parts:
        yield places, parts


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", buckets: int = BUCKETS) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities of each n-gram bucket, from every labelled text.

    Rows without text or language are left out.  The counts are summed by
    Spark; the driver gets at most ``buckets`` sums per language.  No labelled
    row: no language.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                total = sums.setdefault(lang, np.zeros(buckets, np.int64))
                for _, chunk in _chunks(texts.tolist()):
                    for _, found in _grams(chunk, buckets):
                        total += np.bincount(found, minlength=buckets)
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": total[used]})

    counts = rows.mapInPandas(counted, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(counts["lang"].unique())
    table = np.ones((buckets, len(langs)))
    table[counts["bucket"].to_numpy(int), np.searchsorted(langs, counts["lang"].to_numpy(str)) if langs else []] += counts["n"].to_numpy(float)
    return langs, np.log(table / table.sum(0)).astype(np.float32)


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its posterior probability, 0 to 1) to every row.

    A text that is null or has no letter, and every text when the model knows no
    language, gets ``und`` with score 0.  Equal posteriors: the first language
    in alphabetical order.  Columns named like the two new ones are replaced,
    all others kept.
    """
    langs, _ = model
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "score")

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names, logs = shared.value
        for batch in texts:
            whole = [t or "" for t in batch]
            sums = np.zeros((len(whole), len(names)))
            for places, chunk in _chunks(whole):
                for starts, found in _grams(chunk, len(logs)):
                    np.add.at(sums, places, np.add.reduceat(logs[found], starts, axis=0, dtype=np.float64))
            best = sums.argmax(1)
            score = 1 / np.exp(sums - sums.max(1, keepdims=True)).sum(1)
            known = np.array([any(map(str.isalpha, t)) for t in whole], bool)
            yield pd.DataFrame({"lang_pred": np.where(known, np.array(names, object)[best], UNDETERMINED), "score": np.where(known, score, 0.0)})

    if not langs:
        return kept.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    return kept.withColumn("_p", predicted(text_col)).select(*kept.columns, "_p.lang_pred", "_p.score")
