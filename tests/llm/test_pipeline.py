"""The corpus pipeline: each stage does its part and leaves clean documents alone."""

from __future__ import annotations

import corpus_pipeline
from conftest import SCHEMA, prose


def staged(spark, docs, folder, stages):
    for k, (_, stage) in enumerate(stages):
        stage(spark, docs, "").write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs


def test_stages_act_on_what_is_left(spark, tmp_path):
    passage = prose(500, 60)
    texts = [prose(k, 120, 3000) for k in range(20)]
    texts += [texts[0], None, "123 456", f"{prose(30, 90, 3000)} {passage}", f"{passage} {prose(31, 90, 3000)}"]
    texts.append(f"{prose(32, 50, 3000)} password=made-up-for-the-test")
    docs = spark.createDataFrame([(k, t, "en" if k % 2 else "fr", "src", len(t or "")) for k, t in enumerate(texts)], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    left = {r["doc_id"]: r for r in staged(spark, docs, tmp_path, corpus_pipeline.STAGES[:-1]).collect()}
    assert sorted(left) == [*range(20), 23, 24, 25]
    assert all(left[k]["text"] == texts[k] for k in range(20))
    assert left[23]["text"].strip() == prose(30, 90, 3000) and left[24]["text"] == prose(31, 90, 3000)
    assert left[25]["text"].endswith("[REDACTED]")
    assert all(r["n_chars"] == len(r["text"]) for r in left.values())
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == set(left)


def test_repeated_rows_leave_one_and_rows_without_an_id_stay(spark, tmp_path):
    texts = [prose(k, 120, 3000) for k in range(6)]
    rows = [(0, texts[0]), (0, texts[0]), (1, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[3]), (None, texts[3]), (4, texts[4]), (4, texts[5])]
    docs = spark.createDataFrame([(k, t, "en", "src", len(t)) for k, t in rows], SCHEMA)
    left = staged(spark, docs, tmp_path, corpus_pipeline.STAGES[:-1])
    assert left.columns == docs.columns
    assert sorted((r["text"], r["doc_id"] or -1) for r in left.collect()) == sorted(zip(texts, [-1, 1, -1, -1, 4, 4], strict=True))


def test_texts_without_any_language_label_stay(spark, odd_texts):
    docs = spark.createDataFrame([(k, t, None, "src", len(t or "")) for k, t in enumerate(odd_texts)], SCHEMA)
    left = {r["doc_id"]: r["text"] for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert left == {k: t for k, t in enumerate(odd_texts) if any(map(str.isalpha, t or ""))}


def test_stages_of_an_empty_table(spark, no_docs, tmp_path):
    assert staged(spark, no_docs, tmp_path, corpus_pipeline.STAGES).count() == 0
