"""The corpus pipeline: each stage's decisions on made-up documents, and a whole run."""

from __future__ import annotations

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_on_planted_documents(spark):
    rng = random.Random(4)
    text = lambda n: " ".join("".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 8))) for _ in range(n))
    clean = [text(2500), *(text(200) for _ in range(11))]
    near = clean[0].split()
    near[50] = "other"
    passage = text(51)
    assert len(passage.encode()) < 400
    texts = [*clean, clean[1].replace(" ", "\n"), " ".join(near), text(80) + " " + passage, passage + " " + text(90), None, "  ", clean[2]]
    extra = ["data", "readable", "score", "lang_pred", "kept", "n_bytes", "removed", "row", "id", "wanted", "count", "a.b"]
    rows = [(i, t, None if i == 3 else "en", f"src{i % 5}", len(t or ""), *range(len(extra))) for i, t in enumerate(texts)]
    names = ", ".join(f"`{c}` int" for c in extra)
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {names}")
    for (_, stage), gone in zip(corpus_pipeline.STAGES[:3], ({16, 17}, {12, 18}, {13})):
        left = stage(spark, docs, "")
        assert left.columns == docs.columns
        assert {r[0] for r in docs.collect()} - {r[0] for r in left.collect()} == gone
        docs = spark.createDataFrame(left.collect(), docs.schema)
    assert {r["lang"] for r in docs.collect()} == {"en"}
    left = corpus_pipeline.unrepeated_passages(spark, docs, "")
    assert left.columns == docs.columns and {tuple(r)[5:] for r in left.collect()} == {tuple(range(len(extra)))}
    assert corpus_pipeline.training_sequences(spark, left, "").count() >= 14
    cut = {r["doc_id"]: r["text"] for r in left.collect()}
    assert set(cut) == {*range(12), 14, 15} and all(cut[i] == texts[i] for i in range(12))
    assert passage[:100] not in cut[14] and passage[:100] not in cut[15] and texts[15].endswith(cut[15].strip())


def test_stages_without_rows_or_languages(spark):
    docs = spark.createDataFrame([(1, "some text", None, "a", 9), (2, "?", None, "a", 1)], "doc_id long, text string, lang string, source string, n_chars long")
    assert [r["doc_id"] for r in corpus_pipeline.known_languages(spark, docs, "").collect()] == [1]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0


def test_whole_run_on_odd_tables(spark, odd):
    packed = corpus_pipeline.run(spark, odd)
    assert packed.count() > 0 and packed.filter("length > 8192 or bin_offset + length > 8192").count() == 0
