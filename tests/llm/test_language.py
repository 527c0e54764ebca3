"""Language identification: held-out accuracy and odd rows."""

from __future__ import annotations

import numpy as np

from tablescope.llm import language
from tablescope.llm.queries import document_languages


def test_presence_is_by_distinct_grams():
    assert (language.presence(b"abcabc") == language.presence(b"abcab")).all()
    assert language.presence(b"").sum() == 0 and language.presence(b"ab").sum() == 3


def test_held_out_accuracy(spark, sf001):
    got = document_languages(spark, sf001).toPandas()
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").toPandas()
    both = got.merge(docs, on="doc_id")
    assert len(got) == len(docs) and got.score.between(0, 1).all()
    held = both[both.held_out & both.lang.notna()]
    assert len(held) > 100 and (held.lang == held.lang_pred).mean() > 0.97


def test_odd_texts_and_labels(spark):
    made_up = [(i, text * 20, lang) for i, (text, lang) in enumerate([("the cat and dog ", "en"), ("der hund und ", "de")] * 4)]
    labelled = spark.createDataFrame([*made_up, (None, "x", "en"), (99, None, "de"), (98, "y", None)], "doc_id long, text string, lang string")
    model = language.train(labelled)
    rows = [(1, None, "a"), (2, "", "a"), (3, "123 !?", "a"), (4, "the dog and the cat", None), (4, "und der hund", None), (None, "the " * 50_000, None)]
    got = language.identify(spark.createDataFrame(rows, "doc_id long, text string, score string"), model).collect()
    assert [r["lang_pred"] for r in got] == ["und", "und", "und", "en", "de", "en"]
    assert np.all([0 <= r["score"] <= 1 for r in got])


def test_without_labelled_texts_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some text", "en", 2), (1, "some text", "en", 2)], "doc_id long, text string, lang_pred string, data int")
    model = language.train(docs.selectExpr("doc_id", "text", "cast(null as string) as lang"))
    got = language.identify(docs, model, keep=docs.columns)
    assert got.columns == ["doc_id", "text", "data", "lang_pred", "score"]
    assert [tuple(r) for r in got.collect()] == [(1, "some text", 2, "und", 0.0)] * 2
    assert language.identify(docs.limit(0), model).count() == 0
