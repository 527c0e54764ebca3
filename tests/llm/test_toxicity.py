"""Toxicity scores: pairs of terms, held-out accuracy and odd rows. Insulting words here are made up for the test."""

from __future__ import annotations

import random

import numpy as np

from tablescope.llm import toxicity
from tablescope.llm.queries import toxic_documents


def _fitted(spark, texts, labels):
    found, labels = [toxicity.terms(t) for t in texts], np.array(labels, int)
    return toxicity.fit(found, labels, toxicity.paired_terms(spark, found, labels)), found


def test_pairs_of_terms_count(spark):
    rng = random.Random(1)
    texts, labels = [], []
    for _ in range(1500):
        words = {w for w in ("zurk", "plomi") if rng.random() < 0.5}
        texts.append(" ".join([*words, *rng.choices("abcdefgh", k=4)]).encode())
        labels.append(len(words) != 1)  # no sum of single weights separates these
    model, found = _fitted(spark, texts, labels)
    right = [(model.score(x) > 0.5) == label for x, label in zip(found, labels)]
    assert sum(right) > 0.98 * len(right)
    both = [rng.random() < 0.5 for _ in range(1500)]
    model, _ = _fitted(spark, [(b"zurk plomi x" if b else rng.choice([b"zurk x", b"plomi x", b"x"])) for b in both], both)
    score = lambda t: model.score(toxicity.terms(t))
    assert score(b"zurk plomi") > 0.9 and max(score(b"zurk"), score(b"plomi"), score(b"")) < 0.3


def test_a_pair_is_learned_among_thousands_of_more_frequent_words(spark):
    rng = np.random.default_rng(3)
    others = np.array([f"w{i}" for i in range(9000)])
    texts, labels = [], []
    for _ in range(1200):
        words = [w for w in ("zurk", "plomi") if rng.random() < 0.3]
        texts.append(" ".join([*words, *others[rng.random(len(others)) < 0.4]]).encode())
        labels.append(len(words) == 1)  # either word alone, not both
    model, found = _fitted(spark, texts, labels)
    assert np.mean([(model.score(x) > 0.5) == label for x, label in zip(found, labels)]) > 0.95


def test_scores_equal_a_sum_over_all_pairs():
    rng = np.random.default_rng(2)
    slot = np.full(toxicity.TERMS, 6)
    slot[10:16] = range(6)
    model = toxicity.FactorizationMachine(slot, 0.1, np.r_[rng.normal(size=6), 0], np.r_[rng.normal(size=(6, 3)), np.zeros((1, 3))])
    found = np.array([3, 10, 11, 13, 15])
    rows = [0, 1, 3, 5]
    margin = 0.1 + sum(model.weight[a] for a in rows) + sum(model.factors[a] @ model.factors[b] for a in rows for b in rows if a < b)
    assert np.isclose(model.score(found), 1 / (1 + np.exp(-margin)))


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = toxic_documents(spark, folder).toPandas()
    both = got.merge(spark.read.parquet(f"{folder}/labels.parquet").toPandas(), on="doc_id")
    held = both[both.held_out]
    toxic, clean = held[held.toxic == 1], held[held.toxic == 0]
    assert got.score.between(0, 1).all() and got.doc_id.is_unique
    # About a tenth of the documents labelled toxic have no telling word at all.
    assert len(toxic) > 20 and toxic.predicted.mean() > 0.85 and clean.predicted.mean() < 0.02


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "you zurk"), (2, "good day"), (2, None), (None, ""), (3, "zurk " * 50_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, None), (2, 0), (None, 1), (9, 0)], "doc_id long, toxic int")
    rows = toxicity.score(docs, toxicity.train(docs, labels)).collect()
    assert len(rows) == 5 and all(0 <= r["score"] <= 1 for r in rows)


def test_without_texts_of_both_labels_every_score_is_zero(spark):
    docs = spark.createDataFrame([(1, "you zurk", 5, 7)], "doc_id long, text string, data int, score int")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        got = toxicity.score(docs, toxicity.train(docs, known), keep=docs.columns)
        assert got.columns == ["doc_id", "text", "data", "score"] and got.first()["score"] == 0.0
    assert toxicity.score(docs.limit(0), toxicity.train(docs.limit(0), labels)).count() == 0
