"""Exact duplicates, against plain Python."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from tablescope.llm import exact

TEXTS = [None, "", " ", "a b", "a  b", "a\t\r\nb", "a b", "A b", "a b ", "x" * 70_000, "x" * 70_000, "same", "same", "same", "é", "é"]


def expected(texts):
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    return {i: (normal.index(t), normal.count(t), normal.index(t) == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(normal)}


def test_groups_and_digests(spark):
    docs = spark.createDataFrame([(i, t, "?") for i, t in enumerate(TEXTS)], "doc_id long, text string, digest string")
    got = {r[0]: tuple(r)[1:] for r in exact.exact_duplicates(docs.repartition(4)).collect()}
    assert got == expected(TEXTS)


def test_texts_with_one_digest_are_told_apart(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    weak = lambda text: F.substring(F.sha2(text, 256), 1, 1)
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact.exact_duplicates(docs, digest=weak).collect()}
    assert got == {i: x[:3] for i, x in expected(TEXTS).items()}


def test_null_ids_and_empty_table(spark):
    rows = spark.createDataFrame([(None, "t"), (4, "t"), (4, "t"), (None, "alone")], "doc_id long, text string")
    got = sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact.exact_duplicates(rows).collect()), key=str)
    assert got == [(4, 4, 3, True), (4, 4, 3, True), (None, 4, 3, False), (None, None, 1, True)]
    assert exact.exact_duplicates(rows.limit(0)).count() == 0


def test_texts_without_a_copy_are_dropped_before_the_shuffle(spark, monkeypatch):
    plans, saved = {}, exact.saved

    def noted(df, purpose):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return saved(df, purpose)

    monkeypatch.setattr(exact, "saved", noted)
    bits, broadcast = "spark.sql.optimizer.runtime.bloomFilter.numBits", "spark.sql.autoBroadcastJoinThreshold"
    before = {key: spark.conf.get(key) for key in (bits, broadcast)}
    spark.conf.set(broadcast, "-1")  # as with tables too large to send to every task
    try:
        for texts in (TEXTS, ["all", "differ"]):
            docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
            docs.write.parquet(folder := exact.shared_dir(spark, "texts"))
            got = {r[0]: tuple(r)[1:] for r in exact.exact_duplicates(spark.read.parquet(folder)).collect()}
            assert got == expected(texts)
            scan = plans["repeated-texts"].index("might_contain")
            assert plans["repeated-texts"].index("Exchange") < scan < plans["repeated-texts"].index("FileScan")
    finally:
        spark.conf.set(broadcast, before[broadcast])
    assert spark.conf.get(bits) == before[bits]
