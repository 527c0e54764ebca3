"""Removing repeated passages, against a brute-force search over all windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablescope.llm import repeats


def brute(texts: list[bytes], length: int) -> list[bytes]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = set()
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone.update(range(i, i + length))
        out.append(bytes(b for i, b in enumerate(t) if i not in gone))
    return out


def made_up_texts(seed: int) -> list[str | None]:
    """Random strings that share passages of many lengths, with copies, a periodic text and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(rng.randint(1, 9)))
    shared = ["".join(word() for _ in range(n)) for n in (60, 79, 82, 90, 150, 300)]
    texts: list[str | None] = [None, "", "short", "a" * 1500, "ab" * 450, "x" * 399, "y" * 400, "y" * 400]
    for _ in range(40):
        parts = [rng.choice(shared) if rng.random() < 0.5 else "".join(word() for _ in range(rng.randint(1, 120)))
                 for _ in range(rng.randint(1, 5))]
        texts.append("".join(parts))
    near = list(texts[-1])
    near[len(near) // 2] = "#"
    return [*texts, texts[-1], "".join(near)]


@pytest.mark.parametrize("seed", [1, 2])
def test_same_bytes_remain_as_by_brute_force(spark, seed):
    texts = made_up_texts(seed)
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, core string")
    got = {r["doc_id"]: r for r in repeats.without_repeats(docs.repartition(3)).collect()}
    raw = [(t or "").encode() for t in texts]
    want = brute(raw, 400)
    assert sorted(got) == list(range(len(texts)))
    for i, kept in enumerate(want):
        assert bytes(got[i]["kept"]) == kept, i
        assert got[i]["n_bytes"] == len(raw[i])
        assert sum(r["end"] - r["start"] for r in got[i]["removed"]) == len(raw[i]) - len(kept)
    assert any(len(w) not in (0, len(r)) for w, r in zip(want, raw))


def test_repeated_and_null_ids_are_documents_of_their_own(spark):
    text = "".join(chr(97 + (i * i) % 23) for i in range(900)) + "tail"
    rows = [(1, text), (1, text), (1, "other"), (None, text[:500]), (None, None)]
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 5
    assert sorted((r["doc_id"] is None, r["n_bytes"], len(r["kept"])) for r in got) == [
        (False, 5, 5), (False, 904, 0), (False, 904, 0), (True, 0, 0), (True, 500, 0)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.without_repeats(docs).select(F.count("*")).first()[0] == 0


@pytest.fixture
def no_small_tables(spark):
    """Joins as on tables too large to send to every task, unless asked for."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_runs_of_a_very_frequent_name_stay_spread_over_tasks(spark, no_small_tables):
    core = F.when(F.col("id") % 4 > 0, 7).otherwise(F.col("id") % 3000)
    runs = spark.range(0, 8000, 1, 8).select("id", core.alias("core"))
    names = runs.groupBy("core").agg(F.count("*").alias("n")).filter("n > 1")
    found = repeats.with_names(runs, names, ["core"])
    assert found.columns == ["core", "id"]
    times = Counter(r["core"] for r in runs.collect())
    assert sorted(r["id"] for r in found.collect()) == [r["id"] for r in runs.collect() if times[r["core"]] > 1]
    tasks = [r["count"] for r in found.filter("core = 7").groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 6000 and max(tasks) <= 750


def test_names_beyond_the_frequent_ones_are_matched_once(spark, monkeypatch):
    monkeypatch.setattr(repeats, "FREQUENT", 2)
    texts = made_up_texts(3)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: bytes(r["kept"]) for r in repeats.without_repeats(docs).collect()}
    assert [got[i] for i in range(len(texts))] == brute([(t or "").encode() for t in texts], 400)
