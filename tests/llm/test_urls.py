"""Verdicts on web addresses: parts, rules, and combinations learned from them."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from tablescope.llm import urls

RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/")]


@pytest.mark.parametrize(
    "url, host, path, rule, verdict",
    [
        ("http://a.Example.COM/en/1?x=1#top", "a.example.com", "/en/1", "example.com/en/", "block"),
        ("https://www.example.com/en/1", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("https://m.www.example.com/en/", "m.www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("https://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
        ("https://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
        ("https://example.com", "example.com", "", None, "allow"),
        ("https://example.com?a=/en/", "example.com", "", None, "allow"),
        ("x://b.net/es/://c/", "b.net", "/es/://c/", "net/es/", "block"),
        ("b.net/es/", "", "", None, "allow"),
        ("://\nnet/es/\n#", "\nnet", "/es/\n", None, "allow"),
        ("ftp://É.net/es/", "É.net", "/es/", "net/es/", "block"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_parts_and_longest_rule(spark, url, host, path, rule, verdict):
    # Each address stands alone, so nothing can be learned from others.
    table = spark.createDataFrame([(1, url, "x", "y"), (1, url, "x", "y")], "page_id long, url string, host string, tokens string")
    assert [tuple(r) for r in urls.judge_urls(table, RULES, support=1.0, confidence=1.0).collect()] == [
        (1, host, path, rule, verdict)
    ] * 2


def _shares(judged, support, confidence):
    """Combinations of tokens by counting every subset of every row."""
    with_verdict, alone = {}, {}
    for tokens, verdict in judged:
        for size in range(1, len(tokens) + 1):
            for part in itertools.combinations(sorted(tokens), size):
                alone[part] = alone.get(part, 0) + 1
                with_verdict[part, verdict] = with_verdict.get((part, verdict), 0) + 1
    least = support * len(judged)
    return {(part, v, round(n / alone[part], 9)) for (part, v), n in with_verdict.items() if n >= least and n / alone[part] >= confidence}


def test_combinations_match_counting_all_subsets(spark):
    judged = [([f"a={i % 3}", f"b={i % 4}", f"c={i % 5}"], "block" if i % 3 == 1 and i % 4 == 2 or i % 11 == 0 else "allow") for i in range(300)]
    mined = urls.mined_rules(spark.createDataFrame(judged, "tokens array<string>, verdict string"), 0.02, 0.8)
    assert {(tuple(r["tokens"]), r["verdict"], round(r["confidence"], 9)) for r in mined.collect()} == _shares(judged, 0.02, 0.8)


def test_a_combination_tells_what_its_tokens_do_not(spark):
    """Only pills with the parameter ``ref`` are blocked; addresses at .org have no rule."""
    rows = []
    for i in range(400):
        pills, ref = i % 2, i // 2 % 2
        end = ("com" if not (pills and ref) else "net") if i % 4 or i < 200 else "org"
        path = "es" if pills and ref else "en"
        rows.append((i, f"https://{'pills' if pills else 'books'}.{end}/{path}/{i}{'?ref=1' if ref else '?page=1'}"))
    rows += [(1000 + 2 * p + r, f"http://{'pills' if p else 'books'}.org/{1000 + p}{'?ref=2' if r else '?page=2'}") for p in (0, 1) for r in (0, 1)]
    table = spark.createDataFrame(rows, "page_id long, url string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in urls.judge_urls(table, RULES, support=0.01, confidence=0.9).collect()}
    assert [found[1000 + i] for i in range(4)] == [(None, "allow"), (None, "allow"), (None, "allow"), (None, "block")]


def test_empty_table(spark):
    table = spark.createDataFrame([], "page_id long, url string")
    assert urls.judge_urls(table, RULES).count() == 0
    assert urls.judge_urls(table, []).filter(F.col("verdict") == "block").count() == 0
