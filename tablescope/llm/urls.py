"""Allowing and blocking web addresses, by a list of rules and by combinations of tokens learned from it.

Rules name a host, which stands for its subdomains too, and the start of a path. For
addresses that no rule fits, frequent-pattern mining finds combinations of tokens (parts of
the host, the path and the query) that go with one verdict among the addresses with a known
one. Combinations with little support or confidence are left out.

Addresses are reduced to the tokens that occur in such combinations. An inverted index from
token to combinations then settles each distinct set of tokens once, however many addresses
share it. Everything runs in Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, functions as F

from tablescope.llm.workspace import saved

#: (verdict, host, start of the path)
Rule = tuple[str, str, str]
#: Places over which the addresses with equal tokens are dealt.
SPREAD = 32
_VERDICT = "verdict="
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as (rule, verdict), or null; a list of hundreds is fine, as it is part of the plan."""
    fitting = [
        F.when(
            ((host == of) | host.endswith(f".{of}")) & path.startswith(start),
            F.struct(F.lit(of + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, of, start in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    ]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule: string, verdict: string>"))


def url_tokens(url: Column) -> Column:
    """The distinct parts of an address: ``host=`` its labels, ``path=`` words of its path, ``query=`` its parameters' names."""

    def marked(kind: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(f"{kind}="), x))

    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    names = F.transform(F.split(query, "&"), lambda x: F.substring_index(x, "=", 1))
    parts = [marked("host", F.split(url_host(url), r"\.")), marked("path", F.split(url_path(url), "[/._-]")), marked("query", names)]
    return F.coalesce(F.array_distinct(F.concat(*parts)), F.array().cast("array<string>"))


def mined_rules(judged: DataFrame, support: float, confidence: float) -> DataFrame:
    """Token combinations that tell a verdict: (tokens, verdict, confidence, support).

    ``judged`` has ``tokens`` and ``verdict``. A combination and its verdict must occur in a share ``support`` of the
    rows, and the verdict in a share ``confidence`` of those with the combination. Hence there are at most
    n / ``support`` frequent tokens for n tokens a row, whatever the size of the table.
    """
    items = judged.select(F.array_append("tokens", F.concat(F.lit(_VERDICT), "verdict")).alias("items"))
    found = FPGrowth(minSupport=support, minConfidence=confidence).fit(items).associationRules
    told = found.filter(F.col("consequent")[0].startswith(_VERDICT))
    verdict = F.substring(F.col("consequent")[0], len(_VERDICT) + 1, 2**30).alias("verdict")
    return told.select(F.array_sort("antecedent").alias("tokens"), verdict, "confidence", "support")


def _told(kinds: DataFrame, mined: DataFrame) -> DataFrame:
    """The verdict of each distinct ``known`` token set, by the surest combination that it holds entirely."""
    index = mined.select(F.explode("tokens").alias("token"), "tokens", "verdict", "confidence", "support")
    met = kinds.select("known", F.explode("known").alias("token")).join(index, "token")
    whole = met.groupBy("known", "tokens", "verdict", "confidence", "support").count().filter("count = size(tokens)")
    surest = F.max_by("verdict", F.struct("confidence", "support", F.size("tokens"), "tokens", "verdict"))
    return whole.groupBy("known").agg(surest.alias("told"))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    support: float = 0.001,
    confidence: float = 0.8,
    otherwise: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """The verdict on every address: by the longest fitting rule, else by learned combinations of tokens.

    Returns one row per input row: ``id_col``, ``host``, ``path``, ``rule`` (the rule's host and path, null where none
    fits) and ``verdict``. Where several combinations fit, the one with the highest confidence decides, then the one
    with more support. ``otherwise`` is the verdict where none fits. That includes null addresses and those without
    ``://``, which have an empty host and path. Repeated rows are judged alike, and each counts when combinations are
    learned. Other columns don't matter.
    """
    url = F.col(url_col)
    parts = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"), url_tokens(url).alias("tokens"))
    judged = parts.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    learned_from = judged.filter("fit is not null").select("tokens", "fit.verdict")
    if learned_from.isEmpty():
        mined = pages.sparkSession.createDataFrame([], "tokens array<string>, verdict string, confidence double, support double")
    else:
        mined = saved(mined_rules(learned_from, support, confidence), "url-combinations")
    # One row, whose length is bounded by the support.
    telling = mined.select(F.explode("tokens").alias("token")).agg(F.array_sort(F.collect_set("token")).alias("telling"))
    known = F.when(F.col("fit").isNull(), F.array_sort(F.array_intersect("tokens", "telling"))).alias("known")
    judged = judged.crossJoin(F.broadcast(telling)).select("id", "host", "path", "fit", known)
    told = _told(judged.filter("size(known) > 0").select("known").distinct(), mined)
    # Most addresses may share one set of tokens, or need none: each set is matched in SPREAD places.
    part = F.pmod(F.xxhash64("id", "path"), F.lit(SPREAD)).alias("part")
    told = told.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))).alias("part"))
    return judged.select("*", part).join(told, ["known", "part"], "left").select(
        F.col("id").alias(id_col), "host", "path", "fit.rule", F.coalesce("fit.verdict", "told", F.lit(otherwise)).alias("verdict")
    )
