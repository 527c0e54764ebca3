"""How labels go together: cross-tabulation with a test of independence, and the factors behind a yes-or-no outcome."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, functions as F

from tablescope.functions.columns import col_ref
from tablescope.functions.stats import chi_square_p, normal_two_sided_p


def cross_tabulation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every value of each column against every value of each later one, with a chi-square test per pair.

    Returns column_a, column_b, value_a, value_b (as text), count, total_a, total_b, and per pair chi2, p_value and
    cramers_v, which are null if a column has only one value. A pair uses the rows where both are present; values that
    never meet give a row with a count of 0.

    Rows are counted once per combination of all columns, so the pairs are formed from few rows.
    """
    names = F.array(*[F.lit(c) for c in columns])
    combos = df.groupBy(*[col_ref(c).cast("string").alias(f"c{i}") for i, c in enumerate(columns)]).agg(F.count(F.lit(1)).alias("n"))
    pairs = [F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(f"c{i}").alias("a"), F.col(f"c{j}").alias("b")) for i, j in combinations(range(len(columns)), 2)]
    cells = combos.select("n", F.inline(F.array(*pairs))).where("a is not null and b is not null").groupBy("i", "j", "a", "b").agg(F.sum("n").alias("count"))
    total_a = cells.groupBy("i", "j", "a").agg(F.sum("count").alias("total_a"))
    total_b = cells.groupBy("i", "j", "b").agg(F.sum("count").alias("total_b"))
    grid = total_a.join(total_b, ["i", "j"]).join(cells, ["i", "j", "a", "b"], "left").withColumn("count", F.coalesce("count", F.lit(0)))

    sizes = total_a.groupBy("i", "j").agg(F.sum("total_a").alias("n"), F.count(F.lit(1)).alias("k_a")).join(
        total_b.groupBy("i", "j").agg(F.count(F.lit(1)).alias("k_b")), ["i", "j"]
    )
    expected = F.col("total_a") * F.col("total_b").cast("double") / F.col("n")
    tests = grid.join(sizes, ["i", "j"]).groupBy("i", "j", "n", "k_a", "k_b").agg(F.sum((F.col("count") - expected) ** 2 / expected).alias("chi2"))
    several = F.least("k_a", "k_b") > 1
    tests = tests.select(
        "i", "j", F.when(several, F.col("chi2")).alias("chi2"),
        F.when(several, chi_square_p(F.col("chi2"), (F.col("k_a") - 1) * (F.col("k_b") - 1))).alias("p_value"),
        F.when(several, F.sqrt(F.col("chi2") / (F.col("n") * (F.least("k_a", "k_b") - 1)))).alias("cramers_v"),
    )
    return grid.join(tests, ["i", "j"]).select(
        F.get(names, F.col("i")).alias("column_a"), F.get(names, F.col("j")).alias("column_b"), F.col("a").alias("value_a"),
        F.col("b").alias("value_b"), "count", "total_a", "total_b", "chi2", "p_value", "cramers_v",
    )


def outcome_drivers(df: DataFrame, outcome: str, flags: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """How each factor changes the odds of a true ``outcome`` when the others are held equal.

    A logistic regression with one term per flag and per text of each label, none left out as a baseline. The squares
    of all coefficients but the intercept count half against the log-likelihood, which makes the optimum unique.
    Returns factor, value, visits (rows with that value) and odds_ratio. Rows with a null in any column are left out;
    without both outcomes there is nothing to explain, and the result is empty.

    Rows are first counted per combination of all values, and the regression runs on these counts.
    """
    columns = [outcome, *flags, *labels]
    counts = df.select(*map(col_ref, columns)).dropna().groupBy(*map(col_ref, columns)).agg(F.count(F.lit(1)).cast("double").alias("n"))
    counts = counts.select("n", F.col(outcome).cast("double").alias("outcome"), *[F.col(c).cast("double").alias(f"flag_{c}") for c in flags], *labels)
    # The encoder takes no empty text, so each gets a mark in front.
    counts = counts.select("*", *[F.concat(F.lit("="), c).alias(f"text_{c}") for c in labels]).cache()
    try:
        total, kinds = counts.agg(F.sum("n"), F.count_distinct("outcome")).first()
        if kinds < 2:
            return df.sparkSession.createDataFrame([], "factor string, value string, visits long, odds_ratio double")
        stages = [
            StringIndexer(inputCols=[f"text_{c}" for c in labels], outputCols=[f"index_{c}" for c in labels], stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=[f"index_{c}" for c in labels], outputCols=[f"terms_{c}" for c in labels], dropLast=False),
            VectorAssembler(inputCols=[*[f"flag_{c}" for c in flags], *[f"terms_{c}" for c in labels]], outputCol="terms"),
            LogisticRegression(
                featuresCol="terms", labelCol="outcome", weightCol="n", regParam=1 / total, standardization=False, tol=1e-12, maxIter=1000
            ),
        ]
        fitted = Pipeline(stages=stages).fit(counts)
        texts = [(c, text[1:]) for c, known in zip(labels, fitted.stages[0].labelsArray) for text in known]
        odds = [(*term, float(b)) for term, b in zip([*[(c, "true") for c in flags], *texts], fitted.stages[-1].coefficients)]
        seen = [F.struct(F.lit(c).alias("factor"), F.lit("true").alias("value"), (F.col("n") * F.col(f"flag_{c}")).alias("n")) for c in flags]
        seen += [F.struct(F.lit(c).alias("factor"), F.col(c).alias("value"), "n") for c in labels]
        visits = counts.select(F.inline(F.array(*seen))).groupBy("factor", "value").agg(F.sum("n").cast("long").alias("visits")).collect()
    finally:
        counts.unpersist()
    number = {(r["factor"], r["value"]): r["visits"] for r in visits}
    rows = df.sparkSession.createDataFrame([(c, v, number[c, v], b) for c, v, b in odds], "factor string, value string, visits long, b double")
    return rows.select("factor", "value", "visits", F.exp("b").alias("odds_ratio"))


def joint_effects(df: DataFrame, outcome: str, flags: Sequence[str], labels: Sequence[str]) -> DataFrame:
    """Pairs of factors that together change the odds of a true ``outcome`` more, or less, than each does alone.

    Returns factor_a, value_a, factor_b, value_b, visits (with both), share (of true outcomes among them), odds_factor
    and p_value. Rows are told apart by whether they have the first value and the second: odds_factor is how many times
    the first value raises the odds where the second is present, relative to where it is absent. 1 means that the two
    act independently. Half a row is added to each count, so that empty ones give a number, if an unsure one. Flags
    count by their true value only. Rows with a null outcome, or a null in one of the two columns, are left out.

    Rows are counted once per combination of all columns, so the pairs are formed from few rows.
    """
    columns, good = [*flags, *labels], F.col("outcome")
    names = F.array(*[F.lit(c) for c in columns])
    combos = df.where(col_ref(outcome).isNotNull()).groupBy(
        *[col_ref(c).cast("string").alias(f"c{i}") for i, c in enumerate(columns)], col_ref(outcome).alias("outcome")
    ).agg(F.count(F.lit(1)).alias("n"))
    pairs = [F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(f"c{i}").alias("a"), F.col(f"c{j}").alias("b")) for i, j in combinations(range(len(columns)), 2)]
    rows = combos.select(good, "n", F.inline(F.array(*pairs))).where("a is not null and b is not null")
    # True (1) and false (0) outcomes with both values, with each, and in all.
    sums = {(k, name): F.sum(F.when(good == bool(k), F.col("n")).otherwise(0)).alias(f"{name}{k}") for k in (1, 0) for name in ("both", "a", "b", "all")}

    def totals(name: str, *by: str) -> DataFrame:
        return rows.groupBy("i", "j", *by).agg(sums[1, name], sums[0, name])

    table = totals("both", "a", "b").withColumnsRenamed({"a": "value_a", "b": "value_b"})
    table = table.join(totals("a", "a").withColumnRenamed("a", "value_a"), ["i", "j", "value_a"])
    table = table.join(totals("b", "b").withColumnRenamed("b", "value_b"), ["i", "j", "value_b"]).join(totals("all"), ["i", "j"])
    for place, value in (("i", "value_a"), ("j", "value_b")):
        table = table.where((F.col(place) >= len(flags)) | (F.col(value) == "true"))
    cells = {
        k: [F.expr(cell) + 0.5 for cell in (f"both{k}", f"a{k} - both{k}", f"b{k} - both{k}", f"all{k} - a{k} - b{k} + both{k}")] for k in (1, 0)
    }
    both, only_a, only_b, neither = [F.ln(yes / no) for yes, no in zip(cells[1], cells[0])]
    change = both - only_a - only_b + neither
    error = F.sqrt(sum((1 / cell for cell in [*cells[1], *cells[0]]), F.lit(0.0)))
    return table.select(
        F.get(names, F.col("i")).alias("factor_a"), "value_a", F.get(names, F.col("j")).alias("factor_b"), "value_b",
        (F.col("both1") + F.col("both0")).alias("visits"), (F.col("both1") / (F.col("both1") + F.col("both0"))).alias("share"),
        F.exp(change).alias("odds_factor"), normal_two_sided_p(change / error).alias("p_value"),
    )
