"""Does a measure run higher in one table than in another? A rank test that needs no ranks row by row.

The Mann-Whitney test compares all pairs of values. Counting how often each distinct value
occurs in each series, with running totals of these counts, gives the same figures: a value
beats all lower ones of the other series and ties with equal ones.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, functions as F

from tablescope.functions.running import with_totals_before
from tablescope.functions.stats import normal_two_sided_p


def compare_ranks(values: DataFrame, series: dict[str, list[str]]) -> DataFrame:
    """Mann-Whitney tests between all pairs of series of one concept, with mid-ranks and a correction for ties.

    ``values`` has concept, series and value (a double without nulls and NaN). ``series`` lists the series of each
    concept; a pair is compared in that order, also where a series has no values. Returns concept, series_a, series_b,
    n_a, n_b, higher_share (share of all pairs of values in which a's is greater, equal ones counting half), z, p_value
    (two-sided, from the normal distribution) and significant (p_value < 0.05).
    """
    # Zero and minus zero are equal, but would be grouped and ordered apart in a struct or sketch.
    value = (F.col("value") + F.lit(0.0)).alias("value")
    counted = values.select("concept", "series", value).groupBy("concept", "series", "value").agg(F.count(F.lit(1)).alias("n"))
    most = max(map(len, series.values()))
    number = [F.lit(x) for concept, names in series.items() for i, s in enumerate(names) for x in (f"{concept}\0{s}", i)]
    place = F.create_map(*number)[F.concat_ws("\0", "concept", "series")]
    per_value = counted.withColumn("place", place).groupBy("concept", "value").agg(
        *[F.coalesce(F.sum(F.when(F.col("place") == i, F.col("n"))), F.lit(0)).alias(f"n{i}") for i in range(most)]
    )
    ranked = with_totals_before(per_value, "value", [f"n{i}" for i in range(most)], by=["concept"])

    def wins(i: int, j: int) -> Column:
        """Pairs in which the value of series i is greater, equal ones counting half; exact beyond 2^63."""
        pairs = F.col(f"n{i}").cast("decimal(19,0)") * (2 * F.col(f"before_n{j}") + F.col(f"n{j}")).cast("decimal(19,0)")
        return F.sum(pairs).cast("double") / 2

    def ties(i: int, j: int) -> Column:
        t = (F.col(f"n{i}") + F.col(f"n{j}")).cast("double")
        return F.sum(t * t * t - t)

    pairs = list(combinations(range(most), 2))
    figures = ranked.groupBy("concept").agg(
        *[F.sum(f"n{i}").alias(f"n{i}") for i in range(most)],
        *[F.struct(wins(i, j).alias("wins"), ties(i, j).alias("ties")).alias(f"f{i}_{j}") for i, j in pairs],
    )
    wanted = values.sparkSession.createDataFrame(
        [(c, a, b, names.index(a), names.index(b)) for c, names in series.items() for a, b in combinations(names, 2)],
        "concept string, series_a string, series_b string, i int, j int",
    )
    # One row per pair of series on either side.
    joined = wanted.join(figures, "concept", "left")
    chosen = joined.select(
        "concept", "series_a", "series_b",
        *[F.coalesce(F.get(F.array(*[F.col(f"n{i}") for i in range(most)]), side), F.lit(0)).cast("long").alias(f"n_{name}") for side, name in (("i", "a"), ("j", "b"))],
        F.coalesce(*[F.when((F.col("i") == i) & (F.col("j") == j), F.col(f"f{i}_{j}")) for i, j in pairs]).alias("f"),
    )
    a, b = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    n = a + b
    share = F.when((a > 0) & (b > 0), F.col("f.wins") / (a * b)).alias("higher_share")
    variance = a * b / 12 * (n + 1 - F.try_divide(F.col("f.ties"), n * (n - 1)))
    tested = chosen.select("concept", "series_a", "series_b", "n_a", "n_b", share, variance.alias("variance"))
    # If all values are equal, rounding can leave a trace of a variance.
    sound = F.col("variance") > 1e-9 * a * b * (n + 1)
    z = F.when(sound, (F.col("higher_share") - 0.5) * a * b / F.sqrt("variance"))
    tested = tested.withColumn("z", z).withColumn("p_value", normal_two_sided_p(F.col("z")))
    return tested.select(
        "concept", "series_a", "series_b", "n_a", "n_b", "higher_share", "z", "p_value",
        F.coalesce(F.col("p_value") < 0.05, F.lit(False)).alias("significant"),
    )
