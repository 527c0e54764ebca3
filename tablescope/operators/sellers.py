"""One picture per seller, from tables that each know sellers by an id.

Every table is reduced to one row per seller before it meets another, so no
figure depends on how many rows a seller has elsewhere, and a seller who makes
up much of one table is summed in pieces. Ids compare as exact text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import clean_double, col_ref, rate
from tablescope.functions.stats import pearson, pooled_ttest
from tablescope.operators.profile import strength_label


def current_visits(visits: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the latest delivered version of each visit."""
    latest = F.max_by(F.struct(*columns), "ingested_at").alias("visit")
    return visits.groupBy("interaction_id").agg(latest).select("visit.*")


def seller_scorecard(visits: DataFrame, tickets: DataFrame, completions: DataFrame, deals: DataFrame) -> DataFrame:
    """Visits, support tickets, courses and deals of every seller that any of the tables names."""
    seller, nothing = F.col("seller_id"), F.lit(0.0)
    by_visits = current_visits(visits, ["seller_id", "content_found", "time_spent_minutes"]).groupBy(seller).agg(
        F.count(F.lit(1)).alias("visits"), rate("content_found").alias("found_rate"),
        F.sum(clean_double("time_spent_minutes")).alias("minutes"),
    )
    by_tickets = tickets.groupBy(seller).agg(
        F.count(F.lit(1)).alias("tickets"), F.avg(clean_double("resolution_time_hours")).alias("resolution_hours")
    )
    course = completions.groupBy(seller, F.lower("course_name").alias("course")).agg(
        F.max(F.coalesce("certification_earned", F.lit(False))).alias("certified")
    )
    by_courses = course.groupBy(seller).agg(
        F.count("course").alias("courses"), F.count_if("certified").alias("certifications")
    )
    won = F.col("deal_stage") == "closed_won"
    by_deals = deals.groupBy(F.col("sales_rep").alias("seller_id")).agg(
        F.count(F.lit(1)).alias("deals"), F.count_if(won).alias("won_deals"),
        F.sum(F.when(won, clean_double("deal_value"))).alias("won_value"),
    )
    parts = [by_visits, by_tickets, by_courses, by_deals]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where(seller.isNotNull())
    # At most one row per seller and table holds each figure, so the maximum is that figure.
    figures = [c for c in together.columns if c != "seller_id"]
    one = together.groupBy(seller).agg(*[F.max(c).alias(c) for c in figures])
    unknown = {"found_rate", "resolution_hours"}
    zero = {"minutes": nothing, "won_value": nothing}
    return one.select(
        "seller_id", *[F.col(c) if c in unknown else F.coalesce(c, zero.get(c, F.lit(0))).alias(c) for c in figures]
    )


def certification_timing(visits: DataFrame, completions: DataFrame) -> DataFrame:
    """Visits of certified sellers before and after their first certification, with a t-test on finding content.

    The test compares visits after (a) with visits before (b) and is the same on both rows.
    """
    first = completions.where("certification_earned").groupBy("seller_id").agg(F.min("completion_date").alias("certified_at"))
    found = col_ref("content_found").cast("double")
    periods = visits.join(first, "seller_id").groupBy(
        F.when(F.col("interaction_timestamp") < F.col("certified_at"), "before").otherwise("after").alias("period")
    ).agg(
        F.count(F.lit(1)).alias("visits"), rate("content_found").alias("found_rate"),
        F.avg(clean_double("deal_cycle_days")).alias("cycle_mean"), F.avg(clean_double("win_probability")).alias("win_mean"),
        F.struct(F.nullif(F.count(found), F.lit(0)).alias("n"), F.avg(found).alias("mean"), F.var_samp(found).alias("var")).alias("found"),
    )

    def of(period: str) -> list[Column]:
        """Figures of one period, on both rows (the window spans two rows at most)."""
        whole = F.max(F.when(F.col("period") == period, F.col("found"))).over(Window.partitionBy(F.lit(1)))
        return [whole[f] for f in ("n", "mean", "var")]

    test = pooled_ttest(*of("after"), *of("before"))
    return periods.select(
        "period", "visits", "found_rate", "cycle_mean", "win_mean", *[c.alias(name) for name, c in test.items()]
    )


def seller_measure_correlation(
    tables: Sequence[tuple[str, DataFrame, str]], concepts: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Correlation between tables of what they measure per seller, and the strongest pair of each concept.

    ``tables`` holds name, rows and seller column; ``concepts`` names each table's column for every concept. A seller
    counts once, with the mean of its values. A series that varies by no more than rounding has no correlation.
    """
    series = [(c, k) for c in concepts for k in range(len(tables))]
    means = [
        df.where(col_ref(seller).isNotNull()).groupBy(col_ref(seller).alias("seller")).agg(
            *[F.avg(clean_double(columns[k])).alias(f"{c}_{k}") for c, columns in concepts.items()]
        )
        for k, (_, df, seller) in enumerate(tables)
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), means)
    sellers = together.groupBy("seller").agg(*[F.max(f"{c}_{k}").alias(f"{c}_{k}") for c, k in series])

    def figures(concept: str, i: int, j: int) -> Column:
        x, y = F.col(f"{concept}_{i}"), F.col(f"{concept}_{j}")
        both = x.isNotNull() & y.isNotNull()

        def varies(v: Column) -> Column:
            v = F.when(both, v)
            return F.stddev_pop(v) > F.lit(1e-9) * F.max(F.abs(v))

        names = [f"{tables[k][0]}_{concepts[concept][k]}" for k in (i, j)]
        return F.struct(
            F.lit(concept).alias("concept"), F.lit(names[0]).alias("series_a"), F.lit(names[1]).alias("series_b"),
            F.count_if(both).alias("n"), F.when(varies(x) & varies(y), pearson(y, x)).alias("r"),
        )

    pairs = [(c, i, j) for c in concepts for i in range(len(tables)) for j in range(i + 1, len(tables))]
    rows = sellers.agg(F.array(*[figures(*p) for p in pairs]).alias("pairs")).select(F.posexplode("pairs")).select("pos", "col.*")
    concept = Window.partitionBy("concept")
    ties = rows.withColumn("top", F.abs("r") >= F.max(F.abs("r")).over(concept) - F.lit(1e-9))
    first = F.min(F.when(F.col("top"), F.col("pos"))).over(concept)
    return ties.select(
        "concept", "series_a", "series_b", "n", "r", strength_label(F.col("r")).alias("strength"),
        F.coalesce(F.col("pos") == first, F.lit(False)).alias("strongest"),
    )
