"""Content-effectiveness analyses over a table of seller visits to sales content.

Each function takes the visit table and returns a small result DataFrame. Column
names are keyword arguments, so the analyses run on any fact table with the same
roles. Shared rules: every row counts (repeats included); NaN counts as NULL;
a rate is the share of true among non-null flags; means skip NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import clean_double, col_ref, is_number, rate, spread, yes_no
from tablescope.functions.quantiles import exact_quantiles
from tablescope.functions.stats import pearson, pooled_ttest

HIGH = "High Usage"
LOW = "Low Usage"


def found_rate(df: DataFrame, found: str = "content_found") -> DataFrame:
    """Visits, the content-found rate and its complement (one row)."""
    r = rate(found)
    return df.agg(F.count(F.lit(1)).alias("visits"), r.alias("found_rate")).select(
        "visits", "found_rate", (F.lit(1.0) - F.col("found_rate")).alias("not_found_rate")
    )


def cohort_effectiveness(
    df: DataFrame,
    flag: str = "seller_accredited",
    found: str = "content_found",
    time: str = "time_spent_minutes",
    seller: str = "seller_id",
    digits: int = 3,
) -> DataFrame:
    """Per non-null value of ``flag``: found rate, mean time and visits naming a seller."""
    return (
        df.where(col_ref(flag).isNotNull())
        .groupBy(col_ref(flag).alias(flag))
        .agg(
            F.round(rate(found), digits).alias("found_rate"),
            F.round(F.avg(clean_double(time)), digits).alias("mean_time"),
            F.count(col_ref(seller)).alias("visits_with_seller"),
        )
    )


def two_group_ttest(df: DataFrame, in_a: Column, in_b: Column, outcome: Column) -> DataFrame:
    """Pooled-variance t-test of ``outcome`` between rows in group a and group b.

    One aggregation pass; NULL outcomes are skipped. No row when a group is empty.
    """
    ya = F.when(in_a, outcome)
    yb = F.when(in_b, outcome)
    s = df.agg(
        F.count(ya).alias("n_a"),
        F.avg(ya).alias("m_a"),
        F.var_samp(ya).alias("v_a"),
        F.count(yb).alias("n_b"),
        F.avg(yb).alias("m_b"),
        F.var_samp(yb).alias("v_b"),
    )
    t = pooled_ttest(F.col("n_a"), F.col("m_a"), F.col("v_a"), F.col("n_b"), F.col("m_b"), F.col("v_b"))
    return s.where((F.col("n_a") > 0) & (F.col("n_b") > 0)).select(
        "n_a", "n_b", t["t_statistic"].alias("t_statistic"), t["p_value"].alias("p_value"),
        t["significant"].alias("significant"),
    )


def cohort_significance(df: DataFrame, flag: str = "seller_accredited", found: str = "content_found") -> DataFrame:
    """t-test of the found flag (as 1/0) for flag true (a) against flag false (b)."""
    y = col_ref(found).cast("double")
    return two_group_ttest(df, col_ref(flag) == F.lit(True), col_ref(flag) == F.lit(False), y)


def complete_visits(df: DataFrame, time: str = "time_spent_minutes", cycle: str = "deal_cycle_days") -> DataFrame:
    """Rows where both time and cycle hold a number (NaN counts as missing)."""
    return df.where(clean_double(time).isNotNull() & clean_double(cycle).isNotNull())


def usage_cycle_correlation(
    df: DataFrame, time: str = "time_spent_minutes", cycle: str = "deal_cycle_days", fail_when_empty: bool = True
) -> DataFrame:
    """n complete rows and Pearson r of time against cycle; fails when n is 0."""
    t, c = clean_double(time), clean_double(cycle)
    out = df.agg(F.regr_count(c, t).alias("n"), pearson(c, t).alias("r"))
    if fail_when_empty:
        out = out.select(
            F.when(F.col("n") > 0, F.col("n")).otherwise(
                F.raise_error(F.lit("no row has both time spent and deal cycle")).cast("long")
            ).alias("n"),
            "r",
        )
    return out


def with_median_split(df: DataFrame, time: str, median_source: DataFrame, segment: str = "segment") -> DataFrame:
    """Add 'High Usage' when time is strictly above the median, else 'Low Usage'."""
    m = exact_quantiles(median_source, clean_double(time), [0.5], names=["__median"]).select("__median")
    return df.crossJoin(F.broadcast(m)).withColumn(
        segment, F.when(clean_double(time) > F.col("__median"), F.lit(HIGH)).otherwise(F.lit(LOW))
    ).drop("__median")


def usage_segments(
    df: DataFrame,
    time: str = "time_spent_minutes",
    cycle: str = "deal_cycle_days",
    win: str = "win_probability",
    value: str = "deal_value_usd",
    digits: int = 2,
) -> DataFrame:
    """Complete visits split at the median time: cycle mean, median, std; win and deal value means."""
    comp = complete_visits(df, time, cycle)
    seg = with_median_split(comp, time, comp).select(
        "segment", clean_double(cycle).alias("__c"), clean_double(win).alias("__w"), clean_double(value).alias("__d")
    )
    stats = seg.groupBy("segment").agg(
        F.avg("__c").alias("cycle_mean"), F.stddev_samp("__c").alias("cycle_std"),
        F.avg("__w").alias("win_mean"), F.avg("__d").alias("deal_value_mean"),
    )
    med = exact_quantiles(seg, "__c", [0.5], by=["segment"], names=["cycle_median"]).select("segment", "cycle_median")
    return stats.join(med, "segment").select(
        "segment",
        *[F.round(c, digits).alias(c) for c in ("cycle_mean", "cycle_median", "cycle_std", "win_mean", "deal_value_mean")],
    )


def usage_significance(df: DataFrame, time: str = "time_spent_minutes", cycle: str = "deal_cycle_days") -> DataFrame:
    """t-test of deal cycle, High Usage (a) against Low Usage (b), over complete visits."""
    comp = complete_visits(df, time, cycle)
    seg = with_median_split(comp, time, comp)
    return two_group_ttest(seg, F.col("segment") == HIGH, F.col("segment") == LOW, clean_double(cycle))


def usage_segments_all(
    df: DataFrame,
    time: str = "time_spent_minutes",
    cycle: str = "deal_cycle_days",
    win: str = "win_probability",
    found: str = "content_found",
    digits: int = 2,
) -> DataFrame:
    """All visits split at the median time (missing time is Low): cycle, win and found rate."""
    seg = with_median_split(df, time, df)
    return seg.groupBy("segment").agg(
        F.round(F.avg(clean_double(cycle)), digits).alias("cycle_mean"),
        F.count(clean_double(cycle)).alias("cycle_count"),
        F.round(F.avg(clean_double(win)), digits).alias("win_mean"),
        F.round(rate(found), digits).alias("found_rate"),
    )


def combo_label(seller_flag: str = "seller_accredited", manager_flag: str = "sm_accredited") -> Column:
    """'Seller: Yes, SM: No' and so on; a NULL flag reads as No."""
    return F.concat(F.lit("Seller: "), yes_no(seller_flag), F.lit(", SM: "), yes_no(manager_flag))


def combo_performance(
    df: DataFrame,
    seller_flag: str = "seller_accredited",
    manager_flag: str = "sm_accredited",
    cycle: str = "deal_cycle_days",
    found: str = "content_found",
    time: str = "time_spent_minutes",
    win: str = "win_probability",
    digits: int = 2,
) -> DataFrame:
    """Cycle, found rate, time and win per seller/manager accreditation combination."""
    return df.groupBy(combo_label(seller_flag, manager_flag).alias("label")).agg(
        F.round(F.avg(clean_double(cycle)), digits).alias("cycle_mean"),
        F.count(clean_double(cycle)).alias("cycle_count"),
        F.round(rate(found), digits).alias("found_rate"),
        F.round(F.avg(clean_double(time)), digits).alias("time_mean"),
        F.round(F.avg(clean_double(win)), digits).alias("win_mean"),
    )


def best_combo(combos: DataFrame) -> DataFrame:
    """The combination with the lowest rounded mean cycle; ties to the first label."""
    return (
        combos.where(F.col("cycle_mean").isNotNull())
        .orderBy(F.col("cycle_mean").asc(), F.col("label").asc())
        .limit(1)
        .select("label", F.col("cycle_mean").alias("avg_deal_cycle"), F.col("win_mean").alias("win_rate"))
    )


def gaps_by_category(
    df: DataFrame,
    category: str = "content_type",
    found: str = "content_found",
    seller: str = "seller_id",
    time: str = "time_spent_minutes",
) -> DataFrame:
    """Not-found visits per category: visits naming a seller and mean time, largest first."""
    return (
        df.where((col_ref(found) == F.lit(False)) & col_ref(category).isNotNull())
        .groupBy(col_ref(category).alias(category))
        .agg(F.count(col_ref(seller)).alias("gap_count"), F.avg(clean_double(time)).alias("mean_time"))
        .orderBy(F.col("gap_count").desc(), F.col(category).asc())
    )


def _gap_counts(df: DataFrame, category: str, found: str, seller: str) -> DataFrame:
    with_seller = col_ref(seller).isNotNull()
    return df.where(col_ref(category).isNotNull()).groupBy(col_ref(category).alias(category)).agg(
        F.count_if(with_seller).alias("__total"),
        F.count_if(with_seller & (col_ref(found) == F.lit(False))).alias("__gaps"),
        F.count_if(col_ref(found) == F.lit(False)).alias("__all_gaps"),
    )


def gap_percentage(
    df: DataFrame, category: str = "content_type", found: str = "content_found", seller: str = "seller_id", digits: int = 1
) -> DataFrame:
    """100 x not-found / visits naming a seller, per category; NULL without any gap."""
    g = _gap_counts(df, category, found, seller)
    return g.select(
        category,
        F.when(F.col("__gaps") > 0, F.round(F.lit(100.0) * F.col("__gaps") / F.col("__total"), digits)).alias(
            "gap_percentage"
        ),
    )


def gap_rate(df: DataFrame, category: str = "content_type", found: str = "content_found", seller: str = "seller_id") -> DataFrame:
    """Unrounded not-found visits / visits naming a seller, per category (0 without gaps)."""
    g = _gap_counts(df, category, found, seller)
    return g.select(category, F.try_divide(F.col("__all_gaps").cast("double"), F.col("__total")).alias("gap_rate"))


def content_gap_report(
    df: DataFrame,
    category: str = "content_type",
    found: str = "content_found",
    seller: str = "seller_id",
    time: str = "time_spent_minutes",
    digits: int = 1,
) -> DataFrame:
    """Per category: visits naming a seller, gaps among them, mean gap time, gap percentage."""
    with_seller = col_ref(seller).isNotNull()
    not_found = col_ref(found) == F.lit(False)
    g = df.where(col_ref(category).isNotNull()).groupBy(col_ref(category).alias(category)).agg(
        F.count_if(with_seller).alias("total_count"),
        F.count_if(with_seller & not_found).alias("gap_count"),
        F.avg(F.when(not_found, clean_double(time))).alias("gap_mean_time"),
    )
    return g.select(
        category, "total_count", "gap_count", "gap_mean_time",
        F.when((F.col("gap_count") > 0) & (F.col("total_count") > 0),
               F.round(F.lit(100.0) * F.col("gap_count") / F.col("total_count"), digits)).alias("gap_percentage"),
    )


def difficult_searches(df: DataFrame, found: str = "content_found", time: str = "time_spent_minutes", prob: float = 0.75) -> DataFrame:
    """Not-found visits slower than the 75th percentile of not-found visits: count and mean time."""
    nf = df.where(col_ref(found) == F.lit(False)).select(clean_double(time).alias("__t"))
    p = exact_quantiles(nf, "__t", [prob], names=["__p"]).select("__p")
    slow = F.col("__t") > F.col("__p")
    return nf.crossJoin(F.broadcast(p)).agg(
        F.count_if(slow).alias("count"), F.avg(F.when(slow, F.col("__t"))).alias("mean_time")
    )


def headline_metrics(
    df: DataFrame, found: str = "content_found", cycle: str = "deal_cycle_days", win: str = "win_probability"
) -> DataFrame:
    """Interactions, found rate, mean cycle and mean win (unrounded, one row)."""
    return df.agg(
        F.count(F.lit(1)).alias("interactions"),
        rate(found).alias("found_rate"),
        F.avg(clean_double(cycle)).alias("mean_cycle"),
        F.avg(clean_double(win)).alias("mean_win"),
    )


def kpi_summary(df: DataFrame) -> DataFrame:
    """One-row key figures: volume, distinct sellers and managers, dates, means and rates."""
    return df.agg(
        F.count(F.lit(1)).alias("interactions"),
        F.count_distinct("seller_id").alias("sellers"),
        F.count_distinct("sales_manager_id").alias("managers"),
        F.min("interaction_date").alias("first_date"),
        F.max("interaction_date").alias("last_date"),
        F.avg(clean_double("time_spent_minutes")).alias("mean_time"),
        F.avg(clean_double("deal_value_usd")).alias("mean_deal_value"),
        F.avg(clean_double("deal_cycle_days")).alias("mean_cycle"),
        rate("content_found").alias("found_rate"),
        rate("actual_win").alias("win_rate"),
        rate("help_contacted").alias("help_rate"),
        rate("ticket_created").alias("ticket_rate"),
        rate("seller_accredited").alias("seller_accredited_rate"),
        rate("sm_accredited").alias("sm_accredited_rate"),
    )


def describe_by_cohort(df: DataFrame, flag: str = "seller_accredited", measures: list[str] | None = None) -> DataFrame:
    """Count, mean, std, min, quartiles and max of every numeric measure, per flag value.

    The measures are unpivoted into (cohort, column_name, value) rows so one
    aggregation and one quantile pass cover all of them.
    """
    if measures is None:
        measures = [f.name for f in df.schema.fields if is_number(f.dataType)]
    df = spread(df)
    long = df.where(col_ref(flag).isNotNull()).select(
        col_ref(flag).alias("cohort"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("k"), clean_double(m).alias("v")) for m in measures])).alias("kv"),
    ).select("cohort", F.col("kv.k").alias("column_name"), F.col("kv.v").alias("value"))
    moments = long.groupBy("cohort", "column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    qs = exact_quantiles(long, "value", [0.25, 0.5, 0.75], by=["cohort", "column_name"], names=["q25", "median", "q75"])
    # Every (cohort, measure) pair has a moments row, with count 0 when all values are missing.
    return moments.join(qs.drop("n"), ["cohort", "column_name"], "left").select(
        "cohort", "column_name", "count", "mean", "std", "min", "q25", "median", "q75", "max"
    )


def value_shares(df: DataFrame, columns: list[str] = ("platform", "business_unit")) -> DataFrame:
    """Share of each non-null value among the rows naming one, per listed column."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("k"), col_ref(c).cast("string").alias("v")) for c in columns])).alias("kv")
    ).select(F.col("kv.k").alias("column_name"), F.col("kv.v").alias("value")).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("__n"))
    # One total per listed column: a table bounded by ``columns``, broadcast to the counts
    # (a window per column would put all of a column's values in one task).
    totals = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("__total"))
    return counts.join(F.broadcast(totals), "column_name").select(
        "column_name", "value", (F.col("__n") / F.col("__total")).alias("share")
    )


def quantile_flags(
    df: DataFrame,
    found: str = "content_found",
    time: str = "time_spent_minutes",
    value: str = "deal_value_usd",
    cycle: str = "deal_cycle_days",
    keys: list[str] = ("interaction_id", "ingested_at"),
) -> DataFrame:
    """Content gap (not found, time > p70), high-value deal (> p80), fast cycle (< p30).

    The three whole-table percentiles come from one quantile computation over
    (measure, value) rows, so the table is scanned for them together.
    """
    measures = [("time", time), ("value", value), ("cycle", cycle)]
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("m"), clean_double(c).alias("v")) for m, c in measures])).alias("kv")
    ).select(F.col("kv.m").alias("measure"), F.col("kv.v").alias("v"))
    qs = exact_quantiles(long, "v", [0.3, 0.7, 0.8], by=["measure"], names=["q30", "q70", "q80"])
    thresholds = qs.agg(
        F.max(F.when(F.col("measure") == "time", F.col("q70"))).alias("__p70"),
        F.max(F.when(F.col("measure") == "value", F.col("q80"))).alias("__p80"),
        F.max(F.when(F.col("measure") == "cycle", F.col("q30"))).alias("__p30"),
    )
    return df.crossJoin(F.broadcast(thresholds)).select(
        *[col_ref(k) for k in keys],
        F.coalesce((col_ref(found) == F.lit(False)) & (clean_double(time) > F.col("__p70")), F.lit(False)).alias("content_gap"),
        F.coalesce(clean_double(value) > F.col("__p80"), F.lit(False)).alias("high_value_deal"),
        F.coalesce(clean_double(cycle) < F.col("__p30"), F.lit(False)).alias("fast_cycle"),
    )


def conditional_adjust(df: DataFrame, rules: list[tuple[Column, str, float, float | None]], keep: list[str]) -> DataFrame:
    """Apply ordered multiply-and-cap rules ``(predicate, column, factor, cap)``.

    Where the predicate is true the column is multiplied by the factor and, if a
    cap is given, limited to it; NULL values stay NULL and a NULL predicate
    leaves the row unchanged. Later rules see the results of earlier ones.
    """
    out = df
    for pred, column, factor, cap in rules:
        scaled = col_ref(column) * F.lit(factor)
        if cap is not None:
            scaled = F.when(scaled.isNull(), scaled).otherwise(F.least(scaled, F.lit(cap)))
        out = out.withColumn(column, F.when(F.coalesce(pred, F.lit(False)), scaled).otherwise(col_ref(column)))
    return out.select(*[col_ref(k) for k in keep])


def accreditation_rules(seller_flag: str = "seller_accredited", manager_flag: str = "sm_accredited") -> list:
    """Doubly accredited visits: cycle x 0.75; win probability x 1.2, capped at 0.95."""
    both = (col_ref(seller_flag) == F.lit(True)) & (col_ref(manager_flag) == F.lit(True))
    return [(both, "deal_cycle_days", 0.75, None), (both, "win_probability", 1.2, 0.95)]


def effectiveness_findings(df: DataFrame) -> DataFrame:
    """Ordered findings: accreditation effect, usage against cycle, best combination.

    (1) accreditation_matters when the cohort t-test has p < 0.05 (value p);
    (2) when the usage t-test has p < 0.05: usage_shorter_cycles if time and cycle
        correlate negatively, else usage_needs_review (value r);
    (3) best_combination with the best label and its rounded mean cycle.
    """
    one = cohort_significance(df).where(F.col("p_value") < 0.05).select(
        F.lit(1).alias("ord"), F.lit("accreditation_matters").alias("code"), F.lit(None).cast("string").alias("subject"),
        F.col("p_value").alias("value"),
    )
    corr = usage_cycle_correlation(df, fail_when_empty=False).select(F.col("r").alias("__r"))
    two = usage_significance(df).where(F.col("p_value") < 0.05).crossJoin(F.broadcast(corr)).select(
        F.lit(2).alias("ord"),
        F.when(F.col("__r") < 0, F.lit("usage_shorter_cycles")).otherwise(F.lit("usage_needs_review")).alias("code"),
        F.lit(None).cast("string").alias("subject"),
        F.col("__r").alias("value"),
    )
    three = best_combo(combo_performance(df)).select(
        F.lit(3).alias("ord"), F.lit("best_combination").alias("code"), F.col("label").alias("subject"),
        F.col("avg_deal_cycle").alias("value"),
    )
    found = one.unionByName(two).unionByName(three)
    # At most three rows: numbering them needs no partitioning.
    return found.select(
        F.row_number().over(Window.orderBy("ord")).cast("int").alias("position"), "code", "subject", "value"
    )


def certification_effect(
    visits: DataFrame,
    completions: DataFrame,
    seller: str = "seller_id",
    earned: str = "certification_earned",
) -> DataFrame:
    """Visits of sellers with an earned certification against all other visits.

    ``certified`` is true for sellers with at least one completion that earned
    a certification (exact seller id), false for every other visit with a
    seller. Per group: visits, found rate, mean deal cycle, mean win
    probability; plus the pooled t-test of the found flag (a: certified).
    Completions are reduced to one row per seller before the join, so the
    visit table meets a table bounded by the number of sellers.
    """
    certified = completions.where(col_ref(seller).isNotNull()).groupBy(col_ref(seller).alias(seller)).agg(
        F.bool_or(F.coalesce(col_ref(earned), F.lit(False))).alias("certified")
    )
    v = visits.where(col_ref(seller).isNotNull()).join(certified, seller, "left").withColumn(
        "certified", F.coalesce(F.col("certified"), F.lit(False))
    )
    stats = v.groupBy("certified").agg(
        F.count(F.lit(1)).alias("visits"),
        rate("content_found").alias("found_rate"),
        F.avg(clean_double("deal_cycle_days")).alias("mean_cycle"),
        F.avg(clean_double("win_probability")).alias("mean_win"),
    )
    test = two_group_ttest(v, F.col("certified"), ~F.col("certified"), col_ref("content_found").cast("double")).select(
        "t_statistic", "p_value", "significant"
    )
    # The test result is one row: attach it to both groups.
    return stats.crossJoin(F.broadcast(test))


def effectiveness_by_table(rows: DataFrame, table: str) -> DataFrame:
    """Key figures and tests of many small visit tables stacked in one, each analysed by itself.

    Per value of ``table``: ``interactions``, ``found_rate``, ``mean_cycle``, ``mean_win``, ``accreditation_p`` (do
    accredited sellers find more?), ``usage_r`` (time against cycle), ``usage_p`` (cycles above and up to the table's
    own median time) and the ``findings`` these give. Tests without two groups to compare are NULL.
    """
    time, cycle = clean_double("time_spent_minutes"), clean_double("deal_cycle_days")
    complete = time.isNotNull() & cycle.isNotNull()
    medians = exact_quantiles(rows.where(complete), time, [0.5], by=[table], names=["__median"]).select(table, "__median")
    found, accredited = col_ref("content_found").cast("double"), col_ref("seller_accredited")
    groups = {
        "accredited": F.when(accredited, found), "others": F.when(~accredited, found),
        "high": F.when(complete & (time > F.col("__median")), cycle), "low": F.when(complete & (time <= F.col("__median")), cycle),
    }
    stats = rows.join(medians, table, "left").groupBy(table).agg(
        F.count(F.lit(1)).alias("interactions"), rate("content_found").alias("found_rate"),
        F.avg(cycle).alias("mean_cycle"), F.avg(clean_double("win_probability")).alias("mean_win"),
        pearson(cycle, time).alias("usage_r"),
        *[F.struct(F.nullif(F.count(y), F.lit(0)).alias("n"), F.avg(y).alias("mean"), F.var_samp(y).alias("var")).alias(g)
          for g, y in groups.items()],
    )

    def p_value(a: str, b: str) -> Column:
        return pooled_ttest(*[F.col(f"{g}.{f}") for g in (a, b) for f in ("n", "mean", "var")])["p_value"]

    tested = stats.withColumn("accreditation_p", p_value("accredited", "others")).withColumn("usage_p", p_value("high", "low"))
    usage = F.when(F.col("usage_r") < 0, "usage_shorter_cycles").otherwise("usage_needs_review")
    findings = F.array_compact(F.array(
        F.when(F.col("accreditation_p") < 0.05, "accreditation_matters"), F.when(F.col("usage_p") < 0.05, usage)
    ))
    return tested.select(
        table, "interactions", "found_rate", "mean_cycle", "mean_win", "accreditation_p", "usage_r", "usage_p",
        findings.alias("findings"),
    )
