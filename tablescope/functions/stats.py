"""Statistical expressions that stay in the JVM.

* ``pearson`` is an aggregate over pairwise-complete rows that gives NULL, not an
  error, for constant columns or fewer than two rows.
* ``pooled_ttest`` turns per-group count, mean and sample variance into
  Student's two-sample statistic with pooled variance and its two-sided p-value.
  The p-value is the regularised incomplete beta function, evaluated by the
  Commons Math library that ships with Spark, so no Python runs per row.
* ``normal_two_sided_p`` and ``chi_square_p`` do the same for rank tests and
  contingency tables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(y: Column, x: Column) -> Column:
    """Pearson correlation over rows where both sides are non-null.

    Built from centred sums, which Spark merges stably across partitions.
    NULL when fewer than two complete rows exist or either side is constant.
    """
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def pair_count(y: Column, x: Column) -> Column:
    return F.regr_count(y, x)


def student_t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of Student's t: I_x(dof/2, 1/2) with x = dof / (dof + t^2)."""
    x = (dof / (dof + t * t)).cast("double")
    return F.try_reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x,
        (dof / F.lit(2.0)).cast("double"),
        F.lit(0.5).cast("double"),
    ).cast("double")


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided p-value of a standard normal figure; 0 if below 1e-12."""
    p = F.try_reflect(F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), (F.abs(z) / F.sqrt(F.lit(2.0))).cast("double"))
    return _no_dust(p.cast("double"))


def chi_square_p(chi2: Column, dof: Column) -> Column:
    """Chance of at least ``chi2`` in the chi-square distribution with ``dof`` degrees of freedom; 0 if below 1e-12."""
    gamma = F.lit("org.apache.commons.math3.special.Gamma")
    return _no_dust(F.try_reflect(gamma, F.lit("regularizedGammaQ"), (dof / 2).cast("double"), (chi2 / 2).cast("double")).cast("double"))


def _no_dust(p: Column) -> Column:
    return F.when(p < 1e-12, 0.0).otherwise(p)


def pooled_ttest(n_a: Column, mean_a: Column, var_a: Column, n_b: Column, mean_b: Column, var_b: Column) -> dict[str, Column]:
    """Student's two-sample t-test with pooled variance, from group summaries.

    A group of one row adds nothing to the pooled sum. t and p are NULL when the
    pooled variance or the degrees of freedom are zero.
    """
    dof = (n_a + n_b - F.lit(2)).cast("double")
    ss = (n_a - 1) * F.coalesce(var_a, F.lit(0.0)) + (n_b - 1) * F.coalesce(var_b, F.lit(0.0))
    pooled = F.when(dof > 0, ss / dof)
    ok = (dof > 0) & (pooled > 0)
    t = F.when(ok, (mean_a - mean_b) / F.sqrt(pooled * (F.lit(1.0) / n_a + F.lit(1.0) / n_b)))
    p = F.when(ok, student_t_two_sided_p(t, dof))
    return {"t_statistic": t, "p_value": p, "significant": F.coalesce(p < F.lit(0.05), F.lit(False))}
