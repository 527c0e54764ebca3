"""t-test p-values on the shared visit table against a numerically integrated Student t distribution."""

from __future__ import annotations

import math
import os

import pytest

from tablescope.plans import interactions


def two_sided_p(t: float, dof: float, steps: int = 20000) -> float:
    """2 * P(T > |t|) by Simpson's rule on the density over [0, |t|]."""
    c = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(dof * math.pi)

    def f(x):
        return c * (1 + x * x / dof) ** (-(dof + 1) / 2)

    a, b = 0.0, abs(t)
    h = (b - a) / steps
    s = f(a) + f(b) + sum((4 if i % 2 else 2) * f(a + i * h) for i in range(1, steps))
    return max(0.0, 1 - 2 * s * h / 3)


def plain_ttest(a: list[float], b: list[float]) -> tuple[float, float]:
    na, nb = len(a), len(b)
    ma, mb = sum(a) / na, sum(b) / nb
    va = sum((x - ma) ** 2 for x in a) / (na - 1)
    vb = sum((x - mb) ** 2 for x in b) / (nb - 1)
    dof = na + nb - 2
    pooled = ((na - 1) * va + (nb - 1) * vb) / dof
    t = (ma - mb) / math.sqrt(pooled * (1 / na + 1 / nb))
    return t, two_sided_p(t, dof)


def _clean(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def test_cohort_and_usage_significance(spark, sf001):
    visits = spark.read.parquet(os.path.join(sf001, "content_interactions.parquet")).collect()
    a = [float(r["content_found"]) for r in visits if r["seller_accredited"] is True and r["content_found"] is not None]
    b = [float(r["content_found"]) for r in visits if r["seller_accredited"] is False and r["content_found"] is not None]
    t, p = plain_ttest(a, b)
    got = interactions.cohort_significance(spark, sf001).first()
    assert (got["n_a"], got["n_b"]) == (len(a), len(b))
    assert got["t_statistic"] == pytest.approx(t, rel=1e-9)
    assert got["p_value"] == pytest.approx(p, abs=1e-7)

    complete = [(r["time_spent_minutes"], r["deal_cycle_days"]) for r in visits
                if _clean(r["time_spent_minutes"]) is not None and _clean(r["deal_cycle_days"]) is not None]
    times = sorted(x for x, _ in complete)
    n = len(times)
    h = (n - 1) * 0.5
    median = times[int(h)] + (times[min(int(h) + 1, n - 1)] - times[int(h)]) * (h - int(h))
    high = [c for x, c in complete if x > median]
    low = [c for x, c in complete if x <= median]
    t, p = plain_ttest(high, low)
    got = interactions.usage_significance(spark, sf001).first()
    assert (got["n_a"], got["n_b"]) == (len(high), len(low))
    assert got["t_statistic"] == pytest.approx(t, rel=1e-9)
    assert got["p_value"] == pytest.approx(p, abs=1e-7)
    assert got["significant"] == (p < 0.05)
