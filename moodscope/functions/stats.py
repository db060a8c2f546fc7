"""Closed-form test statistics as column expressions over group moments.

Every formula works on already aggregated counts, means and sample variances,
so a test over billions of rows is one partial-and-final aggregation followed
by a few scalar expressions. Distribution functions come from Apache Commons
Math, which ships with Spark, through the SQL ``try_reflect`` function.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _null() -> Column:
    return F.lit(None).cast("double")


def _valid_groups(n1: Column, n0: Column) -> Column:
    return (n1 >= 2) & (n0 >= 2)


def student_t_two_sided(t: Column, dof: Column) -> Column:
    """Two-sided P(|T| >= |t|) for Student's t: ``I_x(dof/2, 1/2)``, x = dof/(dof+t^2)."""
    return _reflect_beta(dof / (dof + t * t), dof / F.lit(2.0), F.lit(0.5))


def _reflect_beta(x: Column, a: Column, b: Column) -> Column:
    return F.call_function(
        "try_reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        a.cast("double"),
        b.cast("double"),
    ).cast("double")


def normal_two_sided(z: Column) -> Column:
    """Two-sided normal tail ``2 * (1 - Phi(|z|)) = erfc(|z| / sqrt(2))``."""
    return F.call_function(
        "try_reflect",
        F.lit("org.apache.commons.math3.special.Erf"),
        F.lit("erfc"),
        (F.abs(z) / F.lit(2.0**0.5)).cast("double"),
    ).cast("double")


def welch(n1: Column, m1: Column, v1: Column, n0: Column, m0: Column, v0: Column) -> dict[str, Column]:
    """Welch's unequal-variance t statistic, its degrees of freedom and p-value.

    NULL when a group has fewer than two values or both variances are zero.
    """
    a = v1 / n1
    b = v0 / n0
    ok = _valid_groups(n1, n0) & ((a + b) > 0)
    t = F.when(ok, (m1 - m0) / F.sqrt(a + b)).otherwise(_null())
    dof = F.when(ok, (a + b) * (a + b) / (a * a / (n1 - 1) + b * b / (n0 - 1))).otherwise(_null())
    p = F.when(ok, student_t_two_sided(t, dof)).otherwise(_null())
    return {"t": t, "dof": dof, "p_value": p}


def cohens_d(n1: Column, m1: Column, v1: Column, n0: Column, m0: Column, v0: Column) -> dict[str, Column]:
    """Pooled standard deviation and Cohen's d of group 1 minus group 0."""
    ok = _valid_groups(n1, n0)
    pooled = F.when(
        ok, F.sqrt(((n1 - 1) * v1 + (n0 - 1) * v0) / (n1 + n0 - 2))
    ).otherwise(_null())
    d = F.when(ok & (pooled > 0), (m1 - m0) / pooled).otherwise(_null())
    return {"pooled_std": pooled, "cohens_d": d}


def group_moments(value: Column, in_group: Column, suffix: str) -> list[Column]:
    """Conditional count, mean and sample variance of ``value`` where ``in_group``.

    Three aggregate expressions named ``n{suffix}``, ``m{suffix}``, ``v{suffix}``.
    """
    v = F.when(in_group, value)
    return [
        F.count(v).alias(f"n{suffix}"),
        F.avg(v).alias(f"m{suffix}"),
        F.var_samp(v).alias(f"v{suffix}"),
    ]


# Points at which the spread of a noncentral t variable is evaluated, and their reach in standard deviations.
SPREAD_POINTS, SPREAD_REACH = 4001, 12


def noncentral_t_exceeds(x: float, noncentrality: float, dof: float) -> float:
    """P(T > x) for T = (Z + noncentrality) / S, with Z standard normal and dof * S^2 chi-squared.

    The normal tail at x * S - noncentrality is averaged over the density of S.
    """
    reach = SPREAD_REACH / math.sqrt(2 * dof)
    spread = np.linspace(max(0.0, 1 - reach), 1 + reach, SPREAD_POINTS)[1:]
    log_density = (dof - 1) * np.log(spread) - dof * spread * spread / 2
    density = np.exp(log_density - log_density.max())
    tails = [math.erfc(z) for z in (x * spread - noncentrality) / math.sqrt(2)]
    return float(density @ tails / density.sum() / 2)


def noncentrality_at(x: float, dof: float, probability: float) -> float:
    """The noncentrality at which a noncentral t variable exceeds ``x`` with the given probability."""
    low, high = x - 10.0, x + 10.0
    while noncentral_t_exceeds(x, low, dof) > probability:
        low -= 2 * (high - low)
    while noncentral_t_exceeds(x, high, dof) < probability:
        high += 2 * (high - low)
    while high - low > 1e-10 * max(1.0, abs(low)):
        middle = (low + high) / 2
        low, high = (low, middle) if noncentral_t_exceeds(x, middle, dof) > probability else (middle, high)
    return (low + high) / 2


def cohens_d_interval(n1: Column, n0: Column, d: Column, level: float = 0.95) -> Column:
    """Exact confidence interval of Cohen's d, ``struct<lower, upper>``, for normal values of equal variance.

    It takes milliseconds for each value, so it is meant for tables of results.
    """
    tail = (1 - level) / 2

    @F.pandas_udf("struct<lower:double, upper:double>")
    def interval(n1: pd.Series, n0: pd.Series, d: pd.Series) -> pd.DataFrame:
        bounds = []
        for size1, size0, effect in zip(n1, n0, d):
            if pd.isna(effect):
                bounds.append((None, None))
                continue
            k = math.sqrt(size1 * size0 / (size1 + size0))
            bounds.append(tuple(noncentrality_at(k * effect, size1 + size0 - 2, p) / k for p in (tail, 1 - tail)))
        return pd.DataFrame(bounds, columns=["lower", "upper"], dtype="float64")

    return interval(n1, n0, d)
