"""Cohort statistics: moments per flag, the 14-cohort report, Welch's t-test,
Cohen's d, the rank-sum test, a bootstrap interval and a permutation test.

All of them reduce the data with partial (map-side) aggregation before any
shuffle. Resampling runs per partition with numpy and sends only one small
partial sum per replicate to the final aggregation, so no group is ever
gathered into one task or onto the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodscope.functions import stats as S
from moodscope.schema import CATEGORIES, column_name
from moodscope.sources.io import materialize


def _null() -> Column:
    return F.lit(None).cast("double")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def flag_moments(df: DataFrame, value, flag, flag_name: str = "is_flagged") -> DataFrame:
    """Count, mean and sample variance of ``value`` per flag value (NULL its own group).

    ``row_count`` counts rows and ``n`` non-NULL values.
    """
    v = _c(value)
    return df.groupBy(_c(flag).alias(flag_name)).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.var_samp(v).alias("variance"),
    )


def two_group_moments(df: DataFrame, value, flag, by=()) -> DataFrame:
    """Per ``by`` group: n1, m1, v1 where the flag is true and n0, m0, v0 where false."""
    v = _c(value)
    f = _c(flag)
    aggs = S.group_moments(v, f, "1") + S.group_moments(v, ~f, "0")
    grouped = df.groupBy(*by) if by else df.groupBy()
    return grouped.agg(*aggs)


def welch_test(df: DataFrame, value, flag, by=()) -> DataFrame:
    """Two-sided Welch t-test of flag true (group 1) against false (group 0).

    NULL flags and NULL values are left out. Returns t, dof, p_value and the
    group sizes n1, n0 per ``by`` group.
    """
    m = two_group_moments(df, value, flag, by)
    w = S.welch(*(F.col(c) for c in ("n1", "m1", "v1", "n0", "m0", "v0")))
    return m.select(*by, "n1", "n0", w["t"].alias("t"), w["dof"].alias("dof"), w["p_value"].alias("p_value"))


def cohens_d(df: DataFrame, value, flag, by=()) -> DataFrame:
    """Pooled standard deviation and Cohen's d, flag true minus false, per ``by`` group."""
    m = two_group_moments(df, value, flag, by)
    d = S.cohens_d(*(F.col(c) for c in ("n1", "m1", "v1", "n0", "m0", "v0")))
    return m.select(*by, "n1", "n0", d["pooled_std"].alias("pooled_std"), d["cohens_d"].alias("cohens_d"))


def report_cohorts() -> list[tuple[str, Column]]:
    """Names and conditions of the 14 cohorts, over the flag columns of ``moderation_flags``."""
    return [
        *[(column_name(c), F.col(column_name(c))) for c in CATEGORIES],
        ("All Conversations", F.lit(True)),
        ("Toxic Conversations", F.col("flagged") == F.lit(True)),
        ("Non-Toxic Conversations", F.col("flagged") == F.lit(False)),
    ]


def sentiment_by_category(df: DataFrame, score: str = "sentiment_score") -> DataFrame:
    """Mean score of 14 overlapping cohorts in one pass over the data.

    Cohorts: each category flag (flagged not required), 'All Conversations',
    'Toxic Conversations' (flagged true) and 'Non-Toxic Conversations'
    (flagged false). Expects the flag columns of ``moderation_flags``.
    An empty cohort keeps its row with a NULL mean.
    """
    s = F.col(score)
    cohorts = report_cohorts()
    wide = df.agg(*[F.avg(F.when(cond, s)).alias(f"c{i}") for i, (_, cond) in enumerate(cohorts)])
    pairs = F.array(
        *[F.struct(F.col(f"c{i}").alias("avg_sentiment"), F.lit(name).alias("category"))
          for i, (name, _) in enumerate(cohorts)]
    )
    return wide.select(F.inline(pairs))


def mann_whitney(df: DataFrame, value, flag, buckets: int = 1024) -> DataFrame:
    """Rank-sum test of flag true (group 1) against false, tie-corrected normal approximation.

    Ranks are never materialised per row: values are first reduced to
    (value, count1, count0) with map-side aggregation, then ordered within
    equal-width value buckets, with bucket offsets from a table of one row per
    bucket. Returns n1, n0, u1, z and the two-sided p_value.
    """
    base = df.where(_c(value).isNotNull() & _c(flag).isNotNull()).select(
        _c(value).cast("double").alias("v"), _c(flag).alias("g")
    )
    counts = materialize(base.groupBy("v").agg(
        F.count(F.when(F.col("g"), 1)).cast("double").alias("c1"),
        F.count(F.when(~F.col("g"), 1)).cast("double").alias("c0"),
    ))
    rng = counts.select(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi"))).scalar()
    lo, hi = rng.getField("lo"), rng.getField("hi")
    width = F.when(hi > lo, (hi - lo) / F.lit(buckets)).otherwise(F.lit(1.0))
    bucketed = counts.withColumn(
        "b", F.least(F.floor((F.col("v") - lo) / width), F.lit(buckets - 1)).cast("int")
    ).withColumn("c", F.col("c1") + F.col("c0"))
    totals = bucketed.groupBy("b").agg(F.sum("c").alias("bc"))
    offsets = totals.select(
        "b", (F.sum("bc").over(Window.orderBy("b")) - F.col("bc")).alias("offset")
    )
    within = Window.partitionBy("b").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.join(F.broadcast(offsets), "b").withColumn(
        "below", F.col("offset") + F.coalesce(F.sum("c").over(within), F.lit(0.0))
    )
    agg = ranked.agg(
        F.sum("c1").alias("n1"),
        F.sum("c0").alias("n0"),
        F.sum(F.col("c1") * (F.col("below") + (F.col("c") + 1) / 2)).alias("r1"),
        F.sum(F.col("c") * F.col("c") * F.col("c") - F.col("c")).alias("ties"),
    )
    n1, n0 = F.coalesce(F.col("n1"), F.lit(0.0)), F.coalesce(F.col("n0"), F.lit(0.0))
    big_n = n1 + n0
    u1 = F.col("r1") - n1 * (n1 + 1) / 2
    sigma = F.sqrt(n1 * n0 / 12 * ((big_n + 1) - F.try_divide(F.col("ties"), big_n * (big_n - 1))))
    ok = (n1 > 0) & (n0 > 0) & (sigma > 0)
    z = F.try_divide(u1 - n1 * n0 / 2, sigma)
    return agg.select(
        n1.cast("bigint").alias("n1"),
        n0.cast("bigint").alias("n0"),
        F.when(ok, u1).otherwise(_null()).alias("u1"),
        F.when(ok, z).otherwise(_null()).alias("z"),
        F.when(ok, S.normal_two_sided(z)).otherwise(_null()).alias("p_value"),
    )


_ROWS_PER_CHUNK = 2048


def _partition_rng(seed: int, batch: int) -> np.random.Generator:
    ctx = TaskContext.get()
    pid = ctx.partitionId() if ctx is not None else 0
    return np.random.default_rng([seed, pid, batch])


def _bootstrap_partials(replicates: int, seed: int):
    def run(batches):
        acc = {g: (np.zeros(replicates), np.zeros(replicates)) for g in (0, 1)}
        for k, pdf in enumerate(batches):
            rng = _partition_rng(seed, k)
            for g in (0, 1):
                x = pdf.loc[pdf["g"] == g, "v"].to_numpy(dtype=float)
                for start in range(0, len(x), _ROWS_PER_CHUNK):
                    chunk = x[start:start + _ROWS_PER_CHUNK]
                    w = rng.poisson(1.0, size=(len(chunk), replicates))
                    acc[g][0][:] += w.sum(axis=0)
                    acc[g][1][:] += chunk @ w
        for g in (0, 1):
            yield pd.DataFrame(
                {"g": g, "b": np.arange(replicates, dtype=np.int64), "w": acc[g][0], "wx": acc[g][1]}
            )

    return run


def _labelled(df: DataFrame, value, flag) -> DataFrame:
    return df.where(_c(value).isNotNull() & _c(flag).isNotNull()).select(
        _c(value).cast("double").alias("v"), F.when(_c(flag), 1).otherwise(0).alias("g")
    )


def bootstrap_mean_difference(df: DataFrame, value, flag, replicates: int = 1000,
                              level: float = 0.95, seed: int = 17) -> DataFrame:
    """Bootstrap interval for mean(group 1) - mean(group 0).

    Uses the Poisson bootstrap: every row gets an independent Poisson(1)
    weight per replicate, which resamples each group with replacement to
    about its own size without a global shuffle. Each partition emits one
    partial (weight, weighted sum) per group and replicate.
    """
    data = materialize(_labelled(df, value, flag))
    exact = data.agg(
        F.count(F.when(F.col("g") == 1, 1)).alias("n1"),
        F.count(F.when(F.col("g") == 0, 1)).alias("n0"),
        (F.avg(F.when(F.col("g") == 1, F.col("v"))) - F.avg(F.when(F.col("g") == 0, F.col("v")))).alias("diff"),
    )
    partial = data.mapInPandas(_bootstrap_partials(replicates, seed), "g int, b long, w double, wx double")
    per_rep = partial.groupBy("b").agg(
        (F.try_divide(F.sum(F.when(F.col("g") == 1, F.col("wx"))), F.sum(F.when(F.col("g") == 1, F.col("w"))))
         - F.try_divide(F.sum(F.when(F.col("g") == 0, F.col("wx"))), F.sum(F.when(F.col("g") == 0, F.col("w")))))
        .alias("d")
    )
    tail = (1 - level) / 2
    bounds = per_rep.select(F.percentile("d", F.array(F.lit(tail), F.lit(1 - tail))).alias("q")).scalar()
    ok = (F.col("n1") >= 2) & (F.col("n0") >= 2)
    return exact.select(
        "n1", "n0",
        F.when(ok, F.col("diff")).otherwise(_null()).alias("diff"),
        F.when(ok, bounds[0]).otherwise(_null()).alias("lower"),
        F.when(ok, bounds[1]).otherwise(_null()).alias("upper"),
    )


def _permutation_partials(replicates: int, seed: int):
    def run(batches):
        c1 = np.zeros(replicates)
        s1 = np.zeros(replicates)
        for k, pdf in enumerate(batches):
            if pdf.empty:
                continue
            rng = _partition_rng(seed, k)
            p = float(pdf["p1"].iloc[0])
            x = pdf["v"].to_numpy(dtype=float)
            for start in range(0, len(x), _ROWS_PER_CHUNK):
                chunk = x[start:start + _ROWS_PER_CHUNK]
                lab = rng.random((len(chunk), replicates)) < p
                c1 += lab.sum(axis=0)
                s1 += chunk @ lab
        yield pd.DataFrame({"b": np.arange(replicates, dtype=np.int64), "c1": c1, "s1": s1})

    return run


def permutation_test(df: DataFrame, value, flag, replicates: int = 1000, seed: int = 23) -> DataFrame:
    """Randomisation test of mean(group 1) - mean(group 0).

    Labels are reassigned at random over the pooled values (each value joins
    group 1 with the observed share n1/N), independently per replicate and
    partition; each partition sends one (count, sum) per replicate.
    p_value = (1 + replicates with |diff| >= |observed|) / (replicates + 1).
    """
    data = materialize(_labelled(df, value, flag))
    totals = data.agg(
        F.count(F.when(F.col("g") == 1, 1)).alias("n1"),
        F.count(F.when(F.col("g") == 0, 1)).alias("n0"),
        F.sum("v").alias("total"),
        (F.avg(F.when(F.col("g") == 1, F.col("v"))) - F.avg(F.when(F.col("g") == 0, F.col("v")))).alias("observed"),
    )
    share = data.select(F.try_divide(F.sum("g"), F.count(F.lit(1))).alias("p")).scalar()
    partial = data.withColumn("p1", share).mapInPandas(
        _permutation_partials(replicates, seed), "b long, c1 double, s1 double"
    )
    reps = partial.groupBy("b").agg(F.sum("c1").alias("c1"), F.sum("s1").alias("s1"))
    t = totals.select(F.struct("n1", "n0", "total", "observed")).scalar()
    d = F.try_divide(F.col("s1"), F.col("c1")) - F.try_divide(
        t.getField("total") - F.col("s1"), t.getField("n1") + t.getField("n0") - F.col("c1")
    )
    # A tiny tolerance keeps the observed split itself counted despite rounding.
    hits = reps.select(
        F.count(F.when(F.abs(d) >= F.abs(t.getField("observed")) - F.lit(1e-12), 1)).alias("hits")
    ).scalar()
    ok = (F.col("n1") > 0) & (F.col("n0") > 0)
    return totals.select(
        "n1", "n0",
        F.when(ok, F.col("observed")).otherwise(_null()).alias("observed"),
        F.when(ok, (hits + 1) / F.lit(replicates + 1)).otherwise(_null()).alias("p_value"),
    )
