"""A comparison of two groups that is kept up to date while files arrive.

Each delivery leaves one summary row: count, mean and squared deviations of both
groups. Summaries merge exactly, so a new file is read alone, and a file
that is delivered again takes the place of its earlier version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodscope.functions import stats as S
from moodscope.operators.cohorts import two_group_moments
from moodscope.sources.io import write_corpus


def record_delivery(rows: DataFrame, value: str, flag: str, log: str, delivery: int, source: str, shard: int) -> None:
    """Store what a file contributes to the groups where ``flag`` is true (1) and false (0).

    ``delivery`` numbers the deliveries. A rerun under the same number replaces its own entry, so a
    stopped delivery is simply repeated.
    """
    moments = two_group_moments(rows, value, flag)
    summary = [column for group in ("1", "0") for column in (
        F.col(f"n{group}"), F.coalesce(f"m{group}", F.lit(0.0)).alias(f"m{group}"),
        F.coalesce(F.col(f"v{group}") * (F.col(f"n{group}") - 1), F.lit(0.0)).alias(f"squares{group}"))]
    write_corpus(moments.select(F.lit(source).alias("source"), F.lit(shard).alias("shard"), *summary), f"{log}/delivery={delivery}")


def compare_after_each_delivery(spark: SparkSession, log: str) -> DataFrame:
    """One row per delivery: Welch's test and Cohen's d over the latest version of every file that had come by then.

    Reads the summaries alone. Columns: ``delivery, source, shard, n1, n0, mean1, mean0, t, dof, p_value, cohens_d``.
    """
    entries = spark.read.parquet(log)
    last = entries.agg(F.max("delivery")).scalar()
    # An entry counts until its file is delivered again.
    until = F.coalesce(F.lead("delivery").over(Window.partitionBy("source", "shard").orderBy("delivery")) - 1, last)
    counted = entries.withColumn("until", until).withColumn("after", F.explode(F.sequence("delivery", "until")))
    columns = []
    for group in ("1", "0"):
        n, m, squares = (F.col(name + group) for name in ("n", "m", "squares"))
        mean = F.try_divide(F.sum(n * m), F.sum(n))
        spread = F.greatest(F.sum(squares + n * m * m) - F.sum(n) * mean * mean, F.lit(0.0))
        columns += [F.sum(n).alias(f"n{group}"), mean.alias(f"m{group}"), F.when(F.sum(n) > 1, F.try_divide(spread, F.sum(n) - 1)).alias(f"v{group}")]
    merged = counted.groupBy("after").agg(*columns).withColumnRenamed("after", "delivery")
    moments = [F.col(name) for name in ("n1", "m1", "v1", "n0", "m0", "v0")]
    welch, effect = S.welch(*moments), S.cohens_d(*moments)
    return entries.select("delivery", "source", "shard").join(merged, "delivery").select(
        F.col("delivery").cast("int").alias("delivery"), "source", "shard", "n1", "n0", F.col("m1").alias("mean1"), F.col("m0").alias("mean0"),
        *[welch[name].alias(name) for name in ("t", "dof", "p_value")], effect["cohens_d"].alias("cohens_d"))
