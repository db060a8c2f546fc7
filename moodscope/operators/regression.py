"""Least squares with standard errors that allow for clustered cases.

One pass over the cases sums their cross-products per cluster. Everything else
follows from these sums, which are as small as the number of terms is: the
estimates from their total, and a cluster's residuals times terms from its own sums and the estimates.
So a cluster that holds a large share of the cases is summed where they are read.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodscope.functions.stats import student_t_two_sided
from moodscope.sources.io import materialize

# Smallest eigenvalue of the scaled cross-products below which terms count as dependent.
DEPENDENT = 1e-11

RESULT = "term string, estimate double, std_error double, t double, cases bigint, clusters bigint"


def _cluster_sums(cases: DataFrame, terms: list[str]) -> DataFrame:
    """``n, xy0.., xx0_0..`` of every cluster. A case without a cluster is one of its own."""
    products = {f"xy{i}": F.col(term) * F.col("_value") for i, term in enumerate(terms)}
    products |= {f"xx{i}_{j}": F.col(a) * F.col(b) for i, a in enumerate(terms) for j, b in enumerate(terms) if i <= j}
    grouped = cases.where("_cluster is not null").groupBy("_cluster").agg(
        F.count("*").alias("n"), *[F.sum(product).alias(name) for name, product in products.items()])
    single = cases.where("_cluster is null").select(F.lit(1).cast("bigint").alias("n"), *[p.alias(name) for name, p in products.items()])
    return grouped.drop("_cluster").unionByName(single)


def clustered_least_squares(df: DataFrame, value: str, terms: Mapping[str, Column], cluster: str) -> DataFrame:
    """Fit ``value`` on ``terms``; one row per term: ``term, estimate, std_error, t, p_value, cases, clusters``.

    The standard errors are those of the sandwich formula over clusters, corrected for few clusters and
    cases: c * B * M * B with B the inverse of X'X, M the sum over clusters of u * u', u the sum of
    residual times terms in the cluster, and c = G / (G - 1) * (N - 1) / (N - k). P-values are
    two-sided, from Student's t with G - 1 degrees of freedom. Rows with a NULL value
    or term are left out. The four statistics are NULL if the terms depend on each other, or with fewer
    than two clusters or no more cases than terms.
    """
    names, k = list(terms), len(terms)
    columns = [f"_term{i}" for i in range(k)]
    cases = df.select(F.col(value).cast("double").alias("_value"), F.col(cluster).alias("_cluster"),
                      *[term.cast("double").alias(column) for term, column in zip(terms.values(), columns)])
    cases = materialize(cases.dropna(subset=["_value", *columns]))
    sums = materialize(_cluster_sums(cases, columns))

    total = sums.agg(F.count("*").alias("clusters"), *[F.sum(name).alias(name) for name in sums.columns]).first()
    n, groups = total["n"] or 0, total["clusters"]

    def cross(i: int, j: int) -> str:
        return f"xx{min(i, j)}_{max(i, j)}"

    estimates = errors = None
    if n > k and groups > 1:
        xx = np.array([[total[cross(i, j)] for j in range(k)] for i in range(k)])
        scale = np.sqrt(np.diag(xx))
        if scale.all() and np.linalg.eigvalsh(xx / np.outer(scale, scale))[0] > DEPENDENT:
            inverse = np.linalg.inv(xx)
            estimates = inverse @ [total[f"xy{i}"] for i in range(k)]
            left = [F.col(f"xy{i}") - sum(F.col(cross(i, j)) * float(estimates[j]) for j in range(k)) for i in range(k)]
            meat = sums.select(*[u.alias(f"u{i}") for i, u in enumerate(left)]).agg(
                *[F.sum(F.col(f"u{i}") * F.col(f"u{j}")) for i in range(k) for j in range(k)]).first()
            correction = groups / (groups - 1) * (n - 1) / (n - k)
            errors = np.sqrt(np.diag(correction * inverse @ np.array(meat).reshape(k, k) @ inverse))

    rows = []
    for i, name in enumerate(names):
        estimate, error = (None, None) if estimates is None else (float(estimates[i]), float(errors[i]))
        rows.append((name, estimate, error, estimate / error if error else None, n, groups))
    found = df.sparkSession.createDataFrame(rows, RESULT)
    p_value = student_t_two_sided(F.col("t"), F.col("clusters") - F.lit(1.0))
    return found.select("term", "estimate", "std_error", "t", F.when(F.col("t").isNotNull(), p_value).alias("p_value"), "cases", "clusters")
