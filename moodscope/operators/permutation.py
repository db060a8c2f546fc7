"""A joint permutation test of several groupings of the same cases.

Each deal hands the values out anew among the cases, which keep all their flags, and the
largest difference over all groupings is noted. So groupings that overlap are judged together.

Cases lie in blocks of bounded size. How many cases of each flag pattern get their values from a
block is drawn by halving the blocks again and again, with the same random numbers in every
task; within its block, a task then shuffles. Together that is a true permutation, though no task sees all cases.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope.sources.io import materialize

BLOCK_CASES = 20_000
DEALS = 10_000
DEALS_AT_ONCE = 100
# Flags in a pattern: true, false and unknown.
TRUE, FALSE, UNKNOWN = "+", "-", "?"


def _dealt_patterns(counts: np.ndarray, sizes: np.ndarray, block: int, deal: int, seed: int) -> np.ndarray:
    """How many cases of each pattern get their value from ``block`` in a deal."""
    start, end = 0, len(sizes)
    while end - start > 1:
        middle = (start + end) // 2
        random = np.random.default_rng([seed, deal, start, end])
        left = random.multivariate_hypergeometric(counts, sizes[start:middle].sum(), method="marginals")
        start, end, counts = (start, middle, left) if block < middle else (middle, end, counts - left)
    return counts


def _block_sums(groups: np.ndarray, counts: np.ndarray, sizes: np.ndarray, deals: int, seed: int) -> Callable:
    """A function from a partition's cases to the sums of values and squares that each deal gives each group."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, found = np.zeros((deals, 2 * groups.shape[1])), False
        for block, values in _blocks(batches):
            found = True
            for first in range(0, deals, DEALS_AT_ONCE):
                some = range(first, min(first + DEALS_AT_ONCE, deals))
                random = np.random.default_rng([seed, block, first])
                shuffled = random.permuted(np.tile(values, (len(some), 1)), axis=1)
                for row, deal in enumerate(some):
                    ends = np.cumsum(_dealt_patterns(counts, sizes, block, deal, seed))
                    sums = [np.diff(np.concatenate([[0.0], np.cumsum(part)])[np.concatenate([[0], ends])])
                            for part in (shuffled[row], shuffled[row] ** 2)]
                    totals[deal] += np.concatenate([sums[0] @ groups, sums[1] @ groups])
        if found:
            yield pd.DataFrame({"deal": np.arange(deals), "sums": list(totals)})

    return run


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, np.ndarray]]:
    """Whole blocks from batches that are sorted by block."""
    held: list[np.ndarray] = []
    current = None
    for batch in batches:
        for block, rows in batch.groupby("block"):
            if held and block != current:
                yield current, np.concatenate(held)
                held = []
            current = int(block)
            held.append(rows["value"].to_numpy())
    if held:
        yield current, np.concatenate(held)


def _differences(sums: np.ndarray, n1: np.ndarray, n0: np.ndarray) -> np.ndarray:
    """Standardised differences of means; NaN where a group is empty or all values are equal. The last axis of ``sums``
    holds values of group 1 and 0, then squares of both."""
    s1, s0, q1, q0 = np.split(sums, 4, axis=-1)
    n = n1 + n0
    with np.errstate(all="ignore"):
        squares = q1 + q0 - (s1 + s0) ** 2 / n
        spread = np.where(squares > 1e-12 * (q1 + q0), np.sqrt(np.maximum(squares, 0) / (n - 1)), np.nan)
        return (s1 / n1 - s0 / n0) / (spread * np.sqrt(1 / n1 + 1 / n0))


def joint_permutation_test(df: DataFrame, value: str, flags: list[str], deals: int = DEALS, seed: int = 29,
                           block_cases: int = BLOCK_CASES) -> DataFrame:
    """``name, n1, n0, z, adjusted_p`` of each flag column: cases where it is true against those where it is false.

    z is the difference of means over the standard error from both groups' common standard deviation. ``adjusted_p`` is the share
    of ``deals`` in which the largest absolute z of all flags reaches the flag's own. Its standard error is at most 0.5 / sqrt(deals).
    Both are NULL if a group is empty or its values and the other's are all equal. Rows with a NULL value are left out; a NULL
    flag puts a case into neither group. Works for up to a billion cases.
    """
    pattern = F.concat(*[F.when(F.col(flag), TRUE).when(~F.col(flag), FALSE).otherwise(UNKNOWN) for flag in flags])
    cases = df.where(F.col(value).isNotNull()).select(F.col(value).cast("double").alias("value"), pattern.alias("pattern"))
    cases = materialize(cases)
    blocks = max(1, -(-cases.count() // block_cases))
    cases = materialize(cases.withColumn("block", F.floor(F.rand(seed) * blocks).cast("int")))

    # One row per combination of flags that occurs.
    found = cases.groupBy("pattern").agg(F.count("*").alias("n"), F.sum("value").alias("s"), F.sum(F.col("value") ** 2).alias("q"))
    patterns = found.orderBy("pattern").toPandas()
    letters = np.array([list(text) for text in patterns["pattern"]], dtype="U1").reshape(-1, len(flags))
    groups = np.hstack([letters == TRUE, letters == FALSE]).astype(float)
    counts = patterns["n"].to_numpy(dtype=np.int64)
    n1, n0 = np.split(counts @ groups, 2)
    observed = _differences(np.concatenate([patterns["s"].to_numpy(dtype=float) @ groups, patterns["q"].to_numpy(dtype=float) @ groups]), n1, n0)

    adjusted = np.full(len(flags), np.nan)
    if np.isfinite(observed).any():
        sizes = np.zeros(blocks, dtype=np.int64)
        for row in cases.groupBy("block").count().collect():
            sizes[row.block] = row["count"]
        tasks = min(blocks, 4 * df.sparkSession.sparkContext.defaultParallelism)
        dealt = cases.select("block", "value").repartition(tasks, "block").sortWithinPartitions("block")
        sums = dealt.mapInPandas(_block_sums(groups, counts, sizes, deals, seed), "deal int, sums array<double>")
        width = 2 * groups.shape[1]
        total = sums.groupBy("deal").agg(*[F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(width)]).drop("deal").toPandas()
        largest = np.nanmax(np.abs(np.nan_to_num(_differences(total.to_numpy(), n1, n0))), axis=1)
        adjusted = np.array([np.mean(largest >= abs(z) - 1e-9) if np.isfinite(z) else np.nan for z in observed])

    def known(number: float) -> float | None:
        return float(number) if np.isfinite(number) else None

    rows = [(flag, int(a), int(b), known(z), known(p)) for flag, a, b, z, p in zip(flags, n1, n0, observed, adjusted)]
    return df.sparkSession.createDataFrame(rows, "name string, n1 bigint, n0 bigint, z double, adjusted_p double")
