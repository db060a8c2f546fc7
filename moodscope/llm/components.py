"""Connected components of a graph given as a table of links.

The alternating star method: every round hangs each node's larger neighbours on
its smallest one, then does the same for the smaller neighbours, until nothing
moves. Rounds grow with the logarithm of a component's size, not with its
diameter. Each round is written to the shared folder, so a lost executor costs
at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope.sources.io import materialize


def _smallest(links: DataFrame) -> DataFrame:
    """Per node the smallest of itself and its neighbours."""
    return links.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("low"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node that a link names; the component is its smallest node.

    A link is a row with two ids of the same orderable type. Repeated links,
    links in both directions and loops are fine; a node that only links to
    itself is its own component, and rows with a NULL end are ignored. No links
    give an empty table.
    """
    ends = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null")
    stars = materialize(
        ends.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    )
    state = _state(stars)
    while state[0]:
        both = stars.union(stars.select("other", "node"))
        larger = both.join(_smallest(both), "node").where("other > node").select("other", "low")
        larger = larger.toDF("node", "other").union(stars.where("node = other")).distinct()
        low = _smallest(larger)
        smaller = larger.join(low, "node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        stars = materialize(smaller.union(low).distinct())
        before, state = state, _state(stars)
        if state == before:
            break
    return stars.groupBy("node").agg(F.min("other").alias("component"))
