"""Linear topic scoring as JVM expressions.

A ``(token, topic, weight)`` table becomes a map literal from token to a
vector of per-topic weights, so scoring a text is a fold over its tokens,
with no join and no shuffle. The table's size is checked before it is inlined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodscope.functions.sentiment import bounded_rows
from moodscope.functions.text import word_tokens


def weight_vectors(weights: DataFrame, topics: tuple[str, ...]) -> dict[str, list[float]]:
    """``token -> [weight per topic]`` from a small (token, topic, weight) table.

    Rows for topics outside ``topics`` or with a NULL field are ignored; if a
    (token, topic) pair repeats, the largest weight is used.
    """
    rows = bounded_rows(
        weights.where(F.col("topic").isin(list(topics)) & F.col("token").isNotNull() & F.col("weight").isNotNull())
        .select("token", "topic", "weight")
    )
    index = {t: i for i, t in enumerate(topics)}
    best: dict[tuple[str, str], float] = {}
    for token, topic, weight in rows:
        key = (token, topic)
        best[key] = max(best.get(key, float(weight)), float(weight))
    vectors: dict[str, list[float]] = {}
    for (token, topic), weight in sorted(best.items()):
        vectors.setdefault(token, [0.0] * len(topics))[index[topic]] = weight
    return vectors


def topic_weight_map(weights: DataFrame, topics: tuple[str, ...]) -> Column:
    """``token -> array<double>`` of weights in ``topics`` order (0 where absent).

    Rows for topics outside ``topics`` are ignored; repeated (token, topic)
    rows are copies, so one of them is used.
    """
    vectors = weight_vectors(weights, topics)
    if not vectors:
        return F.create_map().cast("map<string,array<double>>")
    keys = sorted(vectors)
    return F.map_from_arrays(F.lit(keys), F.lit([vectors[k] for k in keys]).cast("array<array<double>>"))


def topic_scores(text: Column, weights: Column, n_topics: int) -> Column:
    """Per-topic sums of token weights of a text (a-z runs, lower-cased)."""
    zero = F.array_repeat(F.lit(0.0), n_topics)

    def add(acc: Column, token: Column) -> Column:
        w = F.try_element_at(weights, token)
        return F.when(w.isNull(), acc).otherwise(F.zip_with(acc, w, lambda a, b: a + b))

    return F.aggregate(F.coalesce(word_tokens(text), F.array().cast("array<string>")), zero, add)


def argmax_topic(scores: Column, topics: tuple[str, ...]) -> Column:
    """The topic with the highest score; ties go to the earliest topic."""
    names = F.array(*[F.lit(t) for t in topics])
    return F.element_at(names, F.array_position(scores, F.array_max(scores)).cast("int"))
