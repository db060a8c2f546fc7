"""Lexicon sentiment of texts, and lookups in small tables.

A lexicon is a table of bounded size, so it is shipped to every task instead of
being joined against an exploded token stream: scoring needs no shuffle and no
row key. The size is checked before the table is brought to the driver.
"""

import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodscope.functions.text import word_tokens

# Default for the largest lookup table that is brought to the driver.
MAX_LOOKUP_ENTRIES = 100_000

# Normalisation constant of the compound score s / sqrt(s^2 + alpha).
NORMALIZATION_ALPHA = 15.0


def bounded_rows(df: DataFrame, max_rows: int = MAX_LOOKUP_ENTRIES) -> list:
    """Collect a small table, failing loudly if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"lookup table has more than {max_rows} rows; it is too large to inline")
    return rows


def lookup_map(df: DataFrame, key: str, value: str, value_type: str = "double") -> Column:
    """A map literal ``key -> value`` from a small table with unique keys.

    NULL keys are ignored. If a key repeats, the largest value wins, so the
    result does not depend on row order.
    """
    rows = bounded_rows(df.where(F.col(key).isNotNull()).select(key, value))
    best: dict = {}
    for k, v in rows:
        if k not in best or (v is not None and (best[k] is None or v > best[k])):
            best[k] = v
    if not best:
        return F.create_map().cast(f"map<string,{value_type}>")
    keys = sorted(best)
    vals = [best[k] for k in keys]
    return F.map_from_arrays(F.lit(keys), F.lit(vals).cast(f"array<{value_type}>"))


def normalize(s: Column, alpha: float = NORMALIZATION_ALPHA) -> Column:
    """Compound score in (-1, 1): ``s / sqrt(s*s + alpha)``."""
    return s / F.sqrt(s * s + F.lit(alpha))


def lexicon_values(lexicon: DataFrame, token: str = "token", valence: str = "valence",
                   max_rows: int = MAX_LOOKUP_ENTRIES) -> dict[str, float]:
    """The lexicon as a dictionary. NULL tokens and valences are ignored; if a
    token repeats, its largest valence counts."""
    values: dict[str, float] = {}
    for key, value in bounded_rows(lexicon.select(token, valence).dropna(), max_rows):
        values[key] = max(value, values.get(key, value))
    return values


_find_tokens = re.compile("[a-z]+").findall


def _score(text: str | None, values: dict[str, float]) -> float | None:
    if not text:
        return None
    # Rounded, so that equal valences in another order tie and opposite ones cancel.
    total = round(math.fsum(values[token] for token in _find_tokens(text) if token in values), 9)
    return total / math.sqrt(total * total + NORMALIZATION_ALPHA)


def lexicon_score(text: Column, values: dict[str, float]) -> Column:
    """Lexicon sentiment of a text column.

    Tokens are maximal a-z runs of the lower-cased text; their valences are
    summed and normalised. NULL or '' text gives NULL; a text with no lexicon
    word gives 0.0. Texts are scored in Arrow batches with a hash lookup per
    token, so the cost does not grow with the lexicon. The function counts as
    non-deterministic, so that filters on the score do not compute it again.
    """

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([_score(text, values) for text in texts.to_pylist()], pa.float64())

    return scored.asNondeterministic()(F.lower(text))


def lexicon_scores(texts: Column, values: dict[str, float]) -> Column:
    """Lexicon sentiment of every text in an array column."""

    @F.arrow_udf("array<double>")
    def scored(rows: pa.Array) -> pa.Array:
        lists = (None if row is None else [_score(text, values) for text in row] for row in rows.to_pylist())
        return pa.array(list(lists), pa.list_(pa.float64()))

    return scored.asNondeterministic()(F.transform(texts, lambda text: F.lower(text)))
