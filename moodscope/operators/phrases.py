"""Sentiment with phrases that override their single words, such as 'no problem'.

A phrase table becomes an automaton that reads a text word by word: a state is the
beginning of some phrases, and the next word leads to another state or to none. A
text's cost so depends on its length and the phrases' lengths, not on
the number of phrases.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope.functions.sentiment import MAX_LOOKUP_ENTRIES, NORMALIZATION_ALPHA, bounded_rows, lexicon_values

MAX_PHRASES = 1_000_000

_find_words = re.compile("[a-z]+").findall


class PhraseAutomaton:
    """Finds the longest phrase that starts at a word."""

    def __init__(self, valences: dict[str, float]):
        self.steps: dict[tuple[int, str], int] = {}
        self.valences: dict[int, float] = {}
        for phrase, valence in valences.items():
            words, state = _find_words(phrase.lower()), 0
            for word in words:
                state = self.steps.setdefault((state, word), len(self.steps) + 1)
            if words:
                self.valences[state] = max(valence, self.valences.get(state, valence))

    def longest(self, words: list[str], start: int) -> tuple[int, float] | None:
        """Where the longest phrase at ``start`` ends, and its valence."""
        found, state, steps = None, 0, self.steps
        for place in range(start, len(words)):
            state = steps.get((state, words[place]))
            if state is None:
                break
            if state in self.valences:
                found = place + 1, self.valences[state]
        return found

    def score(self, text: str | None, lexicon: dict[str, float]) -> tuple[int | None, float | None]:
        """Phrases counted in a lower-case text, and its sentiment."""
        if not text:
            return None if text is None else 0, None
        words, place, phrases, counted = _find_words(text), 0, 0, []
        while place < len(words):
            found = self.longest(words, place)
            if found:
                phrases += 1
                place, valence = found
                counted.append(valence)
            else:
                counted.append(lexicon.get(words[place], 0.0))
                place += 1
        # Rounded as single words are, so that opposite valences cancel in any order.
        total = round(math.fsum(counted), 9)
        return phrases, total / math.sqrt(total * total + NORMALIZATION_ALPHA)


def modifier_phrases(lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """``phrase, valence`` of every lexicon word behind a booster, a negator or both.

    A booster adds its weight in the word's direction; a negator multiplies what follows it by its own.
    """
    rows = bounded_rows(modifiers.select("token", "kind", "weight").dropna())
    boosters = [(row.token, row.weight, 1.0) for row in rows if row.kind == "booster"]
    negators = [(row.token, 0.0, row.weight) for row in rows if row.kind == "negator"]
    both = [(f"{negator} {booster}", added, factor) for negator, _, factor in negators for booster, added, _ in boosters]
    heads = [*boosters, *negators, *both]
    words = lexicon.select("token", "valence").dropna()
    if not heads:
        return words.where("false").withColumnRenamed("token", "phrase")
    texts, added, factors = map(list, zip(*heads))
    columns = F.arrays_zip(*[F.lit(values).alias(name) for name, values in (("head", texts), ("added", added), ("factor", factors))])
    spread = words.select("token", "valence", F.inline(columns).alias("head", "added", "factor"))
    return spread.select(F.concat_ws(" ", "head", "token").alias("phrase"),
                         (F.col("factor") * (F.col("valence") + F.col("added") * F.signum("valence"))).alias("valence"))


def score_phrases(df: DataFrame, text: str, lexicon: DataFrame, phrases: DataFrame, max_phrases: int = MAX_PHRASES,
                  max_words: int = MAX_LOOKUP_ENTRIES) -> DataFrame:
    """Add ``phrases``, the number of phrases counted, and ``sentiment_score``.

    ``phrases`` has ``phrase`` and ``valence``. The words of a text and of the phrases are the a-z runs of the lower-cased
    text, so punctuation and line breaks don't part a phrase. From the left, the longest phrase that starts at a word counts
    and uses up its words; where none starts, the word counts by the lexicon. The sum is normalised like lexicon
    scores. NULL and '' have no score. If a phrase repeats, its largest valence counts; NULLs are
    ignored. The table travels to every worker, about 150 bytes for each phrase word, so a table of more than ``max_phrases``
    rows is refused rather than cut.
    """
    table: dict[str, float] = {}
    for phrase, valence in bounded_rows(phrases.select("phrase", "valence").dropna(), max_phrases):
        table[phrase] = max(valence, table.get(phrase, valence))
    automaton, values = PhraseAutomaton(table), lexicon_values(lexicon, max_rows=max_words)

    @F.arrow_udf("struct<phrases:int, score:double>")
    def scored(texts: pa.Array) -> pa.Array:
        found = [automaton.score(text, values) for text in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([row[0] for row in found], pa.int32()), pa.array([row[1] for row in found], pa.float64())],
                                          ["phrases", "score"])

    found = df.withColumn("_found", scored.asNondeterministic()(F.lower(F.col(text))))
    return found.withColumns({"phrases": F.col("_found.phrases"), "sentiment_score": F.col("_found.score")}).drop("_found")
