"""Sentiment operators: lexicon scoring of any text column, per conversation and
per message, and the context-aware (capitals, degree words, negation,
contrast, punctuation) variant.

Each text is scored where it is read, without a shuffle (see
``moodscope.functions.sentiment``).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodscope.functions.sentiment import (
    MAX_LOOKUP_ENTRIES,
    NORMALIZATION_ALPHA,
    bounded_rows,
    lexicon_score,
    lexicon_values,
    lookup_map,
    normalize,
)
from moodscope.operators.corpus import explode_messages, filter_language, with_conversation_text


def _null() -> Column:
    return F.lit(None).cast("double")


def lexicon_column(lexicon: DataFrame, token: str = "token", valence: str = "valence") -> Column:
    """The lexicon table as a ``token -> valence`` map literal (size checked)."""
    return lookup_map(lexicon, token, valence)


def score_sentiment(df: DataFrame, text: str, lexicon: DataFrame, out: str = "sentiment_score",
                    max_words: int = MAX_LOOKUP_ENTRIES) -> DataFrame:
    """Add the lexicon sentiment of column ``text`` as ``out`` (double in [-1, 1]).

    The lexicon travels to every worker, so one of more than ``max_words`` rows is refused.
    """
    return df.withColumn(out, lexicon_score(F.col(text), lexicon_values(lexicon, max_rows=max_words)))


def conversation_sentiment(corpus: DataFrame, lexicon: DataFrame, language: str | None = "English",
                           max_words: int = MAX_LOOKUP_ENTRIES) -> DataFrame:
    """Score each conversation's joined text once.

    Keeps every input column and adds ``full_conversation_text`` and
    ``sentiment_score``. The score of the whole text is not the mean of the
    message scores.
    """
    df = filter_language(corpus, language) if language is not None else corpus
    df = with_conversation_text(df)
    return score_sentiment(df, "full_conversation_text", lexicon, max_words=max_words)


def message_sentiment(corpus: DataFrame, lexicon: DataFrame, language: str | None = "English",
                      max_words: int = MAX_LOOKUP_ENTRIES) -> DataFrame:
    """One row per message with its 0-based ``message_index`` and its score.

    A NULL message element keeps its row, with a NULL score.
    """
    df = filter_language(corpus, language) if language is not None else corpus
    rows = explode_messages(df)
    return rows.withColumn(
        "sentiment_score",
        lexicon_score(F.col("conversation").getField("content"), lexicon_values(lexicon, max_rows=max_words)),
    )


# What a sentiment analyser returns for a text: shares of negative, neutral and positive words, and a score.
MEASURES = ("neg", "neu", "pos", "compound")

_find_words = re.compile("[a-z]+").findall


def analyse_texts(df: DataFrame, text: str, analyser: Callable[[list[str]], np.ndarray]) -> DataFrame:
    """Add ``neg, neu, pos`` and ``compound`` from any analyser.

    ``analyser`` is called with a list of texts and returns four numbers for each; anything else is
    refused. It travels to every worker. NULL and '' are not analysed and get NULLs.
    """

    @F.arrow_udf("struct<neg:double, neu:double, pos:double, compound:double>")
    def analysed(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        known = [i for i, value in enumerate(values) if value]
        found = np.full((len(values), len(MEASURES)), np.nan)
        if known:
            scores = np.asarray(analyser([values[i] for i in known]), dtype=float)
            if scores.shape != (len(known), len(MEASURES)):
                raise ValueError(f"an analyser returns {len(MEASURES)} numbers per text, not an array of {scores.shape}")
            found[known] = scores
        return pa.StructArray.from_arrays([pa.array(column, from_pandas=True) for column in found.T.copy()], list(MEASURES))

    staged = df.withColumn("_found", analysed.asNondeterministic()(F.col(text)))
    return staged.withColumns({name: F.col(f"_found.{name}") for name in MEASURES}).drop("_found")


class LexiconAnalyser:
    """An analyser that weighs words by a lexicon. A word of valence v counts 1 + |v| for its side."""

    def __init__(self, values: dict[str, float]):
        self.values = values

    def __call__(self, texts: list[str]) -> np.ndarray:
        found = []
        for text in texts:
            valences = [self.values.get(word, 0.0) for word in _find_words(text.lower())]
            total = round(math.fsum(valences), 9)
            sides = [sum(1 - v for v in valences if v < 0), valences.count(0.0), sum(1 + v for v in valences if v > 0)]
            found.append([side / (sum(sides) or 1) for side in sides] + [total / math.sqrt(total * total + NORMALIZATION_ALPHA)])
        return np.array(found)


def word_influence(df: DataFrame, text: str, lexicon: DataFrame, max_words: int = MAX_LOOKUP_ENTRIES) -> DataFrame:
    """Add ``sentiment_score`` and ``words``: each lexicon word of the text with the change of the
    score if the word were missing from the lexicon."""
    values = lexicon_values(lexicon, max_rows=max_words)

    def score(total: float) -> float:
        total = round(total, 9)
        return total / math.sqrt(total * total + NORMALIZATION_ALPHA)

    @F.arrow_udf("struct<score:double, words:array<struct<token:string, change:double>>>")
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts.to_pylist():
            counts = Counter(word for word in _find_words(value or "") if word in values)
            total = math.fsum(values[word] * n for word, n in counts.items())
            words = [{"token": word, "change": score(total - values[word] * n) - score(total)} for word, n in counts.items()]
            rows.append({"score": score(total) if value else None, "words": words})
        kind = pa.struct([("score", pa.float64()), ("words", pa.list_(pa.struct([("token", pa.string()), ("change", pa.float64())])))])
        return pa.array(rows, kind)

    staged = df.withColumn("_found", found.asNondeterministic()(F.lower(F.col(text))))
    return staged.withColumns({"sentiment_score": F.col("_found.score"), "words": F.col("_found.words")}).drop("_found")


# Context rules: constants of the rule-based scorer.
CAPS_BOOST = 0.733
BOOSTER_DISTANCE_WEIGHTS = (1.0, 0.95, 0.9)
BEFORE_CONTRAST = 0.5
EXCLAMATION_STEP = 0.292
EXCLAMATION_MAX = 4
QUESTION_STEP = 0.18
QUESTION_MAX_BOOST = 0.96


def _sign(x: Column) -> Column:
    return F.signum(x)


def context_sentiment(df: DataFrame, text: str, lexicon: DataFrame, modifiers: DataFrame,
                      out: str = "sentiment_score") -> DataFrame:
    """Rule-based sentiment with capitals, degree words, negation, contrast and punctuation.

    Words are the white-space separated pieces of the text with non-letters
    stripped from both ends; lookups use the lower-cased word. For a word of
    valence v: an all-capitals word in mixed-case text gains 0.733 in
    magnitude; each booster among the previous three words adds its weight
    (scaled 1, 0.95, 0.9 by distance) in the direction of v; a negator among
    them multiplies v by its weight; words before the first contrast word are
    halved and words after it multiplied by its weight. A non-zero sum then
    gains magnitude for '!' and '?'. The sum s is normalised as
    s / sqrt(s^2 + 15); NULL or '' text gives NULL.
    """
    lex = lexicon_column(lexicon)
    kinds = modifiers.select("token", "kind", "weight")
    boosters = lookup_map(kinds.where(F.col("kind") == "booster"), "token", "weight")
    negators = lookup_map(kinds.where(F.col("kind") == "negator"), "token", "weight")
    contrast_rows = bounded_rows(kinds.where(F.col("kind") == "contrast").orderBy("token"))
    t = F.col(text)
    words = F.filter(
        F.transform(
            F.split(t, r"(?U)\s+"),
            lambda w: F.regexp_replace(w, r"^\P{L}+|\P{L}+$", ""),
        ),
        lambda w: w != F.lit(""),
    )
    tmp = {
        "_w": words,
        "_mixed": t.rlike(r"\p{Lu}") & t.rlike(r"\p{Ll}"),
    }
    staged = df.withColumns(tmp)
    lw = F.transform("_w", lambda w: F.lower(w))
    staged = staged.withColumns(
        {
            "_val": F.transform(lw, lambda w: F.try_element_at(lex, w)),
            "_boost": F.transform(lw, lambda w: F.coalesce(F.try_element_at(boosters, w), F.lit(0.0))),
            "_neg": F.transform(lw, lambda w: F.try_element_at(negators, w)),
            "_caps": F.transform("_w", lambda w: (F.upper(w) == w) & (F.lower(w) != w)),
        }
    )
    if contrast_rows:
        token, weight = contrast_rows[0]["token"], float(contrast_rows[0]["weight"])
        staged = staged.withColumn("_but", F.array_position(lw, F.lit(token)).cast("int"))
    else:
        weight = 1.0
        staged = staged.withColumn("_but", F.lit(0))

    def at(arr: str, i: Column, d: int) -> Column:
        return F.when(i >= d, F.try_element_at(F.col(arr), i - F.lit(d - 1)))

    def word_value(v: Column, i: Column) -> Column:
        v1 = F.when(F.col("_mixed") & F.try_element_at(F.col("_caps"), i + 1), v + F.lit(CAPS_BOOST) * _sign(v)).otherwise(v)
        v2 = v1
        for d, factor in enumerate(BOOSTER_DISTANCE_WEIGHTS, start=1):
            v2 = v2 + F.coalesce(at("_boost", i, d), F.lit(0.0)) * _sign(v1) * F.lit(factor)
        nearest_neg = F.coalesce(at("_neg", i, 1), at("_neg", i, 2), at("_neg", i, 3))
        v3 = F.when(nearest_neg.isNotNull(), v2 * nearest_neg).otherwise(v2)
        pos = i + 1
        but = F.col("_but")
        return (
            F.when(but == 0, v3)
            .when(pos < but, v3 * F.lit(BEFORE_CONTRAST))
            .when(pos > but, v3 * F.lit(weight))
            .otherwise(v3)
        )

    per_word = F.transform("_val", lambda v, i: F.when(v.isNotNull(), word_value(v, i)))
    staged = staged.withColumn(
        "_s", F.aggregate(per_word, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    )
    s = F.col("_s")
    bangs = F.length(t) - F.length(F.regexp_replace(t, "!", ""))
    quest = F.length(t) - F.length(F.regexp_replace(t, r"\?", ""))
    emphasis = F.least(bangs, F.lit(EXCLAMATION_MAX)) * F.lit(EXCLAMATION_STEP) + F.when(
        (quest >= 2) & (quest <= 3), quest * F.lit(QUESTION_STEP)
    ).when(quest > 3, F.lit(QUESTION_MAX_BOOST)).otherwise(F.lit(0.0))
    s_final = F.when(s != 0, s + _sign(s) * emphasis).otherwise(s)
    score = F.when(t.isNull() | (t == F.lit("")), _null()).otherwise(normalize(s_final))
    return staged.withColumn(out, score).drop("_w", "_mixed", "_val", "_boost", "_neg", "_caps", "_but", "_s")
