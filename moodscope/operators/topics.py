"""Topic operators: the linear token-weight classifier (pure JVM expressions)
and classifiers backed by a user-supplied model, scored in Arrow batches.

A model is any picklable callable ``model(texts: list[str]) -> array (n, k)``
of logits. It is shipped to each Python worker once and called on whole
batches, never per row. ``LinearTextModel`` turns a (token, topic, weight)
table into such a model.
"""

from __future__ import annotations

import re
from typing import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodscope.functions.topics import argmax_topic, topic_scores, topic_weight_map, weight_vectors
from moodscope.schema import PROMPT_TOPICS, TOPICS

# Template of the prompt-based classifier: the text, then a statement naming one topic.
PROMPT_TEMPLATE = "%s This text is about %s."


def classify_linear(df: DataFrame, text: str, weights: DataFrame, topics: tuple[str, ...] = TOPICS) -> DataFrame:
    """Add ``predicted_topic`` and ``top_score`` from summed token weights.

    Ties, including all-zero scores, go to the earliest topic; NULL text
    gives NULL in both.
    """
    wmap = topic_weight_map(weights, topics)
    scored = df.withColumn("_scores", topic_scores(F.col(text), wmap, len(topics)))
    is_null = F.col(text).isNull()
    return scored.withColumns({
        "predicted_topic": F.when(~is_null, argmax_topic(F.col("_scores"), topics)),
        "top_score": F.when(~is_null, F.array_max("_scores")),
    }).drop("_scores")


def _softmax(logits: np.ndarray) -> np.ndarray:
    z = logits - logits.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def _batched(model: Callable, texts: list[str], batch_size: int) -> np.ndarray:
    out = [np.asarray(model(texts[i:i + batch_size]), dtype=float) for i in range(0, len(texts), batch_size)]
    return np.concatenate(out) if out else np.zeros((0, 0))


def classify_topics(df: DataFrame, text: str, model: Callable, topics: tuple[str, ...] = TOPICS,
                    batch_size: int = 64) -> DataFrame:
    """One model pass per text; softmax over the outputs; the first maximum
    names ``predicted_topic``. The model must return one logit per topic."""
    k = len(topics)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def probabilities(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in batches:
            values = s.tolist()
            keep = [i for i, v in enumerate(values) if v is not None]
            out: list = [None] * len(values)
            if keep:
                logits = _batched(model, [values[i] for i in keep], batch_size)
                if logits.shape[1] != k:
                    raise ValueError(f"model returns {logits.shape[1]} outputs for {k} topics")
                for i, p in zip(keep, _softmax(logits)):
                    out[i] = p.tolist()
            yield pd.Series(out, dtype=object)

    scored = df.withColumn("_p", probabilities(F.col(text)))
    return scored.withColumns({
        "predicted_topic": F.when(F.col("_p").isNotNull(), argmax_topic(F.col("_p"), topics)),
        "topic_probability": F.array_max("_p"),
    }).drop("_p")


def classify_by_prompts(df: DataFrame, text: str, scorer: Callable, topics: tuple[str, ...] = PROMPT_TOPICS,
                        batch_size: int = 64, max_text_chars: int | None = None) -> DataFrame:
    """Score one prompt per topic, '<text> This text is about <topic>.', with a
    two-class ``scorer``; the topic whose prompt has the highest class-1
    probability wins, the first on ties.

    Prompts are built in the JVM. The text is cut to ``max_text_chars``
    before the topic sentence is appended, so a long text cannot push the
    topic out of a model's input window.
    """
    body = F.col(text) if max_text_chars is None else F.substring(F.col(text), 1, max_text_chars)
    prompts = F.array(*[F.format_string(PROMPT_TEMPLATE, body, F.lit(t)) for t in topics])

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def prompt_scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        n = len(topics)
        for s in batches:
            values = s.tolist()
            keep = [i for i, v in enumerate(values) if v is not None]
            out: list = [None] * len(values)
            flat = [str(p) for i in keep for p in values[i]]
            if flat:
                logits = _batched(scorer, flat, batch_size)
                if logits.shape[1] != 2:
                    raise ValueError(f"a prompt scorer has two outputs per prompt, not {logits.shape[1]}")
                probs = _softmax(logits)[:, 1]
                for j, i in enumerate(keep):
                    out[i] = probs[j * n:(j + 1) * n].tolist()
            yield pd.Series(out, dtype=object)

    scored = df.withColumn("_p", prompt_scores(F.when(F.col(text).isNotNull(), prompts)))
    return scored.withColumn(
        "predicted_topic", F.when(F.col("_p").isNotNull(), argmax_topic(F.col("_p"), topics))
    ).drop("_p")


# Words of a text that fit into a prompt beside the topic sentence.
PIECE_WORDS = 350
# Topics whose scores differ by no more than this tie.
TIE = 1e-9

_find_words = re.compile("[a-z]+").findall


def _weighted_scores(texts: list[str | None], scorer: Callable, topics: tuple[str, ...], piece_words: int,
                     batch_size: int) -> list[tuple[int, list[float]] | None]:
    """Number of pieces and topic scores of each text. Prompts of all texts share the model's batches."""
    sums = [None if text is None else np.zeros(len(topics) + 1) for text in texts]
    pieces = [0] * len(texts)
    waiting: list[tuple[int, int, int, str]] = []

    def score() -> None:
        logits = np.asarray(scorer([prompt for *_, prompt in waiting]), dtype=float)
        if logits.shape != (len(waiting), 2):
            raise ValueError(f"a prompt scorer has two outputs per prompt, not an array of {logits.shape}")
        for (row, topic, size, _), probability in zip(waiting, _softmax(logits)[:, 1]):
            sums[row][topic] += size * probability
        waiting.clear()

    for row, text in enumerate(texts):
        words = _find_words(text or "")
        for start in range(0, len(words), piece_words):
            piece = words[start : start + piece_words]
            pieces[row] += 1
            sums[row][-1] += len(piece)
            for number, topic in enumerate(topics):
                waiting.append((row, number, len(piece), PROMPT_TEMPLATE % (" ".join(piece), topic)))
                if len(waiting) == batch_size:
                    score()
    if waiting:
        score()
    return [None if total is None else (count, (total[:-1] / total[-1] if total[-1] else np.full(len(topics), 0.5)).tolist())
            for count, total in zip(pieces, sums)]


def classify_whole_texts(df: DataFrame, text: str, scorer: Callable, topics: tuple[str, ...] = PROMPT_TOPICS,
                         piece_words: int = PIECE_WORDS, batch_size: int = 64) -> DataFrame:
    """Topic of texts of any length by one prompt per topic and piece; adds ``pieces, predicted_topic, top_score``.

    A text's words (a-z, lower-cased) are cut into pieces that fit into the model's input with the topic
    sentence, so no word and no topic is lost. A topic scores the mean of its prompts' class-1
    probabilities, weighted by the pieces' words. Of topics that tie, the first wins. A text without
    words has no pieces and scores 0.5; NULL gives NULL. ``scorer`` is any model
    that returns two outputs per prompt; other outputs are refused.
    """

    @F.pandas_udf("struct<pieces:int, scores:array<double>>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = _weighted_scores(texts.tolist(), scorer, topics, piece_words, batch_size)
            yield pd.DataFrame([row or (None, None) for row in found], columns=["pieces", "scores"]).astype({"pieces": "Int32"})

    found = df.withColumn("_found", scored.asNondeterministic()(F.lower(F.col(text))))
    top = F.array_max("_found.scores")
    first = F.array_position(F.transform("_found.scores", lambda score: score >= F.array_max("_found.scores") - TIE), F.lit(True))
    return found.withColumns({
        "pieces": F.col("_found.pieces"),
        "predicted_topic": F.get(F.lit(list(topics)), first.cast("int") - 1),
        "top_score": top,
    }).drop("_found")


class LinearTextModel:
    """A token-weight model: logits are per-topic sums of the weights of the
    text's a-z tokens. Built from a (token, topic, weight) table."""

    _TOKEN = re.compile("[a-z]+")

    def __init__(self, vectors: dict[str, list[float]], topics: tuple[str, ...]):
        self.vectors = vectors
        self.topics = topics

    @classmethod
    def from_table(cls, weights: DataFrame, topics: tuple[str, ...] = TOPICS) -> "LinearTextModel":
        return cls(weight_vectors(weights, topics), topics)

    def __call__(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), len(self.topics)))
        for i, t in enumerate(texts):
            for tok in self._TOKEN.findall(t.lower()):
                v = self.vectors.get(tok)
                if v is not None:
                    out[i] += v
        return out


class LinearPromptScorer:
    """A two-class prompt scorer over a ``LinearTextModel``: the class-1 logit of
    '<text> This text is about <topic>.' is the text's weight sum for that topic,
    or with ``per_word`` the sum divided by the text's words."""

    def __init__(self, model: LinearTextModel, per_word: bool = False):
        self.model = model
        self.per_word = per_word
        self.index = {t: i for i, t in enumerate(model.topics)}

    def __call__(self, prompts: list[str]) -> np.ndarray:
        texts, cols = [], []
        for p in prompts:
            head, _, topic = p.rpartition(" This text is about ")
            texts.append(head)
            cols.append(self.index.get(topic.rstrip("."), -1))
        logits = self.model(texts)
        pos = np.array([logits[i, c] if c >= 0 else 0.0 for i, c in enumerate(cols)])
        if self.per_word:
            pos = pos / [max(len(text.split()), 1) for text in texts]
        return np.stack([np.zeros_like(pos), pos], axis=1)
