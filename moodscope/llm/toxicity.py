"""Toxicity of documents, with disguised words restored first.

Writers hide words from filters by swapping letters for look-alike signs,
spacing letters out or repeating them. Each suspicious word is taken as a noisy
copy of the word that was meant: every sign opens a choice of letters, which
together form a lattice, and the Viterbi algorithm finds the most likely path
through it under a letter model. That model is counted over all documents.

The restored words are then scored. Words and word beginnings get the log odds
of occurring in toxic documents, lowered by their uncertainty; a document's
score follows from its strongest words and is calibrated to a probability.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.llm import logistic
from moodscope.llm.batches import byte_runs, text_function
from moodscope.llm.samples import held_out, sample_texts
from moodscope.sources.io import read_table

# Letters that a sign may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
# Log probability that a writer swaps, repeats or separates a letter.
NOISE = -1.5
# Log probabilities, tried in turn, that a word ends between two spaced-out letters.
WORD_ENDS = (0.0, NOISE, 3 * NOISE)
# Least log probability that a word ends after its first letter, for that letter to count as a common word.
LONE_LETTER = -4.0
TRAINING_ROWS = 8000
PREFIXES = (5, 6, 7, 8, 9)
MIN_TOXIC_DOCUMENTS = 3
STRONGEST = 3
TOXIC_PROBABILITY = 0.7
REMEMBERED_WORDS = 300_000
REMEMBERED_LETTERS = 64
LETTERS = 64

PUNCTUATION = "\"'.,;:?!()[]{}<>|*#%&$-_~"
NEVER_LETTERS = "".join(sign for sign in PUNCTUATION if sign not in LOOK_ALIKES)

# Single letters, or signs for letters, with separators between them. The first
# pattern finds quickly whether a text has any. The second takes a whole run at once and
# never gives a part of it back, so that its time grows with the text only.
LETTER = r"(?:[^\W_]|[@$€|!+(])"
GAP = r"[ .\-_*~]{1,3}"
has_single_letters = re.compile(r"[ .\-_*~][^ .\-_*~]" + GAP + r"[^ .\-_*~](?![^\W_])").search
letter_runs = re.compile(rf"(?<![^\s\"'\[{{(*_~])(?=.[ .\-_*~]){LETTER}(?:{GAP}{LETTER})++").finditer
single_letters = re.compile(LETTER).finditer
# What may follow a run: punctuation, then a blank or the end.
closes = re.compile(r"[^\w\s]*+(?!\S)").match
gaps = re.compile(r"[ .\-_*~]+")
long_runs = re.compile(r"(.)\1\1+").finditer
longer_runs = re.compile(r"(.)\1{3,}", re.DOTALL)
ambiguous = re.compile(f"[{re.escape(''.join(LOOK_ALIKES))}]|(.)\\1\\1", re.DOTALL).search


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """Code of every character: 0 for what is no letter, 1-26 for a-z, then those of
    Latin-1, and one code for all other letters."""
    codes = np.zeros(0x110000, dtype=np.uint32)
    codes[[i for i in range(0x250, 0x30000) if chr(i).isalpha()]] = LETTERS - 1
    codes[0x100:0x250] = LETTERS - 1
    codes[0xDF:0x100] = np.arange(27, 27 + 0x21)
    codes[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return codes


def encode_letters(text: str) -> np.ndarray:
    return letter_codes()[np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)]


def letter_model(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Log probability of each letter after each two, from all documents' letters.

    Every task adds up its own counts, so at most one row per letter triple and
    task is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTERS**3, dtype=np.int64)
        for batch in batches:
            for run in byte_runs(batch.column(0)):
                codes = encode_letters("  ".join(t.lower() for t in run.to_pylist() if t))
                if len(codes) > 2:
                    total += np.bincount((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["triple", "n"])

    counted = documents.select(text).mapInArrow(count, "triple bigint, n bigint").groupBy("triple").agg(F.sum("n").alias("n"))
    rows = counted.toArrow()
    counts = np.full(LETTERS**3, 0.05)
    counts[rows["triple"].to_numpy()] += rows["n"].to_numpy()
    counts = counts.reshape(LETTERS, LETTERS, LETTERS)
    return np.log(counts / counts.sum(axis=2, keepdims=True)).astype(np.float32)


def most_likely(choices: Iterable[list[tuple[str, float]]], model: np.ndarray) -> str:
    """The most likely text through a lattice.

    Each place offers letters, or nothing, with the log probability of such a
    writing. Time and memory grow with the number of places only.
    """
    codes = letter_codes()
    done: list[str] = []
    paths = {(0, 0): (0.0, None)}
    for options in choices:
        steps = {}
        for (before, last), (score, trail) in paths.items():
            for letter, noise in options:
                state, total, longer = (before, last), score + noise, trail
                if letter:
                    code = int(codes[ord(letter)])
                    state, total, longer = (last, code), total + float(model[before, last, code]), (trail, letter)
                if state not in steps or total > steps[state][0]:
                    steps[state] = (total, longer)
        paths = steps
        if len(paths) == 1:
            # All later paths share what was read so far.
            ((state, (score, trail)),) = paths.items()
            done.extend(letters_of(trail))
            paths = {state: (score, None)}
    ends = [(score + float(model[before, last, 0]), trail) for (before, last), (score, trail) in paths.items()]
    return "".join(done + letters_of(max(ends, key=lambda end: end[0])[1]))


def letters_of(trail: tuple | None) -> list[str]:
    letters = []
    while trail:
        trail, letter = trail
        letters.append(letter)
    return letters[::-1]


def restore(word: str, model: np.ndarray) -> str:
    """The most likely plain word behind a disguised one, in lower case.

    Signs become letters that they look like, runs of three or more equal letters
    may shrink, and separators between letters vanish. Signs that look like no
    letter end up left out, and exclamation marks at the end may be.
    """
    if not ambiguous(word):
        return word if word.isalpha() else "".join(filter(str.isalpha, word))
    word = longer_runs.sub(r"\1\1\1", word)
    repeated = {place for run in long_runs(word) for place in range(run.start() + 1, run.end())}
    end = len(word.rstrip("!"))

    def choices() -> Iterator[list[tuple[str, float]]]:
        for place, sign in enumerate(word):
            if sign.isalpha():
                yield [(sign, 0.0), ("", NOISE / 3)] if place in repeated else [(sign, 0.0)]
            else:
                options = [(letter, NOISE) for letter in LOOK_ALIKES.get(sign, "")]
                yield options + [("", NOISE)] if place >= end else options or [("", 0.0)]

    return most_likely(choices(), model)


def spaced_out(text: str) -> list[str]:
    """Runs of three or more single letters. Letters at the end that belong to a word are left out."""
    runs = []
    for found in letter_runs(text):
        ends = [letter.end() for letter in single_letters(text, found.start(), found.end())]
        for end in reversed(ends[2:]):
            if text[end - 1] not in "!(" and closes(text, end):
                runs.append(text[found.start() : end])
                break
    return runs


def join_letters(run: str, model: np.ndarray) -> set[str]:
    """The most likely words behind spaced-out letters.

    Every gap may end a word, and one wider than others does. Where words end,
    the letter model alone cannot always tell ("a m o r o n"), so several readings
    count: with many and with few ends, and with the first or last letter by itself
    if such words are common.
    """
    signs, widths = gaps.split(run), list(map(len, gaps.findall(run)))
    # As within words, a letter counts three times in a row at most.
    kept = [place for place, sign in enumerate(signs) if place < 3 or signs[place - 3 : place] != [sign] * 3]
    signs, widths = [signs[place] for place in kept], [widths[place - 1] for place in kept[1:]]
    least = min(widths)

    def choices(end: float, apart: tuple[int, ...]) -> Iterator[list[tuple[str, float]]]:
        for place, sign in enumerate(signs):
            if place:
                yield [(" ", 0.0)] if place in apart or widths[place - 1] > least else [("", 0.0), (" ", end)]
            options = [(sign, 0.0)] if sign.isalpha() else [(letter, NOISE) for letter in LOOK_ALIKES.get(sign, "")]
            yield options or [("", 0.0)]

    last = len(signs) - 1
    alone = [gap for gap, sign in ((1, signs[0]), (last, signs[-1]))
             if sign.isalpha() and model[0, letter_codes()[ord(sign)], 0] > LONE_LETTER]
    tried = [(end, ()) for end in WORD_ENDS] + [(WORD_ENDS[-1], apart) for apart in {(*alone,), (*alone[:1],), (*alone[1:],)}]
    return {word for end, apart in tried for word in most_likely(choices(end, apart), model).split()}


def readings(word: str, model: np.ndarray) -> set[str]:
    """What a word between blanks may mean.

    Signs at its ends may be punctuation or stand for letters, which its letters
    alone cannot tell ("$hit", "$cum"), so both readings count.
    """
    bare = word.strip(PUNCTUATION)
    signed = word.strip(NEVER_LETTERS) if bare else ""
    return {restore(bare, model)} if signed == bare else {restore(bare, model), restore(signed, model)}


def without_brackets(text: str) -> str:
    """The text with blanks for the brackets around words, where one opens and one closes."""
    if "(" not in text:
        return text
    opened, paired = [], []
    for bracket in re.finditer(r"(?<!\S)\(|\)", text):
        if bracket[0] == "(":
            opened.append(bracket.start())
        elif opened:
            paired += [opened.pop(), bracket.start()]
    parts, start = [], 0
    for place in sorted(paired):
        parts.append(text[start:place])
        start = place + 1
    return " ".join([*parts, text[start:]])


def plain_words(text: str, model: np.ndarray, known: dict[str, set[str]]) -> set[str]:
    """All different words of a text in lower case, disguised ones restored.

    ``known`` remembers restored words between calls."""
    text = without_brackets(text.lower())
    words = set(text.split())
    runs = spaced_out(text) if has_single_letters(text) else []
    plain = {word for run in runs for word in join_letters(run, model)}
    for word in words:
        meant = known.get(word)
        if meant is None:
            meant = readings(word, model)
            if len(word) <= REMEMBERED_LETTERS:
                known[word] = meant
        plain.update(meant)
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    return plain


def word_parts(word: str) -> list[str]:
    """A word and its beginnings, marked as such."""
    return [word] + [f"{word[:size]}-" for size in PREFIXES if len(word) >= size]


def learn_words(sample: DataFrame, model: np.ndarray) -> dict[str, float]:
    """Log odds of toxicity by word and word beginning, lowered by 1.6 standard errors.

    ``sample`` has a label (1: toxic) and a text per row. Only features that occur
    in at least three toxic documents and speak for toxicity are returned.
    """

    def setup():
        known: dict[str, set[str]] = {}

        def run(texts: list) -> pa.Array:
            parts = [{p for word in plain_words(t or "", model, known) for p in word_parts(word) if word} for t in texts]
            return pa.array([sorted(p) for p in parts], pa.list_(pa.string()))

        return run

    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    parts = sample.select("label", F.explode(text_function(setup, "array<string>")("text")).alias("part"))
    counts = parts.groupBy("part").agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c"))
    rate = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (total - toxic + 1))
    error = F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("c") + 0.5))
    odds = counts.where(F.col("t") >= MIN_TOXIC_DOCUMENTS).select("part", (rate - 1.6 * error).alias("odds"))
    rows = odds.where("odds > 0").collect()
    return {row.part: row.odds for row in rows}


class WordOdds(dict):
    """The highest log odds among a word and its beginnings, by word."""

    def __init__(self, odds: dict[str, float]):
        super().__init__()
        self.odds = odds

    def __missing__(self, word: str) -> float:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        value = self[word] = max((self.odds.get(part, 0.0) for part in word_parts(word)), default=0.0)
        return value


def strength(model: np.ndarray, odds: dict[str, float]):
    """A factory of functions that describe each text by its strongest word's log odds,
    the mean of its three strongest, and the log of its number of different words
    (a long text has some suspicious word by chance)."""

    def setup():
        known: dict[str, set[str]] = {}
        values = WordOdds(odds)

        def run(texts: list) -> pa.Array:
            rows = []
            for text in texts:
                words = plain_words(text or "", model, known)
                top = heapq.nlargest(STRONGEST, map(values.__getitem__, words))
                rows.append([max(top, default=0.0), sum(top) / STRONGEST, math.log1p(len(words))])
            return pa.array(rows, pa.list_(pa.float64()))

        return run

    return setup


def score(documents: DataFrame, labels: DataFrame, text: str = "text", id_column: str = "doc_id",
          limit: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id, score, predicted`` for every document.

    ``labels`` has ``doc_id`` and ``label`` (1: toxic). At most ``limit`` of its
    rows are learned from: the words' odds by three of four calibrate the score on the
    fourth, then all of them give the odds. ``score`` is the probability of toxicity, ``predicted``
    is 1 from 0.7 on. NULL and empty texts score like texts without any toxic
    word. Without labels of both kinds, all texts get the same score. Rows with
    repeated or NULL ids are scored one by one; further columns are ignored.
    """
    model = letter_model(documents, text)
    sample = sample_texts(documents, labels, limit, text)
    quarter = F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(4)) == 0
    odds = learn_words(sample.where(~quarter), model)
    measured = text_function(strength(model, odds), "array<double>")
    seen = sample.where(quarter).select("doc_id", "label", measured("text").alias("x")).orderBy("doc_id").collect()
    weights = np.zeros(4)
    if seen:
        x = np.array([row.x for row in seen])
        scale = x.std(axis=0) + 1e-6
        weights = logistic.fit(x / scale, np.array([row.label for row in seen], dtype=float), steps=1000)
        weights[:-1] /= scale
    # The weights are known now, so the odds can come from all rows.
    measured = text_function(strength(model, learn_words(sample, model)), "array<double>")
    logit = sum((F.col("x")[i] * float(weights[i]) for i in range(3)), F.lit(float(weights[-1])))
    scored = documents.select(F.col(id_column).alias("doc_id"), measured(F.col(text)).alias("x"))
    scored = scored.select("doc_id", (1 / (1 + F.exp(-logit))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_PROBABILITY).cast("int"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from labels that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out("doc_id", 3, 1))
    scored = score(documents, labels.select("doc_id", F.col("toxic").alias("label")))
    return scored.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", "predicted")
