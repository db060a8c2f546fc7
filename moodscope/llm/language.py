"""Language of every word, and of whole documents, by a linear-chain conditional random field.

Each word is described by its affixes, its letter trigrams and whether it
belongs to the common words of a language. The field weighs these features per
language and learns how likely a text stays in its language or switches. The
forward-backward algorithm then gives each word's probability of each language
from its whole line, so short or ambiguous words follow their neighbours, and
text that switches between languages is labelled word by word. A document gets
the language with the largest mean probability over its words.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.llm.batches import byte_runs, text_function
from moodscope.llm.samples import first_of_each, held_out, sample_each_label
from moodscope.sources.io import read_table

UNDETERMINED = "und"
# Documents per language.
TRAINING_ROWS = 100
LEXICON_WORDS = 1000
COUNTED_WORDS = 500_000
FEATURE_BUCKETS = 1 << 15
AFFIX_LETTERS = 4
REMEMBERED_WORDS = 400_000
TRAINING_STEPS = 40
# Longer runs of letters, as in scripts without blanks, are cut into several words.
WORD_LETTERS = 64
find_words = re.compile(rf"[^\W\d_]{{1,{WORD_LETTERS}}}").findall


def word_features(word: str, lexicon: dict[str, list[int]]) -> list[int]:
    """Hashed prefixes, suffixes and trigrams of a word, and its lexicon entries."""
    padded = f"<{word}>"
    ends = min(AFFIX_LETTERS, len(word)) + 1
    names = {padded[:i + 1] for i in range(1, ends)} | {padded[-i - 1 :] for i in range(1, ends)}
    names |= {padded[i : i + 3] for i in range(len(padded) - 2)} | {padded}
    hashed = [crc32(name.encode()) % FEATURE_BUCKETS for name in sorted(names)]
    return hashed + [FEATURE_BUCKETS + language for language in lexicon.get(word, ())]


@dataclass
class Chain:
    """Words of many lines in time-major order: first words of all lines, then second words, and so on."""

    order: np.ndarray  # place of each word, given in reading order
    steps: list[tuple[int, int]] = field(default_factory=list)  # range of places per step; lines end from the back

    @classmethod
    def of(cls, lengths: np.ndarray) -> Chain:
        rank = np.empty(len(lengths), dtype=np.int64)
        rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        longest = int(lengths.max(initial=0))
        active = len(lengths) - np.cumsum(np.bincount(lengths, minlength=longest + 1))[:longest]
        offsets = np.concatenate([[0], np.cumsum(active)]).astype(np.int64)
        step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        return cls(offsets[step] + np.repeat(rank, lengths), list(zip(offsets[:-1].tolist(), offsets[1:].tolist())))


def forward_backward(scores: np.ndarray, switches: np.ndarray, chain: Chain) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label for each word, and the expected number of each switch.

    ``scores`` are the words' log weights per label in time-major order,
    ``switches`` the log weights of following one label by another.
    """
    emit = np.exp(scores - scores.max(axis=1, keepdims=True)) if len(scores) else scores
    move = np.exp(switches)
    ahead, back = emit.copy(), np.ones_like(emit)
    steps = chain.steps
    for (a, b), (c, d) in zip([(0, 0), *steps], steps):
        if c:
            ahead[c:d] *= ahead[a : a + d - c] @ move
        ahead[c:d] /= ahead[c:d].sum(axis=1, keepdims=True)
    expected = np.zeros_like(move)
    for (a, _), (c, d) in zip(reversed(steps[:-1]), reversed(steps[1:])):
        later = emit[c:d] * back[c:d]
        before = later @ move.T
        norm = (ahead[a : a + d - c] * before).sum(axis=1, keepdims=True)
        expected += (ahead[a : a + d - c] / norm).T @ later * move
        back[a : a + d - c] = before / before.sum(axis=1, keepdims=True)
    marginals = ahead * back
    return marginals / marginals.sum(axis=1, keepdims=True), expected


@dataclass
class Model:
    languages: list[str]
    lexicon: dict[str, list[int]]
    weights: np.ndarray  # feature x language
    switches: np.ndarray  # language x language


def lexicon_of(texts: list[tuple[int, list[str]]], size: int) -> dict[str, list[int]]:
    """The languages in which a word is among the most frequent ones."""
    lexicon: dict[str, list[int]] = {}
    for language in sorted({label for label, _ in texts}):
        counts = Counter(word for label, words in texts if label == language for word in words)
        for word, _ in sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:size]:
            lexicon.setdefault(word, []).append(language)
    return lexicon


def common_words(documents: DataFrame, size: int = LEXICON_WORDS) -> list[tuple[str, str]]:
    """``lang, word``: the most frequent words of each language, counted over all rows of ``documents``.

    Every task adds up its own counts and hands them on once it has many words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)

        def counted() -> pa.RecordBatch:
            rows = [(label, word, n) for label, words in counts.items() for word, n in words.items()]
            counts.clear()
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.int64()))]
            return pa.RecordBatch.from_arrays(columns, names=["lang", "word", "n"])

        for batch in batches:
            start = 0
            for run in byte_runs(batch.column(1)):
                labels = batch.column(0).slice(start, len(run)).to_pylist()
                start += len(run)
                for label, text in zip(labels, run.to_pylist()):
                    counts[label].update(find_words(text.lower()))
                if sum(map(len, counts.values())) > COUNTED_WORDS:
                    yield counted()
        yield counted()

    rows = documents.select("lang", "text").dropna().mapInArrow(count, "lang string, word string, n bigint")
    totals = rows.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    top = first_of_each(totals, "lang", [F.desc("n"), F.col("word")], size, spread_by="word")
    return [(row.lang, row.word) for row in top.orderBy("lang", F.desc("n"), "word").collect()]


def fit(rows: list[tuple[str, str]], steps: int = TRAINING_STEPS, common: list[tuple[str, str]] | None = None) -> Model:
    """Fit the field on pairs of a language and a text in it, NULLs left out.

    ``common`` are pairs of a language and one of its common words; without it,
    they are counted in the texts.

    The lines of two texts at a time are chained alternately, so that switches
    between languages are seen as well as their absence.
    """
    languages = sorted({language for language, _ in rows})
    lines = [(languages.index(language), find_words(line.lower())) for language, text in rows for line in text.split("\n")]
    lines = [line for line in lines if line[1]]
    if common is None:
        lexicon = lexicon_of(lines, LEXICON_WORDS)
    else:
        lexicon = {}
        for language, word in common:
            if language in languages:
                lexicon.setdefault(word, []).append(languages.index(language))
    count = len(languages)
    weights, switches = np.zeros((FEATURE_BUCKETS + count, count)), np.zeros((count, count))
    if count < 2 or not lines:
        return Model(languages, lexicon, weights, switches)
    mixed = [lines[i] for i in np.random.default_rng(0).permutation(len(lines))]
    lengths = np.array([len(a[1]) + sum(len(b[1]) for b in pair) for a, *pair in (mixed[i : i + 2] for i in range(0, len(mixed), 2))])
    chain = Chain.of(lengths)
    known: dict[str, int] = {}
    words = np.empty(len(chain.order), dtype=np.int64)
    labels = np.empty(len(chain.order), dtype=np.int64)
    words[chain.order] = [known.setdefault(word, len(known)) for _, line in mixed for word in line]
    labels[chain.order] = np.repeat([label for label, _ in mixed], [len(line) for _, line in mixed])
    described = [word_features(word, lexicon) for word in known]
    owner = np.repeat(np.arange(len(known)), [len(f) for f in described])
    features = np.concatenate(described)
    starts = np.concatenate([[0], np.cumsum([len(f) for f in described])[:-1]])

    truth = np.eye(count)[labels]
    seen = np.zeros_like(switches)
    for (a, _), (c, d) in zip(chain.steps, chain.steps[1:]):
        seen += truth[a : a + d - c].T @ truth[c:d]
    squares, switch_squares = np.full_like(weights, 1e-8), np.full_like(switches, 1e-8)
    for _ in range(steps):
        per_word = np.add.reduceat(weights[features], starts, axis=0)
        found, expected = forward_backward(per_word[words], switches, chain)
        error = np.stack([np.bincount(words, truth[:, k] - found[:, k], minlength=len(known)) for k in range(count)], axis=1)
        slope = np.stack([np.bincount(features, error[owner, k], minlength=len(weights)) for k in range(count)], axis=1)
        slope, switch_slope = slope / len(words) - 1e-6 * weights, (seen - expected) / len(words) - 1e-6 * switches
        squares += slope**2
        switch_squares += switch_slope**2
        weights += 0.3 * slope / np.sqrt(squares)
        switches += 0.3 * switch_slope / np.sqrt(switch_squares)
    return Model(languages, lexicon, weights, switches)


class WordScores(dict):
    """Rows of log weights per language, by word. The holder clears it between
    runs of texts once it has many words."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model
        self.rows = np.empty((1 << 16, len(model.languages)))

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        if row == len(self.rows):
            self.rows = np.concatenate([self.rows, np.empty_like(self.rows)])
        self.rows[row] = self.model.weights[word_features(word, self.model.lexicon)].sum(axis=0)
        return row


def label_words(texts: list, scores: WordScores) -> tuple[np.ndarray, np.ndarray]:
    """For each word of the texts the number of its text, and its probability of each language."""
    lines, owner, rows = [], [], []
    for number, text in enumerate(texts):
        for line in (text or "").lower().split("\n"):
            words = find_words(line)
            if words:
                lines.append(len(words))
                owner.append(number)
                rows.extend(map(scores.__getitem__, words))
    lengths = np.array(lines, dtype=np.int64)
    chain = Chain.of(lengths)
    placed = np.empty((len(rows), scores.rows.shape[1]))
    placed[chain.order] = scores.rows[rows] if rows else placed
    found, _ = forward_backward(placed, scores.model.switches, chain)
    return np.repeat(np.array(owner, dtype=np.int64), lengths), found[chain.order]


def identify(documents: DataFrame, model: Model, text: str = "text"):
    """Add ``lang_pred`` and ``score`` to every row of ``documents``.

    ``score`` is the mean probability of the predicted language over the words.
    NULL, empty texts and texts without a letter are ``und`` with score 0, as
    is everything if the model knows no language. Equal scores go to the
    language that comes first in the alphabet. Columns of the input stay,
    except earlier ones of these two names.
    """

    def setup():
        names = np.array([*model.languages, UNDETERMINED])
        scores = WordScores(model)

        def run(texts: list) -> pa.Array:
            if len(scores) > REMEMBERED_WORDS:
                scores.clear()
            best, likely = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if model.languages:
                owner, found = label_words(texts, scores)
                sums = np.stack([np.bincount(owner, column, minlength=len(texts)) for column in found.T], axis=1)
                lettered = np.array([any(map(str.isalpha, text or "")) for text in texts], dtype=bool)
                lettered &= sums.sum(axis=1) > 0
                best[lettered] = sums[lettered].argmax(axis=1)
                likely[lettered] = sums[lettered].max(axis=1) / sums[lettered].sum(axis=1)
            return pa.StructArray.from_arrays([pa.array(names[best].tolist(), pa.string()), pa.array(likely)], names=["lang_pred", "score"])

        return run

    found = text_function(setup, "struct<lang_pred:string,score:double>")
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in ("lang_pred", "score")]
    return documents.select(*kept, found(F.col(text)).alias("_found")).select(*kept, "_found.lang_pred", "_found.score")


def train(documents: DataFrame, limit: int = TRAINING_ROWS) -> Model:
    """Fit the field on at most ``limit`` whole documents per language, held-out ones excepted.

    The common words are counted over all documents that are not held out."""
    seen = documents.where(~held_out("doc_id", 4, 2))
    rows = sample_each_label(seen, limit, "lang").orderBy("doc_id", "label").collect()
    return fit([(row.label, row.text) for row in rows], common=common_words(seen))


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of all documents, and whether each was held out from learning."""
    documents = read_table(spark, data_dir, "documents")
    found = identify(documents.select("doc_id", "text"), train(documents))
    return found.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
