"""Document quality: fixed counting rules and a learned verdict.

The counting rules look for short and repetitive texts. Texts that pass are
judged by a logistic regression over hashed words and hashed runs of four
bytes, each as a share of the text, so length plays no part. It is fitted on a
bounded sample of labelled documents, and its probabilities are calibrated on
documents that it has not seen.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.llm import logistic
from moodscope.llm.batches import text_function
from moodscope.llm.samples import sample_texts
from moodscope.sources.io import read_table

SYMBOLS = "#*$%&|<>"
SPACES = "\t\n\v\f\r "
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# A text is kept if good quality is at least this likely.
KEEP_PROBABILITY = 0.5
TRAINING_ROWS = 3000
BUCKET_BITS = 11
BUCKETS = 1 << BUCKET_BITS

RULES_TYPE = "n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint"


def repeated_words(words: list, window: int = REPEAT_WINDOW) -> int:
    """Words that lie in a run of ``window`` words found at least twice, the first one included."""
    runs = list(zip(*(words[i:] for i in range(window))))
    seen: set = set()
    twice = {run for run in runs if run in seen or seen.add(run)} if len(set(runs)) < len(runs) else ()
    covered = end = 0
    for start, run in enumerate(runs if twice else ()):
        if run in twice:
            covered += start + window - max(end, start)
            end = start + window
    return covered


def count_rules(text: str, data: bytes, words: list) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a text."""
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def buckets(data: bytes, words: list) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's words and of its runs of four bytes."""
    by_word = np.array(list(map(crc32, words)), dtype=np.uint32) & np.uint32(BUCKETS - 1)
    letters = np.frombuffer(data, dtype=np.uint8).astype(np.uint32)
    runs = letters[:-3] | letters[1:-2] << 8 | letters[2:-1] << 16 | letters[3:] << 24
    return by_word, (runs * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def features(text: str) -> np.ndarray:
    """Share of each word bucket, then of each bucket of four bytes."""
    data = text.encode()
    parts = buckets(data, data.split())
    return np.concatenate([np.bincount(p, minlength=BUCKETS) / max(1, len(p)) for p in parts]).astype(np.float32)


def train(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> np.ndarray:
    """Fit and calibrate the regression on at most ``limit`` labelled documents.

    Every fourth of them only serves to calibrate. Without labels, or with one
    kind of label, all texts get the same probability.
    """

    def setup():
        return lambda texts: pa.array([features(text or "") for text in texts], pa.list_(pa.float32()))

    sample = sample_texts(documents, labels, limit)
    rows = sample.select("doc_id", "label", text_function(setup, "array<float>")("text").alias("x")).toArrow()
    if not rows.num_rows:
        return np.zeros(2 * BUCKETS + 1)
    x = rows["x"].combine_chunks().values.to_numpy().reshape(rows.num_rows, -1)
    y = rows["label"].to_numpy().astype(np.float32)
    order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")
    x, y = x[order], y[order]
    unseen = np.arange(len(y)) % 4 == 3
    scale = np.sqrt(np.mean(x[~unseen] ** 2, axis=0)) + np.float32(1e-3)
    weights = logistic.fit(x[~unseen] / scale, y[~unseen])
    weights[:-1] /= scale
    slope, offset = logistic.calibrate(x[unseen] @ weights[:-1] + weights[-1], y[unseen])
    weights *= slope
    weights[-1] += offset
    return weights


def judge(documents: DataFrame, weights: np.ndarray, text: str = "text", id_column: str = "doc_id",
          keep_probability: float = KEEP_PROBABILITY) -> DataFrame:
    """Counts, ``probability`` of good quality, ``base_failed`` and ``kept`` for every document.

    A text fails the counting rules if it has fewer than 10 words or if more
    than 20 % of its words lie in repeated runs of five. Others are kept if
    good quality is likely enough. NULL and empty texts have no words and fail.
    Rows with repeated or NULL ids are judged one by one, and further columns
    are ignored.
    """

    def setup():
        by_word, by_run, base = weights[:BUCKETS], weights[BUCKETS:-1], float(weights[-1])

        def run(texts: list) -> pa.Array:
            rows = []
            for body in texts:
                body = body or ""
                data = body.encode()
                words = data.split()
                score = base + sum(float(w[b].sum()) / max(1, len(b)) for w, b in zip((by_word, by_run), buckets(data, words)))
                rows.append((*count_rules(body, data, words), float(logistic.sigmoid(score))))
            columns = [pa.array(c) for c in zip(*rows)] or [pa.array([], t) for t in [pa.int64()] * 5 + [pa.float64()]]
            return pa.StructArray.from_arrays(columns, names=[f.split(":")[0] for f in RULES_TYPE.split(",")] + ["probability"])

        return run

    judged = text_function(setup, f"struct<{RULES_TYPE},probability:double>")
    rows = documents.select(F.col(id_column).alias("doc_id"), judged(F.col(text)).alias("r")).select("doc_id", "r.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("probability") >= keep_probability)
    )


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict for all documents, learned from their quality labels."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    rows = judge(documents, train(documents, labels))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "base_failed", "kept", "probability")
