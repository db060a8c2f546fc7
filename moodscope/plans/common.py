"""Loaders shared by the jobs: the two chat exports, the combined corpus and the
scored English conversations, each built lazily from a folder of Parquet tables.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds
``chat_wide.parquet``, ``chat_canon.parquet``, ``sentiment_lexicon.parquet``
and the other tables by name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.functions.text import joined_text
from moodscope.operators.corpus import filter_language, merge_corpora, slim_moderation
from moodscope.operators.sentiment import conversation_sentiment, message_sentiment, score_sentiment
from moodscope.schema import CANON_ID, WIDE_ID
from moodscope.sources.io import read_table

WIDE = "chat_wide"
CANON = "chat_canon"


def wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WIDE)


def canon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CANON)


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_lexicon")


def sources(spark: SparkSession, data_dir: str) -> list[tuple[DataFrame, str]]:
    """The two exports with the column holding each one's conversation id."""
    return [(wide(spark, data_dir), WIDE_ID), (canon(spark, data_dir), CANON_ID)]


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined corpus: both exports conformed and unioned, duplicates kept."""
    return merge_corpora(sources(spark, data_dir))


def slim_corpus(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = (), text: bool = False,
                categories: bool = False, english: bool = False, message_count: bool = False,
                moderation: bool = True) -> DataFrame:
    """Both exports, with only what a flag or text job reads.

    Columns: ``conversation_id``, the top-level columns in ``keep``,
    ``full_conversation_text`` when ``text`` (joined from the message contents
    alone), ``message_count`` (elements, NULL ones included; NULL for a NULL
    array) when ``message_count``, and ``openai_moderation`` reduced to flags (and category maps when
    ``categories``). Rows are the corpus rows, duplicates kept; with
    ``english`` only rows whose language is exactly 'English', filtered at the
    scan. Flags, texts and counts equal those of the full corpus, while the
    scan skips message roles and extras, category scores and verdict extras.
    """
    parts = []
    for df, id_col in sources(spark, data_dir):
        if english:
            df = df.where(F.col("language") == F.lit("English"))
        cols = [F.col(id_col).cast("string").alias("conversation_id"), *[F.col(k) for k in keep]]
        if text:
            cols.append(joined_text("conversation").alias("full_conversation_text"))
        if message_count:
            roles = F.col("conversation").getField("role")
            cols.append(F.when(roles.isNotNull(), F.size(roles)).cast("int").alias("message_count"))
        if moderation:
            cols.append(slim_moderation(F.col("openai_moderation"), categories).alias("openai_moderation"))
        parts.append(df.select(*cols))
    return reduce(DataFrame.unionByName, parts)


def message_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message of the corpus (all languages, duplicates kept):
    ``conversation_id``, 0-based ``message_index``, ``content`` and the
    ``flagged`` value of the verdict at the same position (NULL when that
    verdict is missing or NULL).

    Only the message contents and the verdict flags are read. A NULL message
    and a message with NULL content both give a NULL ``content``.
    """
    parts = []
    for df, id_col in sources(spark, data_dir):
        flags = F.col("openai_moderation").getField("flagged")
        pairs = F.transform(
            F.col("conversation").getField("content"),
            lambda c, i: F.struct(
                i.cast("int").alias("message_index"),
                c.alias("content"),
                F.try_element_at(flags, i + 1).alias("flagged"),
            ),
        )
        parts.append(df.select(F.col(id_col).cast("string").alias("conversation_id"), F.inline(pairs)))
    return reduce(DataFrame.unionByName, parts)


def slim_scored(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = (), categories: bool = False) -> DataFrame:
    """English corpus rows with their sentiment_score and flags, read narrowly."""
    df = slim_corpus(spark, data_dir, keep, text=True, categories=categories, english=True)
    return score_sentiment(df, "full_conversation_text", lexicon(spark, data_dir))


def scored_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """English corpus rows with ``full_conversation_text`` and ``sentiment_score``."""
    english = filter_language(corpus(spark, data_dir))
    return conversation_sentiment(english, lexicon(spark, data_dir), language=None)


def scored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message of English corpus rows, with ``message_index`` and score."""
    english = filter_language(corpus(spark, data_dir))
    return message_sentiment(english, lexicon(spark, data_dir), language=None)
