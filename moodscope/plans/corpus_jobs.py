"""Corpus jobs: merge the exports, audit the merge, derive flags and sizes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.functions.flags import conversation_flag, flag_columns
from moodscope.functions.text import code_points, joined_text, strip_space
from moodscope.operators.corpus import conform_wide, merge_corpora, nest_turns
from moodscope.plans import common
from moodscope.schema import CANON_ID, CORPUS_COLUMNS, WIDE_ID
from moodscope.sources.io import output_dir, read_corpus, read_table, write_corpus

CHARS_PER_TOKEN = 4


def combine_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both exports into one canonical corpus and write it as Parquet.

    Every input row is kept (the row count is the sum of both exports). The
    output folder is replaced on each run; the committer publishes files only
    when the write succeeds. The row counts of each export, of the trimmed
    wide export and of the written union are written beside it. Returns the
    written corpus, read back.
    """
    return write_combined_corpus(spark, data_dir, "combined_corpus")


def write_combined_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Write the combined corpus as output ``name`` and its row counts as ``name`` with ``_counts``; return the corpus."""
    path = output_dir(spark, data_dir, name)
    write_corpus(common.corpus(spark, data_dir), path)
    written = spark.read.parquet(path).select(*CORPUS_COLUMNS)
    counts = merge_audit(spark, data_dir).where(F.col("stage") != F.lit("combined")).unionByName(
        written.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("combined").alias("stage"), "row_count")
    )
    write_corpus(counts.coalesce(1), output_dir(spark, data_dir, f"{name}_counts"))
    return written


def merge_shards(spark: SparkSession, wide_shards: list[str], canon_shards: list[str], path: str) -> DataFrame:
    """Merge exports delivered as lists of Parquet shards into one corpus at ``path``.

    An earlier corpus there is replaced. A shard that does not exist stops the
    job before anything is written. Returns the rows and messages of each
    listed shard, numbered from 0 in the order of its list.
    """
    lists = [(common.WIDE, WIDE_ID, wide_shards), (common.CANON, CANON_ID, canon_shards)]
    write_corpus(merge_corpora([(read_corpus(spark, shards), id_column) for _, id_column, shards in lists]), path)
    messages = F.array_size(F.col("conversation").getField("role"))
    reports = [
        read_corpus(spark, shard).agg(
            F.count("*").alias("row_count"), F.coalesce(F.sum(messages), F.lit(0)).alias("message_count")
        ).select(F.lit(source).alias("source"), F.lit(number).alias("shard"), "row_count", "message_count")
        for source, _, shards in lists for number, shard in enumerate(shards)
    ]
    return reduce(DataFrame.unionByName, reports)


def conform_wide_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide export narrowed to the canonical schema, not merged."""
    return conform_wide(common.wide(spark, data_dir))


def merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of each export, of the trimmed wide export and of the union.

    One scan per export: the trimmed count equals the raw count because
    trimming is a projection, and the union count is the sum.
    """
    w = common.wide(spark, data_dir).agg(F.count(F.lit(1)).alias("w"))
    c = common.canon(spark, data_dir).agg(F.count(F.lit(1)).alias("c"))
    trimmed = conform_wide(common.wide(spark, data_dir)).agg(F.count(F.lit(1)).alias("t"))
    wn, cn, tn = w.select("w").scalar(), c.select("c").scalar(), trimmed.select("t").scalar()
    stages = F.array(
        F.struct(F.lit("chat_wide").alias("stage"), wn.alias("row_count")),
        F.struct(F.lit("chat_wide_trimmed").alias("stage"), tn.alias("row_count")),
        F.struct(F.lit("chat_canon").alias("stage"), cn.alias("row_count")),
        F.struct(F.lit("combined").alias("stage"), (tn + cn).alias("row_count")),
    )
    return spark.range(1).select(F.inline(stages))


def conversation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve three-valued flags per corpus row: any verdict flagged, and any
    verdict with each category."""
    return common.slim_corpus(spark, data_dir, categories=True).select("conversation_id", *[
        col.alias(name) for name, col in flag_columns().items()
    ])


def _texts(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Corpus rows with only ``keep`` and the joined message text (contents alone are read)."""
    return common.slim_corpus(spark, data_dir, keep=keep, text=True, moderation=False)


def _chars():
    return code_points("full_conversation_text").cast("int")


def conversation_character_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code points of each corpus row's space-joined message text."""
    return _texts(spark, data_dir).select("conversation_id", _chars().alias("character_count"))


def token_totals(df: DataFrame, chars, by=()) -> DataFrame:
    """Sum of characters and the estimate at four characters per token."""
    grouped = df.groupBy(*by) if by else df.groupBy()
    out = grouped.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(chars), F.lit(0)).cast("bigint").alias("total_characters"),
    )
    return out.withColumn("estimated_tokens", F.col("total_characters") / F.lit(float(CHARS_PER_TOKEN)))


def estimate_corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total characters and estimated tokens over the whole corpus, all languages."""
    return token_totals(_texts(spark, data_dir), _chars()).select("total_characters", "estimated_tokens")


def token_estimate_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters and estimated tokens per raw language label."""
    return token_totals(_texts(spark, data_dir, ("language",)), _chars(), ["language"]).select(
        "language", "rows", "total_characters", "estimated_tokens"
    )


def token_estimate_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters and estimated tokens per assistant model."""
    return token_totals(_texts(spark, data_dir, ("model",)), _chars(), ["model"]).select(
        "model", "rows", "total_characters", "estimated_tokens"
    )


def conversations_token_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters and estimated tokens of flat turns nested into conversations.

    Turns are grouped per conversation (the one shuffle), ordered by turn and
    joined by one space.
    """
    nested = nest_turns(read_table(spark, data_dir, "conversations"))
    return token_totals(nested, code_points(joined_text("conversation"))).select(
        "total_characters", "estimated_tokens"
    )


def conversation_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus rows per message count (NULL array its own row), with flagged rows."""
    df = common.slim_corpus(spark, data_dir, message_count=True)
    return df.groupBy("message_count").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(conversation_flag() == F.lit(True), 1)).alias("flagged_rows"),
    )


def role_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, NULL contents and mean length per raw role value, all languages."""
    msgs = common.corpus(spark, data_dir).select(F.explode("conversation").alias("m")).where(
        F.col("m").isNotNull()
    )
    content = F.col("m").getField("content")
    return msgs.groupBy(F.col("m").getField("role").alias("role")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(content.isNull(), 1)).alias("null_content"),
        F.avg(code_points(content)).alias("avg_chars"),
    )


def flag_rate(df: DataFrame, by: str) -> DataFrame:
    """Rows and flagged share per value of ``by`` (NULL flags counted apart)."""
    f = conversation_flag()
    out = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("conversations"),
        F.count(F.when(f == F.lit(True), 1)).alias("flagged_true"),
        F.count(F.when(f == F.lit(False), 1)).alias("flagged_false"),
        F.count(F.when(f.isNull(), 1)).alias("flagged_null"),
    )
    known = F.col("flagged_true") + F.col("flagged_false")
    return out.withColumn(
        "flag_rate", F.when(known > 0, F.col("flagged_true") / known)
    )


def flag_rate_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of flagged conversations per raw language label."""
    return flag_rate(common.slim_corpus(spark, data_dir, keep=("language",)), "language")


def flag_rate_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of flagged conversations per assistant model."""
    return flag_rate(common.slim_corpus(spark, data_dir, keep=("model",)), "model")


def language_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw language label with its trimmed lower-case form."""
    langs = reduce(
        DataFrame.unionByName,
        [df.select("language") for df, _ in common.sources(spark, data_dir)],
    )
    lang = F.col("language")
    return langs.groupBy(lang).agg(F.count(F.lit(1)).alias("row_count")).select(
        "language",
        F.lower(strip_space(lang)).alias("normalized"),
        "row_count",
        F.coalesce(lang == F.lit("English"), F.lit(False)).alias("is_exact_english"),
    )


# Reference SQL (DuckDB, tables registered as views under their names) that
# states what some of the jobs above return.

MERGE_AUDIT_SQL = """
SELECT 'chat_wide' AS stage, (SELECT count(*) FROM chat_wide) AS row_count
UNION ALL SELECT 'chat_wide_trimmed', (SELECT count(*) FROM chat_wide)
UNION ALL SELECT 'chat_canon', (SELECT count(*) FROM chat_canon)
UNION ALL SELECT 'combined', (SELECT count(*) FROM chat_wide) + (SELECT count(*) FROM chat_canon)
"""

_CORPUS_CHARS = """
WITH corpus AS (
  SELECT language, model, list_transform(conversation, lambda m: m.content) AS contents FROM chat_wide
  UNION ALL
  SELECT language, model, list_transform(conversation, lambda m: m.content) AS contents FROM chat_canon
), sized AS (
  SELECT language, model,
         coalesce(length(array_to_string(list_filter(contents, lambda c: c IS NOT NULL), ' ')), 0) AS chars
  FROM corpus
)
"""

CORPUS_TOKEN_TOTALS_SQL = _CORPUS_CHARS + """
SELECT CAST(coalesce(sum(chars), 0) AS BIGINT) AS total_characters,
       CAST(coalesce(sum(chars), 0) AS DOUBLE) / 4 AS estimated_tokens
FROM sized
"""

TOKENS_PER_LANGUAGE_SQL = _CORPUS_CHARS + """
SELECT language, count(*) AS rows, CAST(sum(chars) AS BIGINT) AS total_characters,
       CAST(sum(chars) AS DOUBLE) / 4 AS estimated_tokens
FROM sized GROUP BY language
"""

TOKENS_PER_MODEL_SQL = _CORPUS_CHARS + """
SELECT model, count(*) AS rows, CAST(sum(chars) AS BIGINT) AS total_characters,
       CAST(sum(chars) AS DOUBLE) / 4 AS estimated_tokens
FROM sized GROUP BY model
"""

FLAT_TURN_TOKEN_TOTALS_SQL = """
WITH per_conv AS (
  SELECT conv_id, string_agg(text, ' ' ORDER BY turn) AS joined
  FROM conversations WHERE text IS NOT NULL GROUP BY conv_id
)
SELECT CAST(coalesce(sum(length(joined)), 0) AS BIGINT) AS total_characters,
       CAST(coalesce(sum(length(joined)), 0) AS DOUBLE) / 4 AS estimated_tokens
FROM per_conv
"""

LANGUAGE_LABELS_SQL = """
WITH labels AS (SELECT language FROM chat_wide UNION ALL SELECT language FROM chat_canon)
SELECT language, lower(regexp_replace(language, '^\\s+|\\s+$', '', 'g')) AS normalized,
       count(*) AS row_count, coalesce(language = 'English', false) AS is_exact_english
FROM labels GROUP BY language
"""

ROLE_COUNTS_SQL = """
WITH msgs AS (
  SELECT m.role AS role, m.content AS content FROM (SELECT unnest(conversation) AS m FROM chat_wide) WHERE m IS NOT NULL
  UNION ALL
  SELECT m.role, m.content FROM (SELECT unnest(conversation) AS m FROM chat_canon) WHERE m IS NOT NULL
)
SELECT role, count(*) AS messages, count(*) FILTER (WHERE content IS NULL) AS null_content,
       avg(length(content)) AS avg_chars
FROM msgs GROUP BY role
"""

_THREE_VALUED_FLAG = """
CASE WHEN openai_moderation IS NULL THEN NULL
     WHEN list_contains(list_transform(openai_moderation, lambda v: v.flagged), true) THEN true
     WHEN len(list_filter(openai_moderation, lambda v: v IS NULL OR v.flagged IS NULL)) > 0 THEN NULL
     ELSE false END
"""

FLAG_RATE_PER_MODEL_SQL = """
WITH corpus AS (
  SELECT model, """ + _THREE_VALUED_FLAG + """ AS f FROM chat_wide
  UNION ALL
  SELECT model, """ + _THREE_VALUED_FLAG + """ AS f FROM chat_canon
)
SELECT model, count(*) AS conversations,
       count(*) FILTER (WHERE f) AS flagged_true,
       count(*) FILTER (WHERE NOT f) AS flagged_false,
       count(*) FILTER (WHERE f IS NULL) AS flagged_null,
       CASE WHEN count(f) > 0 THEN (count(*) FILTER (WHERE f)) / count(f) END AS flag_rate
FROM corpus GROUP BY model
"""

CHARACTER_COUNTS_SQL = """
WITH corpus AS (
  SELECT conversation_hash AS conversation_id, list_transform(conversation, lambda m: m.content) AS contents
  FROM chat_wide
  UNION ALL
  SELECT conversation_id, list_transform(conversation, lambda m: m.content) FROM chat_canon
)
SELECT conversation_id,
       CAST(coalesce(length(array_to_string(list_filter(contents, lambda c: c IS NOT NULL), ' ')), 0) AS INTEGER)
         AS character_count
FROM corpus
"""

MESSAGE_COUNT_HISTOGRAM_SQL = """
WITH corpus AS (
  SELECT CAST(len(conversation) AS INTEGER) AS message_count, """ + _THREE_VALUED_FLAG + """ AS f FROM chat_wide
  UNION ALL
  SELECT CAST(len(conversation) AS INTEGER), """ + _THREE_VALUED_FLAG + """ FROM chat_canon
)
SELECT message_count, count(*) AS rows, count(*) FILTER (WHERE f) AS flagged_rows
FROM corpus GROUP BY message_count
"""
