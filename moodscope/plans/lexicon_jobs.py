"""Vocabulary jobs: lexicon coverage, the lexicon words of flagged messages,
their log-odds, frequent tokens and message-length quantiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodscope.functions.text import code_points, word_tokens
from moodscope.plans import common

# A token is reported as frequent when it makes up at least this share of all tokens.
HEAVY_HITTER_SHARE = 0.005


def _words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct words of the lexicon. Spark sends them to every task if they are few."""
    return common.lexicon(spark, data_dir).select("token").dropna().distinct()


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of word tokens found in the lexicon, per raw language label."""
    texts = common.slim_corpus(spark, data_dir, keep=("language",), text=True, moderation=False)
    tokens = texts.select("language", F.explode_outer(word_tokens(F.col("full_conversation_text"))).alias("token"))
    counts = tokens.groupBy("language", "token").agg(F.count("token").alias("n"))
    known = _words(spark, data_dir).withColumn("known", F.lit(True))
    out = counts.join(known, "token", "left").groupBy("language").agg(
        F.sum("n").alias("tokens"),
        F.coalesce(F.sum(F.when(F.col("known"), F.col("n"))), F.lit(0)).cast("bigint").alias("lexicon_tokens"),
    )
    return out.withColumn("coverage", F.try_divide(F.col("lexicon_tokens"), F.col("tokens")))


def _flagged_lexicon_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = common.message_pairs(spark, data_dir).where(F.col("flagged").isNotNull())
    tokens = msgs.select("flagged", F.explode(word_tokens(F.col("content"))).alias("token"))
    return tokens.join(_words(spark, data_dir), "token", "left_semi")


def top_lexicon_tokens_flagged(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` lexicon words used most in messages whose own verdict is flagged."""
    counts = _flagged_lexicon_tokens(spark, data_dir).where(F.col("flagged")).groupBy("token").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    order = [F.col("occurrences").desc(), F.col("token").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "token", "occurrences")


def token_log_odds_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add-one smoothed log-odds of each lexicon word in flagged versus unflagged messages."""
    counts = _flagged_lexicon_tokens(spark, data_dir).groupBy("token").agg(
        F.count(F.when(F.col("flagged"), 1)).alias("f"),
        F.count(F.when(~F.col("flagged"), 1)).alias("u"),
    )
    vocab = common.lexicon(spark, data_dir).select("token").distinct()
    totals = counts.select(F.struct(
        F.coalesce(F.sum("f"), F.lit(0)).alias("F"), F.coalesce(F.sum("u"), F.lit(0)).alias("U")
    )).scalar()
    v = vocab.select(F.count(F.lit(1))).scalar()
    joined = vocab.join(counts, "token", "left").select(
        "token",
        F.coalesce(F.col("f"), F.lit(0)).alias("flagged_count"),
        F.coalesce(F.col("u"), F.lit(0)).alias("unflagged_count"),
    )
    return joined.withColumn(
        "log_odds",
        F.log((F.col("flagged_count") + 1) / (totals.getField("F") + v))
        - F.log((F.col("unflagged_count") + 1) / (totals.getField("U") + v)),
    )


def approx_heavy_hitter_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens making up at least 0.5% of all message tokens, with their counts.

    Counts are exact: a map-side partial count per partition, then one
    shuffle of distinct tokens.
    """
    msgs = common.message_pairs(spark, data_dir)
    tokens = msgs.select(F.explode(word_tokens(F.col("content"))).alias("token"))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.select(F.sum("est_count")).scalar()
    return counts.where(F.col("est_count") >= total * F.lit(HEAVY_HITTER_SHARE))


def approx_message_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of message length per raw role.

    Only message contents and roles are read; a NULL message has a NULL
    content, so it drops out with the NULL contents.
    """
    parts = []
    for df, _ in common.sources(spark, data_dir):
        roles = F.col("conversation").getField("role")
        pairs = F.transform(
            F.col("conversation").getField("content"),
            lambda c, i: F.struct(c.alias("content"), F.try_element_at(roles, i + 1).alias("role")),
        )
        parts.append(df.select(F.inline(pairs)))
    msgs = reduce(DataFrame.unionByName, parts).where(F.col("content").isNotNull())
    q = F.percentile_approx(code_points(F.col("content")), [0.5, 0.9, 0.99], 10000)
    return msgs.groupBy("role").agg(
        F.count(F.lit(1)).alias("messages"), q.alias("q")
    ).select(
        "role", "messages",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )
