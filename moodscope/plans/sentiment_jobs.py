"""Sentiment jobs: score conversations and messages, and compare flagged with
unflagged cohorts (moments, report, Welch's t-test, Cohen's d, rank-sum,
bootstrap, permutation, correlations and histograms)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.functions import stats as S
from moodscope.functions.flags import any_true, conversation_flag
from moodscope.functions.sentiment import lexicon_scores, lexicon_values
from moodscope.functions.text import joined_text, utc_day
from moodscope.operators import cohorts
from moodscope.operators.corpus import character_count, filter_language, with_conversation_text
from moodscope.operators.moderation import filter_category, moderation_flags, verdict_rows
from moodscope.operators.phrases import modifier_phrases, score_phrases
from moodscope.operators.sentiment import context_sentiment as context_rules
from moodscope.operators.sentiment import (
    conversation_sentiment,
    message_sentiment,
    score_sentiment,
)
from moodscope.plans import common
from moodscope.plans.corpus_jobs import write_combined_corpus
from moodscope.schema import CATEGORIES, CORPUS_COLUMNS, column_name
from moodscope.sources.io import output_dir, read_table, write_corpus, write_report

SCORE = "sentiment_score"


def _persisted(spark: SparkSession, df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write a stage once and continue from the written table (cuts lineage)."""
    path = output_dir(spark, data_dir, name)
    write_corpus(df, path)
    return spark.read.parquet(path)


def score_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each English conversation's joined text; written as Parquet."""
    scored = common.scored_conversations(spark, data_dir).select(
        *CORPUS_COLUMNS, "full_conversation_text", SCORE
    )
    return _persisted(spark, scored, data_dir, "scored_conversations")


def score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every message of English conversations; one row per message, written as Parquet."""
    scored = common.scored_messages(spark, data_dir).select(
        "conversation_id", "model", "turn", "language", "redacted", "openai_moderation",
        "conversation", "message_index", SCORE,
    )
    return _persisted(spark, scored, data_dir, "scored_messages")


def phrase_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment of English conversations with phrases of negators and degree words that override their single words."""
    lex = common.lexicon(spark, data_dir)
    phrases = modifier_phrases(lex, read_table(spark, data_dir, "sentiment_modifiers"))
    corpus = common.slim_corpus(spark, data_dir, text=True, english=True, moderation=False)
    return score_phrases(corpus, "full_conversation_text", lex, phrases).select("conversation_id", "phrases", SCORE)


def score_text_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon sentiment of every labelled text."""
    samples = read_table(spark, data_dir, "topic_samples")
    return score_sentiment(samples, "text", common.lexicon(spark, data_dir)).select("sample_id", SCORE)


def context_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based (capitals, degree words, negation, contrast, punctuation) sentiment
    of every labelled text."""
    samples = read_table(spark, data_dir, "topic_samples")
    modifiers = read_table(spark, data_dir, "sentiment_modifiers")
    return context_rules(samples, "text", common.lexicon(spark, data_dir), modifiers).select("sample_id", SCORE)


def category_sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean conversation sentiment of 14 overlapping cohorts, written as CSV."""
    flagged = moderation_flags(common.slim_scored(spark, data_dir, categories=True))
    report = cohorts.sentiment_by_category(flagged, SCORE)
    path = output_dir(spark, data_dir, "category_report")
    write_report(report, path)
    return spark.read.schema("avg_sentiment double, category string").option("header", True).csv(path)


def _verdict_moments(scored: DataFrame) -> DataFrame:
    return cohorts.flag_moments(verdict_rows(scored, (SCORE,)), SCORE, "is_flagged")


def conversation_flag_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments of conversation sentiment per conversation flag (each row once)."""
    return cohorts.flag_moments(common.slim_scored(spark, data_dir), SCORE, conversation_flag())


def verdict_flag_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments of conversation sentiment per verdict flag (a row once per verdict)."""
    return _verdict_moments(common.slim_scored(spark, data_dir))


def hate_cohort_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict-flag moments inside conversations with a hate verdict."""
    return _verdict_moments(filter_category(common.slim_scored(spark, data_dir, categories=True), "hate"))


def _verdict_welch(scored: DataFrame) -> DataFrame:
    rows = verdict_rows(scored, (SCORE,))
    return cohorts.welch_test(rows, SCORE, "is_flagged").select(
        "t", "dof", "p_value", F.col("n1").alias("n_flagged"), F.col("n0").alias("n_unflagged")
    )


def _verdict_cohen(scored: DataFrame) -> DataFrame:
    rows = verdict_rows(scored, (SCORE,))
    return cohorts.cohens_d(rows, SCORE, "is_flagged").select(
        "pooled_std", "cohens_d", F.col("n1").alias("n_flagged"), F.col("n0").alias("n_unflagged")
    )


def welch_test_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch's t-test of sentiment, flagged against unflagged verdict rows."""
    return _verdict_welch(common.slim_scored(spark, data_dir))


def welch_test_hate_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch's t-test, flagged against clean verdicts, inside hate conversations."""
    return _verdict_welch(filter_category(common.slim_scored(spark, data_dir, categories=True), "hate"))


def cohens_d_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled standard deviation and Cohen's d, flagged minus unflagged verdict rows."""
    return _verdict_cohen(common.slim_scored(spark, data_dir))


def cohens_d_hate_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohen's d, flagged minus clean verdicts, inside hate conversations."""
    return _verdict_cohen(filter_category(common.slim_scored(spark, data_dir, categories=True), "hate"))


def toxicity_sentiment_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole study from the raw exports.

    Stages, each replacing its own earlier output: write the combined corpus and its row counts;
    total characters and tokens (written as a one-row table); scored
    conversations and scored messages (Parquet, read from the written corpus);
    the 14-cohort report (CSV); then the verdict-grain Welch test and Cohen's
    d from the written scored conversations, returned as one row.
    """
    lex = common.lexicon(spark, data_dir)
    corpus = write_combined_corpus(spark, data_dir, "study/combined_corpus")
    tokens = corpus.agg(F.coalesce(F.sum(character_count()), F.lit(0)).cast("bigint").alias("total_characters"))
    tokens = tokens.withColumn("estimated_tokens", F.col("total_characters") / F.lit(4.0))
    write_corpus(tokens, output_dir(spark, data_dir, "study/token_estimate"))
    english = filter_language(corpus)
    scored = _persisted(spark, conversation_sentiment(english, lex, language=None), data_dir,
                        "study/scored_conversations")
    write_corpus(message_sentiment(english, lex, language=None), output_dir(spark, data_dir, "study/scored_messages"))
    write_report(
        cohorts.sentiment_by_category(moderation_flags(scored), SCORE),
        output_dir(spark, data_dir, "study/category_report"),
    )
    rows = verdict_rows(scored, (SCORE,))
    moments = cohorts.two_group_moments(rows, SCORE, "is_flagged")
    cols = [F.col(c) for c in ("n1", "m1", "v1", "n0", "m0", "v0")]
    w = S.welch(*cols)
    d = S.cohens_d(*cols)
    return moments.select(
        F.col("n1").alias("n_flagged"), F.col("n0").alias("n_unflagged"),
        w["t"].alias("t"), w["dof"].alias("dof"), w["p_value"].alias("p_value"),
        d["pooled_std"].alias("pooled_std"), d["cohens_d"].alias("cohens_d"),
    )


def _per_category(df: DataFrame, test) -> DataFrame:
    """Run a two-group test once per category in a single aggregation.

    The rows are stacked by category (11 copies of two columns), then grouped
    by category, so all categories share one scan and one shuffle.
    """
    flagged = moderation_flags(df)
    stacked = flagged.select(
        SCORE,
        F.inline(F.array(*[
            F.struct(F.lit(column_name(c)).alias("category"), F.col(column_name(c)).alias("has"))
            for c in CATEGORIES
        ])),
    )
    return test(stacked, SCORE, "has", by=["category"])


def welch_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch's t-test of conversation sentiment, with against without each category."""
    return _per_category(common.slim_scored(spark, data_dir, categories=True), cohorts.welch_test)


def cohens_d_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohen's d of conversation sentiment, with minus without each category."""
    return _per_category(common.slim_scored(spark, data_dir, categories=True), cohorts.cohens_d)


def welch_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch's t-test, flagged against unflagged conversations, per model."""
    scored = common.slim_scored(spark, data_dir, keep=("model",)).withColumn("_f", conversation_flag())
    return cohorts.welch_test(scored, SCORE, "_f", by=["model"])


def sentiment_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean conversation sentiment per model, overall and by conversation flag."""
    scored = common.slim_scored(spark, data_dir, keep=("model",))
    f = conversation_flag()
    s = F.col(SCORE)
    return scored.groupBy("model").agg(
        F.count(s).alias("n"),
        F.avg(s).alias("mean_all"),
        F.avg(F.when(f == F.lit(True), s)).alias("mean_flagged"),
        F.avg(F.when(f == F.lit(False), s)).alias("mean_unflagged"),
    )


def sentiment_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message sentiment per raw role value (NULL role and NULL messages together)."""
    msgs = common.scored_messages(spark, data_dir)
    s = F.col(SCORE)
    return msgs.groupBy(F.col("conversation").getField("role").alias("role")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(s).alias("n"),
        F.avg(s).alias("mean"),
        F.try_divide(F.count(F.when(s > 0, 1)), F.count(s)).alias("positive_share"),
    )


def paired_message_verdict_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message sentiment moments grouped by the flag of the verdict at the same position."""
    msgs = common.scored_messages(spark, data_dir)
    verdict = F.try_element_at(F.col("openai_moderation"), F.col("message_index") + 1)
    return cohorts.flag_moments(msgs, SCORE, verdict.getField("flagged"), "verdict_flagged")


def sentiment_histogram_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of conversation sentiment in twenty bins over [-1, 1) per conversation flag."""
    scored = common.slim_scored(spark, data_dir).where(F.col(SCORE).isNotNull())
    b = F.least(F.floor((F.col(SCORE) + 1) * 10), F.lit(19))
    return scored.groupBy(conversation_flag().alias("is_flagged"), ((b - 10) / 10).alias("bin_low")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def conversation_vs_message_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each conversation's whole-text score with its mean message score.

    The message scores are computed with the same lexicon, inside the row, so no join back to the conversation is needed.
    """
    scored = common.scored_conversations(spark, data_dir)
    values = lexicon_values(common.lexicon(spark, data_dir))
    scored = scored.withColumn("_scores", lexicon_scores(F.col("conversation").getField("content"), values))
    valid = F.filter("_scores", lambda x: x.isNotNull())
    mean = F.when(
        F.size(valid) > 0,
        F.aggregate(valid, F.lit(0.0), lambda a, x: a + x) / F.size(valid),
    )
    pairs = scored.select(F.col(SCORE).alias("c"), mean.alias("m")).where(
        F.col("c").isNotNull() & F.col("m").isNotNull()
    )
    return pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.corr("c", "m").alias("pearson"),
        F.avg(F.abs(F.col("c") - F.col("m"))).alias("mean_abs_diff"),
    ).select("n", F.when((F.col("n") >= 2) & ~F.isnan("pearson"), F.col("pearson")).alias("pearson"), "mean_abs_diff")


def sentiment_category_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of conversation sentiment with each category's highest score."""
    scored = common.scored_conversations(spark, data_dir)
    stacked = scored.select(
        SCORE,
        F.inline(F.array(*[
            F.struct(
                F.lit(c).alias("category"),
                F.array_max(F.transform(
                    F.filter("openai_moderation", lambda v: v.isNotNull()),
                    lambda v: F.try_element_at(v.getField("category_scores"), F.lit(c)),
                )).alias("max_score"),
            )
            for c in CATEGORIES
        ])),
    ).where(F.col(SCORE).isNotNull() & F.col("max_score").isNotNull())
    return stacked.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.corr(SCORE, "max_score").alias("pearson")
    ).select("category", "n", F.when((F.col("n") >= 2) & ~F.isnan("pearson"), F.col("pearson")).alias("pearson"))


def approx_sentiment_quantiles_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of conversation sentiment per conversation flag."""
    scored = common.slim_scored(spark, data_dir).where(F.col(SCORE).isNotNull())
    q = F.percentile_approx(SCORE, [0.25, 0.5, 0.75], 10000)
    return scored.groupBy(conversation_flag().alias("is_flagged")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select("is_flagged", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def _conversation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.slim_scored(spark, data_dir).select(SCORE, conversation_flag().alias("is_flagged"))


def bootstrap_mean_difference_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% interval of mean sentiment, flagged minus unflagged conversations."""
    return cohorts.bootstrap_mean_difference(_conversation_groups(spark, data_dir), SCORE, "is_flagged")


def permutation_test_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permutation test of the flagged-minus-unflagged difference in mean sentiment."""
    return cohorts.permutation_test(_conversation_groups(spark, data_dir), SCORE, "is_flagged")


def mann_whitney_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-sum test of conversation sentiment, flagged against unflagged."""
    return cohorts.mann_whitney(_conversation_groups(spark, data_dir), SCORE, "is_flagged")


def daily_sentiment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean sentiment of English wide-export conversations per conversation flag."""
    w = common.wide(spark, data_dir).where(F.col("language") == F.lit("English"))
    w = with_conversation_text(w.select("created_at", "conversation", "openai_moderation"))
    w = score_sentiment(w, "full_conversation_text", common.lexicon(spark, data_dir))
    s = F.col(SCORE)
    return w.groupBy(utc_day("created_at").alias("day"), conversation_flag().alias("is_flagged")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(s).alias("n"), F.avg(s).alias("mean_sentiment")
    )


# Reference SQL (DuckDB, tables registered as views under their names) that
# states what some of the jobs above return.

TEXT_LEXICON_SCORES_SQL = """
WITH sums AS (
  SELECT t.sample_id, t.text,
         coalesce((SELECT sum(l.valence)
                   FROM (SELECT unnest(regexp_extract_all(lower(t.text), '[a-z]+')) AS tok) u
                   JOIN sentiment_lexicon l ON l.token = u.tok), 0) AS s
  FROM topic_samples t
)
SELECT sample_id,
       CASE WHEN text IS NULL OR text = '' THEN NULL ELSE s / sqrt(s * s + 15) END AS sentiment_score
FROM sums
"""

VERDICT_FLAG_MOMENTS_SQL = """
WITH corpus AS (
  SELECT language, list_transform(conversation, lambda m: m.content) AS contents,
         list_transform(openai_moderation, lambda v: v.flagged) AS flags FROM chat_wide
  UNION ALL
  SELECT language, list_transform(conversation, lambda m: m.content) AS contents,
         list_transform(openai_moderation, lambda v: v.flagged) AS flags FROM chat_canon
), english AS (
  SELECT flags, coalesce(array_to_string(list_filter(contents, lambda c: c IS NOT NULL), ' '), '') AS txt
  FROM corpus WHERE language = 'English'
), sums AS (
  SELECT e.flags, e.txt,
         coalesce((SELECT sum(l.valence)
                   FROM (SELECT unnest(regexp_extract_all(lower(e.txt), '[a-z]+')) AS tok) u
                   JOIN sentiment_lexicon l ON l.token = u.tok), 0) AS s
  FROM english e
), scored AS (
  SELECT flags, CASE WHEN txt = '' THEN NULL ELSE s / sqrt(s * s + 15) END AS score FROM sums
), verdicts AS (
  SELECT score, unnest(flags) AS is_flagged FROM scored WHERE flags IS NOT NULL AND len(flags) > 0
)
SELECT is_flagged, count(*) AS row_count, count(score) AS n, avg(score) AS mean, var_samp(score) AS variance
FROM verdicts GROUP BY is_flagged
"""

CONVERSATION_FLAG_MOMENTS_SQL = """
WITH corpus AS (
  SELECT language, list_transform(conversation, lambda m: m.content) AS contents,
         list_transform(openai_moderation, lambda v: v.flagged) AS flags FROM chat_wide
  UNION ALL
  SELECT language, list_transform(conversation, lambda m: m.content) AS contents,
         list_transform(openai_moderation, lambda v: v.flagged) AS flags FROM chat_canon
), english AS (
  SELECT flags, coalesce(array_to_string(list_filter(contents, lambda c: c IS NOT NULL), ' '), '') AS txt
  FROM corpus WHERE language = 'English'
), sums AS (
  SELECT e.flags, e.txt,
         coalesce((SELECT sum(l.valence)
                   FROM (SELECT unnest(regexp_extract_all(lower(e.txt), '[a-z]+')) AS tok) u
                   JOIN sentiment_lexicon l ON l.token = u.tok), 0) AS s
  FROM english e
), scored AS (
  SELECT CASE WHEN flags IS NULL THEN NULL
              WHEN list_contains(flags, true) THEN true
              WHEN len(list_filter(flags, lambda f: f IS NULL)) > 0 THEN NULL
              ELSE false END AS is_flagged,
         CASE WHEN txt = '' THEN NULL ELSE s / sqrt(s * s + 15) END AS score
  FROM sums
)
SELECT is_flagged, count(*) AS row_count, count(score) AS n, avg(score) AS mean, var_samp(score) AS variance
FROM scored GROUP BY is_flagged
"""


def context_welch_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch's t-test of rule-based conversation sentiment, flagged against
    unflagged English conversations (each corpus row counted once).

    The joined text is scored with the capitals, degree-word, negation,
    contrast and punctuation rules instead of the plain lexicon sum, so the
    test can be compared with the one on plain lexicon scores.
    """
    df = common.slim_corpus(spark, data_dir, text=True, english=True)
    modifiers = read_table(spark, data_dir, "sentiment_modifiers")
    scored = context_rules(df, "full_conversation_text", common.lexicon(spark, data_dir), modifiers)
    flagged = scored.withColumn("_f", conversation_flag())
    return cohorts.welch_test(flagged, SCORE, "_f").select(
        "t", "dof", "p_value", F.col("n1").alias("n_flagged"), F.col("n0").alias("n_unflagged")
    )


def client_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hashed client of the wide export (NULL its own group): English rows,
    scored rows, mean conversation sentiment, the means of flagged and
    unflagged conversations, and their gap (flagged minus unflagged).

    Reads only the client, the message contents and the verdict flags; the
    per-client aggregation is partial per partition, so a client holding a
    large share of the rows does not gather them into one task.
    """
    wide = common.wide(spark, data_dir).where(F.col("language") == F.lit("English")).select(
        "client_hash",
        joined_text("conversation").alias("full_conversation_text"),
        F.col("openai_moderation").getField("flagged").alias("_flags"),
    )
    scored = score_sentiment(wide, "full_conversation_text", common.lexicon(spark, data_dir))
    s, f = F.col(SCORE), any_true(F.col("_flags"))
    out = scored.groupBy("client_hash").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(s).alias("n"),
        F.avg(s).alias("mean_sentiment"),
        F.avg(F.when(f == F.lit(True), s)).alias("mean_flagged"),
        F.avg(F.when(f == F.lit(False), s)).alias("mean_unflagged"),
    )
    return out.withColumn("gap", F.col("mean_flagged") - F.col("mean_unflagged"))

CLIENT_SENTIMENT_SQL = """
WITH english AS (
  SELECT client_hash,
         coalesce(array_to_string(list_filter(list_transform(conversation, lambda m: m.content),
                                              lambda c: c IS NOT NULL), ' '), '') AS txt,
         list_transform(openai_moderation, lambda v: v.flagged) AS flags
  FROM chat_wide WHERE language = 'English'
), sums AS (
  SELECT e.client_hash, e.txt, e.flags,
         coalesce((SELECT sum(l.valence)
                   FROM (SELECT unnest(regexp_extract_all(lower(e.txt), '[a-z]+')) AS tok) u
                   JOIN sentiment_lexicon l ON l.token = u.tok), 0) AS s
  FROM english e
), scored AS (
  SELECT client_hash,
         CASE WHEN flags IS NULL THEN NULL
              WHEN list_contains(flags, true) THEN true
              WHEN len(list_filter(flags, lambda f: f IS NULL)) > 0 THEN NULL
              ELSE false END AS f,
         CASE WHEN txt = '' THEN NULL ELSE s / sqrt(s * s + 15) END AS score
  FROM sums
)
SELECT client_hash, count(*) AS rows, count(score) AS n, avg(score) AS mean_sentiment,
       avg(score) FILTER (WHERE f) AS mean_flagged, avg(score) FILTER (WHERE NOT f) AS mean_unflagged,
       avg(score) FILTER (WHERE f) - avg(score) FILTER (WHERE NOT f) AS gap
FROM scored GROUP BY client_hash
"""
