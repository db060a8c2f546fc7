"""The study on cleaned data: one case per conversation, and English however it is spelled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.functions import stats as S
from moodscope.functions.flags import flag_columns
from moodscope.functions.text import strip_space
from moodscope.operators import cohorts
from moodscope.operators.moderation import moderation_flags
from moodscope.operators.permutation import joint_permutation_test
from moodscope.operators.sentiment import score_sentiment
from moodscope.plans import common
from moodscope.schema import CATEGORY_COLUMNS
from moodscope.sources.io import output_dir, write_corpus, write_report

SCORE = "sentiment_score"
FLAGS = ("flagged", *CATEGORY_COLUMNS)


def _rank(flag: Column) -> Column:
    """True before unknown before false, so that the largest rank decides."""
    return F.when(flag, 2).when(flag.isNull(), 1).otherwise(0)


def cleaned_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """``conversation_id, sentiment_score`` and the twelve flags, one row per English conversation of both exports.

    A conversation is judged by its longest versions: their highest score, and each flag that one of them has.
    """
    corpus = common.slim_corpus(spark, data_dir, keep=("language",), text=True, categories=True, message_count=True)
    english = corpus.where(F.lower(strip_space("language")) == "english")
    scored = score_sentiment(english, "full_conversation_text", common.lexicon(spark, data_dir))
    rows = scored.select("conversation_id", F.coalesce("message_count", F.lit(0)).alias("size"), SCORE,
                         *[_rank(flag).alias(name) for name, flag in flag_columns().items()])
    longest = rows.groupBy("conversation_id").agg(*[F.max(F.struct("size", name))[name].alias(name) for name in (SCORE, *FLAGS)])
    return longest.select("conversation_id", SCORE, *[F.when(F.col(name) != 1, F.col(name) == 2).alias(name) for name in FLAGS])


def cleaned_sentiment_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean sentiment of the 14 cohorts on cleaned data, beside the means on raw data.

    Writes the cleaned cases as Parquet and the report as CSV, each over its own earlier output.
    """
    path = output_dir(spark, data_dir, "cleaned_study/cases")
    write_corpus(cleaned_cases(spark, data_dir), path)
    names = cohorts.report_cohorts()
    sizes = [F.count(F.when(condition, 1)).alias(f"n{i}") for i, (_, condition) in enumerate(names)]
    means = [F.avg(F.when(condition, F.col(SCORE))).alias(f"m{i}") for i, (_, condition) in enumerate(names)]
    rows = F.array(*[F.struct(F.lit(name).alias("category"), F.col(f"n{i}").alias("conversations"), F.col(f"m{i}").alias("avg_sentiment"))
                     for i, (name, _) in enumerate(names)])
    cleaned = spark.read.parquet(path).agg(*sizes, *means).select(F.inline(rows))
    raw = cohorts.sentiment_by_category(moderation_flags(common.slim_scored(spark, data_dir, categories=True)), SCORE)
    report = cleaned.join(raw.withColumnRenamed("avg_sentiment", "raw_avg_sentiment"), "category")
    target = output_dir(spark, data_dir, "cleaned_study/report")
    write_report(report, target)
    return spark.read.schema(report.schema).option("header", True).csv(target)


def effect_size_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohen's d of flagged conversations and of each category, with exact 95% intervals."""
    score, moments = F.col(SCORE), ("n1", "m1", "v1", "n0", "m0", "v0")
    columns = []
    for name in FLAGS:
        both = S.group_moments(score, F.col(name), "1") + S.group_moments(score, ~F.col(name), "0")
        columns.append(F.struct(F.lit(name).alias("category"), *[moment.alias(key) for moment, key in zip(both, moments)]))
    groups = cleaned_cases(spark, data_dir).agg(F.array(*columns).alias("groups")).select(F.inline("groups"))
    effects = groups.select("category", "n1", "n0", S.cohens_d(*map(F.col, moments))["cohens_d"].alias("cohens_d"))
    bounded = effects.withColumn("bounds", S.cohens_d_interval(F.col("n1"), F.col("n0"), F.col("cohens_d")))
    return bounded.select("category", "n1", "n0", "cohens_d", "bounds.lower", "bounds.upper")


def joint_category_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which moderation categories go with another tone, when all eleven are tested together."""
    return joint_permutation_test(cleaned_cases(spark, data_dir), SCORE, list(CATEGORY_COLUMNS)).withColumnRenamed("name", "category")
