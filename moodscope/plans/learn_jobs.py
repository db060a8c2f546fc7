"""Learning jobs over the corpus: a message toxicity classifier trained on the
moderation verdicts, and k-means clusters of category-score profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.operators.learn import cluster_profiles, predict_probability, train_binary_text_model
from moodscope.plans import common
from moodscope.schema import CATEGORIES, column_name
from moodscope.sources.io import output_dir, write_corpus

# Conversations whose id ends in one of these characters are held out for evaluation.
HOLDOUT_ID_SUFFIXES = ("e", "f")

# Number of clusters of category-score profiles.
PROFILE_CLUSTERS = 6


def _held_out_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out messages with their ``label`` (own verdict flag) and the
    ``probability`` of a model trained on the other conversations.

    The examples are written once, so training iterations and scoring read a
    persisted table instead of re-deriving it from the exports.
    """
    path = output_dir(spark, data_dir, "toxicity_examples")
    examples = common.message_pairs(spark, data_dir).where(
        F.col("content").isNotNull() & F.col("flagged").isNotNull()
    )
    write_corpus(examples.withColumnRenamed("flagged", "label"), path)
    examples = spark.read.parquet(path)
    held_out = F.substring(F.col("conversation_id"), -1, 1).isin(list(HOLDOUT_ID_SUFFIXES))
    model = train_binary_text_model(examples.where(~held_out), "content", "label")
    return predict_probability(model, examples.where(held_out))


def train_toxicity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn to predict a message's own verdict flag from its text (TF-IDF +
    logistic regression) and score the held-out conversations' messages."""
    return _held_out_toxicity(spark, data_dir).select("conversation_id", "message_index", "probability")


def message_toxicity_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration of the learned toxicity probability on held-out messages:
    per tenth of the probability range, the messages, their mean probability
    and the share whose own verdict is flagged."""
    scored = _held_out_toxicity(spark, data_dir)
    bucket = F.least(F.floor(F.col("probability") * 10), F.lit(9)) / 10
    return scored.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("label").cast("double")).alias("flagged_share"),
    )


def cluster_category_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster corpus rows by their highest score per category (k-means).

    Each row's profile is the maximum of every category score over its
    verdicts (NULL read as 0); the profiles are written once and clustered.
    Returns conversation_id, cluster and the profile's top category.
    """
    present = F.filter("openai_moderation", lambda v: v.isNotNull())
    cols = [column_name(c) for c in CATEGORIES]
    profiles = common.corpus(spark, data_dir).select(
        "conversation_id",
        *[F.array_max(F.transform(present, _score_of(c))).alias(column_name(c)) for c in CATEGORIES],
    )
    path = output_dir(spark, data_dir, "score_profiles")
    write_corpus(profiles, path)
    model, filled = cluster_profiles(spark.read.parquet(path), cols, PROFILE_CLUSTERS)
    out = model.transform(filled)
    names = F.array(*[F.lit(c) for c in CATEGORIES])
    scores = F.array(*[F.col(c) for c in cols])
    return out.select(
        "conversation_id",
        F.col("cluster").cast("int").alias("cluster"),
        F.element_at(names, F.array_position(scores, F.array_max(scores)).cast("int")).alias("top_category"),
        F.array_max(scores).alias("top_score"),
    )


def _score_of(c: str):
    return lambda v: F.try_element_at(v.getField("category_scores"), F.lit(c))
