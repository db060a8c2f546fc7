"""Topic jobs: the linear classifier and its confusion matrix, topics crossed
with sentiment and flags, a learned classifier, and model-backed classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.functions.flags import conversation_flag
from moodscope.functions.text import strip_space
from moodscope.operators.learn import predict_topics, topic_label, train_topic_model
from moodscope.operators.topics import (
    LinearPromptScorer,
    LinearTextModel,
    classify_by_prompts,
    classify_linear,
    classify_topics,
    classify_whole_texts,
)
from moodscope.plans import common
from moodscope.schema import PROMPT_TOPICS, TOPICS
from moodscope.sources.io import read_table

# Labelled samples whose id is a multiple of this are held out for evaluation.
HOLDOUT_MODULUS = 5


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_samples")


def _weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_weights")


def classify_topics_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled text's topic with the highest summed token weight."""
    out = classify_linear(_samples(spark, data_dir), "text", _weights(spark, data_dir))
    return out.select("sample_id", "predicted_topic", "top_score")


def topic_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of (labelled topic, linearly predicted topic) pairs."""
    s = _samples(spark, data_dir).where(F.col("actual_topic").isNotNull())
    s = classify_linear(s, "text", _weights(spark, data_dir))
    idx = topic_label("actual_topic", TOPICS)
    names = F.array(*[F.lit(t) for t in TOPICS])
    actual = F.when(idx.isNotNull(), F.element_at(names, idx.cast("int") + 1)).otherwise(strip_space("actual_topic"))
    return s.groupBy(actual.alias("actual_topic"), "predicted_topic").agg(F.count(F.lit(1)).alias("samples"))


def topic_sentiment_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean sentiment and flagged share of English conversations per predicted topic."""
    scored = classify_linear(common.slim_scored(spark, data_dir), "full_conversation_text",
                             _weights(spark, data_dir))
    f = conversation_flag()
    return scored.groupBy(F.col("predicted_topic").alias("topic")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("sentiment_score").alias("mean_sentiment"),
        F.try_divide(F.count(F.when(f, 1)), F.count(f)).alias("flagged_share"),
    )


def topic_flag_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and flag counts of all corpus conversations per predicted topic."""
    df = common.slim_corpus(spark, data_dir, text=True).select(
        F.col("full_conversation_text").alias("_text"), conversation_flag().alias("_f")
    )
    df = classify_linear(df, "_text", _weights(spark, data_dir))
    return df.groupBy(F.col("predicted_topic").alias("topic")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_f") == F.lit(True), 1)).alias("flagged_true"),
        F.count(F.when(F.col("_f") == F.lit(False), 1)).alias("flagged_false"),
    )


def train_topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a topic classifier on the labelled samples and predict the held-out
    ones (sample_id divisible by 5).

    Complement naive Bayes over the texts' own tokens; labels are matched to the ten topics after trimming and
    case folding, and unusable labels are not trained on.
    """
    s = _samples(spark, data_dir)
    held_out = (F.col("sample_id") % HOLDOUT_MODULUS) == 0
    model = train_topic_model(s.where(~held_out), "text", "actual_topic", TOPICS)
    return predict_topics(model, s.where(held_out), "text", TOPICS).select("sample_id", "predicted_topic")


def classify_topics_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic of each labelled text from a ten-output model, scored in Arrow batches.

    The model here is the linear token-weight model built from the weight
    table; any callable returning ten logits per text can take its place.
    """
    model = LinearTextModel.from_table(_weights(spark, data_dir), TOPICS)
    out = classify_topics(_samples(spark, data_dir), "text", model, TOPICS)
    return out.select("sample_id", "predicted_topic", "topic_probability")


def classify_by_prompts_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic of each labelled text from one 'This text is about <topic>.' prompt per
    candidate topic, scored by a two-class model in Arrow batches."""
    scorer = LinearPromptScorer(LinearTextModel.from_table(_weights(spark, data_dir), TOPICS))
    out = classify_by_prompts(_samples(spark, data_dir), "text", scorer, PROMPT_TOPICS)
    return out.select("sample_id", "predicted_topic")


def prompt_topics_whole_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic of every English conversation, whatever its length, by prompts over all of its pieces.

    The model is a stand-in: the mean weight of a prompt's words for its topic.
    """
    model = LinearPromptScorer(LinearTextModel.from_table(_weights(spark, data_dir), PROMPT_TOPICS), per_word=True)
    corpus = common.slim_corpus(spark, data_dir, text=True, english=True, moderation=False)
    found = classify_whole_texts(corpus, "full_conversation_text", model)
    return found.select("conversation_id", "pieces", "predicted_topic", "top_score")
