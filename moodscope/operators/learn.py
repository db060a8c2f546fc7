"""Learned models with Spark ML: a topic classifier and a toxicity classifier
over hashed token counts, and k-means clusters of category-score profiles.

Training is distributed (logistic regression and k-means iterate over a
persisted training table), and prediction is a per-row transform.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope.functions.text import strip_space

# Size of the hashed token space of the text features. The topic model keeps
# one coefficient per feature and topic, so it uses a smaller space.
HASH_FEATURES = 1 << 18
TOPIC_HASH_FEATURES = 1 << 14


def _text_features(text: str, num_features: int = HASH_FEATURES) -> list:
    return [
        RegexTokenizer(inputCol=text, outputCol="_tokens", pattern="[a-z]+", gaps=False, toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features),
    ]


def topic_label(label: str, topics: tuple[str, ...]):
    """0-based index of a label among ``topics`` after trimming and case folding (NULL if none)."""
    names = F.array(*[F.lit(t.lower()) for t in topics])
    pos = F.array_position(names, F.lower(strip_space(F.col(label))))
    return F.when(pos > 0, (pos - 1).cast("double"))


def train_topic_model(train: DataFrame, text: str, label: str, topics: tuple[str, ...]):
    """Fit complement naive Bayes on the a-z tokens of texts with a usable label.

    It needs few examples per topic and one pass over the counts."""
    data = train.withColumn("_label", topic_label(label, topics)).where(
        F.col("_label").isNotNull() & F.col(text).isNotNull()
    )
    bayes = NaiveBayes(featuresCol="_tf", labelCol="_label", modelType="complement")
    return Pipeline(stages=[*_text_features(text, TOPIC_HASH_FEATURES), bayes]).fit(data)


def predict_topics(model, df: DataFrame, text: str, topics: tuple[str, ...]) -> DataFrame:
    """Add ``predicted_topic`` from a fitted topic model; NULL text counts as empty."""
    names = F.array(*[F.lit(t) for t in topics])
    out = model.transform(df.withColumn(text, F.coalesce(F.col(text), F.lit(""))))
    return out.withColumn("predicted_topic", F.element_at(names, F.col("prediction").cast("int") + 1))


def train_binary_text_model(train: DataFrame, text: str, label: str):
    """Fit TF-IDF + logistic regression for a boolean label."""
    data = train.withColumn("_label", F.col(label).cast("double"))
    lr = LogisticRegression(featuresCol="_x", labelCol="_label", maxIter=50, regParam=0.01)
    stages = _text_features(text) + [IDF(inputCol="_tf", outputCol="_x"), lr]
    return Pipeline(stages=stages).fit(data)


def predict_probability(model, df: DataFrame) -> DataFrame:
    """Add ``probability`` of the positive class from a fitted binary model."""
    out = model.transform(df)
    return out.withColumn("probability", vector_to_array("probability")[1])


def cluster_profiles(df: DataFrame, feature_cols: list[str], k: int, seed: int = 7):
    """Fit k-means on numeric profile columns (NULL read as 0)."""
    filled = df.fillna(0.0, subset=feature_cols)
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="_features")
    km = KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed)
    return Pipeline(stages=[assembler, km]).fit(filled), filled
