"""Names and types shared by every module: moderation categories, topics and
the canonical nested corpus schema."""

from pyspark.sql import types as T

# The eleven moderation categories of a verdict, in their canonical order.
CATEGORIES = (
    "harassment",
    "harassment/threatening",
    "hate",
    "hate/threatening",
    "self-harm",
    "self-harm/instructions",
    "self-harm/intent",
    "sexual",
    "sexual/minors",
    "violence",
    "violence/graphic",
)


def column_name(category: str) -> str:
    """Report and column spelling of a category: '/' and '-' become '_'."""
    return category.replace("/", "_").replace("-", "_")


CATEGORY_COLUMNS = tuple(column_name(c) for c in CATEGORIES)

# The ten topics of the topic classifiers, in tie-breaking order.
TOPICS = (
    "Politics",
    "Technology",
    "Sports",
    "Education",
    "Health",
    "Environment",
    "Finance",
    "Entertainment",
    "Science",
    "Travel",
)

# The six candidate topics of the prompt-based classifier.
PROMPT_TOPICS = TOPICS[:6]

MESSAGE_TYPE = T.StructType(
    [
        T.StructField("content", T.StringType()),
        T.StructField("role", T.StringType()),
    ]
)

VERDICT_TYPE = T.StructType(
    [
        T.StructField("categories", T.MapType(T.StringType(), T.BooleanType())),
        T.StructField("category_scores", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("flagged", T.BooleanType()),
    ]
)

CORPUS_SCHEMA = T.StructType(
    [
        T.StructField("conversation_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("turn", T.LongType()),
        T.StructField("language", T.StringType()),
        T.StructField("redacted", T.BooleanType()),
        T.StructField("conversation", T.ArrayType(MESSAGE_TYPE)),
        T.StructField("openai_moderation", T.ArrayType(VERDICT_TYPE)),
    ]
)

CORPUS_COLUMNS = tuple(f.name for f in CORPUS_SCHEMA.fields)

# Where each export keeps its conversation id.
WIDE_ID = "conversation_hash"
CANON_ID = "conversation_id"
