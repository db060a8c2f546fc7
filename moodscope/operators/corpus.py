"""Corpus operators: conform differently shaped exports to one nested schema,
merge them, and derive text, sizes and per-message / per-verdict rows.

Everything here is a narrow projection (no shuffle), except ``nest_turns``,
which groups flat turns into conversations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodscope.functions.text import code_points, joined_text
from moodscope.schema import (
    CANON_ID,
    CATEGORIES,
    CORPUS_COLUMNS,
    MESSAGE_TYPE,
    WIDE_ID,
)


def _field_paths(dt: T.DataType, prefix: str = "") -> set[str]:
    paths: set[str] = set()
    if isinstance(dt, T.StructType):
        for f in dt.fields:
            p = f"{prefix}.{f.name}" if prefix else f.name
            paths.add(p)
            paths |= _field_paths(f.dataType, p)
    elif isinstance(dt, T.ArrayType):
        paths |= _field_paths(dt.elementType, prefix)
    elif isinstance(dt, T.MapType):
        paths |= _field_paths(dt.valueType, prefix)
    return paths


def required_paths(id_column: str) -> list[str]:
    """Field paths an export must have to be conformed to the corpus schema."""
    paths = [id_column, "model", "turn", "language", "redacted", "conversation",
             "conversation.content", "conversation.role", "openai_moderation",
             "openai_moderation.flagged", "openai_moderation.categories",
             "openai_moderation.category_scores"]
    for c in CATEGORIES:
        paths.append(f"openai_moderation.categories.{c}")
        paths.append(f"openai_moderation.category_scores.{c}")
    return paths


def require_fields(df: DataFrame, paths) -> DataFrame:
    """Fail early, naming every missing field, before a source is narrowed."""
    present = _field_paths(df.schema)
    missing = [p for p in paths if p not in present]
    if missing:
        raise ValueError(f"source lacks required fields: {', '.join(missing)}")
    return df


def conform_messages(messages: Column) -> Column:
    """Trim each message to (content, role); order and NULL elements are kept."""
    return F.transform(
        messages,
        lambda m: F.when(
            m.isNotNull(),
            F.struct(m.getField("content").alias("content"), m.getField("role").alias("role")),
        ),
    ).cast(T.ArrayType(MESSAGE_TYPE))


def _category_map(s: Column, value_type: str) -> Column:
    names = F.array(*[F.lit(c) for c in CATEGORIES])
    values = F.array(*[s.getField(c).cast(value_type) for c in CATEGORIES])
    return F.when(s.isNotNull(), F.map_from_arrays(names, values))


def conform_moderation(verdicts: Column) -> Column:
    """Trim each verdict to flagged and the 11 category booleans and scores.

    Categories and scores become maps keyed by the category name; extra
    categories and fields are dropped, a NULL verdict stays NULL.
    """
    return F.transform(
        verdicts,
        lambda v: F.when(
            v.isNotNull(),
            F.struct(
                _category_map(v.getField("categories"), "boolean").alias("categories"),
                _category_map(v.getField("category_scores"), "double").alias("category_scores"),
                v.getField("flagged").cast("boolean").alias("flagged"),
            ),
        ),
    )


def slim_moderation(verdicts: Column, categories: bool = False) -> Column:
    """Verdicts reduced to ``flagged`` (and the category map when asked).

    Built from the extracted ``flagged`` (and ``categories``) arrays, so a
    scan reads only those nested fields and skips the scores and any extra
    verdict fields. A NULL verdict becomes a verdict of NULLs, which gives
    the same three-valued flags.
    """
    flags = verdicts.getField("flagged")
    if not categories:
        return F.transform(flags, lambda f: F.struct(f.alias("flagged")))
    cats = verdicts.getField("categories")
    return F.transform(
        flags,
        lambda f, i: F.struct(
            _category_map(F.try_element_at(cats, i + 1), "boolean").alias("categories"),
            f.alias("flagged"),
        ),
    )


def conform_source(df: DataFrame, id_column: str = CANON_ID, keep: tuple[str, ...] = ()) -> DataFrame:
    """Narrow one export to the seven canonical columns, renaming its id.

    Columns named in ``keep`` are carried after the seven.
    """
    require_fields(df, required_paths(id_column))
    return df.select(
        F.col(id_column).cast("string").alias("conversation_id"),
        F.col("model").cast("string").alias("model"),
        F.col("turn").cast("bigint").alias("turn"),
        F.col("language").cast("string").alias("language"),
        F.col("redacted").cast("boolean").alias("redacted"),
        conform_messages(F.col("conversation")).alias("conversation"),
        conform_moderation(F.col("openai_moderation")).alias("openai_moderation"),
        *keep,
    )


def conform_wide(df: DataFrame) -> DataFrame:
    """Narrow the wide export (id ``conversation_hash``) to the canonical schema."""
    return conform_source(df, WIDE_ID)


def merge_corpora(sources) -> DataFrame:
    """Conform every ``(DataFrame, id_column)`` source and union them by name.

    Duplicates are kept: the row count is the sum of the sources'.
    """
    conformed = [conform_source(df, id_col) for df, id_col in sources]
    return reduce(DataFrame.unionByName, conformed).select(*CORPUS_COLUMNS)


def filter_language(df: DataFrame, language: str = "English") -> DataFrame:
    """Keep rows whose language equals ``language`` exactly (NULL dropped)."""
    return df.where(F.col("language") == F.lit(language))


def with_conversation_text(df: DataFrame, name: str = "full_conversation_text", sep: str = " ") -> DataFrame:
    """Add the space-joined text of every message's content."""
    return df.withColumn(name, joined_text("conversation", sep))


def character_count(conversation="conversation") -> Column:
    """Code points of the space-joined message text, separators included."""
    return code_points(joined_text(conversation)).cast("int")


def explode_messages(df: DataFrame) -> DataFrame:
    """One row per message: ``conversation`` becomes the message struct and
    ``message_index`` its 0-based position. NULL or empty arrays give no rows."""
    others = [c for c in df.columns if c != "conversation"]
    return df.select(*others, F.posexplode("conversation").alias("message_index", "conversation")).select(
        *others, "conversation", F.col("message_index").cast("int")
    )


def explode_moderation(df: DataFrame, fields: tuple[str, ...] | None = None) -> DataFrame:
    """One row per verdict in column ``element`` with ``verdict_index``.

    Parent columns repeat. With ``fields`` only those verdict fields are kept,
    so the scan can skip the others.
    """
    verdicts = F.col("openai_moderation")
    if fields is not None:
        verdicts = F.transform(
            verdicts,
            lambda v: F.when(v.isNotNull(), F.struct(*[v.getField(f).alias(f) for f in fields])),
        )
    others = [c for c in df.columns if c != "openai_moderation"]
    return df.select(*others, F.posexplode(verdicts).alias("verdict_index", "element"))


def nest_turns(turns: DataFrame, id_col: str = "conv_id", order_col: str = "turn",
               text_col: str = "text", role_col: str = "role") -> DataFrame:
    """Group flat turns into one row per conversation with an ordered message array.

    Each turn becomes (content, role); the array is ordered by ``order_col``.
    ``turn`` becomes the number of turns. This is the one shuffle of the module.
    """
    grouped = turns.groupBy(id_col).agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col(order_col).alias("k"),
                    F.col(text_col).cast("string").alias("content"),
                    F.col(role_col).cast("string").alias("role"),
                )
            )
        ).alias("_turns"),
        F.count(F.lit(1)).alias("turn"),
    )
    return grouped.select(
        F.col(id_col),
        F.col("turn"),
        F.transform("_turns", lambda t: F.struct(t.getField("content").alias("content"),
                                                  t.getField("role").alias("role"))).alias("conversation"),
        F.col("_turns").getField("k").alias("turn_order"),
    )
