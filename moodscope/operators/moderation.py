"""Moderation operators: conversation flags, category filters and verdict rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodscope.functions.flags import conversation_flag, flag_columns


def moderation_flags(df: DataFrame, verdicts: str = "openai_moderation") -> DataFrame:
    """Add the twelve three-valued conversation flags (``flagged`` and one per category)."""
    return df.withColumns(flag_columns(verdicts))


def filter_category(df: DataFrame, category: str | None) -> DataFrame:
    """Keep whole conversations with a verdict in ``category`` (or any flagged verdict
    when ``category`` is None). A NULL flag drops the row."""
    return df.where(conversation_flag("openai_moderation", category))


def verdict_rows(df: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """One row per verdict with ``is_flagged`` = its flagged value, carrying ``keep``.

    NULL or empty verdict arrays give no rows; a NULL verdict gives a NULL flag.
    Only the ``flagged`` field of each verdict is read.
    """
    slim = df.select(*keep, F.col("openai_moderation").getField("flagged").alias("_flags"))
    return slim.select(*keep, F.explode("_flags").alias("is_flagged"))
