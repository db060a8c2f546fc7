"""Three-valued moderation flags over the nested verdict array.

A flag over an array is true if any element is true, NULL if none is true and
the array, an element or the field is NULL, and false otherwise (an empty
array is false). This is exactly SQL ``exists`` over an array of booleans, so
every flag stays a single JVM expression with no coalescing to false.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodscope.schema import CATEGORIES, column_name


def any_true(booleans: Column) -> Column:
    """Three-valued 'any' over an array of booleans."""
    return F.exists(booleans, lambda b: b)


def verdict_field(verdicts: Column, category: str | None) -> Column:
    """Array of one boolean per verdict: ``flagged`` or ``categories[category]``.

    Extracting the field before the lambda lets the scan read only that field.
    """
    if category is None:
        return verdicts.getField("flagged")
    return F.transform(verdicts, lambda v: F.try_element_at(v.getField("categories"), F.lit(category)))


def conversation_flag(verdicts="openai_moderation", category: str | None = None) -> Column:
    """Whether any verdict is flagged (``category=None``) or has the category."""
    v = F.col(verdicts) if isinstance(verdicts, str) else verdicts
    return any_true(verdict_field(v, category))


def flag_columns(verdicts="openai_moderation") -> dict[str, Column]:
    """The twelve conversation flags: ``flagged`` and one per category."""
    cols = {"flagged": conversation_flag(verdicts)}
    for c in CATEGORIES:
        cols[column_name(c)] = conversation_flag(verdicts, c)
    return cols
