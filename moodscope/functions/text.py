"""Column expressions over text and time. All run inside the JVM (no Python UDFs)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def joined_text(conversation="conversation", sep: str = " ") -> Column:
    """Contents of every message, in order, joined by ``sep``.

    NULL messages and NULL contents are skipped; a NULL or empty array gives ''.
    An empty-string content still contributes its separator.
    """
    return F.coalesce(F.concat_ws(sep, _col(conversation).getField("content")), F.lit(""))


def code_points(text) -> Column:
    """Number of Unicode code points of a string (an emoji counts one)."""
    return F.length(_col(text))


def word_tokens(text) -> Column:
    """Maximal runs of the letters a-z in the lower-cased text, in order.

    Letters outside a-z (accents, other scripts, digits) split tokens.
    A NULL text gives NULL.
    """
    return F.regexp_extract_all(F.lower(_col(text)), F.lit("[a-z]+"), F.lit(0))


def strip_space(text) -> Column:
    """Remove leading and trailing white space (any Unicode white space)."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))
