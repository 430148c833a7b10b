"""Strict parsing of numbers and dates from text.

Spark's casts are too lenient for a warehouse: they accept ``2025`` as a date and ``1e2`` as a
decimal. Each format here pairs a cast with a regex that the text must match, and behaves the
same with ANSI mode on or off.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column


def matches(text: Column, pattern: str) -> Column:
    """Check for a full regex match. Unlike ``$``, this does not ignore a trailing line break."""
    return text.rlike(rf"\A(?:{pattern})\z")


class TextFormat(NamedTuple):
    """The required text format for values of one SQL type."""

    sql_type: str
    pattern: str

    def read(self, text: Column) -> Column:
        """Cast the text to the SQL type. The result is valid only where ``refuses`` is false."""
        return text.try_cast(self.sql_type)

    def refuses(self, text: Column, parsed: Column) -> Column:
        """Flag malformed or out-of-range text, given its ``read`` result. Null text is valid."""
        return text.isNotNull() & (parsed.isNull() | ~matches(text, self.pattern))


INT = TextFormat("int", "[+-]?[0-9]++")
BIGINT = TextFormat("bigint", INT.pattern)
ISO_DATE = TextFormat("date", "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
ISO_TIMESTAMP = TextFormat(
    "timestamp_ntz", ISO_DATE.pattern + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
)
BOOLEAN = TextFormat("boolean", "[tf]")


def decimal(precision: int, scale: int) -> TextFormat:
    """Build a format for plain decimal notation. Extra places are rounded half away from zero."""
    return TextFormat(
        f"decimal({precision},{scale})", r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
    )


def get_text_format(sql_type: str) -> TextFormat:
    """Return the format that CSV exports use for a non-string SQL type."""
    if sql_type.startswith("decimal"):
        return decimal(*map(int, re.findall("[0-9]+", sql_type)))
    formats = (INT, BIGINT, ISO_DATE, ISO_TIMESTAMP, BOOLEAN)
    return {text_format.sql_type: text_format for text_format in formats}[sql_type]
