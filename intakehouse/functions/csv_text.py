"""Validation and splitting of individual CSV records (RFC 4180).

``from_csv`` is unsuitable for a raw layer that must preserve text exactly: it silently repairs
malformed quoting and drops characters such as U+0000 and U+FFFF.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from intakehouse.functions.parsing import matches

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'


def is_record(text: Column, field_count: int | None = None) -> Column:
    """Check that the text is one well-formed UTF-8 record, with ``field_count`` fields if given."""
    quantifier = f"{{{field_count - 1}}}" if field_count else "*+"
    is_utf8 = text.isNotNull() & F.is_valid_utf8(text)
    return is_utf8 & matches(text, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){quantifier}")


def split_fields(record: Column) -> Column:
    """Split a well-formed record into an array of fields, preserving any enclosing quotes."""
    regex_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))


def field_value(field: Column) -> Column:
    """Unquote and unescape a field. An empty field is null, or the empty string if it is quoted."""
    unquoted = field.substr(F.lit(2), F.length(field) - 2)
    unescaped = F.replace(unquoted, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).when(field != "", field)
