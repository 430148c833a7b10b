"""Text cleaning for source system data. Trimming removes spaces (U+0020) only."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_CHARACTERS = r"\p{L}\p{Nd}"


def blank_to_null(text: Column) -> Column:
    """Return the trimmed text, or null if it is blank."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed)


def placeholder_to_null(text: Column, placeholders: Sequence[str]) -> Column:
    """Return the trimmed text, or null if it is blank or a placeholder (case-insensitive)."""
    trimmed = F.trim(text)
    return F.when(~F.upper(trimmed).isin("", *map(str.upper, placeholders)), trimmed)


def decode_flag(text: Column, true: str, false: str) -> Column:
    """Map the two codes to true and false (case-insensitive), and anything else to null."""
    code = F.upper(F.trim(text))
    return F.when(code == true.upper(), True).when(code == false.upper(), False)


def title_case(text: Column) -> Column:
    """Capitalise each alphanumeric sequence, so that ``full-time`` becomes ``Full-Time``.

    Spark's ``initcap`` starts a new word only after a space.
    """

    def capitalise(token: Column) -> Column:
        word = F.concat(
            F.upper(F.left(token, F.lit(1))), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(f"^[{_WORD_CHARACTERS}]"), word).otherwise(token)

    tokens = F.regexp_extract_all(
        text, F.lit(f"[{_WORD_CHARACTERS}]+|[^{_WORD_CHARACTERS}]+"), 0
    )
    return F.array_join(F.transform(tokens, capitalise), "")


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate the first and last name with a space. Return null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)
