"""The document schema shared by all corpus operators: ``doc_id``, ``text`` and any other columns.

Both ``doc_id`` and ``text`` may be null or duplicated. A null text is treated as empty. Operators
temporarily rename the input columns by position so that they cannot collide with working columns.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Distinguishes rows with null or duplicate ids. Rows with the same key get the same results.
ROW_KEY = ("doc_id", "text_hash")
_INPUT_PREFIX = "_input_"


def pack(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Rename input columns by position, then add the row key, non-null ``text`` and ``extra_cols``."""
    text = F.coalesce("text", F.lit(""))
    working_cols = dict(
        doc_id=F.col("doc_id").cast("bigint"), text_hash=F.xxhash64(text), text=text
    )
    positional_names = (
        f"{_INPUT_PREFIX}{position}" for position in range(len(docs.columns))
    )
    return docs.select("*", *working_cols.values(), *extra_cols.values()).toDF(
        *positional_names, *working_cols, *extra_cols
    )


def get_passthrough_columns(packed: DataFrame) -> list[str]:
    """Return the positional names of the input columns in a packed DataFrame."""
    return [name for name in packed.columns if name.startswith(_INPUT_PREFIX)]


def unpack(packed: DataFrame, docs: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the columns of ``docs`` and add ``result_cols``, replacing any of the same name."""
    return _unpack_with(packed, docs, {name: F.col(name) for name in result_cols})


def unpack_edited(packed: DataFrame, docs: DataFrame, edited_text: Column) -> DataFrame:
    """Unpack the rows, updating ``text`` and any ``n_chars`` where ``edited_text`` is not null."""
    new_values = {"text": edited_text, "n_chars": F.length(edited_text)}
    updates = {}
    for column, field in zip(get_passthrough_columns(packed), docs.schema):
        if (name := field.name.lower()) in new_values:
            updates[name] = F.coalesce(new_values[name].cast(field.dataType), column)
    return _unpack_with(packed, docs, updates)


def _unpack_with(
    packed: DataFrame, docs: DataFrame, updates: Mapping[str, Column]
) -> DataFrame:
    restored_cols = (
        updates.get(n.lower(), F.col(c)).alias(n)
        for c, n in zip(get_passthrough_columns(packed), docs.columns)
    )
    input_names = {name.lower() for name in docs.columns}
    return packed.select(
        *restored_cols,
        *(updates[name].alias(name) for name in updates if name not in input_names),
    )


def tie_breaker() -> Column:
    """Hash all columns but ``text``, of any type. Pass to ``pack`` to break ties on the row key."""
    return F.xxhash64(F.to_json(F.struct("*").dropFields("text")))


def split_words(text: Column) -> Column:
    """Split a text into an array of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise recompute it for every element of an array that ``body`` iterates over.
    """
    return F.transform(F.array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap a ``select`` expression so downstream filters reuse it instead of recomputing it."""
    return F.explode_outer(F.array(value))
