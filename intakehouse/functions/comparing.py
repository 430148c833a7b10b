"""Row comparison and ordering.

Throughout the library, null is treated as a distinct value greater than all others: it sorts last
in ascending order and first in descending order, the opposite of Spark's default.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructType, TimestampNTZType


class SortKey(NamedTuple):
    """A sort column and direction. Unlike a Column, it can be declared before Spark starts."""

    column: str
    descending: bool


SortOrder = tuple[SortKey, ...]


def ascending(*columns: str) -> SortOrder:
    """Build an ascending sort order with nulls last. Combine sort orders with ``+``."""
    return tuple(SortKey(column, descending=False) for column in columns)


def descending(*columns: str) -> SortOrder:
    """Build a descending sort order with nulls first."""
    return tuple(SortKey(column, descending=True) for column in columns)


def sort_columns(order: SortOrder) -> list[Column]:
    """Convert a sort order to column expressions for ``orderBy``."""
    return [
        (
            F.desc_nulls_first(key.column)
            if key.descending
            else F.asc_nulls_last(key.column)
        )
        for key in order
    ]


def sort_value(order: SortOrder, schema: StructType) -> Column:
    """Encode a sort order as a struct that is smallest for the first row, for use with ``min_by``.

    Descending columns must be integers, dates or timestamps without time zone.
    """
    parts = []
    for key in order:
        value = F.col(key.column)
        data_type = schema[key.column].dataType
        if not key.descending:
            parts += [value.isNull(), value]
        elif isinstance(data_type, IntegralType):
            parts.append(F.bitwise_not(value))
        elif isinstance(data_type, DateType):
            parts.append(-F.unix_date(value))
        elif isinstance(data_type, TimestampNTZType):
            parts.append(F.lit("1970-01-01").cast(data_type) - value)
        else:
            raise TypeError(
                f"cannot reverse {key.column} of type {data_type.simpleString()}"
            )
    return F.struct(*(part.alias(f"part_{index}") for index, part in enumerate(parts)))


def priority(value: Column, levels: Sequence[str], default: int) -> Column:
    """Return the value's 1-based rank in ``levels``, or ``default`` if it is unlisted or null."""
    ranks = (F.when(value == level, rank) for rank, level in enumerate(levels, start=1))
    return F.coalesce(*ranks, F.lit(default))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Return false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def is_distinct_from(left: Column, right: Column) -> Column:
    """Check whether two values or structs differ, using null-safe comparison."""
    return ~left.eqNullSafe(right)
