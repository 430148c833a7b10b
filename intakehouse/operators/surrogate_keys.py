"""Sequential surrogate key assignment for dimension tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakehouse.functions.comparing import ascending
from intakehouse.operators.ranking import number_rows
from intakehouse.session import concurrently


def highest_key(dimension: DataFrame, surrogate: str) -> int:
    """Return the maximum surrogate key, or 0 if the dimension is empty."""
    return dimension.agg(F.max(surrogate)).first()[0] or 0


def assign_surrogate_key(
    df: DataFrame,
    surrogate: str,
    natural_key: Sequence[str],
    dimension: DataFrame | None = None,
) -> DataFrame:
    """Fill in missing surrogate keys consecutively, after the dimension's maximum or from 1.

    Keys are assigned in order of the natural key, which must be unique, so they are independent of
    row order and partitioning. Newly keyed rows are materialised; rows that already have a key
    pass through without a shuffle.
    """
    if surrogate in df.columns:
        unkeyed = df.filter(F.isnull(surrogate)).drop(surrogate)
        keyed = df.filter(F.isnotnull(surrogate))
        return keyed.unionByName(
            assign_surrogate_key(unkeyed, surrogate, natural_key, dimension)
        )
    numbered, max_key = concurrently(
        df.sparkSession,
        lambda: number_rows(df, ascending(*natural_key), surrogate),
        lambda: 0 if dimension is None else highest_key(dimension, surrogate),
    )
    return numbered.withColumn(surrogate, F.col(surrogate) + max_key)
