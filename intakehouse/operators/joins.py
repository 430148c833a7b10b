"""Joins that stay parallel when the join key is skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner", "semi", "anti"] = "left",
) -> DataFrame:
    """Join to a lookup table with one or a few rows per key, using null-safe equality.

    Spark broadcasts the lookup table if it is small enough. Otherwise it shuffles both sides, and
    adaptive query execution (AQE) splits skewed partitions. AQE only does so if both shuffles are
    used solely by the join, which is not the case for a plain equi-join next to an aggregation on
    the same key. The null-safe condition hashes differently, so it always gets its own shuffles.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs at least once in ``other_df``."""
    return lookup(df, other_df.select(*keys).distinct(), keys, "semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in ``other_df``."""
    return lookup(df, other_df.select(*keys).distinct(), keys, "anti")


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, fill missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )
