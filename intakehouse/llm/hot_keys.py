"""Salting for skewed keys, such as a host, source or duplicate cluster with a large share of rows.

Adaptive query execution also splits skewed keys, but only if the session is configured for it: by
default it sees only average block sizes once a shuffle has over 2,000 partitions. This module counts
rows per key first and salts only keys too large for one task, to avoid replicating the others.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakehouse.operators.joins import lookup
from intakehouse.sources.scratch import materialize

# Approximate number of rows of a single key that one task processes.
ROWS_PER_REPLICA = 200_000
# Rows per replica are raised until fewer than this many keys need salting, to bound the broadcast.
MAX_HOT_KEYS = 100_000


def salt_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    sizes: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys in ``df`` and replicate the matching lookup rows for each salt value.

    The salt is derived from the partition id, so it can separate even identical rows and is stable
    across task retries. Null is treated like any other key.

    Args:
        df: The large side of the join.
        lookup_df: The side with one row, or only a few, per key.
        keys: The join key columns.
        sizes: The keys with their approximate row ``count``, if already known.

    Returns:
        Both sides and their new join keys: ``keys``, plus ``replica`` if any key is hot.
    """
    sizes = df.groupBy(*keys).count() if sizes is None else sizes
    # Keys can be any length, so store their hashes. A collision only salts one extra key.
    key_hash = F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))
    row_count = F.col("count")
    large_keys = materialize(
        sizes.filter(row_count > ROWS_PER_REPLICA).select(
            key_hash.alias("_hot"), row_count
        )
    )
    total_rows = large_keys.agg(F.sum(row_count)).first()[0]
    if not total_rows:
        return df, lookup_df, list(keys)
    replicas_needed = F.ceil(
        row_count / max(ROWS_PER_REPLICA, total_rows / MAX_HOT_KEYS)
    )
    hot_keys = F.broadcast(
        large_keys.filter(replicas_needed > 1)
        .groupBy("_hot")
        .agg(F.max(replicas_needed).alias("replicas"))
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(hot_keys, key_hash == F.col("_hot"), "left")
        return joined.withColumn("replica", salt).drop("_hot", "replicas")

    replica_count = F.coalesce("replicas", F.lit(1))
    return (
        add_salt(df, F.spark_partition_id() % replica_count),
        add_salt(lookup_df, F.explode(F.sequence(F.lit(0), replica_count - 1))),
        [*keys, "replica"],
    )


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "inner"] = "left",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run ``lookup``, using ``salt_hot_keys`` to spread skewed keys across tasks."""
    return lookup(*salt_hot_keys(df, lookup_df, keys, sizes), how).drop("replica")
