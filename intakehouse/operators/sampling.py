"""Exact, deterministic stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intakehouse.operators.joins import lookup
from intakehouse.sources.scratch import materialize

# Each stratum is split into 2 ** 16 buckets by the leading bits of the row hash.
_BUCKET_BITS = 16


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample ``1 / one_in`` of each stratum's rows, rounded up, and add ``stratum_rows``.

    Each row's unique ``key`` is hashed with the seed, and the rows with the lowest hashes are
    selected. Per-bucket counts identify the buckets that contain them, so only those buckets are
    shuffled, and each is ranked independently.
    """
    row_hash = F.xxhash64(F.lit(seed), key)
    hashed_df = df.withColumns(
        {"_ticket": row_hash, "_lot": F.shiftright(row_hash, 64 - _BUCKET_BITS)}
    )
    bucket_keys = [*strata, "_lot"]
    stratum_window = Window.partitionBy(*strata)
    bucket_stats = (
        hashed_df.groupBy(*bucket_keys)
        .agg(F.count("*").alias("_rows"))
        .select(
            *bucket_keys,
            F.sum("_rows").over(stratum_window).alias("stratum_rows"),
            (
                F.sum("_rows").over(stratum_window.orderBy("_lot")) - F.col("_rows")
            ).alias("_before"),
        )
    )
    is_sampled = F.col("_before") * one_in < F.col("stratum_rows")
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("_ticket", key)
    )
    return (
        lookup(
            hashed_df,
            materialize(bucket_stats.filter(is_sampled)),
            bucket_keys,
            "inner",
        )
        .withColumn("_before", F.col("_before") + rank_in_bucket - 1)
        .filter(is_sampled)
        .select(*df.columns, "stratum_rows")
    )
