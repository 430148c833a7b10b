"""Top-N, row numbering and lag/lead operators that avoid sending a hot key to a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intakehouse.functions.comparing import SortOrder, ascending, sort_columns
from intakehouse.operators.joins import lookup
from intakehouse.sources.scratch import materialize

# Maximum rows per key to sort in a single task; larger keys are distributed across tasks.
HOT_KEY_ROWS = 50_000

Plan = Callable[[DataFrame], DataFrame]


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    limit: int,
    output_col: str = "rank_no",
) -> DataFrame:
    """Return the first ``limit`` rows for each key, numbered from 1.

    Spark applies limits below 1,000 both before and after the shuffle, so each map task emits at
    most ``limit`` rows for a hot key.
    """
    window = Window.partitionBy(*keys).orderBy(*sort_columns(order))
    return df.withColumn(output_col, F.row_number().over(window)).filter(
        F.col(output_col) <= limit
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row for each key. Null keys form their own group."""
    return top_per_key(df, keys, order, 1, "_rank").drop("_rank")


def mark_first_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add a boolean column that is true only for the first row of each key.

    Rows are ranked in two stages to avoid skew: first by key within each input partition, then
    across partitions using only the top row from each.
    """
    salt = F.col("_heat")
    is_first = (
        F.row_number().over(
            Window.partitionBy(*keys, salt).orderBy(*sort_columns(order))
        )
        == 1
    )
    return (
        df.withColumn("_heat", F.spark_partition_id())
        .withColumn("_heat", F.when(~is_first, salt))
        .withColumn(output_col, salt.isNull() & is_first)
        .drop("_heat")
    )


def number_rows(df: DataFrame, order: SortOrder, output_col: str) -> DataFrame:
    """Number all rows from 1 without gaps. The result is materialised, so it is cheap to reuse.

    Rows are numbered within range partitions, then offset by the row count of earlier partitions.
    Range bounds are sampled, so the partitions are materialised before they are counted.
    """
    sort_cols = sort_columns(order)
    partitioned_df = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    # Collects only one row per shuffle partition.
    partition_stats = (
        partitioned_df.groupBy("_range").agg(F.min(output_col), F.count("*")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    rows_before = 0
    for partition_id, min_id, row_count in sorted(partition_stats):
        offsets[partition_id] = rows_before + 1 - min_id
        rows_before += row_count
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col("_range")]
    return partitioned_df.withColumn(output_col, F.col(output_col) + offset).drop(
        "_range"
    )


def apply_by_key_size(
    df: DataFrame,
    keys: Sequence[str],
    threshold: int,
    default_plan: Plan,
    hot_key_plan: Plan,
) -> DataFrame:
    """Apply ``hot_key_plan`` to keys with over ``threshold`` rows and ``default_plan`` to the rest."""
    hot_keys = find_hot_keys(df, keys, threshold)
    if hot_keys.isEmpty():
        return default_plan(df)
    return default_plan(lookup(df, hot_keys, keys, "anti")).unionByName(
        hot_key_plan(lookup(df, hot_keys, keys, "semi"))
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Return a materialised DataFrame of the keys with more than ``threshold`` rows."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    return materialize(key_counts.filter(F.col("_rows") > threshold).select(*keys))


def rank_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    output_col: str,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Number the rows of each key from 1, like ``row_number``, with support for skewed keys."""

    def rank_with_window(regular_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*sort_columns(order))
        return regular_df.withColumn(
            output_col, F.row_number().over(window).cast("bigint")
        )

    def rank_hot_keys(hot_df: DataFrame) -> DataFrame:
        numbered_df = _with_position(hot_df, keys, order)
        start_positions = numbered_df.groupBy(*keys).agg(
            F.min("_position").alias("_start")
        )
        rank = F.col("_position") - F.col("_start") + 1
        return (
            lookup(numbered_df, start_positions, keys)
            .withColumn(output_col, rank)
            .drop("_position", "_start")
        )

    return apply_by_key_size(df, keys, hot_rows, rank_with_window, rank_hot_keys)


def with_lag_and_lead(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: Column,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add ``previous`` (lag) and ``next`` (lead) values per key, with support for skewed keys."""

    def shift_with_window(regular_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*sort_columns(order))
        return regular_df.withColumns(
            {"previous": F.lag(value).over(window), "next": F.lead(value).over(window)}
        )

    def shift_hot_keys(hot_df: DataFrame) -> DataFrame:
        numbered_df = result = _with_position(hot_df, keys, order)
        for name, offset in (("previous", 1), ("next", -1)):
            position = (F.col("_position") + offset).alias("_position")
            shifted_df = numbered_df.select(*keys, position, value.alias(name))
            result = lookup(result, shifted_df, ["_position", *keys])
        return result.drop("_position")

    return apply_by_key_size(df, keys, hot_rows, shift_with_window, shift_hot_keys)


def _with_position(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    # Tied rows would all go to one range partition, so add a unique ID as a tiebreaker.
    # Materialise it first so that a retried task assigns each row to the same partition.
    df_with_id = materialize(df.withColumn("_serial", F.monotonically_increasing_id()))
    total_order = ascending(*keys) + order + ascending("_serial")
    return number_rows(df_with_id, total_order, "_position").drop("_serial")
