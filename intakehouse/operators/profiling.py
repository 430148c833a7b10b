"""String column profiling using counts and fixed-size sketches, without shuffling the values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intakehouse.functions.cleaning import placeholder_to_null

# 2 ** 14 registers give distinct counts a standard error of about 0.8%.
SKETCH_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate the distinct non-null values into a mergeable HyperLogLog sketch."""
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS)


def profile_text(
    rows: DataFrame, columns: Sequence[str], placeholders: Sequence[str]
) -> DataFrame:
    """Compute one row of metrics per column in one scan. Only ``distinct_values`` is approximate."""

    def profile_column(name: str) -> Column:
        value = F.col(name)
        trimmed = F.trim(value)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.count_if(trimmed == "").alias("blank_count"),
            F.count_if(F.upper(trimmed).isin(*placeholders)).alias("placeholder_count"),
            F.count_if((trimmed != "") & (trimmed != value)).alias("padded_count"),
            F.max(F.length(value)).alias("max_length"),
            F.hll_sketch_estimate(distinct_sketch(value)).alias("distinct_values"),
        )

    return rows.agg(F.array(*map(profile_column, columns)).alias("all")).select(
        F.inline("all")
    )


def missing_value_drift(
    rows: DataFrame,
    columns: Sequence[str],
    placeholders: Sequence[str],
    step: str,
    min_change: float = 0.05,
    min_z_score: float = 4.0,
) -> DataFrame:
    """Compare each column's missing-value rate per ``step`` with its rate over all earlier steps.

    A column is flagged as ``drifted`` if the rates differ by more than ``min_change`` and by more
    than ``min_z_score`` standard errors in a two-proportion z-test.
    """
    non_missing_counts = (
        F.count(placeholder_to_null(F.col(c), placeholders)).alias(c) for c in columns
    )
    row_count = F.col("row_count")
    missing_count = F.col("row_count") - F.col("_filled")
    cumulative_window = Window.partitionBy("column_name").orderBy(step)
    baseline_window = cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
    baseline_count = F.sum(row_count).over(baseline_window)
    pooled_rate = F.sum(missing_count).over(cumulative_window) / F.sum(row_count).over(
        cumulative_window
    )
    standard_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / row_count + 1 / baseline_count)
    )

    missing_rate = missing_count / row_count
    baseline_rate = F.sum(missing_count).over(baseline_window) / baseline_count
    change = F.abs(missing_rate - baseline_rate)
    drifted = (change > min_change) & (change > min_z_score * standard_error)
    return (
        rows.groupBy(step)
        .agg(F.count("*").alias("row_count"), *non_missing_counts)
        .unpivot([step, "row_count"], list(columns), "column_name", "_filled")
        .select(
            "column_name",
            step,
            "row_count",
            missing_rate.alias("missing_share"),
            baseline_rate.alias("earlier_share"),
            drifted.eqNullSafe(True).alias("drifted"),
        )
    )


def frequent_values(
    rows: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find non-null string values that occur in at least a ``min_support`` fraction of the rows.

    The first pass finds candidates with a sketch of ``2 / min_support`` counters, which has no
    false negatives and bounds the broadcast size. The second pass counts only those candidates.

    Returns:
        Columns ``column_name``, ``key_value``, ``estimated_rows`` and ``table_rows``.
    """
    row_count = rows.count()
    candidates = (
        rows.freqItems(list(columns), min_support / 2)
        .toDF(*columns)
        .unpivot([], list(columns), "column_name", "candidates")
        .select("column_name", F.explode("candidates").alias("key_value"))
    )
    return (
        rows.unpivot([], list(columns), "column_name", "key_value")
        .join(F.broadcast(candidates), ["column_name", "key_value"], "semi")
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("estimated_rows"))
        .filter(F.col("estimated_rows") >= math.ceil(round(row_count * min_support, 6)))
        .withColumn("table_rows", F.lit(row_count).cast("bigint"))
    )
