"""Point-in-time queries on an SCD Type 2 dimension whose date ranges may overlap or have gaps.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, open-ended if null).
If several are valid, the latest ``valid_from`` takes precedence, then the highest surrogate key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intakehouse.operators.joins import lookup
from intakehouse.operators.ranking import find_hot_keys
from intakehouse.operators.versions import Scd2Spec

# Maximum number of versions per key to collect into an array.
MAX_ARRAY_VERSIONS = 32

# Spark stores dates as days since the epoch, in signed integers of this many bits.
_DAY_BITS = 32


def join_as_of(
    df: DataFrame,
    date_col: str,
    dimension: DataFrame,
    spec: Scd2Spec,
    columns: Sequence[str],
    max_array_versions: int = MAX_ARRAY_VERSIONS,
) -> DataFrame:
    """Add the dimension ``version`` valid for each row's key on ``date_col``, or null if none is.

    The version is a struct of ``valid_from``, the surrogate key, ``valid_to`` and ``columns``.
    Rows are never cross-joined with their key's versions, so the cost stays linear for a key with
    many rows and many versions.
    """
    version = F.struct("valid_from", spec.surrogate, "valid_to", *columns)
    versions = dimension.select(*spec.keys, version.alias("version"))
    hot_keys = find_hot_keys(versions, spec.keys, max_array_versions)
    if hot_keys.isEmpty():
        return _join_via_arrays(df, date_col, versions, spec.keys)

    def join_hot_keys(input_df: DataFrame, how: str) -> DataFrame:
        return lookup(input_df, hot_keys, spec.keys, how)

    return _join_via_arrays(
        join_hot_keys(df, "anti"), date_col, join_hot_keys(versions, "anti"), spec.keys
    ).unionByName(
        _join_via_periods(
            join_hot_keys(df, "semi"),
            date_col,
            join_hot_keys(versions, "semi"),
            spec.keys,
        )
    )


def _join_via_arrays(
    df: DataFrame, date_col: str, versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    def is_valid_on_date(version: Column) -> Column:
        has_not_ended = version["valid_to"].isNull() | (
            version["valid_to"] > F.col(date_col)
        )
        return (version["valid_from"] <= F.col(date_col)) & has_not_ended

    histories = versions.groupBy(*keys).agg(F.collect_list("version").alias("_history"))
    version = F.array_max(F.filter("_history", is_valid_on_date))
    return lookup(df, histories, keys).withColumn("version", version).drop("_history")


def _join_via_periods(
    df: DataFrame, date_col: str, versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join dates to versions using dyadic intervals (aligned periods of 1, 2, 4, ... days).

    The first and last full periods of each length cover a version's range exactly, and a date falls
    in one period of each length. This replaces the range join with aggregations and equi-joins.
    """
    period_length = F.explode(
        F.lit([float(2**bits) for bits in range(_DAY_BITS)])
    ).alias("_length")
    start = F.unix_date("version.valid_from")
    end = F.coalesce(F.unix_date("version.valid_to"), F.lit(2 ** (_DAY_BITS - 1)))
    first_period = F.ceil(start / F.col("_length"))
    last_period = F.floor(end / F.col("_length")) - 1
    period_keys = [*keys, "_length", "_period"]
    latest_per_period = (
        versions.select("*", period_length)
        .filter(first_period <= last_period)
        .withColumn("_period", F.explode(F.array(first_period, last_period)))
        .groupBy(*period_keys)
        .agg(F.max("version").alias("version"))
    )
    date_periods = (
        df.select(*keys, date_col)
        .distinct()
        .select("*", period_length)
        .withColumn("_period", F.floor(F.unix_date(date_col) / F.col("_length")))
    )
    matches = lookup(date_periods, latest_per_period, period_keys, "inner").groupBy(
        *keys, date_col
    )
    return lookup(df, matches.agg(F.max("version").alias("version")), [*keys, date_col])


def month_end_counts(
    dimension: DataFrame, spec: Scd2Spec, group_col: str, output_col: str
) -> DataFrame:
    """Count the active keys for each value of ``group_col`` at each month end.

    The output ends with the last month in which a version starts. Each key is looked up only at
    month ends where its version can change; counts are forward-filled for the months in between.
    """
    change_points = (
        dimension.select(
            *spec.keys,
            F.explode(F.array(F.last_day("valid_from"), F.last_day("valid_to"))).alias(
                "month_end"
            ),
        )
        .filter(F.col("month_end").isNotNull())
        .distinct()
    )
    next_change_point = F.lead("month_end").over(
        Window.partitionBy(*spec.keys).orderBy("month_end")
    )
    increment = F.struct("month_end", F.lit(1).alias("_change"))
    decrement = F.struct(F.col("_until").alias("month_end"), F.lit(-1).alias("_change"))
    last_month = F.lit(
        dimension.agg(F.unix_date(F.last_day(F.max("valid_from")))).first()[0]
    )
    last_month = F.date_from_unix_date(last_month)
    changes = (
        join_as_of(change_points, "month_end", dimension, spec, [group_col])
        .withColumn("_until", next_change_point)
        .filter(F.col("version").isNotNull())
        .select(
            F.col("version")[group_col].alias(group_col),
            F.inline(F.array(increment, decrement)),
        )
        .filter(F.col("month_end") <= last_month)
        .groupBy(group_col, "month_end")
        .agg(F.sum("_change").alias("_change"))
    )

    group_window = Window.partitionBy(group_col).orderBy("month_end")
    next_change = F.coalesce(
        F.lead("month_end").over(group_window), F.add_months(last_month, 1)
    )
    duration_months = F.months_between(
        F.trunc(next_change, "month"), F.trunc("month_end", "month")
    )
    return (
        changes.withColumns(
            {
                output_col: F.sum("_change").over(group_window),
                "_months": duration_months.cast("int"),
            }
        )
        .filter(F.col(output_col) > 0)
        .withColumn("_later", F.explode(F.sequence(F.lit(0), F.col("_months") - 1)))
        .select(
            F.last_day(F.add_months("month_end", "_later")).alias("month_end"),
            group_col,
            output_col,
        )
    )
