"""Table diffs that preserve duplicate rows (multiset semantics).

``exceptAll`` builds all copies of a row in one task's memory; these operators distribute the
copies across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakehouse.operators.joins import semi_join, anti_join

# Maximum number of copies generated from a single input row.
COPIES_PER_CHUNK = 10_000


def repeat_rows(
    df: DataFrame, count_col: str, piece: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_col`` times, in chunks of up to ``piece``, and drop that column."""
    count = F.col(count_col)
    chunk_size = F.least(count - F.col("_done"), F.lit(piece)).cast("int")
    # An explicit partition count stops AQE from coalescing the chunks, which are tiny until exploded.
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.filter(count > 0)
        .withColumn("_done", F.explode(F.sequence(F.lit(0), count - 1, F.lit(piece))))
        .repartition(num_partitions, *df.columns, "_done")
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), chunk_size)))
        .drop(count_col, "_done", "_copy")
    )


def change_feed(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows added or removed from ``old_df`` to ``new_df``, labelled in ``change``."""
    net_counts = _net_counts(
        _with_count(old_df, F.lit(-1)).unionByName(_with_count(new_df, F.lit(1)))
    )
    change_type = (
        F.when(F.col("_count") > 0, "added").otherwise("removed").alias("change")
    )
    return _expand_counts(
        net_counts.select(change_type, *old_df.columns, F.abs("_count").alias("_count"))
    )


def apply_changes(target: DataFrame, feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply a change feed's inserts and deletes to ``target``.

    Only rows whose ``keys`` occur in the feed are compared on all columns. Keys need not be unique.
    """
    sign = F.when(F.col("change") == "added", 1).otherwise(-1)
    changes = _with_count(feed, sign).select(*target.columns, "_count")
    affected_rows = _with_count(semi_join(target, feed, keys), F.lit(1))
    updated_rows = _expand_counts(_net_counts(affected_rows.unionByName(changes)))
    return anti_join(target, feed, keys).unionByName(updated_rows)


def _expand_counts(df: DataFrame) -> DataFrame:
    """Repeat each row ``_count`` times. Rows with a count of 1, the usual case, skip the shuffle."""
    count = F.col("_count")
    unique_rows = df.filter(count == 1).drop("_count")
    return unique_rows.unionByName(repeat_rows(df.filter(count > 1), "_count"))


def _with_count(df: DataFrame, count: Column) -> DataFrame:
    return df.withColumn("_count", count.cast("bigint"))


def _net_counts(df: DataFrame) -> DataFrame:
    columns = [name for name in df.columns if name != "_count"]
    return df.groupBy(*columns).agg(F.sum("_count").alias("_count"))
