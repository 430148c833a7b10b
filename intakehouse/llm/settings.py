"""Temporary Spark session settings that operators apply while materializing intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# A step's shuffle files are no longer needed once its result is materialized.
EARLY_SHUFFLE_CLEANUP = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "true",
)
# Each batch is buffered several times off-heap while it is transferred to a task.
SMALL_ARROW_BATCHES = ("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
# The default Parquet batch size of 4,096 rows is too large for megabyte-sized rows.
SMALL_PARQUET_BATCHES = ("spark.sql.parquet.columnarReaderBatchSize", "8")


@contextmanager
def using(spark: SparkSession, setting: tuple[str, str]) -> Iterator[None]:
    """Apply a setting within a ``with`` block. None of the settings above affects results."""
    key, value = setting
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
