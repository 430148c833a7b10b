"""Replay stored rows through a streaming job to test it or compare it with a batch job."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from intakehouse.session import concurrently
from intakehouse.sources.scratch import create_scratch_folder, scratch_scope
from intakehouse.sources.tables import Table
from intakehouse.sources.warehouse import Warehouse

StreamingJob = Callable[[SparkSession, str, str], StreamingQuery]

BATCHES = 3


def assign_batches_by_key(*key_columns: str, num_batches: int = BATCHES) -> Column:
    """Assign rows to batches by hashing the key columns, or all columns if none are given."""
    return F.pmod(F.xxhash64(*(key_columns or ["*"])), F.lit(num_batches))


def assign_batches_by_load_order(df: DataFrame, num_batches: int = BATCHES) -> Column:
    """Assign rows to batches in ascending ``load_ts`` order, without splitting a load."""
    load_seconds = F.timestamp_diff(
        "SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), "load_ts"
    )
    lower_bound, upper_bound = df.agg(
        F.min(load_seconds), F.max(load_seconds) + 1
    ).first()
    return F.width_bucket(
        load_seconds, F.lit(lower_bound), F.lit(upper_bound), num_batches
    )


def replay(
    spark: SparkSession,
    job: StreamingJob,
    inputs: Mapping[Table, DataFrame],
    batch_id_col: Column,
    warehouse_dir: str,
) -> Warehouse:
    """Replay the input rows unchanged in ``batch_id_col`` order and return the warehouse.

    The job is restarted from its checkpoint for each batch to simulate scheduled runs.
    """
    with scratch_scope(), _one_state_partition_per_core(spark):
        staging = create_scratch_folder(spark)
        inbox = create_scratch_folder(spark)

        def stage_batches(table: Table) -> list[str]:
            folder = staging / table.name
            inputs[table].withColumn("batch", batch_id_col).write.partitionBy(
                "batch"
            ).parquet(folder.uri)
            (inbox / table.name).create()
            return [
                name.removeprefix("batch=") for name in folder.names() if "=" in name
            ]

        staged_batch_ids = concurrently(
            spark, *(partial(stage_batches, table) for table in inputs)
        )
        for batch_id in sorted(set().union(*staged_batch_ids), key=int):
            for table, table_batch_ids in zip(inputs, staged_batch_ids):
                if batch_id in table_batch_ids:
                    (inbox / table.name).move_in(
                        staging / f"{table.name}/batch={batch_id}", batch_id
                    )
            job(spark, inbox.uri, warehouse_dir).awaitTermination()
    return Warehouse(spark, warehouse_dir)


@contextmanager
def _one_state_partition_per_core(spark: SparkSession) -> Iterator[None]:
    """Temporarily use one shuffle partition per core, unless a count is already configured.

    A streaming query keeps one state store partition per shuffle partition, even if it is empty.
    """
    conf_key = "spark.sql.shuffle.partitions"
    if spark.conf.get(conf_key, None) is not None:
        yield
        return
    spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(conf_key)
