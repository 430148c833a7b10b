"""Shared streaming utilities: file sources with explicit schemas and an exactly-once sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from intakehouse.operators.joins import union_all
from intakehouse.operators.staging import Feed
from intakehouse.session import ROCKSDB_STATE_STORE_SETTINGS
from intakehouse.sources.files import Folder
from intakehouse.sources.scratch import scratch_scope
from intakehouse.sources.tables import Table
from intakehouse.sources.warehouse import Warehouse


def read_inbox(spark: SparkSession, inbox: str, table: Table) -> DataFrame:
    """Read the Parquet files that arrive under ``<inbox>/<table name>`` as a stream."""
    folder = Folder(spark, inbox) / table.name
    folder.create()
    return spark.readStream.schema(table.ddl).parquet(
        folder.uri, recursiveFileLookup=True
    )


def read_staged(spark: SparkSession, inbox: str, *feeds: Feed) -> DataFrame:
    """Union the feeds' staged rows into one stream; use ``select_feed_rows`` to extract a feed."""
    streams = (
        feed.stage(read_inbox(spark, inbox, feed.log)).select(
            F.struct("*").alias(feed.entity)
        )
        for feed in feeds
    )
    return union_all(streams, fill_missing=True)


def select_feed_rows(batch_df: DataFrame, feed: Feed) -> DataFrame:
    """Select one feed's rows from a micro-batch of the ``read_staged`` stream."""
    return batch_df.filter(F.col(feed.entity).isNotNull()).select(f"{feed.entity}.*")


def start(
    name: str,
    stream_df: DataFrame,
    warehouse_dir: str,
    write_batch: Callable[[Warehouse, DataFrame], object],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that writes and publishes each micro-batch to the warehouse exactly once.

    The batch ID is published together with the batch's writes, so a batch that Spark replays
    after a restart is detected and skipped.

    Args:
        name: Name of the job's checkpoint, which is stored in the warehouse directory.
        stream_df: Stream to write in update mode; an aggregation emits the groups that changed.
        warehouse_dir: Root directory of the warehouse.
        write_batch: Callback that writes one micro-batch and must evaluate it exactly once. To
            reuse the batch, or use it in large joins, materialise it in the warehouse's session,
            which has adaptive query execution enabled.
        trigger_interval: Processing-time interval, such as ``"5 minutes"``. If None, the job
            processes all available data and stops.
    """
    spark = stream_df.sparkSession
    batch_id_key = f"streams.{name}"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse = Warehouse(spark, warehouse_dir)
        if warehouse.marks.get(batch_id_key) == batch_id:
            # Spark commits the stream's state only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            write_batch(warehouse, batch_df)
        warehouse.marks[batch_id_key] = batch_id
        warehouse.publish()

    # State grows with key cardinality, so keep it on disk in RocksDB unless configured otherwise.
    for conf_key, value in ROCKSDB_STATE_STORE_SETTINGS.items():
        spark.conf.set(conf_key, spark.conf.get(conf_key, value))
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse_dir}/streams/{name}")
        .trigger(**trigger)
        .foreachBatch(publish_batch)
        .start()
    )
