"""Streaming ingestion of extracts. Files must appear atomically, for example via a rename."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from intakehouse.jobs.landing import (
    EXTRACT_ARCHIVE,
    normalize_archive_records,
    read_csv_records,
    land_new_files,
)
from intakehouse.sources.csv_files import CSV_LISTING_OPTIONS, select_file_metadata
from intakehouse.sources.scratch import materialize
from intakehouse.sources.warehouse import Warehouse
from intakehouse.streaming.runner import read_inbox, start

FILES_PER_BATCH = 1_000


def watch_csv_extracts(
    spark: SparkSession, inbox: str, warehouse_dir: str, every: str | None = None
) -> StreamingQuery:
    """Ingest or reject the CSV files that arrive in the inbox, and update the manifest."""
    # The stream carries only file metadata; the contents are then read in splits.
    files = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .load(inbox, maxFilesPerTrigger=FILES_PER_BATCH, **CSV_LISTING_OPTIONS)
    )
    return start(
        "csv_extracts", select_file_metadata(files), warehouse_dir, _land_files, every
    )


def _land_files(warehouse: Warehouse, files: DataFrame) -> None:
    land_new_files(warehouse, read_csv_records(warehouse.spark, files))


def watch_archived_extracts(
    spark: SparkSession, inbox: str, warehouse_dir: str, every: str | None = None
) -> StreamingQuery:
    """Ingest or reject extracts sent as archive rows. An extract's rows must arrive together."""
    records = normalize_archive_records(read_inbox(spark, inbox, EXTRACT_ARCHIVE))
    return start("archived_extracts", records, warehouse_dir, _land_records, every)


def _land_records(warehouse: Warehouse, records: DataFrame) -> None:
    land_new_files(warehouse, materialize(records, warehouse.spark))
