"""Unattended loads from an inbox that retains its files, with an audit log of every attempt."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakehouse import schemas
from intakehouse.jobs import landing, transforms
from intakehouse.operators.joins import union_all
from intakehouse.sources.csv_files import list_files
from intakehouse.sources.scratch import scratch_scope
from intakehouse.sources.tables import Table, timestamp
from intakehouse.sources.warehouse import Warehouse

_FILE_COUNTS = ("files_landed", "files_skipped", "files_refused")
_ROW_COUNTS = ("raw_rows", "versions", "facts", "placed")
ATTEMPT_LOG = Table(
    "audit",
    "attempt_log",
    {"load_ts": "timestamp_ntz", "attempt": "int", "status": "string"}
    | dict.fromkeys(_FILE_COUNTS + _ROW_COUNTS, "bigint"),
)


def attempt_load(
    spark: SparkSession,
    inbox: str,
    warehouse_dir: str,
    load_ts: datetime | None = None,
    entities: Mapping[str, str] | None = None,
) -> None:
    """Land the inbox's new files with one load timestamp, and refresh only if none was rejected.

    Valid files are always landed, so only the rejected ones need attention after a failure. Once
    those are fixed or removed, the next attempt processes all landed data.

    Raises:
        RejectedFilesError: If any file was rejected. The failed attempt is logged first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    load_ts = load_ts or warehouse.run_ts
    with scratch_scope():
        inbox_files = list_files(spark, inbox)
        records = landing.read_extracts(warehouse, inbox, load_ts, entities)
        file_statuses = landing.validate_files(warehouse, records)
        landing.land(warehouse, records, file_statuses)
        if file_statuses.filter(F.col("status") == "refused").isEmpty():
            transforms.refresh(warehouse)
        warehouse.append(
            ATTEMPT_LOG, _entry(warehouse, load_ts, inbox_files, file_statuses)
        )
        warehouse.publish()
        landing.require_no_rejected_files(file_statuses)


def _entry(
    warehouse: Warehouse,
    load_ts: datetime,
    inbox_files: DataFrame,
    file_statuses: DataFrame,
) -> DataFrame:
    datasets = [
        (
            "earlier",
            warehouse.read(ATTEMPT_LOG).filter(F.col("load_ts") == timestamp(load_ts)),
        ),
        ("offered", inbox_files),
        ("files_landed", file_statuses.filter(F.col("status") == "landed")),
        ("files_refused", file_statuses.filter(F.col("status") == "refused")),
        *(("raw_rows", warehouse.read(raw_log)) for raw_log in schemas.RAW_LOGS),
        ("versions", warehouse.read(schemas.DIM_APPLICANT)),
        ("facts", warehouse.read(schemas.FACT_PREFERENCE)),
        (
            "placed",
            warehouse.read(schemas.ACCEPTED_OFFERS).dropna(subset="course_code"),
        ),
    ]
    labels = union_all(df.select(F.lit(name).alias("name")) for name, df in datasets)
    counts = labels.agg(
        *(F.count_if(F.col("name") == name).alias(name) for name in dict(datasets))
    )
    return counts.withColumns(
        {
            "load_ts": timestamp(load_ts),
            "attempt": F.col("earlier") + 1,
            "status": F.when(F.col("files_refused") > 0, "failed").otherwise(
                "published"
            ),
            "files_skipped": F.col("offered")
            - F.col("files_landed")
            - F.col("files_refused"),
        }
    )
