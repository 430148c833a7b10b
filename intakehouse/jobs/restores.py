"""Restore a warehouse from another warehouse's CSV export, preserving keys, history and facts."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakehouse import schemas
from intakehouse.functions.comparing import any_of
from intakehouse.jobs import exports, transforms
from intakehouse.operators.joins import union_all
from intakehouse.operators.rules import RuleViolationError
from intakehouse.session import concurrently
from intakehouse.sources.files import Folder
from intakehouse.sources.tables import Table
from intakehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Dated exports stored as Parquet, one row per CSV record; record 1 of a file is its header.
EXPORT_ARCHIVE = Table(
    "source",
    "export_records",
    {
        "export_file": "string",
        "export_date": "date",
        "table_name": "string",
        "record_no": "bigint",
        "csv_text": "string",
    },
)
RECOVERY_LOG = Table(
    "audit",
    "recovery_log",
    {"export_date": "date", "status": "string", "reason": "string"},
)


class CorruptExportError(ValueError):
    """Raised when an export is incomplete or contains a malformed record."""


def restore(warehouse: Warehouse, export_path: str) -> None:
    """Restore from an export folder. Exports written by this library need a completion marker."""
    folder = Folder(warehouse.spark, export_path)
    entry_names = set(folder.names())
    table_names = {table.name for table in schemas.WAREHOUSE_TABLES}
    if not table_names & {name.partition(".")[0] for name in entry_names}:
        raise FileNotFoundError(f"{export_path} holds no export")
    if table_names & entry_names and exports.COMPLETE_MARKER not in entry_names:
        raise CorruptExportError(
            f"{export_path} was not finished: it lacks {exports.COMPLETE_MARKER}"
        )
    restore_records(
        warehouse, exports.read_export_records(warehouse.spark, export_path)
    )


def restore_records(warehouse: Warehouse, records_df: DataFrame) -> None:
    """Load a new warehouse from the output of ``exports.read_export_records`` and build its mart.

    Raises:
        CorruptExportError: If a table has no file, or a header, record or value is malformed.
        RuleViolationError: If a not-null, uniqueness or foreign key constraint is violated.
    """
    if errors := _find_export_errors(records_df):
        raise CorruptExportError("; ".join(errors))

    def restore_table(table: Table) -> None:
        table_df = exports.parse_table_rows(records_df, table)
        warehouse.replace(table, table_df.withColumn("action", F.lit("kept")))

    concurrently(
        warehouse.spark,
        *(partial(restore_table, table) for table in schemas.WAREHOUSE_TABLES),
    )
    transforms.verify(warehouse, schemas.WAREHOUSE_TABLES)
    transforms.run_concurrently(warehouse, log_inherited_facts, transforms.rebuild_mart)
    warehouse.marks[transforms.FACT_STATE_KEY] = {"rebuilt": True}


def log_inherited_facts(warehouse: Warehouse) -> None:
    """Append imported facts to the preference log, since every load rebuilds the facts from it."""
    facts_df = warehouse.read(schemas.FACT_PREFERENCE)
    warehouse.append(
        schemas.RAW_PREFERENCES, facts_df.withColumn("source_file", F.lit(None))
    )


def recover(warehouse: Warehouse, archive_df: DataFrame) -> date | None:
    """Restore the latest valid export in an ``EXPORT_ARCHIVE``, if any, and return its date.

    Logs the restored export to ``RECOVERY_LOG``, along with the reason each newer one was rejected.
    """

    def log_attempt(export_date: date, status: str, reason: str | None = None) -> None:
        entry_df = warehouse.spark.range(0, 1, 1, 1).select(
            *map(F.lit, (export_date, status, reason))
        )
        warehouse.append(RECOVERY_LOG, entry_df.toDF(*RECOVERY_LOG.columns))

    records_df = archive_df.selectExpr(
        "*", "export_file AS file", "record_no = 1 AS is_header"
    )
    for (export_date,) in sorted(
        archive_df.select("export_date").distinct().collect(), reverse=True
    ):
        try:
            restore_records(
                warehouse, records_df.filter(F.col("export_date") == export_date)
            )
        except (CorruptExportError, RuleViolationError) as error:
            log.warning("the export of %s is refused: %s", export_date, error)
            log_attempt(export_date, "refused", str(error))
            for table in schemas.WAREHOUSE_TABLES:
                warehouse.drop(table)
        else:
            log_attempt(export_date, "restored")
            return export_date
    return None


def _find_export_errors(records_df: DataFrame) -> list[str]:
    """Return one error message per table and error type."""
    tables = schemas.WAREHOUSE_TABLES
    unquoted_text = F.replace("csv_text", F.lit('"'))
    is_valid_header = F.col("is_header") & any_of(
        (F.col("table_name") == table.name) & (unquoted_text == ",".join(columns))
        for table, columns in exports.EXPORTED_COLUMNS.items()
    )
    files_df = (
        records_df.filter(F.col("table_name").isin([table.name for table in tables]))
        .groupBy("table_name", "file")
        .agg(
            F.when(F.count_if(is_valid_header) == 0, "wrong or missing header").alias(
                "damage"
            )
        )
    )
    parsed_dfs = (
        exports.parse_table_rows(records_df, table).withColumn(
            "table_name", F.lit(table.name)
        )[files_df.columns]
        for table in tables
    )
    grouped = union_all([files_df, *parsed_dfs]).groupBy("table_name", "damage")
    summary_rows = grouped.agg(F.count("*"), F.min("file")).collect()
    missing_tables = {table.name for table in tables} - {
        row.table_name for row in summary_rows
    }
    errors = [
        f"{name}: {error} ({n}x, see {file})"
        for name, error, n, file in summary_rows
        if error
    ]
    return sorted([*errors, *(f"{name}: no file" for name in missing_tables)])
