"""CSV exports for downstream consumers.

An export contains ``<export folder>/<table>/*.csv`` for each table, plus a ``_COMPLETE`` marker
that exists only while all tables come from the same export. The previous export is moved to the
hidden ``.replaced`` folder, whose retention is left to the operator.
"""

from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intakehouse import schemas
from intakehouse.operators.joins import union_all
from intakehouse.session import concurrently
from intakehouse.sources.csv_files import (
    CSV_LISTING_OPTIONS,
    read_records,
    parse_csv_records,
    write_csv,
)
from intakehouse.sources.files import Folder, TemporaryFolder
from intakehouse.sources.tables import Table
from intakehouse.sources.warehouse import Warehouse

EXPORTED_COLUMNS = {
    table: [name for name in table.columns if name != "action"]
    for table in (*schemas.WAREHOUSE_TABLES, schemas.ACCEPTED_OFFERS)
}

COMPLETE_MARKER = "_COMPLETE"


def export(warehouse: Warehouse, export_dir: str, single_file: bool = False) -> str:
    """Export the five warehouse tables and the mart, and return the export folder's URI.

    The previous export stays in place until all tables are written. ``single_file`` writes each
    table in a single task, which is only suitable for small warehouses.
    """
    target = Folder(warehouse.spark, export_dir)
    pending = TemporaryFolder(warehouse.spark, target.uri, ".pending")
    table_names = [table.name for table in EXPORTED_COLUMNS]

    def write_table(table: Table) -> None:
        df = warehouse.read(table).select(*EXPORTED_COLUMNS[table])
        write_csv(df.coalesce(1) if single_file else df, f"{pending.uri}/{table.name}")

    try:
        concurrently(
            warehouse.spark,
            *(partial(write_table, table) for table in EXPORTED_COLUMNS),
        )
        backup = (
            target / f".replaced/{warehouse.run_ts:%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
        )
        for name in filter(target.holds, (COMPLETE_MARKER, *table_names)):
            backup.create()
            backup.move_in(target / name, name)
        for name in table_names:
            target.move_in(pending / name, name)
    finally:
        pending.remove()
    target.add_text(COMPLETE_MARKER, f"{warehouse.run_ts.isoformat()}\n")
    return target.uri


def read_export_records(spark: SparkSession, export: str) -> DataFrame:
    """Read an export's records as ``table_name``, ``file``, ``is_header`` and ``csv_text``.

    A table may also be a single file ``<table>.csv``, as a database would export it.
    """
    return read_records(spark, export, kind=_table_name_from_path()).selectExpr(
        "kind AS table_name",
        "substring_index(path, '/', -1) AS file",
        "is_header",
        "csv_text",
    )


def parse_table_rows(records: DataFrame, table: Table) -> DataFrame:
    """Parse one table's data records with ``parse_csv_records``, keeping the ``file`` column."""
    column_types = {name: table.columns[name] for name in EXPORTED_COLUMNS[table]}
    data_records = records.filter(
        (F.col("table_name") == table.name) & ~F.col("is_header")
    )
    return parse_csv_records(data_records, column_types, "file")


def count_exported_records(spark: SparkSession, export: str) -> DataFrame:
    """Count an export's ``records`` per ``table_name`` using the standard CSV reader.

    Each file is read by a single task, just as it was written by one.
    """
    names = [table.name for table in EXPORTED_COLUMNS]
    reader = spark.read.schema("first_field string").options(
        escape='"', **CSV_LISTING_OPTIONS
    )
    records = reader.csv(export, header=True, multiLine=True)
    file_counts = records.groupBy(F.col("_metadata.file_path").alias("path")).count()
    table_counts = (
        F.sum(F.when(_table_name_from_path() == name, F.col("count"))).alias(name)
        for name in names
    )
    return (
        file_counts.agg(*table_counts)
        .unpivot([], names, "table_name", "records")
        .fillna(0)
    )


def reconcile(warehouse: Warehouse, export: str) -> DataFrame:
    """Check that an export matches the warehouse by parsing the exported files.

    Each side is aggregated to a row count and a sum of row hashes, which avoids shuffling rows.

    Returns:
        Columns ``table_name``, ``table_rows``, ``exported_rows``, ``damaged_records`` (the number
        of corrupt exported rows), ``damaged_file`` (the first corrupt file), and ``identical``.
    """
    records = read_export_records(warehouse.spark, export)

    def reconcile_table(table: Table) -> DataFrame:
        columns = EXPORTED_COLUMNS[table]
        side = F.col("side")
        stored_df = warehouse.read(table).select(*columns, F.lit(1).alias("side"))
        exported_df = parse_table_rows(records, table).withColumn("side", F.lit(-1))
        # xxhash64 skips nulls, so hash each column's null indicator as well.
        row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20,0)")
        checksums_match = F.zeroifnull(F.sum(row_hash * side)) == 0
        return stored_df.unionByName(exported_df, allowMissingColumns=True).agg(
            F.lit(table.name).alias("table_name"),
            F.count_if(side == 1).alias("table_rows"),
            F.count_if(side == -1).alias("exported_rows"),
            F.count("damage").alias("damaged_records"),
            F.min(F.when(F.isnotnull("damage"), F.col("file"))).alias("damaged_file"),
            (checksums_match & (F.count("damage") == 0)).alias("identical"),
        )

    return union_all(map(reconcile_table, EXPORTED_COLUMNS))


def _table_name_from_path() -> Column:
    """Derive the table name from ``path``: the folder name for part files, else the file stem."""
    name = F.substring_index("path", "/", -1)
    folder = F.substring_index(F.substring_index("path", "/", -2), "/", 1)
    return F.when(name.startswith("part-"), folder).otherwise(
        F.substring_index(name, ".", 1)
    )
