"""Data directory layout, with helpers to read its tables and create working copies."""

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from intakehouse import schemas
from intakehouse.jobs.landing import EXTRACT_ARCHIVE, normalize_archive_records
from intakehouse.jobs.transforms import Transform
from intakehouse.plans.star import Star
from intakehouse.sources.files import Folder
from intakehouse.sources.scratch import create_scratch_folder, scratch_scope
from intakehouse.sources.tables import Table
from intakehouse.sources.warehouse import Warehouse

# File names of the existing warehouse tables in a data directory. Others use their table name.
STORED_TABLE_NAMES = {
    schemas.DIM_APPLICANT: "stored_applicants",
    schemas.DIM_COURSE: "stored_courses",
    schemas.DIM_QUALIFICATION: "stored_qualifications",
    schemas.FACT_PREFERENCE: "stored_preferences",
    schemas.REJECT_QUALIFICATIONS: "stored_rejects",
}


def get_table_path(data_dir: str, table: Table) -> str:
    """Return a table's Parquet path in the data directory."""
    return f"{data_dir}/{STORED_TABLE_NAMES.get(table, table.name)}.parquet"


def read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from the data directory."""
    return table.scan(spark, get_table_path(data_dir, table))


def extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and normalize the archived CSV extract records in the data directory."""
    return normalize_archive_records(read(spark, data_dir, EXTRACT_ARCHIVE))


def read_stored_star(spark: SparkSession, data_dir: str) -> Star:
    """Return a ``Star`` backed by the data directory's dimension and fact tables."""
    return Star(cache(partial(read, spark, data_dir)))


def attach_all(warehouse: Warehouse, data_dir: str) -> None:
    """Attach the data directory's raw logs and stored tables to a warehouse without copying them.

    Tables missing from the directory start empty.
    """
    existing_paths = {
        f"{data_dir}/{name}" for name in Folder(warehouse.spark, data_dir).names()
    }
    tables = (*schemas.RAW_LOGS, *schemas.WAREHOUSE_TABLES)
    existing_tables = [
        table for table in tables if get_table_path(data_dir, table) in existing_paths
    ]
    if not existing_tables:
        raise FileNotFoundError(f"{data_dir} holds no raw log or stored table")
    for table in existing_tables:
        warehouse.attach(table, get_table_path(data_dir, table))


def create_working_copy(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with the data directory's tables as its first release."""
    warehouse = Warehouse(spark, create_scratch_folder(spark).uri)
    attach_all(warehouse, data_dir)
    warehouse.publish()
    return warehouse


def run_on_copy(spark: SparkSession, data_dir: str, *jobs: Transform) -> Warehouse:
    """Run the jobs sequentially on a working copy and publish their output."""
    warehouse = create_working_copy(spark, data_dir)
    with scratch_scope():
        for job in jobs:
            job(warehouse)
    warehouse.publish()
    return warehouse
