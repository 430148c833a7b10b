"""Helpers for building small inputs and comparing results."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from intakehouse import schemas
from intakehouse.sources.tables import Table
from intakehouse.sources.warehouse import Warehouse

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(4,2)": pa.decimal128(4, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
}


def create_arrow_table(
    column_types: Mapping[str, str], rows: Iterable[Mapping]
) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in column_types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    column_types = dict(column.split() for column in ddl.split(", "))
    records = (dict(zip(column_types, row)) for row in rows)
    return spark.createDataFrame(create_arrow_table(column_types, records), ddl)


def create_table_df(spark: SparkSession, table: Table, *rows: Mapping) -> DataFrame:
    """Create a DataFrame with the table's full schema, filling omitted columns with null."""
    return spark.createDataFrame(create_arrow_table(table.columns, rows), table.ddl)


def format_csv_record(fields: Iterable[str | None]) -> str:
    """Format the fields as one CSV record, quoting them where required."""

    def format_field(value: str | None) -> str:
        if value is None:
            return ""
        return (
            '"' + value.replace('"', '""') + '"'
            if re.search(r'\A\Z|[,"\r\n]', value)
            else value
        )

    return ",".join(map(format_field, fields))


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse at the state currently visible to readers and new runs."""
    return Warehouse(warehouse.spark, warehouse.root.uri)


def collect_table_rows(warehouse: Warehouse, *tables: Table) -> dict[str, Counter]:
    """Collect rows from the given tables (default: all core tables), excluding audit columns."""
    return {
        table.name: to_multiset(
            warehouse.read(table).drop("load_ts", "reject_ts", "action")
        )
        for table in tables or schemas.CORE_TABLES
    }


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to nine decimal places."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.toArrow()
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    return re.split(r"^\+- == Initial Plan ==", plan.getvalue(), flags=re.MULTILINE)[0]
