"""Table definitions. Schemas are never inferred, so strings such as ``0412`` stay strings."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def timestamp(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, independent of the session and system time zones."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def ddl(columns: Mapping[str, str]) -> str:
    """Format column names and SQL types as a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, columns and constraints.

    Attributes:
        layer: The warehouse layer that the table belongs to.
        name: The table name, unique within the warehouse.
        columns: SQL type by column name, in table order.
        key: The primary key columns.
        not_null: Columns that must not be null.
        parents: Tables referenced by foreign keys, which use the parent's key column names.
        stamp: An audit column that defaults to the run timestamp if missing from the input.
        natural_key: Columns whose combination must be unique, in addition to the primary key.
        surrogate: The surrogate key column, assigned in insertion order.
        bucket_key: The column that incremental jobs use to hash-partition the table.
        live_flag: A boolean column that is false for rows that can never change again.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    parents: tuple["Table", ...] = ()
    stamp: str | None = None
    natural_key: tuple[str, ...] = ()
    surrogate: str | None = None
    bucket_key: str | None = None
    live_flag: str | None = None

    @property
    def ddl(self) -> str:
        """The table's schema as a DDL string."""
        return ddl(self.columns)

    def scan(self, spark: SparkSession, *paths: str) -> DataFrame:
        """Read Parquet data with this table's schema. The result is empty if no path is given."""
        if not paths:
            return spark.range(0).limit(0).selectExpr(*self._casts("NULL"))
        return spark.read.schema(self.ddl).parquet(*paths)

    def conform(self, df: DataFrame, run_ts: datetime) -> DataFrame:
        """Select, order and cast columns to match this table's schema."""
        if self.stamp and self.stamp not in df.columns:
            df = df.withColumn(self.stamp, timestamp(run_ts))
        return df.selectExpr(*self._casts("`{name}`"))

    def _casts(self, template: str) -> list[str]:
        return [
            f"CAST({template.format(name=name)} AS {sql_type}) AS `{name}`"
            for name, sql_type in self.columns.items()
        ]


# A function that reads a table, such as ``Warehouse.read``.
Reader = Callable[[Table], DataFrame]
