"""Entry points for restoring a warehouse from exports and enforcing data retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakehouse import schemas
from intakehouse.jobs import purges, restores, transforms
from intakehouse.operators.joins import union_all
from intakehouse.queries import inputs
from intakehouse.sources.scratch import create_scratch_folder, scratch_scope
from intakehouse.sources.warehouse import Warehouse

# Retention cutoff: applicants who applied for this year or later are retained.
FIRST_RETAINED_YEAR = 2022


def _restore_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse(spark, create_scratch_folder(spark).uri)
    restores.recover(warehouse, inputs.read(spark, data_dir, restores.EXPORT_ARCHIVE))
    warehouse.publish()
    return warehouse


def restore_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a warehouse from the latest valid archived export and return its mart."""
    return (
        _restore_warehouse(spark, data_dir)
        .read(schemas.ACCEPTED_OFFERS)
        .drop("load_ts")
    )


def recover_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the latest valid export, then load the applicant log followed by the other three.

    Returns the mart after each of the two runs, with version and fact counts per applicant.
    """
    root_uri = _restore_warehouse(spark, data_dir).root.uri
    mart_dfs = []
    for run_no, raw_tables in enumerate(
        (schemas.RAW_LOGS[:1], schemas.RAW_LOGS[1:]), start=1
    ):
        warehouse = Warehouse(spark, root_uri)
        for table in raw_tables:
            warehouse.attach(table, inputs.get_table_path(data_dir, table))
        with scratch_scope():
            transforms.refresh(warehouse)
        warehouse.publish()
        mart_dfs.append(
            _mart_with_counts(warehouse).select(F.lit(run_no).alias("run_no"), "*")
        )
    return union_all(mart_dfs)


def _mart_with_counts(warehouse: Warehouse) -> DataFrame:
    mart_df = warehouse.read(schemas.ACCEPTED_OFFERS).drop("load_ts")
    tables_to_count = {
        "versions": schemas.DIM_APPLICANT,
        "facts": schemas.FACT_PREFERENCE,
    }
    for name, table in tables_to_count.items():
        counts_df = (
            warehouse.read(table).groupBy("applicant_id").agg(F.count("*").alias(name))
        )
        mart_df = mart_df.join(counts_df, "applicant_id", "left")
    return mart_df.fillna(0, list(tables_to_count))


def purge_lapsed_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the warehouse without applicants past retention and return per-table row counts."""
    source = inputs.create_working_copy(spark, data_dir)
    purged = purges.purge(source, create_scratch_folder(spark).uri, FIRST_RETAINED_YEAR)
    name_mapping = {
        table.name: name for table, name in inputs.STORED_TABLE_NAMES.items()
    }
    return purged.read(purges.PURGE_LOG).replace(name_mapping, subset="table_name")
