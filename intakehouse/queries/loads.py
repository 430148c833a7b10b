"""Entry points for loading CSV extracts into a warehouse and exporting it to CSV."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakehouse import schemas
from intakehouse.jobs import exports, landing, quality, transforms
from intakehouse.jobs.loads import RUN_LOG, load
from intakehouse.operators.joins import lookup, union_all
from intakehouse.operators.staging import Feed
from intakehouse.plans.feeds import FEEDS
from intakehouse.queries import inputs
from intakehouse.session import concurrently
from intakehouse.sources.scratch import create_scratch_folder
from intakehouse.sources.warehouse import Warehouse

# Timestamp of the stored warehouse's last run, used as the mart's load timestamp.
STORED_RUN_TS = datetime(2023, 6, 30, 3, 15, 0, 250_000)


def land_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the extracts in new raw logs and return their rows with positional column names."""
    warehouse = Warehouse(spark, create_scratch_folder(spark).uri)
    landing.land_new_files(warehouse, inputs.extracts(spark, data_dir))
    warehouse.publish()

    max_fields = max(len(feed.fields) for feed in FEEDS)

    def select_positional_fields(feed: Feed) -> DataFrame:
        padded_fields = feed.sources + ["CAST(NULL AS string)"] * (
            max_fields - len(feed.fields)
        )
        field_exprs = (
            f"{field} AS field_{i}" for i, field in enumerate(padded_fields, start=1)
        )
        entity_expr = f"'{feed.entity}' AS entity"
        return warehouse.read(feed.log).selectExpr(
            entity_expr, "source_file", "load_ts", *field_exprs
        )

    return union_all(map(select_positional_fields, FEEDS))


def append_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the extracts to the existing raw logs and return row counts per source file."""
    warehouse = inputs.create_working_copy(spark, data_dir)
    files_df = landing.land_new_files(warehouse, inputs.extracts(spark, data_dir))
    warehouse.publish()
    rows_added = F.when(F.col("status") == "landed", F.col("row_count")).otherwise(0)
    return lookup(
        landing.summarize_logged_files(warehouse), files_df, landing.FILE_KEY
    ).select(
        *landing.FILE_KEY, "row_count", rows_added.alias("rows_added"), "null_key_rows"
    )


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the first batch of extracts and return its mart."""
    records_df = inputs.extracts(spark, data_dir)
    first_batch_df = records_df.filter(
        F.col("load_ts") == records_df.agg(F.min("load_ts")).scalar()
    )
    return (
        load(first_batch_df, create_scratch_folder(spark).uri)
        .read(schemas.ACCEPTED_OFFERS)
        .drop("load_ts")
    )


def update_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each batch in a separate run and return the mart with version counts per applicant."""
    records_df = inputs.extracts(spark, data_dir)
    warehouse = load(
        records_df, create_scratch_folder(spark).uri, run_per_delivery=True
    )
    version_stats_df = (
        warehouse.read(schemas.DIM_APPLICANT)
        .groupBy("applicant_id")
        .agg(F.count("*").alias("versions"), F.max("valid_from").alias("valid_from"))
    )
    return (
        warehouse.read(schemas.ACCEPTED_OFFERS)
        .drop("load_ts")
        .join(version_stats_df, "applicant_id")
    )


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the last batch before the fact table is written, resume it, and return the run log."""
    records_df = inputs.extracts(spark, data_dir)
    root_uri = create_scratch_folder(spark).uri
    prior_batches_df = records_df.filter(
        F.col("load_ts") < records_df.agg(F.max("load_ts")).scalar()
    )
    load(prior_batches_df, root_uri, run_per_delivery=True)
    load(records_df, root_uri, stop_after="dimensions")
    return load(records_df, root_uri).read(RUN_LOG).drop("run_ts")


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored warehouse from the raw logs and return its mart."""
    warehouse = inputs.run_on_copy(spark, data_dir, transforms.refresh)
    return warehouse.read(schemas.ACCEPTED_OFFERS).drop("load_ts")


def _export_stored_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, str]:
    warehouse = Warehouse(
        spark, inputs.create_working_copy(spark, data_dir).root.uri, STORED_RUN_TS
    )
    transforms.rebuild_mart(warehouse)
    warehouse.publish()
    return warehouse, exports.export(warehouse, create_scratch_folder(spark).uri)


def export_warehouse_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored warehouse and its mart to CSV and return the exported records."""
    _, export_uri = _export_stored_warehouse(spark, data_dir)
    records_df = exports.read_export_records(spark, export_uri)
    return records_df.filter("NOT is_header").select("table_name", "csv_text")


def reconcile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored warehouse and its mart, then reconcile each table with its CSV files."""
    return exports.reconcile(*_export_stored_warehouse(spark, data_dir))


def extracts_to_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, validate and export, then return the check results and exported record counts."""
    warehouse = load(inputs.extracts(spark, data_dir), create_scratch_folder(spark).uri)
    report_df, export_uri = concurrently(
        spark,
        lambda: quality.run_checks(warehouse),
        lambda: exports.export(warehouse, create_scratch_folder(spark).uri),
    )
    warehouse.publish()

    export_counts_df = exports.count_exported_records(spark, export_uri).selectExpr(
        "'export' AS kind",
        "table_name AS name",
        "records AS amount",
        "'WRITTEN' AS status",
    )
    return export_counts_df.union(
        report_df.select(F.lit("check"), "check_name", "violations", "status")
    )
