"""Replay a data directory through the streaming jobs in batches, restarting before each batch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intakehouse import schemas
from intakehouse.jobs.landing import (
    EXTRACT_ARCHIVE,
    FILE_KEY,
    MANIFEST,
    summarize_logged_files,
)
from intakehouse.operators.joins import lookup
from intakehouse.queries import inputs
from intakehouse.queries.facts import keyed_facts, with_fresh_dimensions
from intakehouse.sources.scratch import create_scratch_folder
from intakehouse.sources.tables import Table
from intakehouse.sources.warehouse import Warehouse
from intakehouse.streaming import dimensions, landing, mart, preferences
from intakehouse.streaming.replay import (
    StreamingJob,
    assign_batches_by_key,
    assign_batches_by_load_order,
    replay,
)


def _replay(
    spark: SparkSession,
    data_dir: str,
    job: StreamingJob,
    *tables: Table,
    batch: Column | None = None,
    into: Warehouse | None = None,
) -> Warehouse:
    source_dfs = {table: inputs.read(spark, data_dir, table) for table in tables}
    root = into.root if into else create_scratch_folder(spark)
    return replay(
        spark,
        job,
        source_dfs,
        assign_batches_by_key() if batch is None else batch,
        root.uri,
    )


def stream_extract_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream extracts into the logs and return the manifest with each file's landed row count."""
    job = landing.watch_archived_extracts
    batch_by_file = assign_batches_by_key(*FILE_KEY)
    warehouse = _replay(spark, data_dir, job, EXTRACT_ARCHIVE, batch=batch_by_file)
    return lookup(
        warehouse.read(MANIFEST), summarize_logged_files(warehouse), FILE_KEY
    ).select(
        *FILE_KEY,
        "records",
        "status",
        F.coalesce("row_count", F.lit(0)).alias("rows_landed"),
    )


def stream_applicant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the applicant history as loads arrive, and return all versions."""
    job = dimensions.maintain_applicant_history
    raw_log = schemas.RAW_APPLICANTS
    batch_by_load = assign_batches_by_load_order(inputs.read(spark, data_dir, raw_log))
    warehouse = _replay(spark, data_dir, job, raw_log, batch=batch_by_load)
    return warehouse.read(dimensions.STREAMED_APPLICANTS).drop(
        "applicant_sk", "newest_date"
    )


def stream_qualification_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer qualifications until their applicant arrives, and return each with its status."""
    raw_logs = (schemas.RAW_QUALIFICATIONS, schemas.RAW_APPLICANTS)
    warehouse = _replay(spark, data_dir, dimensions.route_qualifications, *raw_logs)
    return warehouse.read(dimensions.ROUTED_QUALIFICATIONS).drop(
        *schemas.LINEAGE_COLUMNS
    )


def stream_preference_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the fact table from streamed preferences and refreshed dimensions."""
    warehouse = with_fresh_dimensions(spark, data_dir)
    warehouse.drop(schemas.FACT_PREFERENCE)
    warehouse.publish()
    job = preferences.maintain_fact
    raw_log = schemas.RAW_PREFERENCES
    return keyed_facts(_replay(spark, data_dir, job, raw_log, into=warehouse))


def stream_accepted_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the mart from streams of all four logs, and return it."""
    warehouse = _replay(spark, data_dir, mart.maintain_mart, *schemas.RAW_LOGS)
    return warehouse.read(schemas.ACCEPTED_OFFERS).drop("load_ts")


def stream_quality_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run quality checks on streamed preferences and return the log of violations per load."""
    job = preferences.log_preference_quality
    raw_log = schemas.RAW_PREFERENCES
    warehouse = _replay(
        spark, data_dir, job, raw_log, into=inputs.create_working_copy(spark, data_dir)
    )
    return warehouse.read(preferences.PREFERENCE_QUALITY_LOG)


def stream_weekly_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed offers and return the counts per course and week."""
    warehouse = _replay(
        spark, data_dir, preferences.count_weekly_offers, schemas.RAW_PREFERENCES
    )
    return warehouse.read(preferences.WEEKLY_OFFERS)
