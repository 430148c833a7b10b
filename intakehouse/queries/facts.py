"""Entry points for building, incrementally loading and repairing the fact table and the mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakehouse import schemas
from intakehouse.jobs import increments, late_files, repairs, transforms
from intakehouse.operators.joins import lookup
from intakehouse.plans import fact, mart
from intakehouse.plans.feeds import PREFERENCES
from intakehouse.plans.star import Star
from intakehouse.queries import inputs
from intakehouse.sources.tables import timestamp
from intakehouse.sources.warehouse import Warehouse


def with_fresh_dimensions(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a working copy and refresh its applicant and course dimensions from the raw logs."""
    warehouse = inputs.create_working_copy(spark, data_dir)
    transforms.run_concurrently(
        warehouse, transforms.merge_applicants, transforms.upsert_courses
    )
    warehouse.publish()
    return warehouse


def keyed_facts(warehouse: Warehouse) -> DataFrame:
    """Return the fact rows with their surrogate keys and applicant version start date."""
    facts_df = fact.with_version_start(Star(warehouse.read))
    return facts_df.select(
        *schemas.PREFERENCE_COLUMNS, "applicant_sk", "course_sk", "version_from"
    )


def rebuild_preference_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh applicants and courses, rebuild the fact table from the raw log, and return it."""
    warehouse = with_fresh_dimensions(spark, data_dir)
    transforms.rebuild_fact(warehouse)
    transforms.verify(
        warehouse, [schemas.FACT_PREFERENCE, *schemas.FACT_PREFERENCE.parents]
    )
    warehouse.publish()
    return keyed_facts(warehouse)


def incremental_preference_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new loads into the stored fact table in two incremental batches and return it.

    Each batch starts from the published release only. ``origin`` identifies each row's source.
    """
    warehouse = with_fresh_dimensions(spark, data_dir)
    is_new = F.lit(True)
    if watermark := increments.get_fact_watermark(warehouse):
        is_new = F.col("load_ts") > timestamp(watermark)
    new_loads_df = warehouse.read(schemas.RAW_PREFERENCES).filter(is_new)
    min_ts, max_ts = new_loads_df.agg(F.min("load_ts"), F.max("load_ts")).first()
    midpoint_ts = min_ts + (max_ts - min_ts) / 2 if min_ts else None

    for cutoff_ts in (midpoint_ts, max_ts):
        warehouse = Warehouse(spark, warehouse.root.uri)
        increments.merge_new_preferences(warehouse, cutoff_ts)
        warehouse.publish()
    origin = F.when(is_new, "log").otherwise("stored").alias("origin")
    return warehouse.read(schemas.FACT_PREFERENCE).select(
        *schemas.PREFERENCE_COLUMNS, origin
    )


def late_preference_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw log's source files into the stored fact table in arrival order and return it.

    Each row includes its source file and the file's arrival time; ``origin`` marks late arrivals.
    """
    warehouse = with_fresh_dimensions(spark, data_dir)
    raw_df = warehouse.read(schemas.RAW_PREFERENCES)
    arrivals_df = late_files.get_file_arrivals(
        raw_df, inputs.read(spark, data_dir, late_files.ARRIVAL_NOTIFICATIONS)
    )
    for cutoff_ts in late_files.get_replay_times(arrivals_df):
        warehouse = Warehouse(spark, warehouse.root.uri)
        late_files.merge_arrived_files(warehouse, arrivals_df, cutoff_ts)
        warehouse.publish()

    merged_files = late_files.MERGED_FILES
    source_df = lookup(
        PREFERENCES.candidates(raw_df),
        warehouse.read(merged_files),
        merged_files.key,
        "inner",
    )
    facts_df = lookup(
        warehouse.read(schemas.FACT_PREFERENCE),
        source_df,
        [*schemas.PREFERENCE_COLUMNS, "load_ts"],
    )
    origin = (
        F.when(F.col("is_late"), "late")
        .when(~F.col("is_late"), "on_time")
        .otherwise("stored")
    )
    return facts_df.select(
        *schemas.PREFERENCE_COLUMNS, "source_file", origin.alias("origin"), "arrived_ts"
    )


def rekey_stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap fact foreign keys to current dimension rows and return the action taken per row."""
    warehouse = inputs.create_working_copy(spark, data_dir)
    facts_df = repairs.rekey_fact(warehouse)
    warehouse.publish()
    return facts_df.select(
        "preference_id",
        "old_applicant_sk",
        "applicant_sk",
        "old_course_sk",
        "course_sk",
        "action",
    )


def facts_as_of_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each dated offer to the applicant version valid as of its offer date."""
    return fact.offers_as_of(inputs.read_stored_star(spark, data_dir))


def accepted_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the accepted-offers mart from the stored warehouse and return it."""
    warehouse = inputs.run_on_copy(spark, data_dir, transforms.rebuild_mart)
    return warehouse.read(schemas.ACCEPTED_OFFERS).drop("load_ts")


def rank_qualifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each applicant's qualifications by level and recency, and add their best score."""
    return mart.ranked_qualifications(inputs.read_stored_star(spark, data_dir))


def mart_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored warehouse incrementally and return the deleted and inserted mart rows."""
    warehouse = inputs.run_on_copy(spark, data_dir, increments.refresh_incrementally)
    return warehouse.read(increments.MART_CHANGES).drop("run_ts")
