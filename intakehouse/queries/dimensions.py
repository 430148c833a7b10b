"""Entry points for maintaining, rebuilding and auditing the dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakehouse import schemas
from intakehouse.functions.comparing import ascending, descending
from intakehouse.jobs import repairs, transforms
from intakehouse.operators import versions
from intakehouse.operators.ranking import first_per_key
from intakehouse.operators.surrogate_keys import assign_surrogate_key
from intakehouse.plans.feeds import APPLICANT_VERSIONS, QUALIFICATIONS
from intakehouse.plans.history import course_terms, pending_changes
from intakehouse.plans.qualifications import applicants_after_merge, flag_orphans
from intakehouse.queries import inputs
from intakehouse.sources.scratch import materialize
from intakehouse.sources.tables import timestamp
from intakehouse.sources.warehouse import Warehouse

EVENT_TYPE_VERSIONS = versions.Scd2Spec(("user_id",), ("event_type",), changed_on="day")


def _known_applicants(warehouse: Warehouse) -> DataFrame:
    return applicants_after_merge(
        warehouse.read(schemas.DIM_APPLICANT), warehouse.read(schemas.RAW_APPLICANTS)
    )


def _route_qualifications(warehouse: Warehouse) -> DataFrame:
    candidates_df = transforms.candidates(warehouse, QUALIFICATIONS)
    return materialize(flag_orphans(candidates_df, _known_applicants(warehouse)))


def upsert_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw course log into the stored dimension and return the dimension."""
    warehouse = inputs.run_on_copy(spark, data_dir, transforms.upsert_courses)
    return warehouse.read(schemas.DIM_COURSE).drop("load_ts")


def merge_applicant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw applicant log into the stored SCD2 dimension and return all versions."""
    warehouse = inputs.run_on_copy(spark, data_dir, transforms.merge_applicants)
    return (
        warehouse.read(schemas.DIM_APPLICANT).drop("load_ts").fillna("kept", ["action"])
    )


def upsert_qualifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert qualifications for existing or staged applicants and return the dimension."""
    warehouse = inputs.create_working_copy(spark, data_dir)
    transforms.upsert_qualifications(warehouse, _route_qualifications(warehouse))
    warehouse.publish()
    return warehouse.read(schemas.DIM_QUALIFICATION).drop("load_ts")


def quarantine_orphan_qualifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine qualifications with no matching applicant and return the full reject table."""
    warehouse = inputs.create_working_copy(spark, data_dir)
    transforms.quarantine_orphans(warehouse, _route_qualifications(warehouse))
    warehouse.publish()
    is_new = F.col("reject_ts").eqNullSafe(timestamp(warehouse.run_ts))
    rejects_df = warehouse.read(schemas.REJECT_QUALIFICATIONS)
    return rejects_df.withColumn("is_new", is_new).drop("reject_ts")


def reprocess_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw qualification log, retry the stored rejects, and return their outcomes."""
    warehouse = inputs.create_working_copy(spark, data_dir)
    transforms.upsert_qualifications(warehouse, _route_qualifications(warehouse))
    outcomes_df = repairs.recover_rejects(warehouse, _known_applicants(warehouse))
    warehouse.publish()
    return outcomes_df


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the next surrogate keys to new qualification IDs and return all IDs with their keys."""
    natural_key = "qualification_id"
    surrogate_key = "qualification_sk"
    stored_df = inputs.read(spark, data_dir, schemas.DIM_QUALIFICATION).select(
        natural_key, surrogate_key
    )
    staged_df = QUALIFICATIONS.stage(inputs.read(spark, data_dir, QUALIFICATIONS.log))
    new_ids_df = (
        staged_df.select(natural_key).distinct().join(stored_df, natural_key, "anti")
    )
    keyed_df = assign_surrogate_key(new_ids_df, surrogate_key, [natural_key], stored_df)
    return stored_df.withColumn("is_new", F.lit(False)).union(
        keyed_df.withColumn("is_new", F.lit(True))
    )


def applicant_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column-level changes that the next applicant merge would make."""
    dimension_df = inputs.read(spark, data_dir, schemas.DIM_APPLICANT)
    return pending_changes(
        dimension_df, inputs.read(spark, data_dir, schemas.RAW_APPLICANTS)
    )


def replay_applicant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild applicant history from the raw log in load order and return all versions."""
    warehouse = inputs.run_on_copy(spark, data_dir, repairs.replay_applicants)
    return warehouse.read(repairs.REPLAYED_APPLICANTS).drop("applicant_sk")


def backfill_applicant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild applicant history from the raw log in change-date order and return all versions."""
    warehouse = inputs.run_on_copy(spark, data_dir, repairs.backfill_applicants)
    return warehouse.read(repairs.BACKFILLED_APPLICANTS).drop("applicant_sk")


def audit_version_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps and redundant versions in the stored applicant history."""
    dimension_df = inputs.read(spark, data_dir, schemas.DIM_APPLICANT)
    return versions.find_timeline_issues(dimension_df, APPLICANT_VERSIONS)


def mend_applicant_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair gaps and overlaps in the stored applicant history and return all versions."""
    warehouse = inputs.run_on_copy(spark, data_dir, repairs.mend_applicant_timeline)
    return warehouse.read(schemas.DIM_APPLICANT).drop("load_ts")


def course_terms_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each course's cutoff, subsidy and status across loads."""
    return course_terms(inputs.read(spark, data_dir, schemas.RAW_COURSES))


def event_type_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD2 history for the events dataset from each user's last event type per day."""
    events_df = spark.read.parquet(f"{data_dir}/events.parquet").dropna(
        subset=["user_id", "ts"]
    )
    daily_latest_df = first_per_key(
        events_df.withColumn("day", F.col("ts").cast("date")),
        ["user_id", "day"],
        descending("ts", "event_id") + ascending("event_type"),
    )
    history_df = versions.build_history(
        daily_latest_df, EVENT_TYPE_VERSIONS, step="day"
    )
    return history_df.select(
        "user_id", "valid_from", "valid_to", "event_type", "is_current"
    )
