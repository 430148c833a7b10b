"""Queries that clean, deduplicate and audit the raw logs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakehouse import schemas
from intakehouse.jobs import gates, transforms
from intakehouse.operators.joins import union_all
from intakehouse.operators.staging import Feed
from intakehouse.plans import audits
from intakehouse.plans.feeds import APPLICANTS, COURSES, PREFERENCES, QUALIFICATIONS
from intakehouse.plans.qualifications import applicants_after_merge
from intakehouse.queries import inputs


def _stage(spark: SparkSession, data_dir: str, feed: Feed, strict: bool) -> DataFrame:
    staged = feed.stage(inputs.read(spark, data_dir, feed.log), strict)
    inputs.run_on_copy(
        spark, data_dir, partial(transforms.keep_unreadable_rows, feeds=[feed])
    )
    return staged


def stage_applicants(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return typed applicants. Quarantine malformed rows, or fail the load if ``strict``."""
    return _stage(spark, data_dir, APPLICANTS, strict)


def stage_courses(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return typed courses. Quarantine malformed rows, or fail the load if ``strict``."""
    return _stage(spark, data_dir, COURSES, strict)


def stage_qualifications(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return typed qualifications. Quarantine malformed rows, or fail the load if ``strict``."""
    return _stage(spark, data_dir, QUALIFICATIONS, strict)


def stage_preferences(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return typed preferences. Quarantine malformed rows, or fail the load if ``strict``."""
    return _stage(spark, data_dir, PREFERENCES, strict)


def set_aside_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reason and fields of each quarantined row in all logs, for reporting upstream."""
    warehouse = inputs.run_on_copy(spark, data_dir, transforms.keep_unreadable_rows)
    return warehouse.read(transforms.QUARANTINED_ROWS).withColumn(
        "fields", F.to_json("fields")
    )


def latest_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row in the log for each applicant."""
    return APPLICANTS.candidates(inputs.read(spark, data_dir, APPLICANTS.log))


def dedup_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate preferences by applicant, course and year, keeping the lowest ID's latest row."""
    return PREFERENCES.candidates(inputs.read(spark, data_dir, PREFERENCES.log))


def strict_cast_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage only the loads before the first malformed value, and return a per-file report."""
    warehouse = inputs.create_working_copy(spark, data_dir)
    file_report = gates.stage_readable_loads(warehouse)
    warehouse.publish()
    return file_report


def reconcile_applicant_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load's applicant rows by outcome."""
    return audits.reconcile_applicant_loads(
        inputs.read(spark, data_dir, APPLICANTS.log)
    )


def dropped_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw preferences a refresh would exclude from the fact table, with the reason."""
    read_table = partial(inputs.read, spark, data_dir)
    applicants = applicants_after_merge(
        read_table(schemas.DIM_APPLICANT), read_table(APPLICANTS.log)
    )
    courses = union_all(
        [read_table(schemas.DIM_COURSE), COURSES.stage(read_table(COURSES.log))],
        fill_missing=True,
    )
    return audits.dropped_preferences(read_table(PREFERENCES.log), applicants, courses)


def repeated_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate source keys, distinguishing harmless duplicates from conflicting records."""
    return audits.find_duplicate_keys(partial(inputs.read, spark, data_dir))


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column for nulls, blanks, placeholders, padding and distinct values."""
    return audits.profile_raw_logs(partial(inputs.read, spark, data_dir))


def load_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source column's missing-value rate per load, flagging sudden changes."""
    return audits.detect_load_drift(partial(inputs.read, spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed join key values that account for a disproportionate share of a raw log."""
    return audits.hot_keys(partial(inputs.read, spark, data_dir))
