"""SCD2 history for applicants and courses, built from the raw logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakehouse.operators.ranking import first_per_key
from intakehouse.operators.versions import Scd2Spec, build_history, column_changes
from intakehouse.plans.feeds import APPLICANT_VERSIONS, APPLICANTS, COURSES

# Course rows have no change date, so the load timestamp is used as the effective time.
COURSE_TERMS = Scd2Spec(
    keys=("course_code",),
    tracked=("atar_cutoff", "csp_available", "is_active"),
    changed_on="load_ts",
)


def latest_applicants_per_step(staged_df: DataFrame, step: str) -> DataFrame:
    """Return the latest staged row for each applicant and value of the ``step`` column."""
    return first_per_key(staged_df, ["applicant_id", step], APPLICANTS.precedence)


def replay_history(raw: DataFrame) -> DataFrame:
    """Build applicant history in load order, as if a merge had run after every load.

    Only the latest change within each load is kept, and late-arriving rows are ignored.
    """
    deduped_df = latest_applicants_per_step(APPLICANTS.stage(raw), "load_ts")
    history_df = build_history(deduped_df, APPLICANT_VERSIONS, "load_ts")
    return history_df.withColumn("opened_at", F.col("load_ts"))


def backfill_history(raw: DataFrame) -> DataFrame:
    """Build applicant history in change-date order, including late-arriving rows."""
    deduped_df = latest_applicants_per_step(APPLICANTS.stage(raw), "updated_date")
    return build_history(deduped_df, APPLICANT_VERSIONS, "updated_date")


def pending_changes(dimension: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the column-level changes that merging the raw log would make to the dimension."""
    return column_changes(dimension, APPLICANTS.candidates(raw), APPLICANT_VERSIONS)


def course_terms(raw: DataFrame) -> DataFrame:
    """Build each course's cutoff, subsidy and status history, which the dimension does not keep."""
    deduped_df = first_per_key(
        COURSES.stage(raw), ["course_code", "load_ts"], COURSES.precedence
    )
    return build_history(deduped_df, COURSE_TERMS, "load_ts").select(
        "course_code",
        "version_no",
        *COURSE_TERMS.tracked,
        "valid_from",
        "valid_to",
        "is_current"
    )
