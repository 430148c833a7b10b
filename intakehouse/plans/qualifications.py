"""Orphan detection and reject reprocessing for qualifications."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakehouse import schemas
from intakehouse.functions.comparing import ascending, descending
from intakehouse.operators.joins import lookup
from intakehouse.operators.staging import STAGED, Field
from intakehouse.plans.feeds import APPLICANTS, QUALIFICATIONS

ORPHAN_REASON = "orphan_applicant_id"

# Rejects store staged values as strings, so the ID is already clean and the flag is "true"/"false".
_REJECT_FIELDS = {
    "qualification_id": Field("qualification_id", clean=lambda col: col),
    "verified": Field(
        "verified",
        clean=lambda col: F.when(col == "true", True).when(col == "false", False),
    ),
}
_REJECTS = replace(
    QUALIFICATIONS,
    log=schemas.REJECT_QUALIFICATIONS,
    fields=tuple(
        _REJECT_FIELDS.get(field.source, field) for field in QUALIFICATIONS.fields
    ),
    precedence=ascending("is_undated")
    + descending("reject_ts")
    + ascending(*schemas.QUALIFICATION_COLUMNS),
)


def applicants_after_merge(
    dimension_df: DataFrame, raw_applicants_df: DataFrame
) -> DataFrame:
    """Return the applicant IDs that will have a current version after the raw log is merged.

    The merge need not run: it gives every staged applicant a current version and never leaves a
    current applicant without one.
    """
    current_ids_df = dimension_df.filter("is_current").select("applicant_id")
    return current_ids_df.union(
        APPLICANTS.stage(raw_applicants_df).select("applicant_id")
    )


def flag_orphans(qualifications_df: DataFrame, applicants_df: DataFrame) -> DataFrame:
    """Add ``is_orphan``, true when the applicant ID is null or missing from ``applicants_df``."""
    known_ids_df = (
        applicants_df.select("applicant_id")
        .distinct()
        .withColumn("is_orphan", F.lit(False))
    )
    return lookup(qualifications_df, known_ids_df, ["applicant_id"]).fillna(
        True, ["is_orphan"]
    )


def retry_rejects(
    rejects_df: DataFrame, dimension_df: DataFrame, applicants_df: DataFrame
) -> DataFrame:
    """Re-parse the latest reject for each qualification ID and add its retry ``outcome``.

    The outcome is ``unreadable`` if parsing fails (all value columns are null), ``superseded`` if
    the ID is already in the dimension, ``recovered`` if its applicant now exists, else ``waiting``.
    """
    key, *value_columns = _REJECTS.names
    is_parsed = F.col("verdict") == STAGED
    rejects_df = rejects_df.dropna(subset=key).withColumn(
        "is_undated", F.isnull("reject_ts")
    )
    parsed_df = _REJECTS.parse(_REJECTS.winners(rejects_df)).withColumns(
        {name: F.when(is_parsed, F.col(name)) for name in value_columns}
    )
    loaded_ids_df = (
        dimension_df.select(key).distinct().withColumn("is_loaded", F.lit(True))
    )
    outcome = (
        F.when(~is_parsed, "unreadable")
        .when(F.col("is_loaded"), "superseded")
        .when(F.col("is_orphan"), "waiting")
        .otherwise("recovered")
    )
    flagged_df = flag_orphans(parsed_df.join(loaded_ids_df, key, "left"), applicants_df)
    return flagged_df.select(key, *value_columns, outcome.alias("outcome"))
