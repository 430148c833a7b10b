"""Cleaning rules and deduplication order for the four source feeds."""

from functools import partial

from pyspark.sql import functions as F

from intakehouse import schemas
from intakehouse.functions.cleaning import (
    blank_to_null,
    decode_flag,
    placeholder_to_null,
    title_case,
)
from intakehouse.functions.comparing import ascending, descending
from intakehouse.functions.parsing import BIGINT, INT, ISO_DATE, decimal
from intakehouse.operators.staging import Feed, Field
from intakehouse.operators.versions import Scd2Spec

# Placeholder strings that source systems use for missing scores and outcomes.
SCORE_PLACEHOLDERS = ("NULL", "NIL", "N/A")
OUTCOME_PLACEHOLDERS = ("NULL",)

_clean_score = partial(placeholder_to_null, placeholders=SCORE_PLACEHOLDERS)
_clean_outcome = partial(placeholder_to_null, placeholders=OUTCOME_PLACEHOLDERS)
_decode_yes_no = partial(decode_flag, true="Y", false="N")

APPLICANT_VERSIONS = Scd2Spec(
    keys=("applicant_id",),
    tracked=(
        "first_name",
        "last_name",
        "date_of_birth",
        "email",
        "phone",
        "state",
        "postcode",
    ),
    changed_on="updated_date",
    surrogate="applicant_sk",
)

# Each precedence ends with the remaining columns as tie-breakers, so deduplication is deterministic.
APPLICANTS = Feed(
    "applicants",
    schemas.RAW_APPLICANTS,
    fields=(
        Field("applicant_id", BIGINT, required=True),
        Field("first_name"),
        Field("last_name"),
        Field("date_of_birth", ISO_DATE),
        Field("email", clean=lambda col: F.lower(blank_to_null(col))),
        Field("phone"),
        Field("state", clean=lambda col: F.upper(blank_to_null(col))),
        Field("postcode"),
        Field("created_date", ISO_DATE),
        # Required because an undated change cannot be ordered in the SCD2 history.
        Field("updated_date", ISO_DATE, required=True),
    ),
    grain=("applicant_id",),
    precedence=descending("updated_date", "load_ts")
    + ascending(*APPLICANT_VERSIONS.tracked, "created_date", "source_file"),
)

COURSES = Feed(
    "courses",
    schemas.RAW_COURSES,
    fields=(
        Field("course_code", clean=F.trim),
        Field("course_name", clean=F.trim),
        Field("institution_code", clean=F.trim),
        Field("institution_name", clean=F.trim),
        Field("campus", clean=F.trim),
        Field("study_mode", clean=lambda col: title_case(F.trim(col))),
        Field("duration_years", INT),
        Field("atar_cutoff", decimal(5, 2)),
        Field("csp_available", clean=_decode_yes_no),
        Field(
            "active_flag",
            clean=partial(decode_flag, true="1", false="0"),
            rename="is_active",
        ),
    ),
    grain=("course_code",),
    precedence=descending("load_ts")
    + ascending(*schemas.COURSE_COLUMNS, "source_file"),
)

QUALIFICATIONS = Feed(
    "qualifications",
    schemas.RAW_QUALIFICATIONS,
    fields=(
        Field("qualification_id", clean=F.trim),
        Field("applicant_id", BIGINT),
        Field("qualification_type"),
        Field("institution_name"),
        Field("year_completed", INT),
        Field("gpa", decimal(4, 2), _clean_score),
        Field("atar_score", decimal(5, 2), _clean_score),
        Field("verified", clean=_decode_yes_no),
    ),
    grain=("qualification_id",),
    precedence=descending("load_ts")
    + ascending(*schemas.QUALIFICATION_COLUMNS, "source_file"),
)

PREFERENCES = Feed(
    "preferences",
    schemas.RAW_PREFERENCES,
    fields=(
        Field("preference_id", clean=lambda col: col),
        # Trim only, so a blank numeric value fails to parse instead of becoming null.
        Field("applicant_id", BIGINT, F.trim),
        Field("course_code", clean=F.trim),
        Field("preference_order", INT, F.trim),
        Field("application_year", INT, F.trim),
        # Downstream consumers expect the literal string "NULL" to be preserved in this column.
        Field("offer_status"),
        Field("offer_date", ISO_DATE, _clean_outcome),
        Field("response", clean=_clean_outcome),
        Field("response_date", ISO_DATE, _clean_outcome),
    ),
    grain=schemas.FACT_PREFERENCE.key,
    precedence=ascending("preference_id")
    + descending("load_ts")
    + ascending(*schemas.CHOICE_AND_OUTCOME_COLUMNS, "source_file"),
)

FEEDS = (APPLICANTS, COURSES, QUALIFICATIONS, PREFERENCES)
