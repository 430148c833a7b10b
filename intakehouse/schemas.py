"""Schemas for the core tables of the admissions warehouse.

Extracts land as strings in four append-only logs. These feed three dimensions, a reject table and
the preference fact table, which in turn feed the mart. Job-specific tables are declared in the
job's module.
"""

from intakehouse.sources.tables import Table


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


# Column types for each entity, in the field order of its extract.
APPLICANT_COLUMNS = {
    "applicant_id": "bigint",
    **_string_columns("first_name", "last_name"),
    "date_of_birth": "date",
    **_string_columns("email", "phone", "state", "postcode"),
    "created_date": "date",
}
COURSE_COLUMNS = {
    **_string_columns(
        "course_code", "course_name", "institution_code", "institution_name"
    ),
    **_string_columns("campus", "study_mode"),
    "duration_years": "int",
    "atar_cutoff": "decimal(5,2)",
    "csp_available": "boolean",
    "is_active": "boolean",
}
QUALIFICATION_COLUMNS = {
    "qualification_id": "string",
    "applicant_id": "bigint",
    **_string_columns("qualification_type", "institution_name"),
    "year_completed": "int",
    "gpa": "decimal(4,2)",
    "atar_score": "decimal(5,2)",
    "verified": "boolean",
}
CHOICE_AND_OUTCOME_COLUMNS = {
    "preference_order": "int",
    "application_year": "int",
    "offer_status": "string",
    "offer_date": "date",
    "response": "string",
    "response_date": "date",
}
PREFERENCE_COLUMNS = {
    "preference_id": "string",
    "applicant_id": "bigint",
    "course_code": "string",
    **CHOICE_AND_OUTCOME_COLUMNS,
}
ACCEPTED_OFFER_COLUMNS = {
    "applicant_id": "bigint",
    **_string_columns(
        "full_name", "state", "course_code", "course_name", "institution_name"
    ),
    "qualification_type": "string",
    "atar_score": "decimal(5,2)",
}

LINEAGE_COLUMNS = {"load_ts": "timestamp_ntz", "source_file": "string"}
VALIDITY_COLUMNS = {"valid_from": "date", "valid_to": "date", "is_current": "boolean"}
# When a dimension row's values were loaded, and the action applied by the last run to write it.
_AUDIT_COLUMNS = {"load_ts": "timestamp_ntz", "action": "string"}

RAW_APPLICANTS = Table(
    "raw",
    "raw_applicants",
    _string_columns(*APPLICANT_COLUMNS, "updated_date") | LINEAGE_COLUMNS,
)
RAW_COURSES = Table(
    "raw",
    "raw_courses",
    _string_columns(
        *("active_flag" if name == "is_active" else name for name in COURSE_COLUMNS)
    )
    | LINEAGE_COLUMNS,
)
RAW_QUALIFICATIONS = Table(
    "raw",
    "raw_qualifications",
    _string_columns(*QUALIFICATION_COLUMNS) | LINEAGE_COLUMNS,
)
RAW_PREFERENCES = Table(
    "raw", "raw_preferences", _string_columns(*PREFERENCE_COLUMNS) | LINEAGE_COLUMNS
)

DIM_APPLICANT = Table(
    "warehouse",
    "dim_applicant",
    {
        "applicant_sk": "bigint",
        **APPLICANT_COLUMNS,
        **VALIDITY_COLUMNS,
        **_AUDIT_COLUMNS,
    },
    key=("applicant_sk",),
    not_null=("applicant_sk", "applicant_id", "valid_from", "is_current"),
    surrogate="applicant_sk",
    bucket_key="applicant_id",
    live_flag="is_current",
)
DIM_COURSE = Table(
    "warehouse",
    "dim_course",
    {"course_sk": "bigint", **COURSE_COLUMNS, **_AUDIT_COLUMNS},
    key=("course_sk",),
    not_null=("course_sk", "course_code"),
    natural_key=("course_code",),
    surrogate="course_sk",
)
DIM_QUALIFICATION = Table(
    "warehouse",
    "dim_qualification",
    {"qualification_sk": "bigint", **QUALIFICATION_COLUMNS, **_AUDIT_COLUMNS},
    key=("qualification_sk",),
    not_null=("qualification_sk", "qualification_id", "applicant_id"),
    stamp="load_ts",
    natural_key=("qualification_id",),
    surrogate="qualification_sk",
    bucket_key="qualification_id",
)
FACT_PREFERENCE = Table(
    "warehouse",
    "fact_preference",
    {
        "preference_id": "string",
        "applicant_id": "bigint",
        "applicant_sk": "bigint",
        "course_code": "string",
        "course_sk": "bigint",
        **CHOICE_AND_OUTCOME_COLUMNS,
        "load_ts": "timestamp_ntz",
    },
    key=("applicant_id", "course_code", "application_year"),
    not_null=(
        "preference_id",
        "applicant_id",
        "applicant_sk",
        "course_code",
        "course_sk",
    ),
    parents=(DIM_APPLICANT, DIM_COURSE),
    stamp="load_ts",
    bucket_key="applicant_id",
)
REJECT_QUALIFICATIONS = Table(
    "warehouse",
    "reject_qualifications",
    {
        **_string_columns(*QUALIFICATION_COLUMNS, "reject_reason"),
        "reject_ts": "timestamp_ntz",
        "source_file": "string",
    },
    not_null=("reject_reason",),
    stamp="reject_ts",
)
ACCEPTED_OFFERS = Table(
    "mart",
    "accepted_offers",
    {**ACCEPTED_OFFER_COLUMNS, "load_ts": "timestamp_ntz"},
    key=("applicant_id",),
    stamp="load_ts",
    bucket_key="applicant_id",
)

RAW_LOGS = (RAW_APPLICANTS, RAW_COURSES, RAW_QUALIFICATIONS, RAW_PREFERENCES)
DIMENSIONS = (DIM_APPLICANT, DIM_COURSE, DIM_QUALIFICATION)
STAR_TABLES = (*DIMENSIONS, FACT_PREFERENCE)
WAREHOUSE_TABLES = (*STAR_TABLES, REJECT_QUALIFICATIONS)
CORE_TABLES = (*RAW_LOGS, *WAREHOUSE_TABLES, ACCEPTED_OFFERS)

# Staging schema for each entity.
STAGED_COLUMNS = {
    "applicants": {**APPLICANT_COLUMNS, "updated_date": "date", **LINEAGE_COLUMNS},
    "courses": COURSE_COLUMNS | LINEAGE_COLUMNS,
    "qualifications": QUALIFICATION_COLUMNS | LINEAGE_COLUMNS,
    "preferences": PREFERENCE_COLUMNS | LINEAGE_COLUMNS,
}
