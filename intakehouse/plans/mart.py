"""The accepted-offers mart: each applicant's accepted course, qualification and score."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakehouse import schemas
from intakehouse.functions.cleaning import full_name
from intakehouse.functions.comparing import ascending, descending, priority, sort_value
from intakehouse.operators.joins import lookup
from intakehouse.operators.ranking import first_per_key, rank_per_key
from intakehouse.plans.star import Star, is_accepted

# Qualification types from highest to lowest level, and the fallback priority for unlisted types.
QUALIFICATION_LEVELS = (
    "Bachelor",
    "Diploma",
    "Certificate IV",
    "Certificate III",
    "Year 12",
)
OTHER_LEVEL_PRIORITY = 99

# The only course dimension columns included in the mart.
COURSE_NAME_COLUMNS = ("course_name", "institution_name")

_QUALIFICATION_ORDER = (
    ascending("priority") + descending("year_completed") + ascending("qualification_id")
)
_ACCEPTANCE_ORDER = ascending("preference_order", "preference_id", "course_code")


def accepted_offers(star: Star) -> DataFrame:
    """Return one row per current applicant version, even without an offer or qualification.

    The course is the applicant's highest-ranked accepted preference. Qualification type and ATAR
    score are selected independently, so a diploma can be paired with a Year 12 score.
    """
    accepted_df = star.with_course(
        star.preferences.filter(is_accepted()), *COURSE_NAME_COLUMNS
    )
    courses_df = first_per_key(accepted_df, ["applicant_id"], _ACCEPTANCE_ORDER)
    prioritized_df = _with_priority(star.qualifications)
    sort_key = sort_value(_QUALIFICATION_ORDER, prioritized_df.schema)
    qualifications_df = prioritized_df.groupBy("applicant_id").agg(
        F.min_by("qualification_type", sort_key).alias("qualification_type"),
        F.max("atar_score").alias("atar_score"),
    )
    applicants_df = star.applicants.filter("is_current").select(
        "applicant_id", full_name("first_name", "last_name").alias("full_name"), "state"
    )
    joined_df = applicants_df.join(courses_df, "applicant_id", "left")
    return joined_df.join(qualifications_df, "applicant_id", "left").select(
        *schemas.ACCEPTED_OFFER_COLUMNS
    )


def accepted_offers_for_applicants(
    star: Star, applicant_ids_df: DataFrame
) -> DataFrame:
    """Build the mart rows for the given distinct applicant IDs, filtering the inputs first."""
    for table in (
        schemas.DIM_APPLICANT,
        schemas.DIM_QUALIFICATION,
        schemas.FACT_PREFERENCE,
    ):
        filtered_df = lookup(
            star.read(table), applicant_ids_df, ["applicant_id"], "semi"
        )
        star = star.replacing(table, filtered_df)
    return accepted_offers(star)


def ranked_qualifications(star: Star) -> DataFrame:
    """Rank each applicant's qualifications. The mart uses the top-ranked one."""
    prioritized_df = _with_priority(star.qualifications).select(
        "qualification_id",
        "applicant_id",
        "qualification_type",
        "priority",
        "year_completed",
    )
    ranked_df = rank_per_key(
        prioritized_df, ["applicant_id"], _QUALIFICATION_ORDER, "rank_no"
    )
    return star.with_best_score(
        ranked_df.withColumn("rank_no", F.col("rank_no").cast("int")).drop(
            "year_completed"
        )
    )


def _with_priority(qualifications_df: DataFrame) -> DataFrame:
    priority_col = priority(
        F.col("qualification_type"), QUALIFICATION_LEVELS, OTHER_LEVEL_PRIORITY
    )
    return qualifications_df.withColumn("priority", priority_col)
