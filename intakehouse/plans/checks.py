"""The warehouse's thirteen data quality checks and its write-time constraints."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakehouse import schemas
from intakehouse.operators import rules
from intakehouse.operators.joins import lookup
from intakehouse.operators.rules import Rule
from intakehouse.operators.sampling import stratified_sample
from intakehouse.plans.star import Star, is_accepted, is_offered
from intakehouse.sources.tables import Table

# Course code format: institution letters, a hyphen, subject letters and a number.
COURSE_CODE_PATTERN = "[A-Z]{2,4}-[A-Z]{2,4}[0-9]{1,3}"

VERIFY_ONE_IN = 50


def applicant_rules(star: Star) -> list[Rule]:
    """Build rules that each applicant has at most one current version and only it is open."""
    versions = star.applicants
    is_current = F.col("is_current")
    is_open = F.col("valid_to").isNull()
    row_rules = [
        rules.implies("closed_has_end", versions, ~is_current, ~is_open),
        rules.implies("current_is_open", versions, is_current, is_open),
        rules.not_null("keys_not_null", versions, ["applicant_id", "applicant_sk"]),
    ]
    return [
        rules.unique("one_current", versions.filter(is_current), ["applicant_id"]),
        *(rule.naming("applicant_sk") for rule in row_rules),
    ]


def fact_rules(star: Star) -> list[Rule]:
    """Build rules for the fact table's grain, referential integrity and outcome plausibility."""
    facts = star.preferences
    row_rules = [
        rules.foreign_key(
            "fk_applicant", facts, star.applicants, {"applicant_sk": "applicant_sk"}
        ),
        rules.foreign_key("fk_course", facts, star.courses, {"course_sk": "course_sk"}),
        rules.implies("accepted_offered", facts, is_accepted(), is_offered()),
        # Warn only: alternative entry pathways allow legitimate offers below the cutoff.
        rules.expect_empty("below_cutoff", offers_below_cutoff(star)).as_warning(),
    ]
    return [
        rules.unique(
            "business_key", facts, schemas.FACT_PREFERENCE.key, "preference_id"
        ),
        rules.well_formed(
            "code_format", star.courses, "course_code", COURSE_CODE_PATTERN
        ),
        *(rule.naming("preference_id") for rule in row_rules),
    ]


def mart_rules(star: Star, mart: DataFrame) -> list[Rule]:
    """Build rules that the mart has one row per current applicant, with a course if accepted."""
    accepted = star.preferences.filter(is_accepted())
    coverage = rules.covered(
        "mart_coverage", accepted, mart, ["applicant_id"], by="course_code"
    )
    return [
        rules.unique("mart_grain", mart, ["applicant_id"]),
        rules.same_row_count("row_counts", mart, star.applicants.filter("is_current")),
        coverage.naming("preference_id"),
    ]


def build_suites(star: Star, mart: DataFrame) -> dict[str, list[Rule]]:
    """Return all thirteen checks, grouped by suite."""
    return {
        "dim_applicant": applicant_rules(star),
        "fact_preference": fact_rules(star),
        "mart": mart_rules(star, mart),
    }


def declared_constraints(tables: Mapping[Table, DataFrame]) -> list[Rule]:
    """Build not-null rules, plus uniqueness and referential integrity rules for dimension keys.

    No job can duplicate the fact table's key, so that check is skipped to avoid another shuffle of
    the largest table.
    """
    constraints = []
    for table, df in tables.items():
        constraints.append(rules.not_null(f"{table.name}_not_null", df, table.not_null))
        if table in schemas.DIMENSIONS:
            child_dfs = [tables[other] for other in tables if table in other.parents]
            constraints += rules.primary_key(
                f"{table.name}_key", df, table.key, child_dfs
            )
        if table.natural_key:
            constraints.append(
                rules.unique(f"{table.name}_natural_key", df, table.natural_key)
            )
    return constraints


def offers_below_cutoff(star: Star) -> DataFrame:
    """Return offers for active courses where the applicant's best score is below the cutoff."""
    best = F.max(
        F.struct("atar_score", F.coalesce("verified", F.lit(False)).alias("verified"))
    )
    scores = (
        star.qualifications.filter(F.col("atar_score").isNotNull())
        .groupBy("applicant_id")
        .agg(
            best["atar_score"].alias("best_score"),
            best["verified"].alias("score_verified"),
        )
    )
    offers = star.with_course(
        star.preferences.filter(is_offered()), "atar_cutoff", "is_active"
    )
    return (
        lookup(offers.filter("is_active"), scores, ["applicant_id"], "inner")
        .filter(F.col("best_score") < F.col("atar_cutoff"))
        .select(
            "preference_id",
            "applicant_id",
            "course_code",
            "application_year",
            "best_score",
            "atar_cutoff",
            (F.col("atar_cutoff") - F.col("best_score")).alias("shortfall"),
            "score_verified",
        )
    )


def verification_sample(star: Star) -> DataFrame:
    """Sample qualifications for manual review.

    The sample is deterministic and stratified by qualification type and verification status.
    """
    strata = ["qualification_type", "verified"]
    sample = stratified_sample(
        star.qualifications, strata, "qualification_sk", VERIFY_ONE_IN
    )
    return sample.select("qualification_id", *strata, "stratum_rows")
