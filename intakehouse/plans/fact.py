"""Dimension lookups for the preference fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakehouse.operators.as_of import join_as_of
from intakehouse.operators.joins import lookup
from intakehouse.operators.ranking import HOT_KEY_ROWS, apply_by_key_size
from intakehouse.plans.feeds import APPLICANT_VERSIONS, PREFERENCES
from intakehouse.plans.star import Star


def resolve_keys(preferences: DataFrame, star: Star, how: str = "inner") -> DataFrame:
    """Add the surrogate keys of the applicant's current version and of the course, active or not.

    An inner join drops preferences for which either is unknown; a left join leaves those keys null.
    """
    with_course = lookup(preferences, _course_keys(star), ["course_code"], how)
    return lookup(with_course, _current_applicant_keys(star), ["applicant_id"], how)


def deduplicate_and_resolve_keys(
    staged: DataFrame, star: Star, hot_threshold: int = HOT_KEY_ROWS
) -> DataFrame:
    """Deduplicate preferences and add surrogate keys as in ``resolve_keys``, null if unmatched.

    Deduplication and the join share one shuffle by applicant. Only applicants with more than
    ``hot_threshold`` rows use a separate shuffle for each step, which spreads them across tasks.
    """

    def process_regular_keys(df: DataFrame) -> DataFrame:
        deduplicated = PREFERENCES.winners(df.repartition("applicant_id"))
        with_applicant = deduplicated.join(
            _current_applicant_keys(star), "applicant_id", "left"
        )
        return lookup(with_applicant, _course_keys(star), ["course_code"])

    def process_hot_keys(df: DataFrame) -> DataFrame:
        return resolve_keys(PREFERENCES.winners(df), star, "left")

    return apply_by_key_size(
        staged, ["applicant_id"], hot_threshold, process_regular_keys, process_hot_keys
    )


def _current_applicant_keys(star: Star) -> DataFrame:
    current = star.applicants.filter("is_current")
    return current.groupBy("applicant_id").agg(
        F.max("applicant_sk").alias("applicant_sk")
    )


def _course_keys(star: Star) -> DataFrame:
    return star.courses.groupBy("course_code").agg(
        F.max("course_sk").alias("course_sk")
    )


def is_resolved() -> Column:
    """Return whether a preference has both surrogate keys."""
    return F.col("applicant_sk").isNotNull() & F.col("course_sk").isNotNull()


def rekey_facts(star: Star) -> DataFrame:
    """Return every fact with refreshed surrogate keys, its old keys and the required ``action``."""
    renames = {"applicant_sk": "old_applicant_sk", "course_sk": "old_course_sk"}
    keys_changed = F.array(*renames) != F.array(*renames.values())
    action = (
        F.when(~is_resolved(), "dropped")
        .when(keys_changed, "rekeyed")
        .otherwise("kept")
    )
    facts = star.preferences.withColumnsRenamed(renames)
    return resolve_keys(facts, star, "left").withColumn("action", action)


def with_version_start(star: Star) -> DataFrame:
    """Return the facts with ``version_from``, the effective date of their applicant version."""
    start_dates = star.applicants.select(
        "applicant_sk", F.col("valid_from").alias("version_from")
    )
    return lookup(star.preferences, start_dates, ["applicant_sk"])


def offers_as_of(star: Star) -> DataFrame:
    """Join each dated offer to the applicant version effective on the offer date, if any."""
    offers = star.preferences.filter(F.col("offer_date").isNotNull())
    joined = join_as_of(
        offers, "offer_date", star.applicants, APPLICANT_VERSIONS, ["state", "postcode"]
    )
    return joined.select(
        "preference_id",
        "applicant_id",
        "offer_date",
        F.col("version.applicant_sk").alias("as_of_sk"),
        "version.state",
        "version.postcode",
        (F.col("version.applicant_sk") != F.col("applicant_sk")).alias("differs"),
    )
