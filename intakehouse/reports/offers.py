"""Reports on application and offer outcomes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intakehouse.functions.comparing import ascending, descending
from intakehouse.operators.joins import lookup
from intakehouse.operators.ranking import first_per_key, top_per_key
from intakehouse.plans.star import Star, is_accepted, is_declined, is_offered
from intakehouse.reports.demand import PREFERENCE_LIST_KEYS


def offer_funnel(star: Star) -> DataFrame:
    """Count applicants who applied, received an offer and accepted, by year, institution and state.

    Subtotals count distinct applicants; ``depth`` is the number of grouping columns.
    """
    rollup_keys = ["application_year", "institution_code", "state"]
    facts = lookup(
        star.with_course(star.preferences, "institution_code"),
        star.applicants.select("applicant_sk", "state"),
        ["applicant_sk"],
        "inner",
    )
    grouping_sets = [
        ["applicant_id", *rollup_keys[:depth]] for depth in range(len(rollup_keys) + 1)
    ]
    applicant_outcomes = facts.groupingSets(
        grouping_sets, "applicant_id", *rollup_keys
    ).agg(
        (len(rollup_keys) - F.bit_count(F.grouping_id())).alias("depth"),
        F.bool_or(is_offered()).alias("offered"),
        F.bool_or(is_offered() & is_accepted()).alias("accepted"),
    )
    return (
        applicant_outcomes.groupBy("depth", *rollup_keys)
        .agg(
            F.count("*").alias("applicants"),
            F.count_if("offered").alias("offered"),
            F.count_if("accepted").alias("accepted"),
        )
        .withColumn("take_up", F.try_divide("accepted", "offered"))
    )


def open_offer_backlog(star: Star) -> DataFrame:
    """Count offers issued, answered and still awaiting a response, per institution and day."""
    offers = star.preferences.filter(is_offered() & F.col("offer_date").isNotNull())
    is_answered = (is_accepted() | is_declined()) & F.col("response_date").isNotNull()
    # A response dated before its offer is counted on the offer date.
    answered_date = F.when(is_answered, F.greatest("response_date", "offer_date"))
    cumulative_window = Window.partitionBy("institution_code").orderBy("day")
    return (
        star.with_course(offers, "institution_code")
        .withColumns({"issued": F.col("offer_date"), "answered": answered_date})
        .unpivot("institution_code", ["issued", "answered"], "event", "day")
        .filter(F.col("day").isNotNull())
        .groupBy("institution_code", "day")
        .agg(
            *(
                F.count_if(F.col("event") == name).alias(name)
                for name in ("issued", "answered")
            )
        )
        .withColumn(
            "open_offers",
            F.sum(F.col("issued") - F.col("answered")).over(cumulative_window),
        )
    )


def declined_offer_flows(star: Star) -> DataFrame:
    """Count declines by the institution declined and the one the applicant accepted that year."""
    facts = star.with_course(star.dated_preferences(), "institution_code")
    acceptances = first_per_key(
        facts.filter(is_accepted()),
        PREFERENCE_LIST_KEYS,
        ascending("preference_order", "preference_id"),
    ).select(
        *PREFERENCE_LIST_KEYS,
        F.col("institution_code").alias("to_institution"),
        F.lit(True).alias("placed")
    )
    declines = facts.filter(is_declined()).withColumnRenamed(
        "institution_code", "from_institution"
    )
    return (
        lookup(declines, acceptances, PREFERENCE_LIST_KEYS)
        .fillna(False, ["placed"])
        .groupBy("application_year", "from_institution", "to_institution", "placed")
        .agg(
            F.count("*").alias("declines"),
            F.count_distinct("applicant_id").alias("applicants"),
        )
    )


def outcomes_by_qualification(mart: DataFrame, band_width: int = 10) -> DataFrame:
    """Compute the placement rate of the mart's applicants by qualification type and score band."""
    band = (F.floor(F.col("atar_score") / band_width) * band_width).cast("int")
    return (
        mart.groupBy("qualification_type", band.alias("score_band"))
        .agg(
            F.count("*").alias("applicants"),
            F.count("course_code").alias("placed"),
            F.count_distinct("course_code").alias("courses"),
        )
        .withColumn("placed_share", F.col("placed") / F.col("applicants"))
    )


def top_feeder_schools(star: Star, count: int = 10) -> DataFrame:
    """Return each institution's top feeder schools by distinct applicants who accepted an offer."""
    acceptances = star.with_course(
        star.preferences.filter(is_accepted()), "institution_code"
    )
    intake = acceptances.select("institution_code", "applicant_id").dropna().distinct()
    schools = star.qualifications.select(
        "applicant_id", F.col("institution_name").alias("school")
    )
    school_counts = (
        lookup(schools.dropna().distinct(), intake, ["applicant_id"], "inner")
        .groupBy("institution_code", "school")
        .agg(F.count("*").alias("applicants"))
    )
    sort_order = descending("applicants") + ascending("school")
    top_schools = top_per_key(school_counts, ["institution_code"], sort_order, count)
    return top_schools.join(
        intake.groupBy("institution_code").count(), "institution_code"
    ).select(
        "institution_code",
        "rank_no",
        "school",
        "applicants",
        (F.col("applicants") / F.col("count")).alias("intake_share"),
    )
