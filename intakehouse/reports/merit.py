"""Reports on the relationship between entrance scores and offers.

Scores have two decimal places, so their cardinality is bounded even for the most popular course.
Ranks and medians use per-score counts, which avoids sorting a course's applicants in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intakehouse.functions.comparing import ascending, descending, sort_columns
from intakehouse.operators.allocation import allocate_in_turn
from intakehouse.operators.joins import lookup
from intakehouse.operators.ranking import number_rows
from intakehouse.plans.star import Star, is_accepted, is_offered, is_refused
from intakehouse.reports.demand import PREFERENCE_LIST_KEYS


def _score_counts(
    df: DataFrame, group_keys: Sequence[str], condition: Column
) -> DataFrame:
    """Build a ``best_score`` histogram per group, with the unfiltered count in ``rows``.

    Rows matching ``condition`` are counted ``at`` and ``below`` each score, and as a group ``total``.
    """
    group_window = Window.partitionBy(*group_keys)
    return (
        df.groupBy(*group_keys, "best_score")
        .agg(F.count("*").alias("rows"), F.count_if(condition).alias("at"))
        .withColumns(
            {
                "below": F.sum("at").over(group_window.orderBy("best_score"))
                - F.col("at"),
                "total": F.sum("at").over(group_window),
            }
        )
    )


def merit_list(star: Star) -> DataFrame:
    """Rank applicants by best score within each course and application year."""
    group_keys = ["course_code", "application_year"]
    has_score = F.col("best_score").isNotNull()
    applications = star.with_best_score(
        star.dated_preferences().select(*group_keys, "applicant_id").distinct()
    )
    counts = _score_counts(applications, group_keys, has_score)
    rank = F.when(has_score, F.col("total") - F.col("below") - F.col("at") + 1)
    return lookup(applications, counts, [*group_keys, "best_score"]).select(
        *applications.columns, rank.alias("merit_rank"), F.col("total").alias("ranked")
    )


def passed_over_applicants(star: Star) -> DataFrame:
    """Find applicants refused despite meeting the cutoff, and count offers to lower scorers."""
    group_keys = ["course_sk", "application_year"]
    facts = star.dated_preferences()
    offers = facts.filter(is_offered())
    refusals = star.with_course(facts.filter(is_refused()), "is_active", "atar_cutoff")
    eligible_refusals = star.with_best_score(
        refusals.filter("is_active"), "inner"
    ).filter(F.col("best_score") >= F.col("atar_cutoff"))
    # Union in the refusals so that the histogram has a row for each of their scores.
    outcomes = star.with_best_score(offers, "inner").unionByName(
        eligible_refusals, allowMissingColumns=True
    )
    counts = _score_counts(outcomes, group_keys, is_offered())
    return lookup(eligible_refusals, counts, [*group_keys, "best_score"]).select(
        "preference_id",
        "applicant_id",
        *group_keys,
        "best_score",
        F.col("below").alias("lower_offers"),
    )


def effective_cutoffs(star: Star) -> DataFrame:
    """Compare each course's published cutoff with the min, median and max score of its offers."""
    group_keys = ["course_sk", "application_year"]
    offers = star.with_best_score(star.dated_preferences().filter(is_offered()))
    score = F.col("best_score")
    measures = {
        "offers": F.sum("rows"),
        "scored_offers": F.sum("at"),
        "lowest": F.min(score),
        "median": F.max(F.when(2 * F.col("below") < F.col("total"), score)),
        "highest": F.max(score),
    }
    summary = (
        _score_counts(offers, group_keys, score.isNotNull())
        .groupBy(*group_keys)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    return star.with_course(summary, "course_code", "atar_cutoff").select(
        "course_code", "application_year", "atar_cutoff", *measures
    )


def score_percentiles(
    star: Star, percentiles: Sequence[int] = (10, 25, 50, 75, 90), accuracy: int = 1_000
) -> DataFrame:
    """Estimate score percentiles of each course's preferences, within ``n / accuracy`` ranks."""
    scores = F.percentile_approx("best_score", [p / 100 for p in percentiles], accuracy)
    return (
        star.with_best_score(star.preferences, "inner")
        .groupBy("course_code")
        .agg(
            F.count("*").alias("n"),
            F.map_from_arrays(F.lit([*percentiles]), scores).alias("all"),
        )
        .select("course_code", "n", F.explode("all").alias("percentile", "score"))
        .select("course_code", "percentile", "n", "score")
    )


def allocate_places(star: Star) -> DataFrame:
    """Simulate course allocation with applicants choosing in descending order of best score.

    A course's capacity each year is the number of applicants who actually accepted it.
    """
    facts = star.dated_preferences()
    listed_courses = facts.groupBy(*PREFERENCE_LIST_KEYS, "course_code").agg(
        F.min("preference_order").alias("order")
    )
    capacities = (
        facts.filter(is_accepted())
        .groupBy("application_year", "course_code")
        .agg(F.count_distinct("applicant_id").alias("places"))
    )

    ranked_applicants = number_rows(
        star.with_best_score(facts.select(*PREFERENCE_LIST_KEYS).distinct(), "inner"),
        ascending("application_year")
        + descending("best_score")
        + ascending("applicant_id"),
        "turn",
    )
    # Each course appears once per list, so partition size is bounded by the number of courses.
    list_window = Window.partitionBy(*PREFERENCE_LIST_KEYS).orderBy(
        *sort_columns(ascending("order", "course_code"))
    )
    choices = listed_courses.withColumn(
        "choice_no", F.row_number().over(list_window)
    ).join(ranked_applicants, PREFERENCE_LIST_KEYS)

    renames = {"application_year": "pool", "course_code": "option"}
    allocations = allocate_in_turn(
        choices.withColumnsRenamed(renames), capacities.withColumnsRenamed(renames)
    )
    return ranked_applicants.join(allocations, "turn", "left").select(
        "application_year",
        "applicant_id",
        F.col("option").alias("course_code"),
        "choice_no",
    )
