"""Recommend additional courses to applicants based on their first choice."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intakehouse.functions.comparing import ascending, descending
from intakehouse.operators.joins import lookup
from intakehouse.operators.ranking import first_per_key, top_per_key
from intakehouse.plans.star import Star
from intakehouse.reports.demand import PREFERENCE_LIST_KEYS
from intakehouse.sources.scratch import materialize

# Contexts for matching past preference lists, from broadest to narrowest: all lists, same
# first-choice subject, same first-choice course. Each maps to (weight, smoothing count); a context
# reaches half its weight once that many subsequent choices have been observed in it.
_CONTEXTS = {"everyone": (1, 50), "subject": (2, 100), "first_choice": (4, 200)}
_RANKING_ORDER = descending("score") + ascending("course_code")


def recommend_courses(star: Star, count: int = 5) -> DataFrame:
    """Recommend to each latest-year applicant the courses most often listed after similar first choices."""
    preferences = star.dated_preferences().select(
        *PREFERENCE_LIST_KEYS, "preference_order", "course_code"
    )
    first_choices = first_per_key(
        preferences, PREFERENCE_LIST_KEYS, ascending("preference_order", "course_code")
    ).select(
        *PREFERENCE_LIST_KEYS,
        F.lit("").alias("everyone"),
        F.regexp_extract("course_code", "-([A-Za-z]+)", 1).alias("subject"),
        F.col("course_code").alias("first_choice"),
    )
    is_latest = F.col("application_year") == F.lit(star.latest_year())
    catalogue = star.courses.select("course_code").distinct()
    cooccurrences = (
        lookup(
            preferences.filter(~is_latest).drop("preference_order").distinct(),
            first_choices,
            PREFERENCE_LIST_KEYS,
        )
        .filter(F.col("course_code") != F.col("first_choice"))
        .groupBy(*_CONTEXTS, "course_code")
        .count()
    )
    cooccurrences = materialize(
        lookup(cooccurrences, catalogue, ["course_code"], "semi")
    )

    applicants = first_choices.filter(is_latest)
    contexts = (
        applicants.select(*_CONTEXTS)
        .distinct()
        .withColumn("start", F.col("first_choice"))
    )
    scored = (
        lookup(
            contexts.unpivot("start", list(_CONTEXTS), "context", "value"),
            _top_courses_per_context(cooccurrences, catalogue, count + 1),
            ["context", "value"],
            "inner",
        )
        .filter(F.col("course_code") != F.col("start"))
        .groupBy(F.col("start").alias("first_choice"), "course_code")
        .agg(F.max("score").alias("score"))
    )
    recommendations = top_per_key(scored, ["first_choice"], _RANKING_ORDER, count)
    return lookup(applicants, recommendations, ["first_choice"], "inner").select(
        "applicant_id", "rank_no", "course_code"
    )


def _top_courses_per_context(
    cooccurrences: DataFrame, catalogue: DataFrame, top_n: int
) -> DataFrame:
    """Return the top courses per context, scored by their share in it and in broader contexts.

    A course gets its full score in the narrowest context where it occurs. If it ranks highly
    overall, it also ranks highly there, so truncating per context loses no final recommendation.
    """
    default_scores = catalogue.selectExpr(
        "'everyone' AS context", "'' AS value", "*", "0D AS score"
    )
    scores, score = default_scores, F.lit(0.0)
    for context, (weight, smoothing) in _CONTEXTS.items():
        totals = cooccurrences.groupBy(context).agg(F.sum("count").alias("total"))
        # Window partitions are bounded by catalogue size: at most one row per first choice.
        course_count = F.sum("count").over(Window.partitionBy("course_code", context))
        cooccurrences = (
            lookup(cooccurrences, totals, [context])
            .withColumn(
                "score", score + weight * course_count / (F.col("total") + smoothing)
            )
            .drop("total")
        )
        score = F.col("score")
        scores = scores.union(
            cooccurrences.select(F.lit(context), context, "course_code", score)
        )
    max_scores = scores.groupBy("context", "value", "course_code").agg(
        F.max("score").alias("score")
    )
    return top_per_key(max_scores, ["context", "value"], _RANKING_ORDER, top_n).drop(
        "rank_no"
    )
