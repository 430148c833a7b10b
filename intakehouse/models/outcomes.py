"""Predict offer and acceptance probabilities for the latest application year.

Both models train on earlier years only and use no latest-year outcome as a feature.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakehouse.models.regression import features_when, fit_logistic_regression
from intakehouse.operators.joins import lookup
from intakehouse.plans.star import (
    Star,
    is_accepted,
    is_declined,
    is_offered,
    is_refused,
)

# Preference order and score margin are clamped, as values beyond these limits add no signal.
_MAX_PREFERENCE_ORDER = 12
_MAX_SCORE_MARGIN = 30


def predict_offers(star: Star) -> DataFrame:
    """Return each latest-year preference with its offer probability, and ``offered`` if known.

    The main feature is the best score's margin over the cutoff. If either is missing, the other is
    used alone. GPA is the fallback for applicants without a score.
    """
    score = F.round("best_score")
    cutoff = F.round("atar_cutoff")
    gpa = F.round("best_gpa", 1)
    has_score = score.isNotNull()
    has_cutoff = cutoff.isNotNull()
    margin = F.round(F.col("best_score") - F.col("atar_cutoff"))
    features = [
        *features_when(
            has_score & has_cutoff,
            _clamp(margin, -_MAX_SCORE_MARGIN, _MAX_SCORE_MARGIN),
        ),
        *features_when(has_score & ~has_cutoff, score),
        *features_when(~has_score & has_cutoff, cutoff),
        *features_when(~has_score & gpa.isNotNull(), gpa),
        *features_when(~has_score & gpa.isNotNull() & has_cutoff, cutoff),
        *features_when(~F.col("verified")),
        *_order_features(),
    ]
    offered = F.when(is_offered(), True).when(is_refused(), False)
    return _score_latest_year(
        star, star.dated_preferences(), features, "offered", offered
    )


def predict_acceptances(star: Star) -> DataFrame:
    """Return each latest-year offer with its acceptance probability, and ``accepted`` if known."""
    score = F.round("best_score", -1)
    cutoff = F.round("atar_cutoff", -1)
    features = [
        *_order_features(),
        *features_when(~F.col("csp_available")),
        *features_when(score.isNotNull(), score),
        *features_when(cutoff.isNotNull(), cutoff),
    ]
    accepted = F.when(is_accepted(), True).when(is_declined(), False)
    offers = star.dated_preferences().filter(is_offered())
    return _score_latest_year(star, offers, features, "accepted", accepted)


def _clamp(value: Column, lower: int, upper: int) -> Column:
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def _order_features() -> list[Column]:
    order = F.col("preference_order")
    return features_when(order.isNotNull(), _clamp(order, 1, _MAX_PREFERENCE_ORDER))


def _score_latest_year(
    star: Star,
    facts: DataFrame,
    features: Sequence[Column],
    label_name: str,
    label: Column,
) -> DataFrame:
    qualification_stats = star.qualifications.groupBy("applicant_id").agg(
        F.max("atar_score").alias("best_score"),
        F.max("gpa").alias("best_gpa"),
        F.bool_or("verified").alias("verified"),
    )
    with_course = star.with_course(facts, "atar_cutoff", "csp_available", how="left")
    inputs = lookup(with_course, qualification_stats, ["applicant_id"])
    is_latest = F.col("application_year") == F.lit(star.latest_year())
    probability = fit_logistic_regression(inputs.filter(~is_latest), features, label)
    return inputs.filter(is_latest).select(
        "preference_id", label.alias(label_name), probability.alias("probability")
    )
