"""Forecast next year's demand per course for capacity planning.

Each course has only a few noisy yearly counts, so the forecast is top-down: the total follows a
damped trend and is allocated to courses by their recent share.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakehouse.plans.star import Star, is_accepted
from intakehouse.sources.scratch import materialize

# Exponential decay factor: the weight of each year relative to the next.
_DECAY = 0.7
# Fraction of the total's latest year-over-year change that is expected to recur.
_DAMPING = 0.9
# Pseudo-count of preferences used to shrink a course's acceptance rate towards the overall rate.
_PRIOR_WEIGHT = 10
# Z-score for a two-sided 95% prediction interval.
_INTERVAL_Z_SCORE = 1.96


def forecast_course_demand(star: Star) -> DataFrame:
    """Forecast demand for the year after the latest, with one row per course, active or not.

    Each row has ``last_preferences``, the expected ``preferences`` with a 95% prediction interval
    from ``low`` to ``high``, and the expected ``acceptances``.
    """
    year = F.col("application_year").cast("bigint")
    yearly_counts = materialize(
        star.dated_preferences()
        .groupBy("course_sk", "application_year")
        .agg(F.count("*").alias("named"), F.count_if(is_accepted()).alias("accepted"))
    )
    totals = dict(yearly_counts.groupBy("application_year").sum("named").collect())
    latest_year = max(totals, default=None)

    weight = F.pow(F.lit(_DECAY), F.lit(latest_year) - year)
    history = yearly_counts.groupBy("course_sk").agg(
        F.sum(F.when(year == F.lit(latest_year), F.col("named"))).alias(
            "last_preferences"
        ),
        F.sum(weight * F.col("named")).alias("named"),
        F.sum(weight * F.col("accepted")).alias("accepted"),
    )
    preferences, acceptances = history.agg(F.sum("named"), F.sum("accepted")).first()
    scale, overall_rate = (
        (_forecast_next_total(totals) / preferences, acceptances / preferences)
        if preferences
        else (0.0, 0.0)
    )

    expected = F.col("named") * scale
    # Assume Poisson variance in both next year's count and the counts used to estimate the share.
    half_width = _INTERVAL_Z_SCORE * F.sqrt((expected + scale) * (1 + scale))
    acceptance_rate = (F.col("accepted") + _PRIOR_WEIGHT * overall_rate) / (
        F.col("named") + _PRIOR_WEIGHT
    )
    return (
        star.courses.select("course_sk", "course_code")
        .join(history, "course_sk", "left")
        .fillna(0)
        .select(
            "course_code",
            F.try_add(F.lit(latest_year), F.lit(1))
            .cast("int")
            .alias("application_year"),
            "last_preferences",
            expected.alias("preferences"),
            F.greatest(expected - half_width, F.lit(0.0)).alias("low"),
            (expected + half_width).alias("high"),
            (expected * acceptance_rate).alias("acceptances"),
        )
    )


def _forecast_next_total(totals: Mapping[int, int]) -> float:
    *earlier_years, latest_year = sorted(totals)
    if not earlier_years:
        return totals[latest_year]
    yearly_change = (totals[latest_year] - totals[earlier_years[-1]]) / (
        latest_year - earlier_years[-1]
    )
    return max(totals[latest_year] + _DAMPING * yearly_change, 0.0)
