"""Impute missing entrance scores for school-leaving qualifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakehouse.models.regression import features_when, fit_linear_regression
from intakehouse.operators.joins import lookup
from intakehouse.plans.star import Star
from intakehouse.sources.scratch import materialize

SCHOOL_LEAVING = "Year 12"
# Pseudo-count of students used to shrink a school's mean towards the global mean.
_PRIOR_WEIGHT = 2


def estimate_missing_scores(star: Star, hold_out_one_in: int = 5) -> DataFrame:
    """Return an ``estimate`` for each school-leaving qualification that is unscored or ``held_out``.

    Held-out scores are hidden from the model, so they can be used to evaluate the estimates.
    Features come from the school's other students and the applicant's other scores and GPA.
    """
    is_school_leaving = F.col("qualification_type").eqNullSafe(SCHOOL_LEAVING)
    is_sampled = F.col("qualification_sk") % hold_out_one_in == 0
    qualifications = star.qualifications.withColumn(
        "held_out", is_school_leaving & is_sampled & F.col("atar_score").isNotNull()
    ).withColumn(
        "known", F.when(~F.col("held_out"), F.col("atar_score").cast("double"))
    )
    students = qualifications.filter(is_school_leaving)
    known_score = F.col("known")

    estimate = F.lit(None).cast("double")
    global_mean = students.agg(F.avg(known_score)).first()[0]
    if global_mean is not None:
        students = materialize(
            _add_leave_one_out_features(students, qualifications, global_mean)
        )
        school_effect = F.col("school_effect")
        other_score = F.col("other_score")
        gpa = F.col("mean_gpa")
        features = [
            school_effect,
            *features_when(other_score.isNotNull(), other_score, school_effect),
            *features_when(other_score.isNull() & gpa.isNotNull(), gpa, school_effect),
        ]
        prediction = fit_linear_regression(students, features, known_score)
        estimate = F.least(F.greatest(prediction, F.lit(0.0)), F.lit(100.0))
    return students.filter(known_score.isNull()).select(
        "qualification_id", "held_out", "atar_score", estimate.alias("estimate")
    )


def _add_leave_one_out_features(
    students: DataFrame, qualifications: DataFrame, global_mean: float
) -> DataFrame:
    """Add features that exclude each row's own score to avoid target leakage."""
    school_stats = (
        students.dropna(subset="institution_name")
        .groupBy("institution_name")
        .agg(F.sum("known").alias("school_sum"), F.count("known").alias("school_count"))
    )
    applicant_stats = qualifications.groupBy("applicant_id").agg(
        F.sum("known").alias("applicant_sum"),
        F.count("known").alias("applicant_count"),
        F.avg("gpa").alias("mean_gpa"),
    )
    own_sum = F.coalesce("known", F.lit(0))
    own_count = F.col("known").isNotNull().cast("int")
    peer_count = F.col("school_count") - own_count
    peer_residual_sum = F.col("school_sum") - own_sum - peer_count * global_mean
    other_sum = F.col("applicant_sum") - own_sum
    other_count = F.col("applicant_count") - own_count
    with_school = lookup(students, school_stats, ["institution_name"])
    return lookup(with_school, applicant_stats, ["applicant_id"]).select(
        "qualification_id",
        "held_out",
        "atar_score",
        "known",
        "mean_gpa",
        (peer_residual_sum / (peer_count + _PRIOR_WEIGHT)).alias("school_effect"),
        F.try_divide(other_sum, other_count).alias("other_score"),
    )
