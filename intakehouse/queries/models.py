"""Entry points for running predictive models on the stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from intakehouse import schemas
from intakehouse.models import forecast, matching, outcomes, recommendations, scores
from intakehouse.queries.inputs import read, read_stored_star


def predict_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the offer probability for each preference in the latest year."""
    return outcomes.predict_offers(read_stored_star(spark, data_dir))


def predict_acceptances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the acceptance probability for each offer in the latest year."""
    return outcomes.predict_acceptances(read_stored_star(spark, data_dir))


def estimate_missing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ATAR scores for school leavers who have no score or are in the holdout set."""
    return scores.estimate_missing_scores(read_stored_star(spark, data_dir))


def recommend_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five additional courses for each applicant in the latest year."""
    return recommendations.recommend_courses(read_stored_star(spark, data_dir))


def forecast_course_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's preference and acceptance counts for each course."""
    return forecast.forecast_course_demand(read_stored_star(spark, data_dir))


def learn_applicant_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate pairs of duplicate applicants with their match probability."""
    dimension_df = read(spark, data_dir, schemas.DIM_APPLICANT)
    return matching.applicant_matches(
        dimension_df, read(spark, data_dir, schemas.RAW_APPLICANTS)
    )
