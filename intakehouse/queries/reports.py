"""Entry points for reports on the stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from intakehouse.plans.mart import accepted_offers
from intakehouse.queries.inputs import read_stored_star
from intakehouse.reports import applicants, demand, merit, offers


def course_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count preferences, offers and acceptances by course and year."""
    return demand.course_demand(read_stored_star(spark, data_dir))


def approx_applicant_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct applicant counts per institution, yearly and cumulative."""
    return demand.applicant_reach(read_stored_star(spark, data_dir))


def co_preferred_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five courses that most often co-occur with each course in preference lists."""
    return demand.co_preferred_courses(read_stored_star(spark, data_dir))


def course_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank courses by their relative order in applicants' preference lists."""
    return demand.course_standing(read_stored_star(spark, data_dir))


def course_merit_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all applicants by best score within each course and year."""
    return merit.merit_list(read_stored_star(spark, data_dir))


def passed_over_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applicants who were rejected despite meeting the cutoff."""
    return merit.passed_over_applicants(read_stored_star(spark, data_dir))


def effective_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published cutoffs with the scores of applicants who received offers."""
    return merit.effective_cutoffs(read_stored_star(spark, data_dir))


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of applicant scores across each course's preferences."""
    return merit.score_percentiles(read_stored_star(spark, data_dir))


def allocate_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each year's course places by merit and preference order."""
    return merit.allocate_places(read_stored_star(spark, data_dir))


def offer_funnel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applicants at each funnel stage (applied, offered, accepted), with subtotals."""
    return offers.offer_funnel(read_stored_star(spark, data_dir))


def open_offer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each institution's daily backlog of offers awaiting a response."""
    return offers.open_offer_backlog(read_stored_star(spark, data_dir))


def declined_offer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the destinations of applicants who declined each institution's offers."""
    return offers.declined_offer_flows(read_stored_star(spark, data_dir))


def top_feeder_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each institution's top ten feeder schools by number of applicants who accepted."""
    return offers.top_feeder_schools(read_stored_star(spark, data_dir))


def outcomes_by_qualification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the applicant placement rate by primary qualification and score band."""
    return offers.outcomes_by_qualification(
        accepted_offers(read_stored_star(spark, data_dir))
    )


def applicants_at_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applicants by state at each month end."""
    return applicants.month_end_headcount(read_stored_star(spark, data_dir))


def state_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report applicants' interstate moves by year."""
    return applicants.state_moves(read_stored_star(spark, data_dir))


def returning_applicant_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reapplications and placements for each yearly cohort of first-time applicants."""
    return applicants.returning_cohorts(read_stored_star(spark, data_dir))


def near_duplicate_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of applicant IDs that are likely duplicate registrations."""
    return applicants.near_duplicates(read_stored_star(spark, data_dir))


def consolidated_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each applicant ID to its resolved identity and golden record."""
    return applicants.consolidated_applicants(read_stored_star(spark, data_dir))


def applicant_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster applicants that are transitively linked by shared emails or phone numbers."""
    return applicants.identity_clusters(read_stored_star(spark, data_dir))
