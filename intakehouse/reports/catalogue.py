"""Registry of the named reports, audits and predictions available for a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from intakehouse import schemas
from intakehouse.jobs import (
    gates,
    increments,
    landing,
    purges,
    quality,
    repairs,
    restores,
)
from intakehouse.jobs.attempts import ATTEMPT_LOG
from intakehouse.jobs.late_files import MERGED_FILES
from intakehouse.jobs.loads import RUN_LOG
from intakehouse.jobs.transforms import QUARANTINED_ROWS
from intakehouse.models import forecast, matching, outcomes, recommendations, scores
from intakehouse.operators.versions import find_timeline_issues
from intakehouse.plans import audits, checks, fact, history, mart
from intakehouse.plans.feeds import APPLICANT_VERSIONS
from intakehouse.plans.star import Star
from intakehouse.reports import applicants, demand, merit, offers
from intakehouse.sources.tables import Table
from intakehouse.sources.warehouse import Warehouse
from intakehouse.streaming.dimensions import ROUTED_QUALIFICATIONS, STREAMED_APPLICANTS
from intakehouse.streaming.preferences import PREFERENCE_QUALITY_LOG, WEEKLY_OFFERS

Report = Callable[[Warehouse], DataFrame]

# Tables that SQL statements can reference.
TABLES = (
    *schemas.CORE_TABLES,
    landing.MANIFEST,
    QUARANTINED_ROWS,
    RUN_LOG,
    ATTEMPT_LOG,
    MERGED_FILES,
    restores.RECOVERY_LOG,
    purges.PURGE_LOG,
    quality.QUALITY_LOG,
    increments.MART_CHANGES,
    increments.PENDING_PREFERENCES,
    *gates.STAGED_TABLES.values(),
    repairs.REPLAYED_APPLICANTS,
    repairs.BACKFILLED_APPLICANTS,
    STREAMED_APPLICANTS,
    ROUTED_QUALIFICATIONS,
    WEEKLY_OFFERS,
    PREFERENCE_QUALITY_LOG,
)


def run_sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a Spark SQL statement after registering the tables it references as temporary views."""
    for table in TABLES:
        if table.name in statement.lower():
            warehouse.read(table).createOrReplaceTempView(table.name)
    return warehouse.spark.sql(statement)


def _report_from_star(report: Callable[[Star], DataFrame]) -> Report:
    return lambda warehouse: report(Star(warehouse.read))


def _report_from_tables(report: Callable[..., DataFrame], *tables: Table) -> Report:
    return lambda warehouse: report(*map(warehouse.read, tables))


REPORTS: dict[str, Report] = {
    # Loads and data quality.
    "violations": quality.violations,
    "verification-sample": _report_from_star(checks.verification_sample),
    "raw-profile": lambda warehouse: audits.profile_raw_logs(warehouse.read),
    "load-drift": lambda warehouse: audits.detect_load_drift(warehouse.read),
    "hot-keys": lambda warehouse: audits.hot_keys(warehouse.read),
    "repeated-keys": lambda warehouse: audits.find_duplicate_keys(warehouse.read),
    "pending-changes": _report_from_tables(
        history.pending_changes, schemas.DIM_APPLICANT, schemas.RAW_APPLICANTS
    ),
    "applicant-loads": _report_from_tables(
        audits.reconcile_applicant_loads, schemas.RAW_APPLICANTS
    ),
    "dropped-preferences": lambda warehouse: audits.dropped_preferences(
        warehouse.read(schemas.RAW_PREFERENCES),
        warehouse.read(schemas.DIM_APPLICANT).filter("is_current"),
        warehouse.read(schemas.DIM_COURSE),
    ),
    "timeline-problems": lambda warehouse: find_timeline_issues(
        warehouse.read(schemas.DIM_APPLICANT), APPLICANT_VERSIONS
    ),
    # Applicants.
    "month-end-headcount": _report_from_star(applicants.month_end_headcount),
    "state-moves": _report_from_star(applicants.state_moves),
    "returning-cohorts": _report_from_star(applicants.returning_cohorts),
    "near-duplicates": _report_from_star(applicants.near_duplicates),
    "consolidated-applicants": _report_from_star(applicants.consolidated_applicants),
    "identity-clusters": _report_from_star(applicants.identity_clusters),
    "ranked-qualifications": _report_from_star(mart.ranked_qualifications),
    # Courses.
    "course-demand": _report_from_star(demand.course_demand),
    "course-terms": _report_from_tables(history.course_terms, schemas.RAW_COURSES),
    "applicant-reach": _report_from_star(demand.applicant_reach),
    "co-preferred-courses": _report_from_star(demand.co_preferred_courses),
    "course-standing": _report_from_star(demand.course_standing),
    # Scores.
    "merit-list": _report_from_star(merit.merit_list),
    "effective-cutoffs": _report_from_star(merit.effective_cutoffs),
    "score-percentiles": _report_from_star(merit.score_percentiles),
    "offers-below-cutoff": _report_from_star(checks.offers_below_cutoff),
    "passed-over-applicants": _report_from_star(merit.passed_over_applicants),
    "allocated-places": _report_from_star(merit.allocate_places),
    # Offers.
    "offers-as-of": _report_from_star(fact.offers_as_of),
    "offer-funnel": _report_from_star(offers.offer_funnel),
    "open-offer-backlog": _report_from_star(offers.open_offer_backlog),
    "declined-offer-flows": _report_from_star(offers.declined_offer_flows),
    "top-feeder-schools": _report_from_star(offers.top_feeder_schools),
    "outcomes-by-qualification": _report_from_tables(
        offers.outcomes_by_qualification, schemas.ACCEPTED_OFFERS
    ),
    # Predictions.
    "offer-chances": _report_from_star(outcomes.predict_offers),
    "acceptance-chances": _report_from_star(outcomes.predict_acceptances),
    "estimated-scores": _report_from_star(scores.estimate_missing_scores),
    "recommended-courses": _report_from_star(recommendations.recommend_courses),
    "demand-forecast": _report_from_star(forecast.forecast_course_demand),
    "applicant-matches": _report_from_tables(
        matching.applicant_matches, schemas.DIM_APPLICANT, schemas.RAW_APPLICANTS
    ),
}
