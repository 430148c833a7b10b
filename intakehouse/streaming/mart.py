"""Incremental mart updates from the four raw log streams, which may arrive in any order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from intakehouse import schemas
from intakehouse.jobs.ledger import MergeState, MergeResult
from intakehouse.operators.joins import lookup, semi_join, anti_join, union_all
from intakehouse.operators.staging import Feed
from intakehouse.plans.feeds import (
    APPLICANTS,
    COURSES,
    FEEDS,
    PREFERENCES,
    QUALIFICATIONS,
)
from intakehouse.plans.mart import COURSE_NAME_COLUMNS, accepted_offers
from intakehouse.plans.star import Star, is_accepted
from intakehouse.session import concurrently
from intakehouse.sources.scratch import materialize
from intakehouse.sources.warehouse import Buckets, Warehouse
from intakehouse.streaming.runner import read_staged, select_feed_rows, start


def maintain_mart(
    spark: SparkSession, inbox: str, warehouse_dir: str, every: str | None = None
) -> StreamingQuery:
    """Publish the mart after every batch, recomputing only the affected applicants.

    Raises:
        FileExistsError: If the warehouse has dimension or fact tables. Mart rows derived from them
            would be overwritten with results based only on the streamed rows.
    """
    if any(map(Warehouse(spark, warehouse_dir).has, schemas.STAR_TABLES)):
        raise FileExistsError(
            f"{warehouse_dir} is loaded in batches; stream into a new warehouse"
        )
    return start(
        "mart", read_staged(spark, inbox, *FEEDS), warehouse_dir, _update_mart, every
    )


def _update_mart(warehouse: Warehouse, batch: DataFrame) -> None:
    batch, merge_state = materialize(batch, warehouse.spark), MergeState(
        warehouse, "streamed"
    )
    _, courses, qualifications, *_ = concurrently(
        warehouse.spark,
        *(
            partial(merge_state.merge, feed, select_feed_rows(batch, feed))
            for feed in FEEDS
        ),
        partial(merge_state.link, select_feed_rows(batch, QUALIFICATIONS)),
    )
    affected_dfs = (
        *(
            select_feed_rows(batch, feed)
            for feed in (APPLICANTS, QUALIFICATIONS, PREFERENCES)
        ),
        qualifications.before,
        _get_renamed_course_acceptances(merge_state, courses),
    )
    affected_ids = materialize(
        union_all(df.select("applicant_id") for df in affected_dfs).distinct()
    )

    mart = schemas.ACCEPTED_OFFERS
    buckets = warehouse.buckets_of(mart, affected_ids)
    unchanged = lookup(
        warehouse.read_live(mart, buckets), affected_ids, ["applicant_id"], "anti"
    )
    recomputed = mart.conform(
        accepted_offers(_build_star_for_applicants(merge_state, affected_ids, buckets)),
        warehouse.run_ts,
    )
    warehouse.replace_live(mart, unchanged.union(recomputed), buckets)


def _get_renamed_course_acceptances(
    merge_state: MergeState, courses: MergeResult
) -> DataFrame:
    """Return acceptances for new or renamed courses, skipping the full scan if none changed."""
    renamed = anti_join(
        courses.after, courses.before, [*COURSES.grain, *COURSE_NAME_COLUMNS]
    )
    preferences = merge_state.warehouse.read(merge_state.winners(PREFERENCES))
    acceptances = preferences.filter(is_accepted() & F.lit(not renamed.isEmpty()))
    return semi_join(acceptances, renamed, COURSES.grain)


def _build_star_for_applicants(
    merge_state: MergeState, applicant_ids: DataFrame, buckets: Buckets
) -> Star:
    """Build these applicants' star schema as a refresh would, using natural keys as surrogates."""

    def read_for_applicants(feed: Feed) -> DataFrame:
        df = merge_state.warehouse.read_live(merge_state.winners(feed), buckets)
        return lookup(df, applicant_ids, ["applicant_id"], "semi")

    courses = merge_state.warehouse.read(merge_state.winners(COURSES))
    qualifications = merge_state.winners(QUALIFICATIONS)
    tables = {
        schemas.DIM_APPLICANT: read_for_applicants(APPLICANTS).withColumn(
            "is_current", F.lit(True)
        ),
        schemas.DIM_COURSE: courses.withColumn("course_sk", F.col("course_code")),
        schemas.DIM_QUALIFICATION: merge_state.qualifications_of(
            qualifications, applicant_ids, buckets
        ),
        schemas.FACT_PREFERENCE: read_for_applicants(PREFERENCES).withColumn(
            "course_sk", F.col("course_code")
        ),
    }
    return Star(lambda table: tables[table])
