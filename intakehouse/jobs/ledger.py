"""Persistent state that lets an incremental job avoid rereading earlier batches.

The state holds the latest staged record per key and every qualification ever linked to each
applicant. It is stored in buckets, and a batch reads only the buckets that contain its keys.
"""

from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame

from intakehouse import schemas
from intakehouse.operators.joins import semi_join
from intakehouse.operators.staging import Feed
from intakehouse.plans.feeds import COURSES
from intakehouse.sources.tables import Table
from intakehouse.sources.warehouse import Buckets, Warehouse

_LINK_COLUMNS = {"applicant_id": "bigint", "qualification_id": "string"}


class MergeResult(NamedTuple):
    """The latest records for a batch's keys ``before`` and ``after`` a merge, and their buckets."""

    before: DataFrame
    after: DataFrame
    buckets: Buckets


class MergeState:
    """One job's state tables. Methods read their inputs several times, so materialise them first."""

    def __init__(self, warehouse: Warehouse, job: str):
        self.warehouse, self.job = warehouse, job
        self.links = _links_table(job)

    def winners(self, feed: Feed) -> Table:
        """Return the table that holds the feed's latest record per key."""
        return _latest_records_table(self.job, feed)

    def merge(self, feed: Feed, staged: DataFrame) -> MergeResult:
        """Merge a batch's staged rows into the state, keeping the latest record per key."""
        warehouse = self.warehouse
        table = self.winners(feed)
        buckets = warehouse.buckets_of(table, staged)
        existing = warehouse.read_live(table, buckets)
        is_first_batch = not warehouse.has(table)
        latest_records = feed.winners(existing.unionByName(staged))
        warehouse.replace_live(table, latest_records, buckets, rebalance=False)
        merged = warehouse.read_live(table, buckets)
        if is_first_batch:
            return MergeResult(existing, merged, buckets)
        return MergeResult(
            *(semi_join(df, staged, feed.grain) for df in (existing, merged)), buckets
        )

    def link(self, qualifications: DataFrame) -> None:
        """Add each row's applicant-qualification pair to the links table."""
        warehouse = self.warehouse
        new_links = qualifications.select(*_LINK_COLUMNS).dropna()
        buckets = warehouse.buckets_of(self.links, new_links)
        links = warehouse.read_live(self.links, buckets).union(new_links).distinct()
        warehouse.replace_live(self.links, links, buckets, rebalance=False)

    def qualifications_of(
        self, table: Table, applicants: DataFrame, buckets: Buckets
    ) -> DataFrame:
        """Read the given applicants' rows from a table bucketed by qualification.

        ``buckets`` refers to the applicants' buckets, not those of ``table``.
        """
        warehouse = self.warehouse
        links = semi_join(
            warehouse.read_live(self.links, buckets), applicants, ["applicant_id"]
        )
        rows = warehouse.read_live(table, warehouse.buckets_of(table, links))
        return semi_join(rows, applicants, ["applicant_id"])


@cache
def _latest_records_table(job: str, feed: Feed) -> Table:
    columns = schemas.STAGED_COLUMNS[feed.entity]
    bucket_key = None if feed is COURSES else feed.grain[0]
    return Table(
        "staging", f"{job}_{feed.entity}", columns, feed.grain, bucket_key=bucket_key
    )


@cache
def _links_table(job: str) -> Table:
    return Table(
        "staging",
        f"{job}_links",
        _LINK_COLUMNS,
        tuple(_LINK_COLUMNS),
        bucket_key="applicant_id",
    )
