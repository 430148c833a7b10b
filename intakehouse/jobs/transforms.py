"""Transforms from the raw logs to the mart. Each is idempotent, except for audit columns."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakehouse import schemas
from intakehouse.operators import rules
from intakehouse.operators.joins import union_all
from intakehouse.operators.quarantine import build_new_rejects
from intakehouse.operators.staging import Feed
from intakehouse.operators.upsert import upsert
from intakehouse.operators.versions import merge_versions
from intakehouse.plans.checks import declared_constraints
from intakehouse.plans.fact import resolve_keys
from intakehouse.plans.feeds import (
    APPLICANT_VERSIONS,
    APPLICANTS,
    COURSES,
    FEEDS,
    PREFERENCES,
    QUALIFICATIONS,
)
from intakehouse.plans.mart import accepted_offers
from intakehouse.plans.qualifications import ORPHAN_REASON, flag_orphans
from intakehouse.plans.star import Star
from intakehouse.session import concurrently
from intakehouse.sources.scratch import materialize
from intakehouse.sources.tables import Table
from intakehouse.sources.warehouse import Buckets, Warehouse

QUARANTINED_ROWS = Table(
    "audit",
    "set_aside_rows",
    {
        "entity": "string",
        "reason": "string",
        "fields": "map<string,string>",
        **schemas.LINEAGE_COLUMNS,
    },
)

# State key that tells an incremental load how the fact table was built.
FACT_STATE_KEY = "fact.state"

Transform = Callable[[Warehouse], object]


def candidates(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return the staged, deduplicated rows of a feed's full raw log."""
    return feed.candidates(warehouse.read(feed.log))


def keep_unreadable_rows(warehouse: Warehouse, feeds: Iterable[Feed] = FEEDS) -> None:
    """Quarantine newly landed rows that staging rejects, with their raw values and the reason."""

    def build_quarantine_rows(feed: Feed) -> DataFrame:
        fields = F.map_from_arrays(F.lit(feed.sources), F.array(*feed.sources))
        return feed.set_aside(
            warehouse.read_new(feed.log, QUARANTINED_ROWS.name)
        ).select(
            F.lit(feed.entity).alias("entity"),
            "reason",
            fields.alias("fields"),
            *schemas.LINEAGE_COLUMNS
        )

    warehouse.append(QUARANTINED_ROWS, union_all(map(build_quarantine_rows, feeds)))


def require_parsable_logs(warehouse: Warehouse) -> None:
    """Raise ``UnreadableRowsError`` if any raw log contains a row that staging would reject."""
    for feed in FEEDS:
        feed.require_readable(warehouse.read(feed.log))


def upsert_courses(warehouse: Warehouse) -> None:
    """Update existing courses from their latest row and insert new ones."""
    courses_df = upsert(
        warehouse.read(schemas.DIM_COURSE),
        candidates(warehouse, COURSES),
        COURSES.grain,
        "course_sk",
        warehouse.run_ts,
    )
    warehouse.replace(schemas.DIM_COURSE, courses_df)


def compute_applicant_versions(
    warehouse: Warehouse, updates_df: DataFrame, buckets: Buckets = None
) -> DataFrame:
    """Return the buckets' current and newly closed SCD Type 2 versions after merging updates."""
    table = schemas.DIM_APPLICANT
    current_df = warehouse.read_live(table, buckets)
    used_keys = warehouse.used_keys(table)
    return merge_versions(
        current_df, updates_df, APPLICANT_VERSIONS, warehouse.run_ts, used_keys
    )


def merge_applicants(warehouse: Warehouse) -> None:
    """Insert an SCD Type 2 version for each new or changed applicant and close superseded ones.

    Previously closed versions are not rewritten.
    """
    versions_df = compute_applicant_versions(
        warehouse, candidates(warehouse, APPLICANTS)
    )
    warehouse.replace_live(schemas.DIM_APPLICANT, versions_df)


def upsert_qualifications(
    warehouse: Warehouse, routed: DataFrame, buckets: Buckets = None
) -> None:
    """Upsert the rows not flagged by ``flag_orphans``. ``applicant_id`` is never updated."""
    table = schemas.DIM_QUALIFICATION
    qualifications_df = upsert(
        warehouse.read_live(table, buckets),
        routed.filter("NOT is_orphan"),
        table.natural_key,
        table.surrogate,
        warehouse.run_ts,
        insert_only=["applicant_id"],
        used_keys=warehouse.used_keys(table),
    )
    warehouse.replace_live(table, qualifications_df, buckets)


def quarantine_orphans(warehouse: Warehouse, routed: DataFrame) -> None:
    """Append rows flagged by ``flag_orphans`` to the reject table, unless already logged."""
    table = schemas.REJECT_QUALIFICATIONS
    orphans_df = routed.filter("is_orphan").select(
        *schemas.QUALIFICATION_COLUMNS, "source_file"
    )
    rejects_df = build_new_rejects(
        orphans_df, warehouse.read(table), QUALIFICATIONS.grain, ORPHAN_REASON
    )
    warehouse.append(table, rejects_df)


def load_qualifications(warehouse: Warehouse) -> None:
    """Upsert qualifications into the dimension and quarantine those with no current applicant."""
    applicants_df = warehouse.read(schemas.DIM_APPLICANT).filter("is_current")
    flagged_df = materialize(
        flag_orphans(candidates(warehouse, QUALIFICATIONS), applicants_df)
    )
    run_concurrently(
        warehouse,
        partial(upsert_qualifications, routed=flagged_df),
        partial(quarantine_orphans, routed=flagged_df),
    )


def rebuild_fact(warehouse: Warehouse) -> None:
    """Rebuild the fact table from deduplicated preferences with a known applicant and course."""
    preferences_df = candidates(warehouse, PREFERENCES).drop(*schemas.LINEAGE_COLUMNS)
    warehouse.replace(
        schemas.FACT_PREFERENCE, resolve_keys(preferences_df, Star(warehouse.read))
    )
    warehouse.marks[FACT_STATE_KEY] = {"rebuilt": True}


def rebuild_mart(warehouse: Warehouse) -> None:
    """Rebuild the accepted offers mart from the star schema."""
    warehouse.replace(schemas.ACCEPTED_OFFERS, accepted_offers(Star(warehouse.read)))


def verify(warehouse: Warehouse, tables: Iterable[Table] = schemas.STAR_TABLES) -> None:
    """Raise ``RuleViolationError`` if the stored tables violate a declared constraint."""
    verify_rows({table: warehouse.read(table) for table in tables})


def verify_rows(rows: Mapping[Table, DataFrame]) -> None:
    """Enforce constraints on table subsets, which must include all referenced parent rows."""
    rules.enforce(declared_constraints(rows))


def run_concurrently(warehouse: Warehouse, *transforms: Transform) -> list:
    """Run independent transforms concurrently and return their results."""
    return concurrently(
        warehouse.spark, *(partial(transform, warehouse) for transform in transforms)
    )


# Refresh steps in dependency order. The transforms within a step run concurrently.
REFRESH_STEPS: dict[str, tuple[Transform, ...]] = {
    "dimensions": (merge_applicants, upsert_courses, keep_unreadable_rows),
    "facts": (load_qualifications, rebuild_fact),
    "mart": (rebuild_mart, verify),
}


def refresh(warehouse: Warehouse, strict: bool = False) -> None:
    """Run a full refresh of the dimensions, rejects, fact table and mart from the raw logs.

    Raises:
        UnreadableRowsError: If ``strict`` is set and a log contains an unparsable value.
        RuleViolationError: If the result violates a declared constraint.
    """
    if strict:
        require_parsable_logs(warehouse)
    for transforms in REFRESH_STEPS.values():
        run_concurrently(warehouse, *transforms)
