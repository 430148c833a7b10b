"""All-or-nothing quality gates: a table is written only if all of its incoming rows are valid."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakehouse import schemas
from intakehouse.functions.comparing import any_of
from intakehouse.jobs import transforms
from intakehouse.operators import rules
from intakehouse.operators.joins import semi_join, anti_join, union_all
from intakehouse.operators.rules import Rule
from intakehouse.operators.staging import Feed
from intakehouse.plans.audits import staging_counts
from intakehouse.plans.feeds import (
    APPLICANTS,
    COURSES,
    FEEDS,
    PREFERENCES,
    QUALIFICATIONS,
)
from intakehouse.session import concurrently
from intakehouse.sources.scratch import materialize
from intakehouse.sources.tables import Table, timestamp
from intakehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGED_TABLES = {
    entity: Table("staging", f"staged_{entity}", columns)
    for entity, columns in schemas.STAGED_COLUMNS.items()
}

# Each table's source feed, and the parent tables that its foreign keys reference.
_FEEDS_BY_TABLE = dict(zip(schemas.STAR_TABLES, FEEDS))
_PARENT_TABLES = {
    schemas.DIM_QUALIFICATION: (schemas.DIM_APPLICANT,),
    schemas.FACT_PREFERENCE: schemas.FACT_PREFERENCE.parents,
}


def stage_readable_loads(warehouse: Warehouse) -> DataFrame:
    """Write each entity's staged rows, stopping before its first load with an unparseable value.

    Raw logs are append-only, so such a value also blocks every later load of that entity.

    Returns:
        One row per file, with its counts, ``file_ok`` and ``load_ok``.
    """
    files = materialize(
        union_all(staging_counts(feed, warehouse.read(feed.log)) for feed in FEEDS)
    )
    first_bad_loads = (
        files.filter(F.col("bad_rows") > 0).groupBy("entity").agg(F.min("load_ts"))
    )
    reject_filters = {
        entity: F.col("load_ts") >= timestamp(cutoff)
        for entity, cutoff in first_bad_loads.collect()
    }

    def stage_feed(feed: Feed) -> None:
        valid_df = warehouse.read(feed.log).filter(
            ~reject_filters.get(feed.entity, F.lit(False))
        )
        warehouse.replace(STAGED_TABLES[feed.entity], feed.stage(valid_df))

    concurrently(warehouse.spark, *(partial(stage_feed, feed) for feed in FEEDS))
    is_rejected = any_of(
        (F.col("entity") == entity) & condition
        for entity, condition in reject_filters.items()
    )
    return files.withColumns(
        {"file_ok": F.col("bad_rows") == 0, "load_ok": ~is_rejected}
    )


def load_within_constraints(warehouse: Warehouse) -> DataFrame:
    """Load only the tables whose incoming rows already satisfy all constraints.

    Unlike in a refresh, duplicates and orphans are not filtered out first: a single one rejects the
    write and leaves the table unchanged. A table is also skipped if its rows reference new rows of
    a rejected parent table.

    Returns:
        One row per table and constraint, with ``violations``, ``write_allowed`` (whether the
        table's own rows passed), and ``written`` (whether the table was loaded).

    Raises:
        RuleViolationError: If the written data still violates a declared constraint.
    """
    merged = transforms.compute_applicant_versions(
        warehouse, transforms.candidates(warehouse, APPLICANTS)
    )
    versions = merged.unionByName(
        warehouse.read(schemas.DIM_APPLICANT).filter("NOT is_current")
    )
    results = materialize(
        rules.build_suite_report(_build_constraints(warehouse, versions))
    )
    passed_suites = {row.suite for row in results.filter("suite_passed").collect()}

    loaders = {
        schemas.DIM_APPLICANT: lambda target: target.replace_live(
            schemas.DIM_APPLICANT, merged
        ),
        schemas.DIM_COURSE: transforms.upsert_courses,
        schemas.DIM_QUALIFICATION: transforms.load_qualifications,
        schemas.FACT_PREFERENCE: transforms.rebuild_fact,
    }
    written: list[Table] = []
    for table, loader in loaders.items():
        if table.name in passed_suites and not _depends_on_rejected_parent(
            warehouse, table, written
        ):
            loader(warehouse)
            written.append(table)
    if written:
        transforms.verify(
            warehouse, set(written).union(*(table.parents for table in written))
        )

    return results.select(
        F.col("suite").alias("table_name"),
        F.col("check_name").alias("constraint_name"),
        "violations",
        F.col("suite_passed").alias("write_allowed"),
        F.col("suite").isin([table.name for table in written]).alias("written"),
    )


def _depends_on_rejected_parent(
    warehouse: Warehouse, table: Table, written: list[Table]
) -> bool:
    """Check whether any incoming row references a key that only a rejected write would add."""

    def stage_incoming_rows(target: Table) -> DataFrame:
        return _FEEDS_BY_TABLE[target].stage(
            warehouse.read(_FEEDS_BY_TABLE[target].log)
        )

    for parent in _PARENT_TABLES.get(table, ()):
        if parent not in written:
            join_key = _FEEDS_BY_TABLE[parent].grain
            unwritten_df = anti_join(
                stage_incoming_rows(parent), warehouse.read_live(parent), join_key
            )
            if not semi_join(
                stage_incoming_rows(table), unwritten_df, join_key
            ).isEmpty():
                log.warning(
                    "%s is left as it was, because %s was refused",
                    table.name,
                    parent.name,
                )
                return True
    return False


def _build_constraints(
    warehouse: Warehouse, applicants: DataFrame
) -> dict[str, list[Rule]]:
    courses, qualifications, preferences = (
        feed.stage(warehouse.read(feed.log))
        for feed in (COURSES, QUALIFICATIONS, PREFERENCES)
    )
    # Several rules read the largest log's keys, so materialize them to parse the log only once.
    preferences = materialize(
        preferences.select("preference_id", "applicant_id", "course_code")
    )
    all_courses = union_all(
        df.select("course_code") for df in (courses, warehouse.read(schemas.DIM_COURSE))
    )

    def build_fk_rule(name: str, column: str, parent: DataFrame) -> Rule:
        return rules.foreign_key(
            name, preferences.dropna(subset=column), parent, {column: column}
        )

    return {
        schemas.DIM_APPLICANT.name: [
            rules.unique("primary_key", applicants, ["applicant_sk"])
        ],
        schemas.DIM_COURSE.name: [
            rules.unique("unique_code", courses, ["course_code"])
        ],
        schemas.DIM_QUALIFICATION.name: [
            rules.unique("unique_id", qualifications, ["qualification_id"]),
            rules.not_null("applicant_not_null", qualifications, ["applicant_id"]),
        ],
        schemas.FACT_PREFERENCE.name: [
            rules.unique("primary_key", preferences, ["preference_id"]),
            rules.not_null("applicant_not_null", preferences, ["applicant_id"]),
            rules.not_null("course_not_null", preferences, ["course_code"]),
            build_fk_rule("applicant_exists", "applicant_id", applicants),
            build_fk_rule("course_exists", "course_code", all_courses),
        ],
    }
