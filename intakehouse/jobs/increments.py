"""Incremental updates of the fact table and the mart.

The first incremental run writes the tables in buckets. Later runs read the newly landed rows, and
read and write only the buckets that contain their keys.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakehouse import schemas
from intakehouse.jobs import transforms
from intakehouse.jobs.ledger import MergeState, MergeResult
from intakehouse.operators.joins import lookup, semi_join, anti_join, union_all
from intakehouse.operators.multisets import apply_changes, change_feed
from intakehouse.operators.staging import Feed
from intakehouse.operators.surrogate_keys import highest_key
from intakehouse.plans.fact import is_resolved, deduplicate_and_resolve_keys
from intakehouse.plans.feeds import APPLICANTS, PREFERENCES, QUALIFICATIONS
from intakehouse.plans.mart import COURSE_NAME_COLUMNS, accepted_offers_for_applicants
from intakehouse.plans.qualifications import flag_orphans
from intakehouse.plans.star import Star, is_accepted
from intakehouse.session import concurrently
from intakehouse.sources.scratch import materialize
from intakehouse.sources.tables import Table, timestamp
from intakehouse.sources.warehouse import Buckets, Warehouse

# Preferences whose applicant or course is not known yet. They are retried when either arrives.
PENDING_PREFERENCES = Table(
    "staging",
    "waiting_preferences",
    schemas.STAGED_COLUMNS["preferences"],
    bucket_key="applicant_id",
)
MART_CHANGES = Table(
    "mart",
    "accepted_offers_changes",
    {"change": "string", **schemas.ACCEPTED_OFFER_COLUMNS, "run_ts": "timestamp_ntz"},
    stamp="run_ts",
)

_CONSUMER_NAME = "increments"
_APPLICANT_KEY = ["applicant_id"]


def get_fact_watermark(warehouse: Warehouse) -> datetime | None:
    """Return the fact table's stored watermark, falling back to its latest load time."""
    if stored_watermark := warehouse.marks.get(transforms.FACT_STATE_KEY, {}).get(
        "merged_until"
    ):
        return datetime.fromisoformat(stored_watermark)
    return _get_latest_load_ts(warehouse.read(schemas.FACT_PREFERENCE))


def truncate_fact_if_rebuilt(warehouse: Warehouse) -> bool:
    """Truncate the fact table if a full rebuild wrote it last, and return whether it did.

    A rebuild keeps neither load times nor pending rows, so the whole raw log must be merged again.
    No data is lost, because every rebuilt row came from that log.
    """
    was_rebuilt = warehouse.marks.get(transforms.FACT_STATE_KEY, {}).get(
        "rebuilt", False
    )
    if was_rebuilt:
        warehouse.drop(schemas.FACT_PREFERENCE)
        warehouse.drop(PENDING_PREFERENCES)
        warehouse.marks[transforms.FACT_STATE_KEY] = {}
    return was_rebuilt


def merge_new_preferences(
    warehouse: Warehouse, until: datetime | None = None
) -> DataFrame:
    """Run ``merge_preferences`` on unmerged loads up to ``until`` and advance the watermark."""
    truncate_fact_if_rebuilt(warehouse)
    watermark = get_fact_watermark(warehouse)
    new_rows = _read_unmerged_preferences(warehouse, watermark, until)
    keyed_preferences, latest_load_ts = concurrently(
        warehouse.spark,
        partial(merge_preferences, warehouse, new_rows),
        partial(_get_latest_load_ts, new_rows),
    )
    new_watermark = max(filter(None, (watermark, latest_load_ts)), default=None)
    warehouse.marks[transforms.FACT_STATE_KEY] |= {
        "merged_until": new_watermark and new_watermark.isoformat(),
        "took_all": until is None,
    }
    return keyed_preferences


def merge_preferences(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Merge raw preferences into the fact table and rekey facts to new applicant versions.

    New and existing rows are deduplicated as in a rebuild, so facts keep their raw row's load time.
    The first merge processes the whole fact table, which may contain duplicates and stale keys.

    Returns:
        The deduplicated preferences of the affected applicants, with null keys where unresolved.
    """
    state = warehouse.marks.setdefault(transforms.FACT_STATE_KEY, {})
    fact_table = schemas.FACT_PREFERENCE
    staged = materialize(PREFERENCES.stage(raw))
    max_keys = concurrently(
        warehouse.spark,
        *(
            partial(highest_key, warehouse.used_keys(t), t.surrogate)
            for t in fact_table.parents
        ),
    )
    affected_ids = None
    buckets = warehouse.all_buckets
    versions = warehouse.read_new(schemas.DIM_APPLICANT, _CONSUMER_NAME)
    if "highest_keys" in state:
        last_applicant_sk, last_course_sk = state["highest_keys"]
        change_sources = [
            staged,
            versions.filter(F.col("applicant_sk") > last_applicant_sk),
        ]
        if max_keys[1] > last_course_sk:
            new_courses = warehouse.read(schemas.DIM_COURSE).filter(
                F.col("course_sk") > last_course_sk
            )
            change_sources.append(
                semi_join(
                    warehouse.read(PENDING_PREFERENCES), new_courses, ["course_code"]
                )
            )
        affected_ids = _get_distinct_applicant_ids(*change_sources)
        buckets = warehouse.buckets_of(fact_table, affected_ids)

    # Buckets are rewritten in full, and filtering to affected rows costs more than processing all.
    facts = warehouse.read_live(fact_table, buckets).drop("applicant_sk", "course_sk")
    pending = warehouse.read_live(PENDING_PREFERENCES, buckets)
    candidates = union_all([facts, pending, staged], fill_missing=True)
    keyed_preferences = materialize(
        deduplicate_and_resolve_keys(candidates, _read_star(warehouse, buckets))
    )
    overwrite_buckets = partial(
        warehouse.replace_live, buckets=buckets, rebalance=False
    )
    concurrently(
        warehouse.spark,
        partial(overwrite_buckets, fact_table, keyed_preferences.filter(is_resolved())),
        partial(
            overwrite_buckets,
            PENDING_PREFERENCES,
            keyed_preferences.filter(~is_resolved()),
        ),
    )
    state["highest_keys"] = max_keys
    return (
        keyed_preferences
        if affected_ids is None
        else lookup(keyed_preferences, affected_ids, _APPLICANT_KEY, "semi")
    )


def _read_unmerged_preferences(
    warehouse: Warehouse, watermark: datetime | None, until: datetime | None
) -> DataFrame:
    """Read raw rows loaded after ``watermark`` and up to ``until``, plus late-arriving older ones."""
    raw_table = schemas.RAW_PREFERENCES
    load_ts = F.col("load_ts")
    state = warehouse.marks.get(transforms.FACT_STATE_KEY)
    newly_landed = warehouse.read_new(raw_table, _CONSUMER_NAME)
    is_after_watermark = load_ts > timestamp(watermark) if watermark else F.lit(True)
    is_within_cutoff = load_ts <= timestamp(until) if until else F.lit(True)
    candidates = (
        newly_landed if state and state.get("took_all") else warehouse.read(raw_table)
    )
    rows = candidates.filter(is_after_watermark & is_within_cutoff)
    if state is None:
        # A fact table that was built elsewhere is assumed to include all older loads.
        return rows
    return rows.unionByName(newly_landed.filter(~is_after_watermark))


def _get_latest_load_ts(rows: DataFrame) -> datetime | None:
    return rows.agg(F.max("load_ts")).first()[0]


def refresh_incrementally(warehouse: Warehouse) -> None:
    """Merge the raw logs into the warehouse, preserving existing facts, and log mart changes.

    An existing mart must be in sync with the warehouse tables. A missing mart is built first.

    Raises:
        RuleViolationError: If the written rows violate a declared constraint.
    """
    if not warehouse.has(schemas.ACCEPTED_OFFERS):
        transforms.rebuild_mart(warehouse)
    ledger = MergeState(warehouse, _CONSUMER_NAME)
    previous_courses = warehouse.read(schemas.DIM_COURSE)
    applicants, incoming_qualifications, *_ = concurrently(
        warehouse.spark,
        partial(_merge_applicants, ledger),
        partial(_merge_staged_qualifications, ledger),
        partial(transforms.upsert_courses, warehouse),
        partial(transforms.keep_unreadable_rows, warehouse),
    )
    preferences, qualifications = concurrently(
        warehouse.spark,
        partial(merge_new_preferences, warehouse),
        partial(_load_qualifications, ledger, incoming_qualifications, applicants),
    )

    is_current_run = F.col("load_ts") == timestamp(warehouse.run_ts)
    affected_ids = _get_distinct_applicant_ids(
        warehouse.read_live(schemas.DIM_APPLICANT, applicants.buckets).filter(
            is_current_run
        ),
        qualifications.filter(is_current_run),
        preferences,
        _get_renamed_course_acceptances(Star(warehouse.read), previous_courses),
    )
    buckets = warehouse.buckets_of(schemas.ACCEPTED_OFFERS, affected_ids)
    updated_star = _read_star(warehouse, buckets | applicants.buckets).replacing(
        schemas.DIM_QUALIFICATION, qualifications
    )
    concurrently(
        warehouse.spark,
        partial(_update_mart, ledger, affected_ids, buckets),
        partial(
            transforms.verify_rows,
            {t: updated_star.read(t) for t in schemas.STAR_TABLES},
        ),
    )


def _read_new_candidates(warehouse: Warehouse, feed: Feed) -> DataFrame:
    return materialize(feed.candidates(warehouse.read_new(feed.log, _CONSUMER_NAME)))


def _merge_applicants(ledger: MergeState) -> MergeResult:
    warehouse = ledger.warehouse
    merge_result = ledger.merge(APPLICANTS, _read_new_candidates(warehouse, APPLICANTS))
    versions = transforms.compute_applicant_versions(
        warehouse, merge_result.after, merge_result.buckets
    )
    warehouse.replace_live(schemas.DIM_APPLICANT, versions, merge_result.buckets)
    return merge_result


def _merge_staged_qualifications(ledger: MergeState) -> DataFrame:
    """Merge new qualification rows into staging and return the latest record per affected key."""
    warehouse = ledger.warehouse
    rows_to_link = new_rows = _read_new_candidates(warehouse, QUALIFICATIONS)
    if not warehouse.has(ledger.links):
        rejects = warehouse.read(schemas.REJECT_QUALIFICATIONS).select(
            "qualification_id", F.col("applicant_id").try_cast("bigint")
        )
        existing = warehouse.read(schemas.DIM_QUALIFICATION)
        rows_to_link = union_all(
            df.select(*rejects.columns) for df in (new_rows, existing, rejects)
        )
    merge_result, _ = concurrently(
        warehouse.spark,
        partial(ledger.merge, QUALIFICATIONS, new_rows),
        partial(ledger.link, rows_to_link),
    )
    return merge_result.after


def _load_qualifications(
    ledger: MergeState, sent: DataFrame, applicants: MergeResult
) -> DataFrame:
    """Upsert incoming rows and new applicants' pending rows; return the rewritten buckets' rows."""
    warehouse = ledger.warehouse
    table = schemas.DIM_QUALIFICATION
    latest_table = ledger.winners(QUALIFICATIONS)
    new_applicants = anti_join(applicants.after, applicants.before, _APPLICANT_KEY)
    pending = ledger.qualifications_of(latest_table, new_applicants, applicants.buckets)
    candidates = materialize(QUALIFICATIONS.winners(sent.unionByName(pending)))
    buckets, applicant_buckets = concurrently(
        warehouse.spark,
        *(
            partial(warehouse.buckets_of, t, candidates)
            for t in (table, schemas.DIM_APPLICANT)
        ),
    )
    applicant_rows = warehouse.read_live(schemas.DIM_APPLICANT, applicant_buckets)
    flagged = materialize(flag_orphans(candidates, applicant_rows))
    transforms.run_concurrently(
        warehouse,
        partial(transforms.upsert_qualifications, routed=flagged, buckets=buckets),
        partial(transforms.quarantine_orphans, routed=flagged),
    )
    return warehouse.read_live(table, buckets)


def _update_mart(
    ledger: MergeState, applicant_ids: DataFrame, buckets: Buckets
) -> None:
    warehouse = ledger.warehouse
    table = schemas.DIM_QUALIFICATION
    qualifications = ledger.qualifications_of(table, applicant_ids, buckets)
    star = _read_star(warehouse, buckets).replacing(table, qualifications)
    mart = star.read(schemas.ACCEPTED_OFFERS).drop("load_ts")
    old_rows = lookup(mart, applicant_ids, _APPLICANT_KEY, "semi")
    warehouse.append(
        MART_CHANGES,
        change_feed(old_rows, accepted_offers_for_applicants(star, applicant_ids)),
    )
    changes = warehouse.read_new(MART_CHANGES, schemas.ACCEPTED_OFFERS.name)
    warehouse.replace_live(
        schemas.ACCEPTED_OFFERS, apply_changes(mart, changes, _APPLICANT_KEY), buckets
    )


def _read_star(warehouse: Warehouse, buckets: Buckets) -> Star:
    """Read the star schema, pruning tables bucketed by applicant to the given buckets."""
    return Star(
        lambda t: warehouse.read_live(
            t, buckets if t.bucket_key in _APPLICANT_KEY else None
        )
    )


def _get_distinct_applicant_ids(*dfs: DataFrame) -> DataFrame:
    return materialize(union_all(df.select(*_APPLICANT_KEY) for df in dfs).distinct())


def _get_renamed_course_acceptances(
    star: Star, previous_courses: DataFrame
) -> DataFrame:
    """Return acceptances of renamed courses, skipping the full fact scan if none was renamed."""
    existing_courses = semi_join(star.courses, previous_courses, ["course_sk"])
    renamed_courses = anti_join(
        existing_courses, previous_courses, ["course_sk", *COURSE_NAME_COLUMNS]
    )
    acceptances = star.preferences.filter(
        is_accepted() & F.lit(not renamed_courses.isEmpty())
    )
    return semi_join(acceptances, renamed_courses, ["course_sk"])
