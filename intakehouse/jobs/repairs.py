"""Repair and backfill jobs for an existing warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakehouse import schemas
from intakehouse.jobs.transforms import FACT_STATE_KEY
from intakehouse.operators.surrogate_keys import assign_surrogate_key
from intakehouse.operators.versions import repair_timeline
from intakehouse.plans import history
from intakehouse.plans.fact import rekey_facts
from intakehouse.plans.feeds import APPLICANT_VERSIONS
from intakehouse.plans.qualifications import retry_rejects
from intakehouse.plans.star import Star
from intakehouse.sources.scratch import materialize
from intakehouse.sources.tables import Table
from intakehouse.sources.warehouse import Warehouse

_VERSION_COLUMNS = {
    "applicant_sk": "bigint",
    "applicant_id": "bigint",
    "version_no": "int",
    **schemas.APPLICANT_COLUMNS,
    **schemas.VALIDITY_COLUMNS,
}
# Rebuilt histories have their own surrogate keys, so they are stored apart from the live dimension.
BACKFILLED_APPLICANTS = Table(
    "warehouse", "dim_applicant_backfilled", _VERSION_COLUMNS, key=("applicant_sk",)
)
REPLAYED_APPLICANTS = Table(
    "warehouse",
    "dim_applicant_replayed",
    {**_VERSION_COLUMNS, "opened_at": "timestamp_ntz"},
    key=("applicant_sk",),
)


def replay_applicants(warehouse: Warehouse) -> None:
    """Rebuild applicant history as if a merge had run after every load."""
    versions = history.replay_history(warehouse.read(schemas.RAW_APPLICANTS))
    warehouse.replace(REPLAYED_APPLICANTS, _assign_surrogate_keys(versions))


def backfill_applicants(warehouse: Warehouse) -> None:
    """Rebuild applicant history by change date, including changes that merges had to skip."""
    versions = history.backfill_history(warehouse.read(schemas.RAW_APPLICANTS))
    warehouse.replace(BACKFILLED_APPLICANTS, _assign_surrogate_keys(versions))


def _assign_surrogate_keys(versions: DataFrame) -> DataFrame:
    return assign_surrogate_key(
        versions, "applicant_sk", ["applicant_id", "version_no"]
    )


def mend_applicant_timeline(warehouse: Warehouse) -> None:
    """Repair gaps and overlaps in applicant history, leaving one current version per applicant."""
    versions = repair_timeline(
        warehouse.read(schemas.DIM_APPLICANT), APPLICANT_VERSIONS
    )
    warehouse.replace(schemas.DIM_APPLICANT, versions)
    # Any version may have become current, so the next incremental run must resolve all keys again.
    warehouse.marks.get(FACT_STATE_KEY, {}).pop("highest_keys", None)


def rekey_fact(warehouse: Warehouse) -> DataFrame:
    """Rekey facts to current dimension rows without reading the raw log; drop unmatched facts.

    Returns:
        Every original fact row with its old and new keys and the ``action`` taken.
    """
    facts = materialize(rekey_facts(Star(warehouse.read)))
    warehouse.replace(
        schemas.FACT_PREFERENCE, facts.filter(F.col("action") != "dropped")
    )
    return facts


def recover_rejects(
    warehouse: Warehouse, applicants: DataFrame | None = None
) -> DataFrame:
    """Load rejected qualifications whose applicant has arrived, retaining the rejects for audit.

    Args:
        warehouse: The warehouse to repair.
        applicants: The applicant ids to treat as arrived. Defaults to the current applicants.

    Returns:
        Every rejected qualification with its ``outcome``.
    """
    star = Star(warehouse.read)
    if applicants is None:
        applicants = star.applicants.filter("is_current")
    rejects = warehouse.read(schemas.REJECT_QUALIFICATIONS)
    retried = materialize(retry_rejects(rejects, star.qualifications, applicants))
    recovered = assign_surrogate_key(
        retried.filter(F.col("outcome") == "recovered").withColumn(
            "action", F.lit("inserted")
        ),
        "qualification_sk",
        ["qualification_id"],
        star.qualifications,
    )
    warehouse.append(schemas.DIM_QUALIFICATION, recovered)
    return retried
