"""Resumable end-to-end loads, from extracts to a published release."""

import logging
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakehouse import schemas
from intakehouse.jobs.landing import land, validate_new_files
from intakehouse.jobs.transforms import (
    REFRESH_STEPS,
    rebuild_mart,
    require_parsable_logs,
    run_concurrently,
)
from intakehouse.operators.joins import union_all
from intakehouse.sources.scratch import scratch_scope
from intakehouse.sources.tables import Table, timestamp
from intakehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RUN_LOG = Table(
    "audit",
    "run_log",
    {
        "load_ts": "timestamp_ntz",
        "table_name": "string",
        "row_count": "bigint",
        "run_ts": "timestamp_ntz",
    },
    stamp="run_ts",
)

_PROGRESS_KEY = "load.progress"


def load(
    records: DataFrame,
    warehouse_dir: str,
    *,
    run_per_delivery: bool = False,
    strict: bool = False,
    stop_after: str | None = None,
) -> Warehouse:
    """Land the new files among the records and refresh the warehouse, creating it if needed.

    Progress is checkpointed after every step. An interrupted run is first resumed from its last
    checkpoint. Files that have already landed are skipped.

    Args:
        records: Extract records, as returned by ``landing.read_extracts``.
        warehouse_dir: The warehouse directory.
        run_per_delivery: Run once per load time, oldest first, instead of once for all files.
            Applicant history then shows the state after every delivery.
        strict: Fail without publishing if a file is rejected or a raw log contains an unparsable
            value, instead of skipping the invalid data.
        stop_after: A step of ``REFRESH_STEPS`` after which to stop, leaving the run unpublished.

    Returns:
        The latest published release.
    """
    if stop_after not in (None, *REFRESH_STEPS):
        raise ValueError(f"no step is called {stop_after!r}")
    with scratch_scope():
        for warehouse in _iter_landed_runs(
            records, warehouse_dir, run_per_delivery, strict
        ):
            # Validate before saving the draft, so that a rejected delivery is not persisted.
            if strict:
                require_parsable_logs(warehouse)
            warehouse.save_draft()
            if not _run_remaining_steps(warehouse, stop_after):
                break
    return Warehouse(records.sparkSession, warehouse_dir)


def _iter_landed_runs(
    records: DataFrame, warehouse_dir: str, run_per_delivery: bool, strict: bool
) -> Iterator[Warehouse]:
    """Yield a warehouse per run, with its files landed. Publish each before requesting the next."""
    warehouse = Warehouse(records.sparkSession, warehouse_dir)
    if warehouse.resume_draft():
        log.info("resuming the run of %s", warehouse.run_ts)
        yield warehouse

    files = validate_new_files(warehouse, records, strict)
    load_times = (
        files.select("load_ts").distinct()
        if run_per_delivery
        else files.agg(F.max("load_ts"))
    )
    for (load_ts,) in sorted(load_times.dropna().collect()):
        warehouse = Warehouse(records.sparkSession, warehouse_dir)
        is_in_run = (
            F.col("load_ts") == timestamp(load_ts) if run_per_delivery else F.lit(True)
        )
        land(warehouse, records, files.filter(is_in_run))
        warehouse.marks[_PROGRESS_KEY] = {"load_ts": load_ts.isoformat(), "done": []}
        yield warehouse


def _run_remaining_steps(warehouse: Warehouse, stop_after: str | None) -> bool:
    """Run the remaining steps and publish. Return False if ``stop_after`` ends the run first."""
    progress = warehouse.marks[_PROGRESS_KEY]
    for step, transforms in REFRESH_STEPS.items():
        if step not in progress["done"]:
            with scratch_scope():
                run_concurrently(
                    warehouse,
                    *(_finalize_load if t is rebuild_mart else t for t in transforms),
                )
            progress["done"].append(step)
            warehouse.save_draft()
        if step == stop_after:
            return False
    del warehouse.marks[_PROGRESS_KEY]
    warehouse.publish()
    log.info("published release %d", warehouse.release)
    return True


def _finalize_load(warehouse: Warehouse) -> None:
    """Rebuild the mart and log row counts.

    No table changes after the mart, so counting can run concurrently with constraint validation.
    """
    rebuild_mart(warehouse)
    _log_row_counts(
        warehouse, datetime.fromisoformat(warehouse.marks[_PROGRESS_KEY]["load_ts"])
    )


def _log_row_counts(warehouse: Warehouse, load_ts: datetime) -> None:
    tables = schemas.CORE_TABLES
    rows = union_all(
        warehouse.read(t).select(F.lit(t.name).alias("table")) for t in tables
    )
    counts = rows.agg(
        *(F.count_if(F.col("table") == t.name).alias(t.name) for t in tables)
    )
    entries = counts.unpivot([], None, "table_name", "row_count")
    warehouse.append(RUN_LOG, entries.withColumn("load_ts", timestamp(load_ts)))
