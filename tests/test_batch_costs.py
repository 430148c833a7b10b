"""Tests for bucket pruning: a single-applicant batch reads only a small fraction of stored files.

All other files are made unreadable while the batch runs. All applicant data is synthetic.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from intakehouse import schemas
from intakehouse.jobs import increments
from intakehouse.sources.tables import Table
from intakehouse.sources.warehouse import Warehouse
from intakehouse.streaming import dimensions, mart
from intakehouse.streaming.dimensions import ROUTED_QUALIFICATIONS, STREAMED_APPLICANTS
from tests.support import (
    create_arrow_table,
    to_multiset,
    reopen_warehouse,
    create_table_df,
)


def make_batch(
    month: int, applicant_ids: range, **overrides: str
) -> dict[Table, list[dict]]:
    rows = [
        {
            "applicant_id": str(applicant_id),
            "state": "NW",
            "updated_date": f"2024-{month:02}-01",
            "qualification_id": f"Q{applicant_id}",
            "atar_score": "70",
            "preference_id": f"P{applicant_id}",
            "course_code": "C",
            "course_name": "Art",
            "load_ts": datetime(2024, month, 1),
        }
        | overrides
        for applicant_id in applicant_ids
    ]
    return {
        raw_table: rows[:1] if raw_table is schemas.RAW_COURSES else rows
        for raw_table in schemas.RAW_LOGS
    }


ALL_APPLICANTS_BATCH = make_batch(1, range(120))
SINGLE_APPLICANT_BATCH = make_batch(
    2, range(7, 8), state="SE", atar_score="90", response="Accepted"
)


def write_to_inbox(
    inbox: Path, batch: dict[Table, list[dict]], batch_name: str
) -> dict[Table, Path]:
    files = {
        raw_table: inbox / raw_table.name / f"{batch_name}.parquet"
        for raw_table in batch
    }
    for raw_table, file in files.items():
        file.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(create_arrow_table(raw_table.columns, batch[raw_table]), file)
    return files


@contextmanager
def other_files_unreadable(warehouse: Warehouse, folder: Path) -> Iterator[None]:
    raw_table = schemas.RAW_QUALIFICATIONS
    batch_df = create_table_df(
        warehouse.spark, raw_table, *SINGLE_APPLICANT_BATCH[raw_table]
    )
    tables = (schemas.DIM_APPLICANT, schemas.DIM_QUALIFICATION)
    affected_buckets = {
        f"bucket={bucket_id}"
        for table in tables
        for bucket_id in warehouse.buckets_of(table, batch_df)
    }
    stored_files = [
        file for file in folder.rglob("*.parquet") if "course" not in str(file.parent)
    ]
    required_files = [
        file
        for file in stored_files
        if file.parent.name in affected_buckets or "reject" in str(file.parent)
    ]
    assert len(required_files) < len(stored_files) / 6
    original_contents = {
        file: file.read_bytes() for file in stored_files if file not in required_files
    }
    for file in original_contents:
        file.write_bytes(b"made unreadable by the test")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


@pytest.mark.parametrize(
    ("job", "table", "changed", "size"),
    [
        (
            mart.maintain_mart,
            schemas.ACCEPTED_OFFERS,
            "course_code || atar_score = 'C90.00'",
            120,
        ),
        (
            dimensions.maintain_applicant_history,
            STREAMED_APPLICANTS,
            "state = 'SE'",
            121,
        ),
        (
            dimensions.route_qualifications,
            ROUTED_QUALIFICATIONS,
            "atar_score = 90",
            120,
        ),
    ],
    ids=["mart", "history", "routing"],
)
def test_streaming_batch_reads_only_affected_buckets(
    spark, warehouse, tmp_path, job, table, changed, size
):
    def run_batch(batch: dict, batch_name: str) -> None:
        write_to_inbox(tmp_path / "inbox", batch, batch_name)
        job(spark, str(tmp_path / "inbox"), warehouse.root.uri).awaitTermination()

    run_batch(ALL_APPLICANTS_BATCH, "first")
    with other_files_unreadable(warehouse, tmp_path):
        run_batch(SINGLE_APPLICANT_BATCH, "second")
    result_df = reopen_warehouse(warehouse).read(table)
    assert to_multiset(result_df.filter(changed), "applicant_id") == {(7,): 1}
    assert len(to_multiset(result_df, *table.key)) == result_df.count() == size


def test_incremental_refresh_reads_only_affected_buckets_and_new_raw_rows(
    warehouse, tmp_path
):
    def run_batch(batch: dict, batch_name: str) -> Warehouse:
        current_warehouse = reopen_warehouse(warehouse)
        for raw_table, file in write_to_inbox(
            tmp_path / "inbox", batch, batch_name
        ).items():
            current_warehouse.attach(raw_table, str(file))
        increments.refresh_incrementally(current_warehouse)
        current_warehouse.publish()
        return current_warehouse

    run_batch(ALL_APPLICANTS_BATCH, "first")
    with other_files_unreadable(warehouse, tmp_path):
        refreshed = run_batch(SINGLE_APPLICANT_BATCH, "second")
    columns = ["change", "applicant_id", "state", "course_name", "atar_score"]
    changes = to_multiset(
        refreshed.read(increments.MART_CHANGES).filter(
            f"run_ts = '{refreshed.run_ts}'"
        ),
        *columns,
    )
    assert changes == to_multiset(
        [("removed", 7, "NW", None, 70), ("added", 7, "SE", "Art", 90)]
    )
    assert refreshed.read(schemas.ACCEPTED_OFFERS).count() == 120
    assert to_multiset(
        refreshed.read(schemas.FACT_PREFERENCE).filter("applicant_id = 7"),
        "applicant_sk",
    ) == {(121,): 1}
