"""Tests for streaming jobs across micro-batches. Final results are checked against SQL elsewhere."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from intakehouse import schemas
from intakehouse.jobs.landing import MANIFEST
from intakehouse.queries import inputs, sql
from intakehouse.sources.tables import Table, timestamp
from intakehouse.sources.warehouse import Warehouse
from intakehouse.streaming import dimensions, landing, mart, preferences
from tests.awkward_data import LOAD_TIMESTAMPS
from tests.deliveries import FIRST_DELIVERY, SECOND_DELIVERY
from tests.support import to_multiset, connect_duckdb, reopen_warehouse, create_table_df


class Inbox:
    """A streaming source directory and the warehouse that its jobs write to."""

    def __init__(self, warehouse: Warehouse, path: str):
        self.warehouse, self.path = warehouse, path

    def add(self, table: Table, df) -> None:
        df.coalesce(1).write.mode("append").parquet(f"{self.path}/{table.name}")

    def run(self, job) -> Warehouse:
        job(self.warehouse.spark, self.path, self.warehouse.root.uri).awaitTermination()
        return reopen_warehouse(self.warehouse)


@pytest.fixture
def inbox(warehouse, tmp_path) -> Inbox:
    return Inbox(warehouse, str(tmp_path / "inbox"))


def test_running_stream_ingests_each_new_file_once(spark, warehouse, tmp_path):
    source_dir = FIRST_DELIVERY.write_to(tmp_path / "inbox")
    query = landing.watch_csv_extracts(
        spark, source_dir, warehouse.root.uri, every="1 second"
    )
    try:
        query.processAllAvailable()
        assert reopen_warehouse(warehouse).read(schemas.RAW_APPLICANTS).count() == 3
        SECOND_DELIVERY.write_to(tmp_path / "on its way")
        (tmp_path / "on its way").rename(tmp_path / "inbox" / "second")
        query.processAllAvailable()
    finally:
        query.stop()

    reopened = reopen_warehouse(warehouse)
    assert to_multiset(reopened.read(MANIFEST), "status") == {
        ("landed",): 5,
        ("refused",): 2,
    }
    counts_by_load = to_multiset(reopened.read(schemas.RAW_APPLICANTS), "load_ts")
    assert counts_by_load == {
        (FIRST_DELIVERY.load_ts,): 3,
        (SECOND_DELIVERY.load_ts,): 6,
    }


@pytest.mark.parametrize("was_published", [False, True])
@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (
            preferences.count_weekly_offers,
            preferences.WEEKLY_OFFERS,
            "stream_weekly_offers",
        ),
        (
            preferences.log_preference_quality,
            preferences.PREFERENCE_QUALITY_LOG,
            "stream_quality_log",
        ),
    ],
    ids=["with state", "without state"],
)
def test_failed_batch_is_counted_exactly_once_after_restart(
    spark, awkward_dir, tmp_path, monkeypatch, job, table, statement, was_published
):
    inbox = Inbox(inputs.create_working_copy(spark, awkward_dir), str(tmp_path))
    raw_df = inputs.read(spark, awkward_dir, schemas.RAW_PREFERENCES)
    original_publish = Warehouse.publish
    in_first_batch = F.hash("*") > 0

    def simulate_crash(warehouse: Warehouse) -> None:
        if was_published:
            original_publish(warehouse)
        raise ConnectionError("the cluster is gone")

    inbox.add(schemas.RAW_PREFERENCES, raw_df.filter(in_first_batch))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="is gone"
    ):
        patch.setattr(Warehouse, "publish", simulate_crash)
        inbox.run(job)

    inbox.add(schemas.RAW_PREFERENCES, raw_df.filter(~in_first_batch))
    expected = connect_duckdb(awkward_dir).sql(sql.statement(statement)).fetchall()
    assert to_multiset(inbox.run(job).read(table)) == to_multiset(expected)


def test_out_of_order_loads_preserve_surrogate_keys_and_one_current_version(
    spark, awkward_dir, inbox
):
    raw_df, keys = inputs.read(spark, awkward_dir, schemas.RAW_APPLICANTS), Counter()
    for load_ts in (
        LOAD_TIMESTAMPS[1],
        LOAD_TIMESTAMPS[4],
        LOAD_TIMESTAMPS[0],
        LOAD_TIMESTAMPS[2],
    ):
        inbox.add(
            schemas.RAW_APPLICANTS,
            raw_df.filter(F.col("load_ts") == timestamp(load_ts)),
        )
        history_df = inbox.run(dimensions.maintain_applicant_history).read(
            dimensions.STREAMED_APPLICANTS
        )
        previous_keys, keys = keys, to_multiset(
            history_df, "applicant_sk", "applicant_id", "version_no"
        )
        assert previous_keys < keys and len({key for key, _, _ in keys}) == keys.total()
        current_version_counts = to_multiset(
            history_df.filter("is_current"), "applicant_id"
        )
        assert current_version_counts == {
            (applicant_id,): 1 for _, applicant_id, _ in keys
        }


def test_mart_updates_indirectly_affected_applicants(spark, inbox):
    def append_rows(day_offset: int, table: Table, *rows: dict) -> None:
        timestamped_rows = (
            row | {"load_ts": LOAD_TIMESTAMPS[0] + timedelta(day_offset)}
            for row in rows
        )
        inbox.add(table, create_table_df(spark, table, *timestamped_rows))

    def run_and_collect_mart() -> Counter:
        mart_df = inbox.run(mart.maintain_mart).read(schemas.ACCEPTED_OFFERS)
        return to_multiset(mart_df, "applicant_id", "course_name", "atar_score")

    accepted_preference = dict(
        preference_id="P1", applicant_id="1", course_code="C", response="Accepted"
    )
    applicants = (
        dict(applicant_id=applicant_id, updated_date="2024-01-01")
        for applicant_id in "123"
    )
    qualification = dict(qualification_id="Q1", applicant_id="2", atar_score="70")
    append_rows(0, schemas.RAW_PREFERENCES, accepted_preference)
    append_rows(0, schemas.RAW_APPLICANTS, *applicants)
    append_rows(0, schemas.RAW_QUALIFICATIONS, qualification)
    assert run_and_collect_mart() == to_multiset(
        [(1, None, None), (2, None, 70), (3, None, None)]
    )

    append_rows(1, schemas.RAW_COURSES, dict(course_code="C", course_name="Art"))
    append_rows(1, schemas.RAW_QUALIFICATIONS, qualification | {"applicant_id": "3"})
    assert run_and_collect_mart() == to_multiset(
        [(1, "Art", None), (2, None, None), (3, None, 70)]
    )


def test_mart_stream_rejects_batch_loaded_warehouse(spark, empty_dir, tmp_path):
    batch_warehouse = inputs.create_working_copy(spark, empty_dir)
    with pytest.raises(FileExistsError, match="loaded in batches"):
        mart.maintain_mart(spark, str(tmp_path), batch_warehouse.root.uri)
