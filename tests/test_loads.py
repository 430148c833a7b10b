"""End-to-end load tests, from CSV files on disk to a published release."""

import re
import shutil
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from intakehouse import schemas
from intakehouse.jobs import landing, transforms
from intakehouse.jobs.attempts import ATTEMPT_LOG, attempt_load
from intakehouse.jobs.loads import RUN_LOG, load
from intakehouse.operators.rules import RuleViolationError
from intakehouse.operators.staging import UnreadableRowsError
from intakehouse.plans.feeds import COURSES
from intakehouse.queries import inputs
from intakehouse.sources.warehouse import Warehouse
from tests.deliveries import FINAL_MART, FIRST_DELIVERY, SECOND_DELIVERY, Delivery
from tests.support import (
    to_multiset,
    collect_table_rows,
    connect_duckdb,
    get_final_plan,
    reopen_warehouse,
)


def load_delivery(warehouse: Warehouse, delivery: Delivery, **options) -> Warehouse:
    """Write the delivery to the warehouse's inbox, keeping existing files, and run a load."""
    inbox = delivery.write_to(local_path(warehouse.root.uri).with_name("inbox"))
    return load(landing.read_extracts(warehouse, inbox), warehouse.root.uri, **options)


def local_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


def copy_warehouse(warehouse: Warehouse, target_dir: Path) -> Warehouse:
    shutil.copytree(
        local_path(warehouse.root.uri).parent, target_dir, dirs_exist_ok=True
    )
    return Warehouse(warehouse.spark, str(target_dir / "warehouse"))


@pytest.fixture(scope="module")
def after_first(spark, tmp_path_factory) -> Warehouse:
    return load_delivery(
        Warehouse(spark, str(tmp_path_factory.mktemp("first") / "warehouse")),
        FIRST_DELIVERY,
    )


@pytest.fixture(scope="module")
def after_second(after_first, tmp_path_factory) -> Warehouse:
    return load_delivery(
        copy_warehouse(after_first, tmp_path_factory.mktemp("second")), SECOND_DELIVERY
    )


def test_mart_contains_every_current_applicant(after_second):
    assert to_multiset(
        after_second.read(schemas.ACCEPTED_OFFERS).drop("load_ts")
    ) == to_multiset(FINAL_MART)


def test_only_in_order_changes_create_scd2_versions(after_second):
    columns = ["applicant_sk", "applicant_id", "postcode", "valid_from", "valid_to"]
    assert to_multiset(
        after_second.read(schemas.DIM_APPLICANT), *columns
    ) == to_multiset(
        [
            (1, 1, "0800", date(2024, 1, 1), None),
            (2, 2, "0801", date(2024, 2, 1), date(2024, 3, 15)),
            (3, 3, "0802", date(2024, 2, 1), None),
            (4, 2, "0901", date(2024, 3, 15), None),
            (5, 4, "0803", date(2024, 3, 20), None),
        ]
    )


def test_facts_reference_current_version_and_wait_for_late_arriving_applicants(
    after_first, after_second
):
    keys_before, keys_after = (
        dict(
            snapshot.read(schemas.FACT_PREFERENCE)
            .select("preference_id", "applicant_sk")
            .collect()
        )
        for snapshot in (after_first, after_second)
    )
    assert keys_before == {"P1": 1, "P10": 1, "P2": 2}
    assert keys_after == {"P1": 1, "P10": 1, "P2": 4, "P3": 5}


def test_orphan_row_is_rejected_once_and_loaded_when_applicant_arrives(
    after_first, after_second
):
    rejects = to_multiset(after_first.read(schemas.REJECT_QUALIFICATIONS))
    [(*values, _, source_file)] = rejects
    assert values[:2] + values[5:] == [
        "Q3",
        "4",
        None,
        "70.00",
        "true",
        "orphan_applicant_id",
    ]
    assert source_file == "qualifications.csv"
    assert to_multiset(after_second.read(schemas.REJECT_QUALIFICATIONS)) == rejects

    qualifications_df = after_second.read(schemas.DIM_QUALIFICATION)
    assert set(
        to_multiset(qualifications_df, "qualification_id", "qualification_sk")
    ) == {
        ("Q1", 1),
        ("Q2", 2),
        ("Q3", 3),
    }


def test_rows_written_in_same_run_share_load_timestamp(after_first, after_second):
    first_load_ts = set(
        to_multiset(after_first.read(schemas.ACCEPTED_OFFERS), "load_ts")
    )
    second_load_ts = set(
        to_multiset(after_second.read(schemas.ACCEPTED_OFFERS), "load_ts")
    )
    assert (
        len(first_load_ts) == len(second_load_ts) == 1
        and first_load_ts != second_load_ts
    )
    for table in (
        schemas.DIM_COURSE,
        schemas.DIM_QUALIFICATION,
        schemas.FACT_PREFERENCE,
    ):
        assert set(to_multiset(after_second.read(table), "load_ts")) == second_load_ts
    versions_df = after_second.read(schemas.DIM_APPLICANT)
    assert (
        set(to_multiset(versions_df.filter("action = 'opened'"), "load_ts"))
        == second_load_ts
    )
    assert (
        set(to_multiset(versions_df.filter("action != 'opened'"), "load_ts"))
        == first_load_ts
    )


def test_rejected_files_are_logged_and_invalid_rows_are_quarantined(after_second):
    manifest_df = after_second.read(landing.MANIFEST).filter(
        f"load_ts = '{SECOND_DELIVERY.load_ts}'"
    )
    assert to_multiset(
        manifest_df, "source_file", "records", "bad_records", "status"
    ) == to_multiset(
        [
            ("applicants update+[2].csv", 6, 0, "landed"),
            ("courses_short.csv", 2, 1, "refused"),
            ("invoices.csv", 1, 1, "refused"),
        ]
    )
    assert after_second.read(schemas.RAW_COURSES).count() == 2
    [row] = after_second.read(transforms.QUARANTINED_ROWS).collect()
    assert (row.reason, row.fields["date_of_birth"]) == (
        "unreadable date_of_birth",
        "31/12/2004",
    )


def test_reloading_same_files_is_noop(after_second, tmp_path):
    warehouse = copy_warehouse(after_second, tmp_path)
    assert load_delivery(warehouse, SECOND_DELIVERY).release == after_second.release
    records_df = landing.read_extracts(warehouse, str(tmp_path / "inbox"))
    assert set(to_multiset(records_df, "source_file")) == {
        ("courses_short.csv",),
        ("invoices.csv",),
    }


def test_load_without_new_files_succeeds(after_first, tmp_path):
    assert (
        load_delivery(copy_warehouse(after_first, tmp_path), FIRST_DELIVERY).release
        == after_first.release
    )


def test_refresh_is_idempotent_except_for_audit_columns(after_second):
    refreshed_warehouse = reopen_warehouse(after_second)
    transforms.refresh(refreshed_warehouse)
    assert collect_table_rows(refreshed_warehouse) == collect_table_rows(after_second)


def test_failed_run_publishes_nothing_and_resumes_from_failed_step(
    after_first, after_second, tmp_path, monkeypatch
):
    def raise_connection_error(_: Warehouse) -> None:
        raise ConnectionError("the cluster is gone")

    warehouse = copy_warehouse(after_first, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setitem(
            transforms.REFRESH_STEPS,
            "facts",
            (transforms.load_qualifications, raise_connection_error),
        )
        load_delivery(warehouse, SECOND_DELIVERY)
    assert collect_table_rows(reopen_warehouse(warehouse)) == collect_table_rows(
        after_first
    )

    monkeypatch.setitem(
        transforms.REFRESH_STEPS, "dimensions", (raise_connection_error,)
    )
    resumed_warehouse = load_delivery(warehouse, SECOND_DELIVERY)
    assert collect_table_rows(resumed_warehouse) == collect_table_rows(after_second)
    columns = ["load_ts", "table_name", "row_count"]
    assert to_multiset(resumed_warehouse.read(RUN_LOG), *columns) == to_multiset(
        after_second.read(RUN_LOG), *columns
    )


def test_strict_load_publishes_nothing_until_input_is_corrected(after_first, tmp_path):
    warehouse = copy_warehouse(after_first, tmp_path)
    with pytest.raises(
        landing.RejectedFilesError, match="courses_short.csv, invoices.csv"
    ):
        load_delivery(warehouse, SECOND_DELIVERY, strict=True)
    update_file, *rejected_files = SECOND_DELIVERY.files
    for name in rejected_files:
        (tmp_path / "inbox" / name).rename(tmp_path / name)
    with pytest.raises(UnreadableRowsError, match="date_of_birth"):
        load_delivery(warehouse, SECOND_DELIVERY._replace(files={}), strict=True)
    assert reopen_warehouse(warehouse).release == after_first.release

    files = {
        update_file: [
            text.replace("31/12/2004", "2004-12-31")
            for text in SECOND_DELIVERY.files[update_file]
        ]
    }
    corrected_warehouse = load_delivery(
        warehouse, SECOND_DELIVERY._replace(files=files), strict=True
    )
    assert corrected_warehouse.read(schemas.ACCEPTED_OFFERS).count() == 5


@pytest.mark.parametrize(
    ("table", "damage", "rule"),
    [
        (schemas.DIM_APPLICANT, lambda df: df.union(df), "key_repeated"),
        (
            schemas.DIM_COURSE,
            lambda df: df.replace("AB-ART2", "AB-LAW1"),
            "natural_key",
        ),
        (schemas.DIM_QUALIFICATION, lambda df: df.replace("Q1", "Q2"), "natural_key"),
        (schemas.DIM_APPLICANT, lambda df: df.limit(0), "key_missing"),
        (schemas.FACT_PREFERENCE, lambda df: df.replace("P1", None), "not_null"),
    ],
)
def test_verify_detects_constraint_violations(after_second, table, damage, rule):
    warehouse = reopen_warehouse(after_second)
    warehouse.replace(table, damage(warehouse.read(table)))
    with pytest.raises(
        RuleViolationError, match=rf"^failed checks: {table.name}_{rule} \(\d\)$"
    ):
        transforms.verify(warehouse)


def test_any_header_is_accepted_unless_unterminated(warehouse, tmp_path):
    # These malformed headers are synthetic.
    headers = {
        "odd": ('\ufeffa"b"c\n', "landed"),
        "wrapped": ('"a\nb",c\r\n', "landed"),
        "unclosed": ('a,"b\n', "refused"),
        "bare_returns": ("a,b\r", "refused"),
    }
    for name, (header, _) in headers.items():
        text = header + FIRST_DELIVERY.files["qualifications.csv"][0]
        (tmp_path / f"qualifications_{name}.csv").write_bytes(text.encode())
    files_df = landing.validate_new_files(
        warehouse, landing.read_extracts(warehouse, str(tmp_path))
    )
    assert to_multiset(files_df, "source_file", "records", "status") == to_multiset(
        (f"qualifications_{name}.csv", 1, status)
        for name, (_, status) in headers.items()
    )


def test_landing_from_disk_matches_landing_from_archive(spark, sample_dir, tmp_path):
    archived_files = connect_duckdb(sample_dir).sql("""
        SELECT source_file, load_ts, list(csv_text ORDER BY record_no)[2:]
        FROM extract_records GROUP BY source_file, load_ts""")
    for name, load_ts, records in archived_files.fetchall():
        Delivery(load_ts, {name: records}).write_to(tmp_path / "inbox")

    raw_logs = []
    for path in (
        str(tmp_path / "inbox"),
        inputs.get_table_path(sample_dir, landing.EXTRACT_ARCHIVE),
    ):
        warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
        landing.land_new_files(warehouse, landing.read_extracts(warehouse, path))
        # File modification times only have millisecond precision.
        lineage_columns = {
            "load_ts": F.date_format("load_ts", "yyyy-MM-dd HH:mm:ss.SSS")
        }
        raw_logs.append(
            [
                to_multiset(warehouse.read(log).withColumns(lineage_columns))
                for log in schemas.RAW_LOGS
            ]
        )
    assert all(raw_logs[0]) and raw_logs[0] == raw_logs[1]


def test_landing_skips_duplicate_files_despite_new_timestamps_and_accepts_corrections(
    warehouse, tmp_path
):
    def make_course_records(cutoff: int) -> list[str]:
        return [f"AB-LAW1,Law,AB,Abbey,North,full-time,4,{cutoff},Y,1"]

    def land_and_get_cutoffs(
        day: int, files: dict, load_ts: datetime | None = None
    ) -> list[str]:
        inbox = Delivery(datetime(2024, 1, day), files).write_to(tmp_path / "inbox")
        landing.land_new_files(
            warehouse, landing.read_extracts(warehouse, inbox, load_ts)
        )
        return [
            row.atar_cutoff
            for row in warehouse.read(COURSES.log).sort("load_ts").collect()
        ]

    assert land_and_get_cutoffs(1, {"courses.csv": make_course_records(80)}) == ["80"]
    redelivered_files = {
        "courses.csv": make_course_records(80),
        "courses_fix.csv": make_course_records(90),
    }
    assert land_and_get_cutoffs(2, redelivered_files, datetime(2024, 1, 3)) == [
        "80",
        "90",
    ]
    shutil.copytree(tmp_path / "inbox", tmp_path / "copy")
    (tmp_path / "copy").rename(tmp_path / "inbox" / "copy")
    assert land_and_get_cutoffs(4, {"courses.csv": make_course_records(95)}) == [
        "80",
        "90",
        "95",
    ]


def test_explicit_entity_overrides_file_name_and_entity_filter_prunes_partitions(
    warehouse, tmp_path
):
    files = {
        "2026 people.csv": FIRST_DELIVERY.files["applicants.csv"],
        "courses.csv": ["AB-ART2,,,,,,,,,"],
    }
    inbox = Delivery(FIRST_DELIVERY.load_ts, files).write_to(tmp_path / "inbox")
    records_df = landing.read_extracts(
        warehouse, inbox, entities={"2026 p*.csv": "applicants"}
    )
    landed_df = landing.land_new_files(warehouse, records_df, strict=True)
    assert to_multiset(landed_df, "entity", "records") == to_multiset(
        [("applicants", 3), ("courses", 1)]
    )
    plan = get_final_plan(records_df.filter("entity = 'courses'"))
    assert re.search(r"PartitionFilters: \[[^\]]*kind[^\]]* = courses", plan)


def test_attempt_fails_on_rejected_file_and_retry_processes_landed_files(
    after_first, tmp_path
):
    warehouse = copy_warehouse(after_first, tmp_path)
    inbox = SECOND_DELIVERY.write_to(tmp_path / "inbox")
    with pytest.raises(
        landing.RejectedFilesError, match="courses_short.csv, invoices.csv"
    ):
        attempt_load(
            warehouse.spark, inbox, warehouse.root.uri, SECOND_DELIVERY.load_ts
        )
    for name in ("courses_short.csv", "invoices.csv"):
        Path(inbox, name).rename(tmp_path / name)
    attempt_load(warehouse.spark, inbox, warehouse.root.uri, SECOND_DELIVERY.load_ts)
    assert to_multiset(
        reopen_warehouse(warehouse).read(ATTEMPT_LOG).drop("load_ts")
    ) == to_multiset(
        [(1, "failed", 1, 4, 2, 19, 3, 3, 1), (2, "published", 0, 5, 0, 19, 5, 4, 2)]
    )


def test_merge_does_not_rewrite_expired_versions(after_second):
    def get_file_paths(warehouse: Warehouse, predicate: str) -> set:
        return set(
            to_multiset(
                warehouse.read(schemas.DIM_APPLICANT).filter(predicate),
                "_metadata.file_path",
            )
        )

    merged_warehouse = reopen_warehouse(after_second)
    transforms.merge_applicants(merged_warehouse)
    assert (
        get_file_paths(merged_warehouse, "NOT is_current")
        == get_file_paths(after_second, "NOT is_current")
        != set()
    )
    assert not get_file_paths(merged_warehouse, "is_current") & get_file_paths(
        merged_warehouse, "NOT is_current"
    )
