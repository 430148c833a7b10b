"""Tests for the side effects of incremental loads, repairs and quality gates on warehouse tables."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from intakehouse import schemas
from intakehouse.jobs import gates, increments, landing, repairs, transforms
from intakehouse.operators import rules
from intakehouse.plans import checks
from intakehouse.plans.mart import accepted_offers
from intakehouse.plans.qualifications import retry_rejects
from intakehouse.plans.star import Star
from intakehouse.queries import inputs
from intakehouse.sources.tables import timestamp
from intakehouse.sources.warehouse import Warehouse
from tests.awkward_data import LOAD_TIMESTAMPS
from tests.deliveries import FINAL_MART, FIRST_DELIVERY, SECOND_DELIVERY, Delivery
from tests.support import (
    to_multiset,
    collect_table_rows,
    reopen_warehouse,
    create_table_df,
)


@pytest.fixture
def stored(spark, awkward_dir) -> Warehouse:
    return inputs.create_working_copy(spark, awkward_dir)


def land_delivery(warehouse: Warehouse, delivery: Delivery, tmp_path) -> None:
    inbox = delivery.write_to(tmp_path / "inbox")
    landing.land_new_files(warehouse, landing.read_extracts(warehouse, inbox))


def test_incremental_refresh_and_change_feed_match_full_refresh(
    spark, awkward_dir, tmp_path
):
    full, incremental = (
        Warehouse(spark, str(tmp_path / name)) for name in ("full", "incremental")
    )
    for batch_timestamps in (
        LOAD_TIMESTAMPS[:1],
        LOAD_TIMESTAMPS[1:2],
        LOAD_TIMESTAMPS[2:],
    ):
        is_in_batch = F.col("load_ts").isin(*map(timestamp, batch_timestamps))
        for log in schemas.RAW_LOGS:
            for warehouse in (full, incremental):
                warehouse.append(
                    log, inputs.read(spark, awkward_dir, log).filter(is_in_batch)
                )
        transforms.refresh(full)
        increments.refresh_incrementally(incremental)
        incremental.publish()
        incremental = reopen_warehouse(incremental)
    assert collect_table_rows(incremental) == collect_table_rows(full)

    change_feed_df = incremental.read(increments.MART_CHANGES)
    added, removed = (
        to_multiset(
            change_feed_df.filter(F.col("change") == change_type),
            *schemas.ACCEPTED_OFFER_COLUMNS
        )
        for change_type in ("added", "removed")
    )
    assert removed and added - removed == to_multiset(accepted_offers(Star(full.read)))


def test_incremental_refresh_loads_orphan_rows_when_applicant_arrives(
    warehouse, tmp_path
):
    for delivery in (FIRST_DELIVERY, SECOND_DELIVERY):
        warehouse = reopen_warehouse(warehouse)
        land_delivery(warehouse, delivery, tmp_path)
        increments.refresh_incrementally(warehouse)
        warehouse.publish()
    assert to_multiset(
        warehouse.read(schemas.ACCEPTED_OFFERS).drop("load_ts")
    ) == to_multiset(FINAL_MART)


@pytest.mark.parametrize(
    "earlier_run", [transforms.refresh, increments.refresh_incrementally]
)
def test_incremental_refresh_processes_late_arriving_files(
    warehouse, tmp_path, earlier_run
):
    land_delivery(warehouse, FIRST_DELIVERY, tmp_path)
    earlier_run(warehouse)
    late_records = ["P4,3,AB-ART2,1,2024,Offered,2024-01-05,Accepted,2024-01-06"]
    land_delivery(
        warehouse,
        Delivery(datetime(2024, 1, 7), {"preferences_late.csv": late_records}),
        tmp_path,
    )
    updated_records = ["P2,2,AB-LAW1,1,2024,Offered,2024-03-20,Declined,2024-03-21"]
    land_delivery(
        warehouse,
        Delivery(datetime(2024, 4, 1), {"preferences_new.csv": updated_records}),
        tmp_path,
    )

    increments.refresh_incrementally(warehouse)
    facts_df = warehouse.read(schemas.FACT_PREFERENCE).filter("applicant_id > 1")
    assert to_multiset(facts_df, "preference_id", "response") == to_multiset(
        [("P2", "Declined"), ("P4", "Accepted")]
    )


def test_repairs_satisfy_structural_checks_and_rekeying_is_idempotent(stored):
    def get_failed_checks() -> set[str]:
        star = Star(stored.read)
        report_df = rules.build_report(
            [*checks.applicant_rules(star), *checks.fact_rules(star)]
        )
        return {row.check_name for row in report_df.filter("status = 'FAIL'").collect()}

    structural_checks = {
        "one_current",
        "closed_has_end",
        "current_is_open",
        "fk_applicant",
        "fk_course",
    }
    assert structural_checks <= get_failed_checks()
    repairs.mend_applicant_timeline(stored)
    repairs.rekey_fact(stored)
    assert not structural_checks & get_failed_checks()
    assert set(to_multiset(repairs.rekey_fact(stored), "action")) == {("kept",)}


def test_recovered_rejects_are_inserted_once_and_remain_in_reject_table(stored):
    before = collect_table_rows(stored)
    recovered_df = (
        repairs.recover_rejects(stored).filter("outcome = 'recovered'").drop("outcome")
    )
    after = collect_table_rows(stored)
    inserted_rows = after["dim_qualification"] - before["dim_qualification"]
    assert inserted_rows and to_multiset(
        row[1:] for row in inserted_rows
    ) == to_multiset(recovered_df)
    assert min(row[0] for row in inserted_rows) > max(
        row[0] for row in before["dim_qualification"]
    )
    assert after["reject_qualifications"] == before["reject_qualifications"]

    repairs.recover_rejects(stored)
    assert collect_table_rows(stored) == after


def test_retry_rejects_prefers_rows_with_non_null_reject_timestamp(spark):
    reject_rows = [
        dict(qualification_id="Q1", applicant_id="1"),
        dict(qualification_id="Q1", applicant_id="2", reject_ts=LOAD_TIMESTAMPS[0]),
    ]
    rejects_df = create_table_df(spark, schemas.REJECT_QUALIFICATIONS, *reject_rows)
    empty_df = schemas.DIM_QUALIFICATION.scan(spark)
    assert to_multiset(
        retry_rejects(rejects_df, empty_df, empty_df), "applicant_id"
    ) == {(2,): 1}


def test_unparseable_value_blocks_its_load_and_subsequent_loads(warehouse, tmp_path):
    valid_delivery = Delivery(
        datetime(2024, 5, 1),
        {"applicants_3.csv": FIRST_DELIVERY.files["applicants.csv"]},
    )
    for delivery in (FIRST_DELIVERY, SECOND_DELIVERY):
        delivery.write_to(tmp_path / "inbox")
    land_delivery(warehouse, valid_delivery, tmp_path)

    blocked_df = gates.stage_readable_loads(warehouse).filter("NOT load_ok")
    file_ok_by_load_ts = dict(blocked_df.select("load_ts", "file_ok").collect())
    assert file_ok_by_load_ts == {
        SECOND_DELIVERY.load_ts: False,
        valid_delivery.load_ts: True,
    }
    staged_df = warehouse.read(gates.STAGED_TABLES["applicants"])
    assert to_multiset(staged_df, "load_ts") == {(FIRST_DELIVERY.load_ts,): 3}


def test_constraint_violation_blocks_write_to_affected_table_only(stored):
    before = collect_table_rows(stored)
    allowed_df = gates.load_within_constraints(stored).filter("write_allowed")
    changed_tables = {
        (name,)
        for name, rows in collect_table_rows(stored).items()
        if rows != before[name]
    }
    assert (
        changed_tables
        == set(to_multiset(allowed_df, "table_name"))
        == {("dim_applicant",)}
    )


@pytest.mark.parametrize("sendings", [1, 2], ids=["all allowed", "parent refused"])
def test_constraint_gate_does_not_drop_facts_for_new_courses(
    warehouse, tmp_path, sendings
):
    spark = warehouse.spark
    fact_table = schemas.FACT_PREFERENCE
    existing_row = dict(
        preference_id="P0",
        applicant_id=1,
        applicant_sk=1,
        course_code="OLD",
        course_sk=1,
    )
    for table in (schemas.DIM_COURSE, fact_table):
        warehouse.replace(table, create_table_df(spark, table, existing_row))
    files = {name: records[:1] for name, records in FIRST_DELIVERY.files.items()}
    files["courses.csv"] = FIRST_DELIVERY.files["courses.csv"][1:] * sendings
    land_delivery(warehouse, FIRST_DELIVERY._replace(files=files), tmp_path)

    report_df = gates.load_within_constraints(warehouse)
    should_write = sendings == 1
    assert set(to_multiset(report_df, "table_name", "write_allowed", "written")) == {
        ("dim_applicant", True, True),
        ("dim_qualification", True, True),
        ("dim_course", should_write, should_write),
        ("fact_preference", True, should_write),
    }
    assert to_multiset(warehouse.read(fact_table), "preference_id") == {
        ("P1" if should_write else "P0",): 1
    }


@pytest.mark.parametrize(
    "job", [gates.load_within_constraints, increments.refresh_incrementally]
)
def test_duplicate_natural_key_fails_job_before_publish(warehouse, job):
    duplicate_rows = (dict(course_sk=key, course_code="TWIN") for key in (1, 2))
    warehouse.replace(
        schemas.DIM_COURSE,
        create_table_df(warehouse.spark, schemas.DIM_COURSE, *duplicate_rows),
    )
    with pytest.raises(rules.RuleViolationError, match="dim_course_natural_key"):
        job(warehouse)
