"""Tests for the outputs, side effects and exit codes of CLI commands."""

import pyarrow.parquet as pq
import pytest

from intakehouse import cli, schemas
from intakehouse.jobs.quality import QUALITY_LOG
from intakehouse.queries.inputs import get_table_path
from intakehouse.reports.catalogue import REPORTS
from intakehouse.sources.warehouse import Warehouse
from tests.deliveries import FINAL_MART, FIRST_DELIVERY, SECOND_DELIVERY
from tests.support import to_multiset, collect_table_rows


@pytest.fixture(scope="module")
def run(spark):
    return lambda *args: cli.main([str(arg) for arg in args], spark)


@pytest.fixture(scope="module")
def loaded(run, tmp_path_factory):
    """Load, validate and export the first delivery, and return the base directory."""
    base_dir = tmp_path_factory.mktemp("loaded")
    inbox = FIRST_DELIVERY.write_to(base_dir / "inbox")
    assert (
        run("run", base_dir / "warehouse", inbox, base_dir / "exports", "--single-file")
        == 0
    )
    return base_dir


def test_quality_warning_is_logged_without_failing_run(spark, run, loaded):
    quality_log_df = Warehouse(spark, str(loaded / "warehouse")).read(QUALITY_LOG)
    assert to_multiset(quality_log_df, "status", "run_passed") == {
        ("PASS", True): 12,
        ("WARN", True): 1,
    }
    assert run("reconcile", loaded / "warehouse", loaded / "exports") == 0


def test_ingestion_resumes_after_restore_from_single_file_exports(
    spark, run, loaded, tmp_path
):
    (tmp_path / "export").mkdir()
    for file in (loaded / "exports").glob("*/*.csv"):
        (tmp_path / "export" / f"{file.parent.name}.csv").write_bytes(file.read_bytes())
    warehouse_dir = tmp_path / "warehouse"
    output_dir = tmp_path / "mart"
    for delivery in (FIRST_DELIVERY, SECOND_DELIVERY):
        delivery.write_to(tmp_path / "inbox")

    assert run("restore", warehouse_dir, tmp_path / "export") == 0
    assert run("stream", warehouse_dir, "csv-extracts", tmp_path / "inbox") == 0
    assert run("refresh", warehouse_dir, "--strict") == 1
    assert run("refresh", warehouse_dir) == 0
    assert (
        run(
            "sql",
            warehouse_dir,
            "SELECT * FROM Accepted_Offers",
            "--output",
            output_dir,
        )
        == 0
    )
    assert to_multiset(
        spark.read.parquet(str(output_dir)).drop("load_ts")
    ) == to_multiset(FINAL_MART)
    assert run("reconcile", warehouse_dir, loaded / "exports") == 1


def test_failed_checks_exit_nonzero_after_printing_full_report(
    run, awkward_dir, tmp_path, capsys
):
    assert run("adopt", tmp_path, awkward_dir) == 1
    assert run("adopt", tmp_path, awkward_dir, "--unverified") == 0
    assert run("check", tmp_path) == 1
    initial_report = capsys.readouterr().out
    assert sum(map(initial_report.count, ("PASS", "WARN", "FAIL"))) == 13

    assert run("repair", tmp_path, "mend-timeline", "rekey-fact", "rebuild-mart") == 0
    run("check", tmp_path)
    assert capsys.readouterr().out.count("FAIL") < initial_report.count("FAIL")
    assert run("unused", tmp_path) == 0
    [unused_dir] = capsys.readouterr().out.split()
    assert "/mart/accepted_offers/" in unused_dir


def test_refresh_preserves_adopted_facts_without_raw_rows(spark, run, loaded, tmp_path):
    original = Warehouse(spark, str(loaded / "warehouse"))
    for table in schemas.STAR_TABLES:
        original.read(table).write.parquet(
            get_table_path(str(tmp_path / "data"), table)
        )
    assert run("adopt", tmp_path / "warehouse", tmp_path / "data") == 0
    assert run("refresh", tmp_path / "warehouse") == 0
    tables = (schemas.FACT_PREFERENCE, schemas.ACCEPTED_OFFERS)
    refreshed = Warehouse(spark, str(tmp_path / "warehouse"))
    assert collect_table_rows(refreshed, *tables) == collect_table_rows(
        original, *tables
    )


def test_purged_applicants_are_fully_deleted_and_not_reingested(
    spark, run, loaded, tmp_path
):
    for _ in range(2):
        assert run("purge", loaded / "warehouse", tmp_path, "--before", 2025) == 0
    assert run("purge", loaded / "warehouse", tmp_path, "--before", 2024) == 2
    assert run("load", tmp_path, loaded / "inbox") == 0
    assert to_multiset(
        Warehouse(spark, str(tmp_path)).read(schemas.ACCEPTED_OFFERS), "full_name"
    ) == {("Cy Marn",): 1}
    tables = map(pq.read_table, tmp_path.rglob("*.parquet"))
    stored_rows = (row for table in tables for row in table.to_pylist())
    assert {
        int(row["applicant_id"]) for row in stored_rows if "applicant_id" in row
    } == {3}


def test_strict_landing_fails_on_rejected_file(run, tmp_path):
    inbox = SECOND_DELIVERY.write_to(tmp_path / "inbox")
    assert (
        run(
            "land",
            tmp_path / "warehouse",
            inbox,
            "--strict",
            "--entity",
            "inv*=courses",
        )
        == 1
    )
    assert not (tmp_path / "warehouse").exists()


def test_quality_gate_exits_nonzero_on_rejected_data(run, tmp_path):
    for delivery, expected_exit_code in ((FIRST_DELIVERY, 0), (SECOND_DELIVERY, 1)):
        assert (
            run("land", tmp_path / "warehouse", delivery.write_to(tmp_path / "inbox"))
            == 0
        )
        assert run("gate", tmp_path / "warehouse", "readable") == expected_exit_code


def test_invalid_directory_fails_without_creating_warehouse(run, loaded, tmp_path):
    assert run("check", tmp_path / "mistyped") == 2
    assert run("load", tmp_path / "new", tmp_path / "mistyped") == 2
    assert run("restore", tmp_path / "new", loaded / "inbox") == 2
    assert run("adopt", loaded / "warehouse", tmp_path) == 2
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_prints_a_table(run, loaded, name, capsys):
    assert run("report", loaded / "warehouse", name) == 0
    assert capsys.readouterr().out.startswith("+-")
