"""Tests for exporting a warehouse and restoring from an export. All corruption is synthetic."""

import csv
import shutil
from datetime import date
from pathlib import Path

import pytest

from intakehouse import schemas
from intakehouse.jobs import exports, landing, repairs, restores, transforms
from intakehouse.jobs.loads import load
from intakehouse.operators.rules import RuleViolationError
from intakehouse.queries import inputs, lifecycle, sql
from intakehouse.sources.warehouse import Warehouse
from tests.deliveries import FINAL_MART, FIRST_DELIVERY, SECOND_DELIVERY
from tests.support import to_multiset, connect_duckdb, reopen_warehouse


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory) -> Warehouse:
    base_dir = tmp_path_factory.mktemp("original")
    empty_warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    return load(
        landing.read_extracts(
            empty_warehouse, FIRST_DELIVERY.write_to(base_dir / "inbox")
        ),
        empty_warehouse.root.uri,
    )


@pytest.fixture(scope="module")
def sound_export(original, tmp_path_factory) -> Path:
    export_dir = tmp_path_factory.mktemp("export")
    exports.export(original, str(export_dir), single_file=True)
    return export_dir


@pytest.fixture
def export(sound_export, tmp_path) -> Path:
    ignore_checksums = shutil.ignore_patterns("*.crc")
    return shutil.copytree(sound_export, tmp_path / "export", ignore=ignore_checksums)


def edit_export(export_dir: Path, table_name: str, old: str, new: str) -> None:
    [file] = (export_dir / table_name).glob("*.csv")
    assert old in file.read_text()
    file.write_text(file.read_text().replace(old, new, 1))


def test_export_overwrites_previous_export(spark, original, export):
    modified_warehouse = reopen_warehouse(original)
    mart = schemas.ACCEPTED_OFFERS
    modified_warehouse.replace(
        mart, modified_warehouse.read(mart).filter("applicant_id = 1")
    )
    exports.export(modified_warehouse, str(export), single_file=True)

    [file] = (export / mart.name).glob("*.csv")
    header, row = csv.reader(file.read_text().splitlines(keepends=True))
    assert header == list(mart.columns) and row[:-1] == list(map(str, FINAL_MART[0]))
    record_counts = dict(exports.count_exported_records(spark, str(export)).collect())
    assert (record_counts[mart.name], record_counts["dim_applicant"]) == (1, 3)


def test_failed_export_preserves_previous_export(original, export, monkeypatch):
    def raise_connection_error(*_) -> None:
        raise ConnectionError("the cluster is gone")

    paths_before = sorted(export.rglob("*"))
    monkeypatch.setattr(exports, "write_csv", raise_connection_error)
    with pytest.raises(ConnectionError):
        exports.export(original, str(export))
    assert sorted(export.rglob("*")) == paths_before


def test_reconcile_reports_corrupt_and_modified_tables(original, export):
    edit_export(export, "dim_applicant", "2005-01-02", "2005")
    edit_export(export, "dim_course", "Abbey", "Abbot")
    mismatches_df = exports.reconcile(original, str(export)).filter("NOT identical")
    actual_df = mismatches_df.selectExpr(
        "table_name", "damaged_records", "damaged_file LIKE 'part-%.csv'"
    )
    assert to_multiset(actual_df) == to_multiset(
        [("dim_applicant", 1, True), ("dim_course", 0, None)]
    )


def test_applicant_only_load_preserves_restored_facts(
    original, export, warehouse, tmp_path
):
    restores.restore(warehouse, str(export))
    warehouse.publish()
    updates_df = landing.read_extracts(
        warehouse, SECOND_DELIVERY.write_to(tmp_path / "inbox")
    )
    loaded_warehouse = load(updates_df, warehouse.root.uri)

    before_df, after_df = (
        snapshot.read(schemas.FACT_PREFERENCE)
        for snapshot in (original, loaded_warehouse)
    )
    assert to_multiset(after_df, *schemas.PREFERENCE_COLUMNS) == to_multiset(
        before_df, *schemas.PREFERENCE_COLUMNS
    )
    assert to_multiset(after_df, "applicant_sk") == {(1,): 2, (4,): 1}
    assert FINAL_MART[0] in to_multiset(
        loaded_warehouse.read(schemas.ACCEPTED_OFFERS).drop("load_ts")
    )


@pytest.mark.parametrize(
    ("table", "old", "new", "message"),
    [
        (
            "dim_applicant",
            "2005-01-02",
            "2005",
            "dim_applicant: unreadable date_of_birth",
        ),
        (
            "dim_applicant",
            "first_name,last_name",
            "last_name,first_name",
            "missing header",
        ),
        (
            "dim_qualification",
            "Hill School",
            '"Hill School',
            "dim_qualification: malformed",
        ),
        ("dim_course", "2,AB-LAW1", "1,AB-LAW1", "dim_course_key_repeated"),
        ("fact_preference", "P2,2,2", "P2,2,9", "dim_applicant_key_missing"),
    ],
)
def test_restore_rejects_corrupt_export(export, warehouse, table, old, new, message):
    edit_export(export, table, old, new)
    with pytest.raises(
        (restores.CorruptExportError, RuleViolationError), match=message
    ):
        restores.restore(warehouse, str(export))


def test_restore_rejects_incomplete_export(export, warehouse):
    [file] = (export / "fact_preference").glob("*.csv")
    file.unlink()
    with pytest.raises(restores.CorruptExportError, match="^fact_preference: no file$"):
        restores.restore(warehouse, str(export))
    (export / exports.COMPLETE_MARKER).unlink()
    with pytest.raises(restores.CorruptExportError, match="not finished"):
        restores.restore(warehouse, str(export))


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_export_restore_round_trip_preserves_tables(
    spark, request, folder, warehouse, tmp_path
):
    source_warehouse = inputs.run_on_copy(
        spark, request.getfixturevalue(folder), repairs.rekey_fact
    )
    restores.restore(
        warehouse, exports.export(source_warehouse, str(tmp_path / "exports"))
    )
    for table in schemas.WAREHOUSE_TABLES:
        assert to_multiset(warehouse.read(table).drop("action")) == to_multiset(
            source_warehouse.read(table).drop("action")
        )


def test_recovery_skips_invalid_exports_and_logs_reason(spark, sound_export, warehouse):
    valid_df = exports.read_export_records(spark, str(sound_export)).selectExpr(
        "file AS export_file",
        "table_name",
        "IF(is_header, 1, 2) AS record_no",
        "csv_text",
    )
    archive_df = valid_df.selectExpr(
        "*", "explode(sequence(DATE '2024-01-01', DATE '2024-01-03'))"
    )
    archive_df = archive_df.withColumnRenamed("col", "export_date").filter(
        "day(export_date) < 3 OR table_name != 'dim_course' OR record_no = 1"
    )
    assert restores.recover(warehouse, archive_df) == date(2024, 1, 2)
    assert to_multiset(
        warehouse.read(restores.RECOVERY_LOG), "status", "reason"
    ) == to_multiset(
        [("refused", "failed checks: dim_course_key_missing (2)"), ("restored", None)]
    )
    transforms.verify(warehouse)


def test_loads_after_recovery_match_reference_sql_on_exported_tables(
    spark, sample_dir, tmp_path
):
    conn = connect_duckdb(sample_dir)
    for table, stored_name in inputs.STORED_TABLE_NAMES.items():
        records = conn.sql(
            f"""
            SELECT csv_text FROM export_records
            WHERE table_name = '{table.name}' AND record_no > 1
              AND export_date = (SELECT mode(export_date) FROM export_records)"""
        ).fetchall()
        file = tmp_path / f"{table.name}.csv"
        file.write_bytes("".join(f"{text}\n" for (text,) in records).encode())
        column_names = exports.EXPORTED_COLUMNS[table]
        columns = {
            name: table.columns[name].removesuffix("_ntz") for name in column_names
        }
        conn.sql(
            f"""
            CREATE OR REPLACE VIEW {stored_name} AS FROM read_csv('{file}', columns = {columns},
              auto_detect = false, quote = '"', escape = '"', allow_quoted_nulls = false)"""
        )

    def query_expected_rows(run_no: int) -> list[tuple]:
        return conn.sql(f"""
            WITH new_applicants AS ({sql.statement("merge_applicant_history")}),
            new_courses AS ({sql.statement("upsert_courses")}),
            new_qualifications AS ({sql.statement("upsert_qualifications")}),
            new_preferences AS (
              SELECT fact.*, course_sk FROM ({sql.statement("incremental_preference_fact")}) AS fact
              JOIN new_courses USING (course_code)
            )
            SELECT {run_no}, *,
              (SELECT count(*) FROM new_applicants WHERE applicant_id = mart.applicant_id),
              (SELECT count(*) FROM new_preferences WHERE applicant_id = mart.applicant_id)
            FROM ({sql.statement("mart_of_new_tables")}) AS mart""").fetchall()

    expected = query_expected_rows(2)
    for log in schemas.RAW_LOGS[1:]:
        path = inputs.get_table_path(sample_dir, log)
        conn.sql(f"CREATE OR REPLACE VIEW {log.name} AS FROM '{path}' LIMIT 0")
    assert to_multiset(lifecycle.recover_warehouse(spark, sample_dir)) == to_multiset(
        expected + query_expected_rows(1)
    )
