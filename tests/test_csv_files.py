"""Tests for reading and writing CSV files. The malformed files are synthetic."""

import random
import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from intakehouse import schemas
from intakehouse.sources.csv_files import read_records, parse_csv_records, write_csv
from tests.support import to_multiset, format_csv_record, create_df, settings

COLUMNS = {
    "text": "string",
    "flag": "boolean",
    "score": "decimal(5,2)",
    "day": "date",
    "at": "timestamp_ntz",
}
DDL = ", ".join(f"{name} {sql_type}" for name, sql_type in COLUMNS.items())
CSV_TEXT_BY_ROW = {
    (" a\\ ", True, Decimal(70), date(1, 1, 1), datetime(2024, 3, 10, 2, 30)): (
        " a\\ ,t,70.00,0001-01-01,2024-03-10 02:30:00"
    ),
    (
        'a,"b"\r\n',
        False,
        Decimal("-.5"),
        None,
        datetime(2024, 1, 1, 0, 0, 0, 120_000),
    ): ('"a,""b""\r\n",f,-0.50,,2024-01-01 00:00:00.12'),
    ("", None, None, None, None): '"",,,,',
    ("#\0é", None, None, None, None): "#\0é,,,,",
    (None, None, None, None, None): ",,,,",
}


def collect_records(spark, directory: Path):
    records = read_records(spark, str(directory)).collect()
    return to_multiset(
        (Path(row.path).name, row.is_header, row.csv_text) for row in records
    )


def test_write_csv_quotes_values_only_when_required(spark, tmp_path):
    write_csv(create_df(spark, DDL, CSV_TEXT_BY_ROW).coalesce(1), str(tmp_path / "out"))
    [file] = (tmp_path / "out").glob("*.csv")
    assert file.read_bytes().decode() == "\n".join(
        [",".join(COLUMNS), *CSV_TEXT_BY_ROW.values(), ""]
    )


def test_csv_round_trip_preserves_rows(spark, tmp_path):
    write_csv(create_df(spark, DDL, CSV_TEXT_BY_ROW), str(tmp_path / "out"))
    records_df = read_records(spark, str(tmp_path)).filter("NOT is_header")
    assert to_multiset(parse_csv_records(records_df, COLUMNS)) == to_multiset(
        (*row, None) for row in CSV_TEXT_BY_ROW
    )


def test_parse_csv_records_flags_corrupt_records(spark):
    expected_errors = {
        "a,t": "malformed record",
        None: "malformed record",
        "a,yes,,,": "unreadable flag",
        "a,t,many,,": "unreadable score",
        "a,t,1000,,": "unreadable score",
        "a,t,,2024,": "unreadable day",
        "a,t,,,2024-01-01": "unreadable at",
    }
    parsed_df = parse_csv_records(
        create_df(spark, "csv_text string", zip(expected_errors)), COLUMNS, "csv_text"
    )
    assert to_multiset(parsed_df, "csv_text", "damage") == to_multiset(
        expected_errors.items()
    )


@pytest.mark.parametrize("split_bytes", ["997", "1m"])
def test_records_stay_intact_across_input_splits(spark, tmp_path, split_bytes):
    rng = random.Random(0)
    values = [None, "", "plain", 'say "x"', "a\nb", '\n"\n', "a\r\n\r\nb"]
    mixed_records = [format_csv_record(rng.choices(values, k=2)) for _ in range(400)]
    # Long runs of text with no quote character, both outside and inside a quoted field.
    sparse_quote_records = [
        *["a,b"] * 2_500,
        format_csv_record(["c,d\n" * 2_500, None]),
        "e,f",
    ]
    files = {
        "mixed.csv": (mixed_records, "\r\n"),
        "stretched.CSV": (sparse_quote_records, "\n"),
        "no.csv": ([], "\n"),
    }

    expected, header = [], '"two\nlines",header'
    for name, (records, terminator) in files.items():
        (tmp_path / name).write_bytes(terminator.join([header, *records]).encode())
        expected += [
            (name, True, header),
            *((name, False, record) for record in records),
        ]
    (tmp_path / "notes.txt").write_text("not an extract")

    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert collect_records(spark, tmp_path) == to_multiset(expected)


def test_large_records_and_unclosed_quotes_yield_no_partial_records(spark, tmp_path):
    (tmp_path / "broken.csv").write_text('h\n"open\n"a",b\n' + "more\n" * 50)
    (tmp_path / "sound.csv").write_text('h\n"' + ("x" * 9_999 + "\n") * 7_000 + '"\n')
    records_df = read_records(spark, str(tmp_path))
    file_name_expr = "substring_index(path, '/', -1)"
    assert to_multiset(
        records_df.selectExpr(file_name_expr, "is_header", "length(csv_text)")
    ) == to_multiset(
        [
            ("broken.csv", False, None),
            ("sound.csv", True, 1),
            ("sound.csv", False, 70_000_002),
        ]
    )


def test_validation_codegen_stays_under_jit_method_size_limit(spark, capsys):
    records_df = spark.range(1).selectExpr("CAST(id AS string) AS csv_text")
    parse_csv_records(records_df, schemas.FACT_PREFERENCE.columns).select(
        "damage"
    ).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8_000
