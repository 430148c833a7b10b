"""Tests for column expressions, focusing on edge cases where Spark's built-ins behave differently."""

from collections.abc import Callable, Iterable
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql import functions as F

from intakehouse.functions import cleaning, comparing, csv_text, parsing
from intakehouse.functions.comparing import ascending, descending
from tests.support import to_multiset, format_csv_record, create_df, settings

REJECTED = object()


def apply_to_texts(
    spark, column_fn: Callable[[Column], Column], texts: Iterable[str | None]
) -> dict:
    df = create_df(spark, "text string", ((text,) for text in texts))
    return dict(df.select("text", column_fn(F.col("text"))).collect())


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            cleaning.blank_to_null,
            {
                " a b ": "a b",
                "": None,
                "  ": None,
                "\t": "\t",
                "\xa0": "\xa0",
                None: None,
            },
        ),
        (
            partial(cleaning.placeholder_to_null, placeholders=["nil", "N/A"]),
            {
                " Nil ": None,
                "n/a": None,
                "": None,
                "NULL": "NULL",
                " 7 ": "7",
                None: None,
            },
        ),
        (
            partial(cleaning.decode_flag, true="Y", false="n"),
            {" y ": True, "N": False, "yes": None, "true": None, "": None, None: None},
        ),
        (
            cleaning.title_case,
            {
                "full-time": "Full-Time",
                "PART  TIME": "Part  Time",
                "o'clock_2ND": "O'Clock_2nd",
                "éTÉ/block\nb": "Été/Block\nB",
                "": "",
                None: None,
            },
        ),
        (
            lambda first_name: cleaning.full_name(first_name, F.lit("Bo")),
            {"Ana": "Ana Bo", "": " Bo", None: None},
        ),
        (
            partial(comparing.priority, levels=["High", "Low"], default=99),
            {"High": 1, "Low": 2, "low": 99, None: 99},
        ),
        (
            partial(parsing.matches, pattern="A|B[0-9]"),
            {"A": True, "B1": True, "B1\n": False, "AB1": False, None: None},
        ),
    ],
)
def test_text_functions(spark, function, cases):
    assert apply_to_texts(spark, function, cases) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("text_format", "readable", "refused"),
    [
        (
            parsing.INT,
            {"007": 7, "+7": 7, "-2147483648": -(2**31), None: None},
            ["2147483648", "1.0", "1e1", "\t1", "1\n", "１", "+", ""],
        ),
        (
            parsing.BIGINT,
            {"0" * 30 + "1": 1, str(2**63 - 1): 2**63 - 1},
            [str(2**63), "1L"],
        ),
        (
            parsing.decimal(5, 2),
            {"85.305": Decimal("85.31"), "-.005": Decimal("-0.01"), "60.": Decimal(60)},
            ["999.995", "NaN", "1e1", ".", "1.2.3", "5,5"],
        ),
        (
            parsing.ISO_DATE,
            {"2024-02-29": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)},
            [
                "2023-02-29",
                "0000-01-01",
                "2024",
                "2024-1-5",
                "2024-01-05T00:00",
                "today",
            ],
        ),
    ],
)
def test_formats_parse_strictly_regardless_of_ansi_mode(
    spark, ansi, text_format, readable, refused
):
    def parse(text: Column) -> Column:
        value = text_format.read(text)
        is_rejected = text_format.refuses(text, value)
        return F.struct(F.when(~is_rejected, value), is_rejected)

    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = apply_to_texts(spark, parse, [*readable, *refused])
    actual = {
        text: REJECTED if is_rejected else value
        for text, (value, is_rejected) in parsed.items()
    }
    assert actual == readable | dict.fromkeys(refused, REJECTED)


def test_is_record_validates_csv_syntax_and_field_count(spark):
    valid = ["a,b", ",", '"",""', '"a,""b""\r\n",c\\', " a , b "]
    invalid = [
        "",
        "a",
        "a,b,c",
        '"a,b',
        'a"b,c',
        '"a"b,c',
        ' "a",b',
        "a\n,b",
        "a,b\r",
        '"a""",b"',
    ]
    actual = apply_to_texts(
        spark, partial(csv_text.is_record, field_count=2), valid + invalid
    )
    assert actual == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def split(record: Column) -> Column:
    return F.transform(csv_text.split_fields(record), csv_text.field_value)


def test_field_with_many_quotes_does_not_overflow_stack(spark):
    fields = ['a"' * 200_000, None]
    assert list(apply_to_texts(spark, split, [format_csv_record(fields)]).values()) == [
        fields
    ]


FIELD_STRATEGY = st.none() | st.text('a ,"\r\n\\\0\uffff😀', max_size=4)


@given(st.lists(st.lists(FIELD_STRATEGY, min_size=3, max_size=3), min_size=30))
def test_format_split_round_trip_preserves_fields(spark, rows):
    expected = {format_csv_record(fields): fields for fields in rows}
    assert apply_to_texts(spark, split, expected) == expected


def test_nulls_sort_last_ascending_and_first_descending(spark):
    df = create_df(spark, "n int", [(1,), (None,), (2,)])
    for sort_order, expected in (
        (ascending("n"), [1, 2, None]),
        (descending("n"), [None, 2, 1]),
    ):
        assert [
            n for (n,) in df.orderBy(comparing.sort_columns(sort_order)).collect()
        ] == expected


def test_sort_value_matches_sort_columns_ordering(spark):
    rows = product(
        [None, -(2**63), 0, 2**63 - 1],
        [None, date(1, 1, 1), date(2024, 1, 1)],
        [None, "", "b"],
        [
            None,
            datetime(1960, 1, 1),
            datetime(2024, 3, 10, 2, 30),
            datetime(2024, 3, 10, 3, 15),
        ],
    )
    df = create_df(spark, "n bigint, day date, text string, at timestamp_ntz", rows)
    sort_order = descending("n", "day") + ascending("text") + descending("at")
    sorted_df = df.orderBy(comparing.sort_value(sort_order, df.schema))
    assert (
        sorted_df.collect() == df.orderBy(comparing.sort_columns(sort_order)).collect()
    )
    with pytest.raises(TypeError, match="cannot reverse text"):
        comparing.sort_value(descending("text"), df.schema)


def test_is_distinct_from_is_null_safe(spark):
    df = create_df(spark, "old int, new int", product([None, 1], [None, 1, 2]))
    unchanged_df = df.filter(
        ~comparing.is_distinct_from(F.struct("old"), F.struct("new"))
    )
    assert to_multiset(unchanged_df) == to_multiset([(None, None), (1, 1)])
