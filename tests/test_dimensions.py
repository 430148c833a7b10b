"""Tests for staging, surrogate keys, upserts and SCD Type 2 history, using a test-only schema."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from intakehouse.functions.comparing import ascending, descending
from intakehouse.functions.parsing import INT, ISO_DATE
from intakehouse.operators import versions
from intakehouse.operators.quarantine import build_new_rejects
from intakehouse.operators.staging import Feed, Field, UnreadableRowsError
from intakehouse.operators.surrogate_keys import assign_surrogate_key
from intakehouse.operators.upsert import upsert
from intakehouse.sources.tables import Table
from tests.support import to_multiset, create_df

THEN = datetime(2020, 1, 1)
NOW = datetime(2024, 1, 1)
JAN, FEB, MAR = (date(2023, month, 1) for month in (1, 2, 3))

RAW_SCHEMA = "id string, city string, day string, source_file string"
MOVES_FEED = Feed(
    "moves",
    Table(
        "raw", "raw_moves", dict(column.split() for column in RAW_SCHEMA.split(", "))
    ),
    fields=(Field("id", INT), Field("city"), Field("day", ISO_DATE, required=True)),
    grain=("id",),
    precedence=descending("day") + ascending("city"),
)
SPEC = versions.Scd2Spec(("id",), ("city",), changed_on="day", surrogate="sk")
HISTORY_COLUMNS = ["id", "city", "valid_from", "valid_to", "is_current"]
DIMENSION_SCHEMA = (
    "sk bigint, id int, city string, valid_from date, valid_to date, is_current boolean, "
    "load_ts timestamp_ntz"
)


def merge(spark, dimension_rows, candidate_rows):
    return versions.merge_versions(
        create_df(spark, DIMENSION_SCHEMA, dimension_rows),
        create_df(spark, "id int, city string, day date", candidate_rows),
        SPEC,
        NOW,
    )


def test_every_raw_row_is_staged_dropped_or_quarantined(spark):
    invalid_row = (" x", " Oslo", " ", "paper.csv")
    raw_df = create_df(
        spark,
        RAW_SCHEMA,
        [
            ("07", " Oslo ", "2023-01-01", "a.csv"),
            ("7", "", "2023-02-01", "b.csv"),
            (None, "Bern", "never", "a.csv"),
            invalid_row,
        ],
    )
    assert to_multiset(MOVES_FEED.parse(raw_df), "verdict") == {
        ("staged",): 2,
        ("dropped",): 1,
        ("set_aside",): 1,
    }
    assert to_multiset(MOVES_FEED.stage(raw_df)) == to_multiset(
        [(7, "Oslo", JAN, "a.csv"), (7, None, FEB, "b.csv")]
    )
    assert to_multiset(MOVES_FEED.candidates(raw_df)) == to_multiset(
        [(7, None, FEB, "b.csv")]
    )
    assert to_multiset(MOVES_FEED.set_aside(raw_df)) == to_multiset(
        [(*invalid_row, "unreadable id, missing day")]
    )

    MOVES_FEED.stage(raw_df.filter("source_file != 'paper.csv'"), strict=True)
    with pytest.raises(
        UnreadableRowsError, match="moves: unreadable id.* in paper.csv"
    ):
        MOVES_FEED.stage(raw_df, strict=True)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("partitions", [1, 7])
def test_new_surrogate_keys_are_consecutive_regardless_of_partitioning(
    spark, partitions
):
    df = (
        spark.range(500)
        .repartition(partitions)
        .withColumn("sk", F.when(F.col("id") < 3, 0))
    )
    expected = ((n, 0 if n < 3 else 2**40 + n - 2) for n in range(500))
    dimension_df = create_df(spark, "sk bigint", [(0,), (2**40,)])
    assert to_multiset(
        assign_surrogate_key(df, "sk", ["id"], dimension_df)
    ) == to_multiset(expected)


def test_upsert_preserves_keys_and_insert_only_columns_and_overwrites_with_nulls(spark):
    dimension_df = create_df(
        spark,
        "sk bigint, code string, owner int, name string, load_ts timestamp_ntz",
        [(3, "kept", 1, "a", THEN), (9, "known", None, "b", THEN)],
    )
    source_df = create_df(
        spark, "code string, owner int, name string", [("known", 2, None), ("", 2, "c")]
    )
    upserted_df = upsert(
        dimension_df, source_df, ["code"], "sk", NOW, insert_only=["owner"]
    )
    assert to_multiset(upserted_df) == to_multiset(
        [
            (3, "kept", 1, "a", THEN, "kept"),
            (9, "known", None, None, NOW, "updated"),
            (10, "", 2, "c", NOW, "inserted"),
        ]
    )
    rerun_df = upsert(
        upserted_df, source_df, ["code"], "sk", NOW, insert_only=["owner"]
    )
    assert to_multiset(rerun_df.drop("action")) == to_multiset(
        upserted_df.drop("action")
    )


def test_new_rejects_skip_existing_keys_and_cast_values_to_string(spark):
    df = create_df(
        spark, "id string, verified boolean", [("old", True), ("new", False)]
    )
    rejects_df = create_df(spark, "id string", [("old",), ("old",), (None,)])
    assert to_multiset(build_new_rejects(df, rejects_df, ["id"], "why")) == to_multiset(
        [("new", "false", "why")]
    )


def test_scd2_merge_versions_changes_and_ignores_unchanged_or_late_rows(spark):
    current_rows = [
        (10 + key, key, "Oslo", FEB, None, True, THEN) for key in range(1, 6)
    ]
    duplicate_current_row = (16, 5, "Bern", JAN, None, True, THEN)
    expired_row = (17, 6, "Oslo", JAN, FEB, False, THEN)
    candidates = {
        "unchanged": (1, "Oslo", MAR),
        "late": (2, "Bern", JAN),
        "emptied": (3, None, MAR),
        "corrected on the day": (4, "Bern", FEB),
        "equal to only one current version": (5, "Oslo", MAR),
        "without a current version": (6, "Oslo", MAR),
    }
    assert to_multiset(
        merge(
            spark,
            [*current_rows, duplicate_current_row, expired_row],
            candidates.values(),
        )
    ) == to_multiset(
        [
            (*current_rows[0], "kept"),
            (*current_rows[1], "kept"),
            (13, 3, "Oslo", FEB, MAR, False, THEN, "closed"),
            (14, 4, "Oslo", FEB, FEB, False, THEN, "closed"),
            (15, 5, "Oslo", FEB, MAR, False, THEN, "closed"),
            (16, 5, "Bern", JAN, MAR, False, THEN, "closed"),
            (*expired_row, "kept"),
            (18, 3, None, MAR, None, True, NOW, "opened"),
            (19, 4, "Bern", FEB, None, True, NOW, "opened"),
            (20, 5, "Oslo", MAR, None, True, NOW, "opened"),
            (21, 6, "Oslo", MAR, None, True, NOW, "opened"),
        ]
    )


ROW_STRATEGY = st.tuples(
    st.sampled_from(["Oslo", "Bern", None]), st.sampled_from([JAN, FEB, MAR])
)
LOAD_STRATEGY = st.dictionaries(st.integers(0, 20), ROW_STRATEGY, min_size=12)


@settings(max_examples=3)
@given(st.lists(LOAD_STRATEGY, min_size=3, max_size=3))
def test_full_history_build_matches_incremental_merges(spark, loads):
    dimension_rows, latest_by_key = [], {}
    for load in [*loads, {}]:
        latest_by_key |= {
            key: row
            for key, row in load.items()
            if row[1] >= latest_by_key.get(key, row)[1]
        }
        merged_rows = merge(
            spark, dimension_rows, [(key, *row) for key, row in latest_by_key.items()]
        ).collect()
        assert {row[:4] for row in dimension_rows} <= {row[:4] for row in merged_rows}
        dimension_rows = [row[:-1] for row in merged_rows]
    assert {row.action for row in merged_rows} == {"kept"}

    rows = [
        (key, *row, step)
        for step, load in enumerate(loads)
        for key, row in load.items()
    ]
    updates_df = create_df(spark, "id int, city string, day date, step int", rows)
    history_df = versions.build_history(updates_df, SPEC, "step")
    assert to_multiset(history_df, *HISTORY_COLUMNS) == to_multiset(
        row[1:-1] for row in dimension_rows
    )


def test_repair_timeline_fixes_gaps_overlaps_and_missing_current_versions(spark):
    invalid_df = create_df(
        spark,
        DIMENSION_SCHEMA,
        [
            (1, 1, "Oslo", JAN, None, True, THEN),
            (2, 1, "Oslo", FEB, None, True, THEN),
            (3, 2, "Oslo", FEB, JAN, False, THEN),
            (4, 2, None, MAR, MAR, False, THEN),
        ],
    )
    assert to_multiset(
        versions.find_timeline_issues(invalid_df, SPEC), "sk", "problem"
    ) == to_multiset(
        [(1, "overlap"), (2, "no_change"), (3, "reversed"), (3, "gap")]
        + [(4, "zero_length"), (4, "no_current")]
    )
    remaining_issues_df = versions.find_timeline_issues(
        versions.repair_timeline(invalid_df, SPEC), SPEC
    )
    assert to_multiset(remaining_issues_df, "sk", "problem") == to_multiset(
        [(2, "no_change")]
    )
