"""Tests that incremental loads avoid unnecessary shuffles."""

import re
from datetime import datetime

import pytest

from intakehouse import schemas
from intakehouse.jobs.ledger import MergeState
from intakehouse.plans.fact import deduplicate_and_resolve_keys
from intakehouse.plans.feeds import PREFERENCES
from intakehouse.plans.star import Star
from tests.support import to_multiset, get_final_plan, create_table_df

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.mark.parametrize("hot_rows", [2, 1_000])
def test_deduplication_and_key_lookup_need_second_shuffle_only_for_skewed_keys(
    spark, hot_rows
):
    columns = ("preference_id", "applicant_id", "course_code")
    load_ts = datetime(2024, 1, 1)
    raw_rows = [("P2", "1", "C"), ("P1", "1", "C"), ("P3", "1", "D"), ("P4", None, "C")]
    raw_df = create_table_df(
        spark,
        PREFERENCES.log,
        *(dict(zip(columns, row), load_ts=load_ts) for row in raw_rows),
    )
    dimension_row = dict(
        applicant_id=1, applicant_sk=7, is_current=True, course_code="C", course_sk=9
    )
    star = Star(lambda table: create_table_df(spark, table, dimension_row))
    resolved_df = deduplicate_and_resolve_keys(
        PREFERENCES.stage(raw_df), star, hot_rows
    )
    grain_shuffle = re.search(
        r"hashpartitioning\(applicant_id#\d+L, course_code", get_final_plan(resolved_df)
    )
    assert bool(grain_shuffle) == (hot_rows < 3)
    assert to_multiset(
        resolved_df, "preference_id", "applicant_sk", "course_sk"
    ) == to_multiset([("P1", 7, 9), ("P3", 7, None), ("P4", None, 9)])


def test_initial_merge_state_is_read_without_shuffle(spark, warehouse):
    raw_rows = (
        dict(preference_id=preference_id, applicant_id="1")
        for preference_id in ("P2", "P1")
    )
    staged_df = PREFERENCES.stage(create_table_df(spark, PREFERENCES.log, *raw_rows))
    merge_result = MergeState(warehouse, "job").merge(PREFERENCES, staged_df)
    assert "Exchange" not in get_final_plan(merge_result.after)
    assert merge_result.before.isEmpty() and to_multiset(
        merge_result.after, "preference_id"
    ) == {("P1",): 1}
