"""Test the physical plan properties that jobs need in order to scale."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from intakehouse import schemas
from intakehouse.functions.comparing import ascending
from intakehouse.operators.joins import lookup
from intakehouse.operators.ranking import rank_per_key
from intakehouse.operators.upsert import upsert
from intakehouse.plans.audits import find_duplicate_keys
from intakehouse.plans.fact import resolve_keys
from intakehouse.plans.feeds import FEEDS, PREFERENCES
from intakehouse.plans.mart import accepted_offers
from intakehouse.queries import inputs
from intakehouse.reports import merit, offers
from tests.support import to_multiset, get_final_plan, settings, create_table_df

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

UNTRUNCATED_PLAN_CONF = {
    "spark.sql.maxMetadataStringLength": "9999",
    "spark.sql.debug.maxToStringFields": "999",
}


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows, a third of which have the key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(0, 60_000, 1, 12).select(
        key.alias("key"), F.xxhash64("id").alias("value")
    )


@pytest.mark.parametrize(
    "report",
    [
        accepted_offers,
        merit.merit_list,
        merit.effective_cutoffs,
        merit.passed_over_applicants,
        offers.offer_funnel,
        offers.top_feeder_schools,
    ],
)
def test_plan_has_no_single_partition_broadcast_cross_join_or_python_udf(
    spark, sample_dir, report
):
    plan = get_final_plan(report(inputs.read_stored_star(spark, sample_dir)))
    assert not re.findall("SinglePartition|Broadcast|Cartesian|Python", plan)


def test_mart_pushes_down_filters_and_prunes_columns(spark, sample_dir):
    with settings(spark, UNTRUNCATED_PLAN_CONF):
        plan = get_final_plan(
            accepted_offers(inputs.read_stored_star(spark, sample_dir))
        )
    assert "EqualTo(response,Accepted)" in plan and "EqualTo(is_current,true)" in plan
    assert not re.findall("email|offer_date|gpa|campus", plan)


def test_mart_shuffles_each_large_table_once(spark, sample_dir):
    plan = get_final_plan(accepted_offers(inputs.read_stored_star(spark, sample_dir)))
    assert len(re.findall(r"Exchange hashpartitioning\([^\n]*applicant_id", plan)) == 3


def test_upsert_assigns_surrogate_keys_only_to_inserted_rows(spark):
    source_df = spark.range(1_003).selectExpr("id", "id AS name")
    target_df = spark.range(1_000).selectExpr(
        "id AS sk", "id", "id AS name", "localtimestamp()"
    )
    target_df = target_df.toDF("sk", "id", "name", "load_ts")
    materialized_files = upsert(
        target_df, source_df, ["id"], "sk", datetime(2024, 1, 1)
    ).inputFiles()
    assert spark.read.parquet(*materialized_files).count() == 3


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.entity)
def test_staging_casts_each_field_once_and_deduplicates_before_shuffle(
    spark, sample_dir, feed
):
    with settings(spark, UNTRUNCATED_PLAN_CONF):
        plan = get_final_plan(feed.candidates(inputs.read(spark, sample_dir, feed.log)))
    assert plan.count("try_cast(") == sum(
        field.format is not None for field in feed.fields
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_fact_rebuild_scans_raw_log_once(spark, sample_dir):
    deduplicated_df = PREFERENCES.candidates(
        inputs.read(spark, sample_dir, schemas.RAW_PREFERENCES)
    )
    plan = get_final_plan(
        resolve_keys(deduplicated_df, inputs.read_stored_star(spark, sample_dir))
    )
    assert plan.count("FileScan") == 3


def test_aggregate_lookup_uses_skew_join_for_hot_key(spark, skewed):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_final_plan(
            lookup(skewed, skewed.groupBy("key").count(), ["key"])
        )


def test_hot_key_ranking_is_split_across_tasks(skewed):
    ranked_df = rank_per_key(
        skewed, ["key"], ascending("value"), "rank", hot_rows=1_000
    )
    materialized_df = ranked_df.sparkSession.read.option("mergeSchema", True).parquet(
        *ranked_df.inputFiles()
    )
    rows_per_task = to_multiset(
        materialized_df.dropna(subset="value"), "_metadata.file_name"
    ).values()
    assert sum(rows_per_task) == 20_000 and max(rows_per_task) < 5_000


def test_duplicate_key_audit_rebalances_partitions_before_aggregating(spark):
    row = dict(
        applicant_id="1", course_code="C", qualification_id="Q", preference_id="P"
    )
    row |= dict(updated_date="2024-01-01", load_ts=datetime(2024, 1, 1))
    duplicates_df = find_duplicate_keys(
        lambda log: create_table_df(spark, log, row, row)
    )
    aggregate_subplans = get_final_plan(duplicates_df).split("Expand")[1:]
    first_shuffles = [re.search("Exchange .*", plan)[0] for plan in aggregate_subplans]
    assert ["REBALANCE" in shuffle for shuffle in first_shuffles] == [True] * len(FEEDS)
    assert to_multiset(duplicates_df, "row_count", "variants", "loads") == {
        (2, 1, 1): len(FEEDS)
    }
