"""Tests for atomic multi-table publishing and scratch storage."""

from datetime import datetime
from pathlib import Path

import pytest

from intakehouse.session import concurrently
from intakehouse.sources.scratch import materialize, scratch_scope
from intakehouse.sources.tables import Table
from intakehouse.sources.warehouse import BUCKETS_SETTING, Warehouse
from tests.support import to_multiset, create_df, reopen_warehouse, settings

STOCK = Table(
    "shop", "stock", {"item": "string", "count": "bigint"}, ("item",), bucket_key="item"
)
SALES = Table("shop", "sales", {"item": "string", "at": "timestamp_ntz"}, stamp="at")


def create_stock_df(spark, *rows):
    return create_df(spark, "item string, count int", rows)


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    assert warehouse.read(STOCK).dtypes == list(STOCK.columns.items())
    assert warehouse.read(STOCK).isEmpty()


def test_write_applies_declared_schema_and_run_timestamp(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), run_ts=datetime(2024, 3, 10, 2, 30))
    warehouse.append(SALES, create_stock_df(spark, ("pen", 1)))
    assert to_multiset(warehouse.read(SALES)) == to_multiset(
        [("pen", warehouse.run_ts)]
    )


def test_publish_is_atomic_with_snapshot_isolation(spark, warehouse):
    warehouse.replace(STOCK, create_stock_df(spark, ("pen", 1)))
    warehouse.publish()
    old_snapshot = reopen_warehouse(warehouse)

    warehouse.replace(
        STOCK, warehouse.read(STOCK).selectExpr("item", "count - 1 AS count")
    )
    warehouse.append(SALES, warehouse.read(STOCK))
    assert to_multiset(reopen_warehouse(warehouse).read(STOCK)) == to_multiset(
        [("pen", 1)]
    )
    assert not reopen_warehouse(warehouse).has(SALES)

    warehouse.publish()
    assert to_multiset(reopen_warehouse(warehouse).read(STOCK)) == to_multiset(
        [("pen", 0)]
    )
    assert reopen_warehouse(warehouse).has(SALES)
    assert to_multiset(old_snapshot.read(STOCK)) == to_multiset([("pen", 1)])


def test_publish_fails_if_concurrent_writer_published_first(warehouse):
    concurrent_writer = reopen_warehouse(warehouse)
    concurrent_writer.marks["by"] = "rival"
    concurrent_writer.publish()
    with pytest.raises(FileExistsError):
        warehouse.publish()
    assert reopen_warehouse(warehouse).marks["by"] == "rival"


def test_reopening_finds_latest_release(warehouse):
    for release in range(1, 20):
        warehouse.publish()
        assert reopen_warehouse(warehouse).release == release


def test_upsert_replaces_rows_by_key_and_rewrites_only_affected_buckets(
    spark, warehouse
):
    def get_data_dirs() -> set[str]:
        return {str(Path(file).parent) for file in warehouse.read(STOCK).inputFiles()}

    expected = {f"item {i}": -1 for i in range(100)}
    warehouse.replace(STOCK, create_stock_df(spark, *expected.items()))
    for i in range(4):
        previous_dirs, updates = get_data_dirs(), {None: i, f"item {i // 2 * 100}": i}
        warehouse.upsert(STOCK, create_stock_df(spark, *updates.items()))
        expected |= updates
        assert to_multiset(warehouse.read(STOCK)) == to_multiset(expected.items())
    assert (
        len(get_data_dirs()) == len(warehouse.all_buckets)
        and 1 <= len(previous_dirs - get_data_dirs()) <= 2
    )

    warehouse.publish()
    unused_dirs = [str(Path(path)) for path in warehouse.unused_folders()]
    assert all(
        path.startswith(tuple(unused_dirs)) for path in previous_dirs - get_data_dirs()
    )
    assert not any(
        f"{path}/".startswith(f"{unused_dir}/")
        for path in get_data_dirs()
        for unused_dir in unused_dirs
    )


def test_warehouse_preserves_initial_bucket_count(spark, tmp_path):
    with settings(spark, {BUCKETS_SETTING: "3"}):
        Warehouse(spark, str(tmp_path)).publish()
    assert Warehouse(spark, str(tmp_path)).all_buckets == {0, 1, 2}


def test_incremental_read_returns_each_row_once_per_consumer(spark, warehouse):
    warehouse.append(STOCK, create_stock_df(spark, ("pen", 1)))
    assert to_multiset(warehouse.read_new(STOCK, "audit")) == to_multiset([("pen", 1)])
    warehouse.append(STOCK, create_stock_df(spark, ("ink", 2)))
    warehouse.publish()

    reopened = reopen_warehouse(warehouse)
    assert to_multiset(reopened.read_new(STOCK, "audit")) == to_multiset([("ink", 2)])
    assert reopened.read_new(STOCK, "audit").isEmpty()
    assert reopened.read_new(STOCK, "another").count() == 2


def test_draft_is_hidden_from_readers_and_resumes_with_original_run_timestamp(
    spark, warehouse
):
    warehouse.replace(STOCK, create_stock_df(spark, ("pen", 1)))
    warehouse.save_draft()

    restarted = reopen_warehouse(warehouse)
    assert not restarted.has(STOCK)
    assert restarted.resume_draft()
    assert restarted.has(STOCK) and restarted.run_ts == warehouse.run_ts
    restarted.publish()
    assert not reopen_warehouse(warehouse).resume_draft()


def test_replaced_directories_are_listed_as_unused_but_not_deleted(spark, warehouse):
    for count in (1, 2):
        warehouse.replace(STOCK, create_stock_df(spark, ("pen", count)))
        warehouse.publish()
    warehouse.replace(STOCK, create_stock_df(spark, ("unpublished", 3)))
    assert to_multiset(
        STOCK.scan(spark, *reopen_warehouse(warehouse).unused_folders())
    ) == to_multiset([("pen", 1)])


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark, tmp_path):
    (tmp_path / "someone else's").mkdir()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}), scratch_scope():
            [df] = concurrently(spark, lambda: materialize(spark.range(3)))
            assert all(str(tmp_path) in file for file in df.inputFiles())
    assert [path.name for path in tmp_path.iterdir()] == ["someone else's"]


def test_concurrently_waits_for_all_tasks_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_upsert_without_rebalancing_writes_rows_to_correct_buckets(spark, warehouse):
    initial_df = create_stock_df(spark, *((item, 1) for item in "abcdef")).repartition(
        2
    )
    warehouse.upsert(STOCK, initial_df, rebalance=False)
    warehouse.upsert(STOCK, create_stock_df(spark, ("a", 2)), rebalance=False)
    assert to_multiset(warehouse.read(STOCK)) == to_multiset(
        [("a", 2), *((item, 1) for item in "bcdef")]
    )
    buckets = warehouse.buckets_of(STOCK, create_stock_df(spark, ("a", 0)))
    assert ("a", 2) in to_multiset(warehouse.read_live(STOCK, buckets))
