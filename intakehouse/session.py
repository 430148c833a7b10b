"""Spark session setup for the CLI, and a helper for running independent jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics adds a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Performance tuning only; none of these settings affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, shuffles of over 2,000 partitions report average block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A run overflows the default codegen cache; a larger one lets later runs and batches reuse it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    **ROCKSDB_STATE_STORE_SETTINGS,
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session with the recommended settings and any ``overrides``."""
    settings = RECOMMENDED_SETTINGS | dict(overrides or {})
    return (
        SparkSession.builder.appName("intakehouse").config(map=settings).getOrCreate()
    )


def concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Submit the tasks' Spark jobs concurrently and return the results in input order.

    This keeps the cluster busy while a job waits on stragglers. All tasks run to completion before
    the first exception, if any, is raised.
    """
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
    return [future.result() for future in futures]
