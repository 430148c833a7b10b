"""Merging of preference files on arrival notification, including late-arriving files.

A watermark on load time would permanently skip a late file, so each merged file is tracked instead.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intakehouse import schemas
from intakehouse.jobs.increments import truncate_fact_if_rebuilt, merge_preferences
from intakehouse.operators.joins import lookup, anti_join
from intakehouse.sources.scratch import materialize
from intakehouse.sources.tables import Table, timestamp
from intakehouse.sources.warehouse import Warehouse

ARRIVAL_NOTIFICATIONS = Table(
    "source",
    "preference_arrivals",
    {"source_file": "string", "arrived_ts": "timestamp_ntz"},
)
MERGED_FILES = Table(
    "audit",
    "merged_preference_files",
    {**schemas.LINEAGE_COLUMNS, "arrived_ts": "timestamp_ntz", "is_late": "boolean"},
    key=tuple(schemas.LINEAGE_COLUMNS),
)


def get_file_arrivals(raw_log: DataFrame, notifications: DataFrame) -> DataFrame:
    """Return the raw log's files in the ``MERGED_FILES`` schema, materialised.

    A file's arrival time is that of its first notification, falling back to its load time. It is
    late if a file from a newer load arrived before it.
    """
    first_notifications = notifications.groupBy("source_file").agg(
        F.min("arrived_ts").alias("announced")
    )
    files = (
        raw_log.select(*MERGED_FILES.key)
        .distinct()
        .join(first_notifications, "source_file", "left")
        .withColumn("arrived_ts", F.coalesce("announced", "load_ts"))
    )
    # This window is unpartitioned, but it only processes one row per load.
    newer_loads_window = Window.orderBy(F.desc("load_ts")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    loads = files.groupBy("load_ts").agg(
        F.min(F.min("arrived_ts")).over(newer_loads_window).alias("overtaken")
    )
    is_late = (F.col("overtaken") < F.col("arrived_ts")).eqNullSafe(True)
    files = lookup(files, loads, ["load_ts"]).withColumn("is_late", is_late)
    return materialize(files.select(*MERGED_FILES.columns))


def merge_arrived_files(
    warehouse: Warehouse, files: DataFrame, until: datetime
) -> None:
    """Merge the files from ``get_file_arrivals`` that arrived by ``until`` and aren't merged yet."""
    if truncate_fact_if_rebuilt(warehouse):
        warehouse.drop(MERGED_FILES)
    arrived_files = files.filter(F.col("arrived_ts") <= timestamp(until))
    pending_files = anti_join(
        arrived_files, warehouse.read(MERGED_FILES), MERGED_FILES.key
    )
    warehouse.append(MERGED_FILES, pending_files)
    pending_files = warehouse.read_new(MERGED_FILES, schemas.FACT_PREFERENCE.name)
    raw_log = warehouse.read(schemas.RAW_PREFERENCES)
    merge_preferences(
        warehouse, lookup(raw_log, pending_files, MERGED_FILES.key, "semi")
    )


def get_replay_times(files: DataFrame) -> list[datetime]:
    """Return cutoff times such that each late file is merged after a newer load.

    There are at least two cutoffs, unless there are no files.
    """
    max_late_load_ts = F.max(F.when(F.col("is_late"), F.col("load_ts")))
    arrivals = sorted(
        files.groupBy("arrived_ts").agg(F.max("load_ts"), max_late_load_ts).collect()
    )
    cutoffs = []
    watermark = datetime.min
    max_load_ts = datetime.min
    for (arrived_ts, load_ts, _), (_, _, next_late_load_ts) in zip(
        arrivals, arrivals[1:]
    ):
        max_load_ts = max(max_load_ts, load_ts)
        if next_late_load_ts and next_late_load_ts >= watermark:
            cutoffs.append(arrived_ts)
            watermark = max_load_ts
    if not arrivals:
        return [datetime.max]
    return [*(cutoffs or [arrivals[(len(arrivals) - 1) // 2][0]]), arrivals[-1][0]]
