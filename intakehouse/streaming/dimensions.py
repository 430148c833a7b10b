"""Streaming jobs that maintain applicant history and qualifications from raw rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from intakehouse import schemas
from intakehouse.jobs.ledger import MergeState
from intakehouse.jobs.repairs import REPLAYED_APPLICANTS
from intakehouse.operators.joins import lookup, semi_join, anti_join
from intakehouse.operators.surrogate_keys import assign_surrogate_key
from intakehouse.operators.versions import build_history
from intakehouse.plans.feeds import APPLICANT_VERSIONS, APPLICANTS, QUALIFICATIONS
from intakehouse.plans.history import latest_applicants_per_step
from intakehouse.session import concurrently
from intakehouse.sources.scratch import materialize
from intakehouse.sources.tables import Table
from intakehouse.sources.warehouse import Warehouse
from intakehouse.streaming.runner import (
    read_inbox,
    read_staged,
    select_feed_rows,
    start,
)

# newest_date is the latest change date seen for the applicant. An unchanged row creates no new
# version but still advances that date, so older rows are then treated as late-arriving.
STREAMED_APPLICANTS = Table(
    "warehouse",
    "dim_applicant_streamed",
    {**REPLAYED_APPLICANTS.columns, "newest_date": "date"},
    key=("applicant_sk",),
    surrogate="applicant_sk",
    bucket_key="applicant_id",
    live_flag="is_current",
)
APPLICANT_ARRIVALS = Table(
    "staging",
    "applicant_arrivals",
    {"applicant_id": "bigint", "arrived_at": "timestamp_ntz"},
    key=("applicant_id",),
    bucket_key="applicant_id",
)
ROUTED_QUALIFICATIONS = Table(
    "warehouse",
    "routed_qualifications",
    {
        **schemas.STAGED_COLUMNS["qualifications"],
        "status": "string",
        "parent_late": "boolean",
    },
    key=QUALIFICATIONS.grain,
    bucket_key="qualification_id",
)


def maintain_applicant_history(
    spark: SparkSession, inbox: str, warehouse_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the SCD Type 2 applicant dimension. A load must not be split across batches.

    Each load is treated as a separate merge, even if a batch contains several. A load that arrives
    in a later batch than its load time implies is merged on arrival.
    """
    staged = APPLICANTS.stage(read_inbox(spark, inbox, APPLICANTS.log))
    return start("applicant_history", staged, warehouse_dir, _extend_history, every)


def _extend_history(warehouse: Warehouse, batch: DataFrame) -> None:
    """Replay the batch's loads on top of each applicant's current version.

    The current version has a null load time, so it sorts first and acts as the initial load.
    """
    staged = materialize(latest_applicants_per_step(batch, "load_ts"), warehouse.spark)
    buckets = warehouse.buckets_of(STREAMED_APPLICANTS, staged)
    live = warehouse.read_live(STREAMED_APPLICANTS, buckets)
    current = semi_join(live, staged, ["applicant_id"]).selectExpr(
        *schemas.APPLICANT_COLUMNS,
        "applicant_sk",
        "newest_date AS updated_date",
        "opened_at",
        "valid_from AS held_since",
        "version_no - 1 AS closed_versions",
    )
    # Each window partition has one row per load, as in build_history.
    applicant_window = Window.partitionBy("applicant_id")
    combined = staged.unionByName(current, allowMissingColumns=True).withColumns(
        {
            "newest_date": F.max("updated_date").over(applicant_window),
            "closed_versions": F.zeroifnull(
                F.max("closed_versions").over(applicant_window)
            ),
        }
    )
    versions = build_history(combined, APPLICANT_VERSIONS, "load_ts").withColumns(
        {
            "version_no": F.col("version_no") + F.col("closed_versions"),
            "valid_from": F.coalesce("held_since", "valid_from"),
            "opened_at": F.coalesce("opened_at", "load_ts"),
        }
    )
    versions = materialize(versions.select(*live.columns))
    order_cols = ["applicant_id", "version_no"]
    keyed = assign_surrogate_key(
        versions, "applicant_sk", order_cols, warehouse.used_keys(STREAMED_APPLICANTS)
    )
    unchanged = anti_join(live, staged, ["applicant_id"])
    warehouse.replace_live(STREAMED_APPLICANTS, unchanged.unionByName(keyed), buckets)


def route_qualifications(
    spark: SparkSession, inbox: str, warehouse_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each qualification's latest row, with status ``orphan`` until its applicant arrives.

    The status then becomes ``loaded``. The two streams may arrive in any order.
    """
    staged = read_staged(spark, inbox, APPLICANTS, QUALIFICATIONS)
    return start(
        "qualification_routing", staged, warehouse_dir, _route_qualifications, every
    )


def _route_qualifications(warehouse: Warehouse, batch: DataFrame) -> None:
    batch = materialize(batch, warehouse.spark)
    merge_state = MergeState(warehouse, "routed")
    table = ROUTED_QUALIFICATIONS
    incoming = select_feed_rows(batch, QUALIFICATIONS)
    applicants = select_feed_rows(batch, APPLICANTS).selectExpr(
        "applicant_id", "load_ts AS arrived_at"
    )
    buckets = warehouse.buckets_of(APPLICANT_ARRIVALS, applicants)
    arrivals = (
        applicants.unionByName(warehouse.read_live(APPLICANT_ARRIVALS, buckets))
        .groupBy("applicant_id")
        .agg(F.min("arrived_at").alias("arrived_at"))
    )
    # Reprocess stored rows if the batch contains their applicant or a row with the same key.
    applicant_matches, incoming_buckets, _ = concurrently(
        warehouse.spark,
        partial(merge_state.qualifications_of, table, applicants, buckets),
        partial(warehouse.buckets_of, table, incoming),
        partial(warehouse.replace_live, APPLICANT_ARRIVALS, arrivals, buckets),
    )
    key_matches = semi_join(
        warehouse.read_live(table, incoming_buckets), incoming, table.key
    )
    latest = materialize(
        QUALIFICATIONS.winners(
            incoming.union(applicant_matches.union(key_matches)[incoming.columns])
        )
    )

    arrived_at = F.col("arrived_at")
    parent_buckets = warehouse.buckets_of(APPLICANT_ARRIVALS, latest)
    known_applicants = warehouse.read_live(APPLICANT_ARRIVALS, parent_buckets)
    routed = lookup(latest, known_applicants, ["applicant_id"]).withColumns(
        {
            "status": F.when(arrived_at.isNull(), "orphan").otherwise("loaded"),
            "parent_late": arrived_at > F.col("load_ts"),
        }
    )
    concurrently(
        warehouse.spark,
        lambda: warehouse.upsert(table, materialize(routed)),
        partial(merge_state.link, incoming),
    )
