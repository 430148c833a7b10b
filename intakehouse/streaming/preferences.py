"""Streaming jobs for raw preferences. Rows may arrive out of order and may be duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from intakehouse import schemas
from intakehouse.functions.comparing import sort_value
from intakehouse.operators.joins import lookup
from intakehouse.operators.staging import DROPPED, SET_ASIDE, STAGED
from intakehouse.plans.fact import resolve_keys
from intakehouse.plans.feeds import PREFERENCES
from intakehouse.plans.star import Star, is_accepted, is_offered
from intakehouse.sources.scratch import materialize
from intakehouse.sources.tables import Table
from intakehouse.sources.warehouse import Warehouse
from intakehouse.streaming.runner import read_inbox, start

WEEKLY_OFFERS = Table(
    "mart",
    "weekly_offers",
    {"week_start": "date", "course_code": "string", "offers": "bigint"},
    key=("week_start", "course_code"),
)
PREFERENCE_QUALITY_LOG = Table(
    "audit",
    "preference_quality_log",
    {
        "load_ts": "timestamp_ntz",
        "check_name": "string",
        "rows_seen": "bigint",
        "violations": "bigint",
        "violation_share": "double",
    },
    key=("load_ts", "check_name"),
)

# Deduplication key for offers, independent of the preference id.
_OFFER_KEY = ["applicant_id", "course_code", "offer_date"]


def maintain_fact(
    spark: SparkSession, inbox: str, warehouse_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the highest-precedence preference per applicant, course and year into the fact table.

    Deduplication uses the state store, so any streamed row overwrites a fact row with the same key
    from another source. Dimension keys are looked up when a preference arrives, so the warehouse's
    dimensions must be loaded first.
    """
    staged = PREFERENCES.stage(read_inbox(spark, inbox, PREFERENCES.log))
    values = F.struct(
        *(name for name in staged.columns if name not in PREFERENCES.grain)
    )
    deduplicated = (
        staged.groupBy(*PREFERENCES.grain)
        .agg(
            F.min_by(values, sort_value(PREFERENCES.precedence, staged.schema)).alias(
                "winner"
            )
        )
        .select(*PREFERENCES.grain, "winner.*")
    )

    def upsert_batch(warehouse: Warehouse, batch: DataFrame) -> None:
        batch = materialize(batch, spark)
        table = schemas.DIM_APPLICANT
        applicants = warehouse.read_live(table, warehouse.buckets_of(table, batch))
        facts = resolve_keys(batch, Star(warehouse.read).replacing(table, applicants))
        warehouse.upsert(schemas.FACT_PREFERENCE, materialize(facts), rebalance=False)

    return start("preference_fact", deduplicated, warehouse_dir, upsert_batch, every)


def count_weekly_offers(
    spark: SparkSession, inbox: str, warehouse_dir: str, every: str | None = None
) -> StreamingQuery:
    """Count distinct offers per course and week, with weeks starting on Monday."""
    # dropDuplicates would shuffle all duplicates of an offer to one task; partial aggregation merges
    # them first. An offer is new if all its occurrences so far have the same batch timestamp.
    offers = (
        PREFERENCES.stage(read_inbox(spark, inbox, PREFERENCES.log))
        .filter(is_offered())
        .dropna(subset=_OFFER_KEY)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*_OFFER_KEY)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    return start("weekly_offers", offers, warehouse_dir, _add_offers, every)


def _add_offers(warehouse: Warehouse, offers: DataFrame) -> None:
    week_start = F.date_sub("offer_date", F.weekday("offer_date")).alias("week_start")
    new_offers = offers.filter("is_new").select(
        week_start, "course_code", F.lit(1).alias("offers")
    )
    grouped = new_offers.unionByName(warehouse.read(WEEKLY_OFFERS)).groupBy(
        *WEEKLY_OFFERS.key
    )
    warehouse.replace(WEEKLY_OFFERS, grouped.agg(F.sum("offers").alias("offers")))


def log_preference_quality(
    spark: SparkSession, inbox: str, warehouse_dir: str, every: str | None = None
) -> StreamingQuery:
    """Count the incoming preferences that fail each of five data quality checks, per load."""
    status = F.col("verdict")
    is_staged = status == STAGED
    flags = PREFERENCES.parse(read_inbox(spark, inbox, PREFERENCES.log)).select(
        "load_ts",
        "course_code",
        is_staged.alias("is_staged"),
        (status == DROPPED).alias("null_id"),
        (status == SET_ASIDE).alias("unreadable"),
        (is_staged & is_accepted() & ~is_offered()).alias("accepted_offered"),
        (is_staged & (F.col("response_date") < F.col("offer_date"))).alias(
            "response_before_offer"
        ),
    )
    return start("preference_quality", flags, warehouse_dir, _add_violations, every)


def _add_violations(warehouse: Warehouse, flags: DataFrame) -> None:
    flag_counts = flags.groupBy(*flags.columns).count()
    courses = warehouse.read(schemas.DIM_COURSE).select(
        "course_code", F.lit(True).alias("known")
    )
    check_counts = (
        lookup(flag_counts, courses.distinct(), ["course_code"])
        .withColumn("unknown_course", F.col("is_staged") & F.col("known").isNull())
        .drop("course_code", "is_staged", "known")
        .unpivot(["load_ts", "count"], None, "check_name", "violates")
        .selectExpr(
            "load_ts",
            "check_name",
            "count AS rows_seen",
            "IF(violates, count, 0) AS violations",
        )
    )
    # The log has only five rows per load, so a full overwrite is cheaper than an upsert.
    totals = (
        check_counts.unionByName(
            warehouse.read(PREFERENCE_QUALITY_LOG).select(*check_counts.columns)
        )
        .groupBy(*PREFERENCE_QUALITY_LOG.key)
        .agg(
            F.sum("rows_seen").alias("rows_seen"),
            F.sum("violations").alias("violations"),
        )
        .withColumn("violation_share", F.col("violations") / F.col("rows_seen"))
    )
    warehouse.replace(PREFERENCE_QUALITY_LOG, totals)
