"""Raw data audits: profiling, row count reconciliation and rejection reasons."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakehouse import schemas
from intakehouse.functions.comparing import sort_value
from intakehouse.operators.joins import lookup, union_all
from intakehouse.operators.profiling import (
    frequent_values,
    missing_value_drift,
    profile_text,
)
from intakehouse.operators.ranking import mark_first_per_key
from intakehouse.operators.staging import DROPPED, SET_ASIDE, STAGED, Feed
from intakehouse.operators.versions import classify_arrivals
from intakehouse.plans.feeds import (
    APPLICANT_VERSIONS,
    APPLICANTS,
    FEEDS,
    PREFERENCES,
    SCORE_PLACEHOLDERS,
)
from intakehouse.sources.tables import Reader, Table

# The join keys used by loads, and the minimum share of a log's rows that makes a value a hot key.
JOIN_KEYS = {
    schemas.RAW_APPLICANTS: ["applicant_id"],
    schemas.RAW_QUALIFICATIONS: ["applicant_id"],
    schemas.RAW_PREFERENCES: ["applicant_id", "course_code"],
}
HOT_KEY_MIN_SHARE = 0.005


def profile_raw_logs(read: Reader) -> DataFrame:
    """Profile nulls, blanks, placeholders, padding and distinct values in every source column."""
    return union_all(
        _with_table_name(
            feed.log, profile_text(read(feed.log), feed.sources, SCORE_PLACEHOLDERS)
        )
        for feed in FEEDS
    )


def detect_load_drift(read: Reader) -> DataFrame:
    """Compute each source column's missing-value rate per load and flag sudden changes.

    A source that stops populating a column fails no check, but overwrites good values with nulls.
    """
    drift_fn = partial(
        missing_value_drift, placeholders=SCORE_PLACEHOLDERS, step="load_ts"
    )
    return union_all(
        _with_table_name(feed.log, drift_fn(read(feed.log), feed.sources))
        for feed in FEEDS
    )


def hot_keys(read: Reader) -> DataFrame:
    """Find skewed join key values in the raw logs, such as the id of a shared account."""
    return union_all(
        _with_table_name(
            table, frequent_values(read(table), columns, HOT_KEY_MIN_SHARE)
        )
        for table, columns in JOIN_KEYS.items()
    )


def _with_table_name(table: Table, df: DataFrame) -> DataFrame:
    return df.select(F.lit(table.name).alias("table_name"), "*")


def staging_counts(feed: Feed, raw: DataFrame) -> DataFrame:
    """Return ``row_count``, ``dropped_rows`` and ``bad_rows`` (quarantined) for each file."""
    by_file = feed.parse(raw).groupBy(
        F.lit(feed.entity).alias("entity"), *schemas.LINEAGE_COLUMNS
    )
    return by_file.agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("verdict") == DROPPED).alias("dropped_rows"),
        F.count_if(F.col("verdict") == SET_ASIDE).alias("bad_rows"),
    )


def reconcile_applicant_loads(raw: DataFrame) -> DataFrame:
    """Count the landed applicant rows per load and break the total down into seven outcomes."""
    verdict = F.col("verdict")
    row_count = F.col("rows")
    spec = APPLICANT_VERSIONS
    is_staged = verdict == STAGED
    parsed = APPLICANTS.parse(raw)
    top_ranked = F.min_by(
        F.struct(spec.changed_on, *spec.tracked),
        sort_value(APPLICANTS.precedence, parsed.schema),
    )
    # Unstaged rows are grouped under a null id, which excludes them from every applicant's history.
    applicant_id = F.when(is_staged, F.col("applicant_id")).alias("applicant_id")
    updates = (
        parsed.groupBy(applicant_id, "load_ts", verdict)
        .agg(F.count("*").alias("rows"), top_ranked.alias("pick"))
        .select("*", "pick.*")
    )
    metrics = {
        "landed": row_count,
        "dropped": F.when(verdict == DROPPED, row_count),
        "set_aside": F.when(verdict == SET_ASIDE, row_count),
        "superseded": F.when(is_staged, row_count - 1),
    } | {
        outcome: F.when(is_staged & (F.col("outcome") == outcome), 1)
        for outcome in ("late", "first_seen", "changed", "unchanged")
    }
    by_load = classify_arrivals(updates, spec, "load_ts").groupBy("load_ts")
    return by_load.agg(
        *(F.zeroifnull(F.sum(expr)).alias(name) for name, expr in metrics.items())
    )


def dropped_preferences(
    raw: DataFrame, applicants: DataFrame, courses: DataFrame
) -> DataFrame:
    """Return the raw preferences that a rebuild excludes from the fact table.

    Each row has the first reason that applies. ``applicants`` and ``courses`` supply the known
    applicant ids and course codes.
    """
    dedup_keys = [*PREFERENCES.grain, "verdict"]
    df = mark_first_per_key(
        PREFERENCES.parse(raw), dedup_keys, PREFERENCES.precedence, "wins"
    )
    for dimension, key in ((courses, "course_code"), (applicants, "applicant_id")):
        known_keys = (
            dimension.select(key).distinct().withColumn(f"known_{key}", F.lit(True))
        )
        df = lookup(df, known_keys, [key])
    reason = (
        F.when(F.col("verdict") == DROPPED, "null_id")
        .when(F.col("verdict") == SET_ASIDE, "unreadable")
        .when(~F.col("wins"), "duplicate")
        .when(F.isnull("known_applicant_id"), "unknown_applicant")
        .when(F.isnull("known_course_code"), "unknown_course")
    )
    with_reason = df.select(
        "preference_id", reason.alias("reason"), *schemas.LINEAGE_COLUMNS
    )
    return with_reason.dropna(subset="reason")


def find_duplicate_keys(read: Reader) -> DataFrame:
    """Find source keys that were sent more than once. Multiple variants indicate a conflict."""
    return union_all(_find_feed_duplicate_keys(feed, read(feed.log)) for feed in FEEDS)


def _find_feed_duplicate_keys(feed: Feed, raw: DataFrame) -> DataFrame:
    # Produce one row per variant of a key, and one per load that sent it. Most rows are distinct,
    # so a task's aggregation state is as large as its input. Rebalancing limits that input to a
    # small partition instead of a whole file split.
    counts = (
        feed.stage(raw)
        .select(*feed.names, "load_ts")
        .hint("rebalance", feed.key)
        .groupingSets([feed.names, [feed.key, "load_ts"]], *feed.names, "load_ts")
        .agg(
            F.count("*").alias("rows"), (F.grouping("load_ts") == 1).alias("is_variant")
        )
    )
    is_variant = F.col("is_variant")
    key_stats = counts.groupBy(F.col(feed.key).cast("string").alias("source_key")).agg(
        F.sum(F.when(is_variant, F.col("rows"))).alias("row_count"),
        F.count_if(is_variant).alias("variants"),
        F.count_if(~is_variant).alias("loads"),
        F.min("load_ts").alias("first_load"),
        F.max("load_ts").alias("last_load"),
    )
    return key_stats.filter(F.col("row_count") > 1).select(
        F.lit(feed.entity).alias("entity"), "*"
    )
