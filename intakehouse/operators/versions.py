"""Type 2 slowly changing dimensions (SCD2), which keep history.

A version is effective from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). The open version
has a null ``valid_to`` and has ``is_current`` set.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from intakehouse.functions.comparing import ascending, descending, is_distinct_from
from intakehouse.operators.joins import lookup, anti_join
from intakehouse.operators.ranking import first_per_key, with_lag_and_lead
from intakehouse.operators.surrogate_keys import assign_surrogate_key
from intakehouse.sources.tables import timestamp


@dataclass(frozen=True)
class Scd2Spec:
    """Column configuration for an SCD2 dimension.

    Attributes:
        keys: The natural key columns.
        tracked: The columns in which a change opens a new version.
        changed_on: The source's change date column, used as the new version's ``valid_from``.
        surrogate: The surrogate key column, for the operations that use one.
    """

    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    changed_on: str
    surrogate: str = "version_sk"

    @property
    def tracked_values(self) -> Column:
        """The tracked columns as a single struct for comparison."""
        return F.struct(*self.tracked)


def current_versions(dimension: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Return one current version per key, taking the latest if a key incorrectly has several."""
    return first_per_key(
        dimension.filter("is_current"), spec.keys, descending(spec.surrogate)
    )


def merge_versions(
    dimension: DataFrame,
    updates: DataFrame,
    spec: Scd2Spec,
    run_ts: datetime,
    used_keys: DataFrame | None = None,
) -> DataFrame:
    """Return the dimension after an SCD2 merge of at most one update per key.

    An update that has a new key, or differs from a current version, closes the key's current
    versions and opens one stamped with the run time. A late-arriving update, dated before a current
    version, is ignored. ``action`` is ``opened``, ``closed`` or ``kept``.

    Only the current versions of the updated keys are needed. If other versions are omitted from
    ``dimension``, ``used_keys`` must contain the maximum surrogate key.
    """
    columns = [name for name in dimension.columns if name != "action"] + ["action"]
    changes = _detect_changes(dimension, updates, spec)
    opened = assign_surrogate_key(
        changes, spec.surrogate, spec.keys, used_keys or dimension
    ).withColumns(
        {
            "valid_from": F.col(spec.changed_on),
            "valid_to": F.lit(None).cast("date"),
            "is_current": F.lit(True),
            "load_ts": timestamp(run_ts),
            "action": F.lit("opened"),
        }
    )

    end_dates = opened.select(*spec.keys, F.col("valid_from").alias("_ends_on"))
    is_unchanged = F.col("_ends_on").isNull()
    kept_or_closed = lookup(
        dimension.filter("is_current"), end_dates, spec.keys
    ).withColumns(
        {
            "valid_to": F.coalesce("_ends_on", "valid_to"),
            "is_current": is_unchanged,
            "action": F.when(is_unchanged, "kept").otherwise("closed"),
        }
    )
    # Previously closed versions cannot change, so they pass through without a shuffle.
    history = dimension.filter("NOT is_current").withColumn("action", F.lit("kept"))
    return (
        history.select(*columns)
        .unionByName(kept_or_closed.select(*columns))
        .unionByName(opened.select(*columns))
    )


def _detect_changes(
    dimension: DataFrame, updates: DataFrame, spec: Scd2Spec
) -> DataFrame:
    # An update matches all current versions of its key if its hash equals their min and max, so
    # one narrow row per key is enough. xxhash64 skips nulls, so null flags are hashed too.
    row_hash = F.xxhash64(*spec.tracked, *map(F.isnull, spec.tracked))
    current = (
        dimension.filter("is_current")
        .groupBy(*spec.keys)
        .agg(
            F.max("valid_from").alias("_since"),
            F.min(row_hash).alias("_least"),
            F.max(row_hash).alias("_greatest"),
        )
    )
    is_new = F.col("_since").isNull()
    is_in_order = F.col(spec.changed_on) >= F.col("_since")
    is_changed = (F.col("_least") != row_hash) | (F.col("_greatest") != row_hash)
    type_casts = {
        name: F.col(name).cast(dimension.schema[name].dataType) for name in spec.tracked
    }
    return (
        updates.withColumns(type_casts)
        .join(current, list(spec.keys), "left")
        .filter(is_new | (is_in_order & is_changed))
        .select(*updates.columns)
    )


def column_changes(
    dimension: DataFrame, updates: DataFrame, spec: Scd2Spec
) -> DataFrame:
    """Preview a merge as one row per key and changed tracked column, with values as strings."""
    current = current_versions(dimension, spec).select(
        *spec.keys,
        F.col("valid_from").alias("_since"),
        spec.tracked_values.alias("_old"),
    )
    is_new = F.col("_since").isNull()
    column_diffs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("_old")[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in spec.tracked
    )
    return (
        updates.join(current, list(spec.keys), "left")
        .filter(is_new | (F.col(spec.changed_on) >= F.col("_since")))
        .select(
            *spec.keys,
            F.inline(F.array(*column_diffs)),
            F.col(spec.changed_on).alias("changed_on"),
            is_new.alias("is_new"),
        )
        .filter(is_distinct_from(F.col("old_value"), F.col("new_value")))
    )


def classify_arrivals(updates: DataFrame, spec: Scd2Spec, step: str) -> DataFrame:
    """Add the ``outcome`` that each row would have if merged in ``step`` order.

    The outcome is ``first_seen``, ``late`` (dated before a row of an earlier step), ``changed`` or
    ``unchanged``. There must be at most one row per key and step, which also bounds each window by
    the number of steps (such as loads or days).
    """
    prior_steps = _steps(spec, step).rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max(F.struct(spec.changed_on, F.col(step).alias("_step"), *spec.tracked))
    current = F.col("_held")
    outcome = (
        F.when(current.isNull(), "first_seen")
        .when(F.col(spec.changed_on) < current[spec.changed_on], "late")
        .when(
            is_distinct_from(
                F.struct(*(current[c] for c in spec.tracked)), spec.tracked_values
            ),
            "changed",
        )
        .otherwise("unchanged")
    )
    return (
        updates.withColumn("_held", latest.over(prior_steps))
        .withColumn("outcome", outcome)
        .drop("_held")
    )


def build_history(updates: DataFrame, spec: Scd2Spec, step: str) -> DataFrame:
    """Build, in a single pass, the versions that one merge per ``step`` would produce.

    Takes the same input as ``classify_arrivals`` and returns the rows that open a version, with
    ``version_no``, ``valid_from``, ``valid_to`` and ``is_current``.
    """
    versions = (
        classify_arrivals(updates, spec, step)
        .filter(F.col("outcome").isin("first_seen", "changed"))
        .drop("outcome")
    )
    window = _steps(spec, step)
    return versions.withColumns(
        {
            "version_no": F.row_number().over(window),
            "valid_from": F.col(spec.changed_on),
            "valid_to": F.lead(spec.changed_on).over(window),
        }
    ).withColumn("is_current", F.col("valid_to").isNull())


def _steps(spec: Scd2Spec, step: str) -> WindowSpec:
    return Window.partitionBy(*spec.keys).orderBy(step)


def find_timeline_issues(dimension: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Validate each key's timeline and return one row per version and ``problem``.

    The problems are ``reversed``, ``zero_length``, ``gap``, ``overlap``, ``no_change`` (the same
    tracked values as the previous version) and ``no_current`` (reported on the last version of a
    key that has no current one).
    """
    start = F.col("valid_from")
    end = F.col("valid_to")
    next_start = F.col("next.valid_from")
    conditions = {
        "reversed": end < start,
        "zero_length": end == start,
        "gap": end < next_start,
        "overlap": next_start.isNotNull() & (end.isNull() | (end > next_start)),
        "no_change": F.col("previous.tracked").eqNullSafe(spec.tracked_values),
    }
    problems = F.array(
        *(F.when(condition, problem) for problem, condition in conditions.items())
    )
    issues = (
        with_lag_and_lead(
            dimension,
            spec.keys,
            ascending("valid_from", spec.surrogate),
            F.struct("valid_from", spec.tracked_values.alias("tracked")),
        )
        .select(spec.surrogate, F.explode(problems).alias("problem"), *spec.keys)
        .filter(F.col("problem").isNotNull())
    )

    is_current = F.col("is_current")
    no_current = anti_join(
        dimension.filter(~is_current), dimension.filter(is_current), spec.keys
    )
    last_versions = first_per_key(
        no_current, spec.keys, descending("valid_from", spec.surrogate)
    )
    return issues.unionByName(
        last_versions.select(
            spec.surrogate, F.lit("no_current").alias("problem"), *spec.keys
        )
    )


def repair_timeline(dimension: DataFrame, spec: Scd2Spec) -> DataFrame:
    """End each version where the next one starts, leaving only the last one open and current.

    No version is deleted, because facts may reference it. ``action`` is ``mended`` or ``kept``.
    """
    order = ascending("valid_from", spec.surrogate)
    next_start = F.col("next")
    needs_repair = is_distinct_from(F.col("valid_to"), next_start) | (
        F.col("is_current") != next_start.isNull()
    )
    return (
        with_lag_and_lead(dimension, spec.keys, order, F.col("valid_from"))
        .withColumns(
            {
                "valid_to": next_start,
                "is_current": next_start.isNull(),
                "action": F.when(needs_repair, "mended").otherwise("kept"),
            }
        )
        .drop("previous", "next")
    )
