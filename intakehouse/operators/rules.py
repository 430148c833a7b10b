"""Declarative data quality rules whose violations can be counted or listed.

A condition that evaluates to null is not a violation.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakehouse.functions.comparing import any_of
from intakehouse.functions.parsing import matches
from intakehouse.operators.joins import lookup, union_all
from intakehouse.operators.multisets import repeat_rows

_STATUS_WHEN_VIOLATED = {"error": "FAIL", "warn": "WARN"}


class RuleViolationError(ValueError):
    """Raised when at least one error-level rule is violated."""


@dataclass(frozen=True, eq=False)
class Rule:
    """A named data quality check on a DataFrame.

    Attributes:
        name: The rule's name in reports.
        rows: The DataFrame to validate. Rules that share this object are evaluated in one scan.
        violations: An expression for the number of violations per row.
        offender: The column that identifies a violating row. If unset, ``list_violations`` skips
            the rule.
        severity: ``error`` or ``warn``.
        details: One row per violation, used by ``list_violations`` when ``rows`` is aggregated.
    """

    name: str
    rows: DataFrame
    violations: Column
    offender: str | None = None
    severity: str = "error"
    details: DataFrame | None = None

    def as_warning(self) -> "Rule":
        """Return a copy with ``warn`` severity, which never fails a run."""
        return replace(self, severity="warn")

    def naming(self, offender: str) -> "Rule":
        """Return a copy that identifies violating rows by the given column."""
        return replace(self, offender=offender)


def forbid(name: str, df: DataFrame, condition: Column) -> Rule:
    """Require that no row matches the condition."""
    return Rule(name, df, F.when(condition, 1).otherwise(0))


def expect_empty(name: str, df: DataFrame) -> Rule:
    """Require the DataFrame to be empty."""
    return forbid(name, df, F.lit(True))


def implies(name: str, df: DataFrame, condition: Column, requirement: Column) -> Rule:
    """Require every row that matches ``condition`` to also satisfy ``requirement``."""
    return forbid(name, df, condition & ~requirement)


def not_null(name: str, df: DataFrame, columns: Iterable[str]) -> Rule:
    """Require all of the given columns to be non-null."""
    return forbid(name, df, any_of(F.col(column).isNull() for column in columns))


def well_formed(name: str, df: DataFrame, column: str, pattern: str) -> Rule:
    """Require every value in the column to fully match the regular expression."""
    return forbid(name, df, ~matches(F.col(column), pattern)).naming(column)


def unique(
    name: str, df: DataFrame, keys: Sequence[str], offender: str | None = None
) -> Rule:
    """Require keys to be unique, treating nulls as equal.

    Each duplicate key is one violation, identified by its minimum ``offender`` value.
    """
    key_counts = df.groupBy(*keys).agg(
        F.count("*").alias("_rows"), F.min(offender or keys[0]).alias("_offender")
    )
    return forbid(name, key_counts, F.col("_rows") > 1).naming("_offender")


def foreign_key(
    name: str, df: DataFrame, parent: DataFrame, keys: Mapping[str, str]
) -> Rule:
    """Require every row to have a parent. ``keys`` maps child columns to parent columns.

    A null key is a violation. Rows are pre-aggregated by key before the shuffle.
    """
    parent_keys = parent.select(
        *(F.col(parent_col).alias(child_col) for child_col, parent_col in keys.items())
    ).dropna()
    orphan_keys = _key_counts(parent_keys, [df], list(keys)).filter(
        F.col("_holders") == 0
    )
    return Rule(
        name,
        orphan_keys,
        F.col("_referrers"),
        details=lookup(df, orphan_keys, [*keys], "semi"),
    )


def primary_key(
    name: str, df: DataFrame, keys: Sequence[str], children: Sequence[DataFrame] = ()
) -> list[Rule]:
    """Require keys to be unique and every key referenced by ``children`` to exist.

    The two rules share one shuffle. Both count keys, not rows.
    """
    key_counts = _key_counts(df, children, keys)
    return [
        forbid(f"{name}_repeated", key_counts, F.col("_holders") > 1),
        forbid(f"{name}_missing", key_counts, F.col("_holders") == 0),
    ]


def _key_counts(
    parent: DataFrame, children: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    is_parent = F.col("_holds")
    child_keys = (
        child.select(*keys, F.lit(False).alias("_holds")) for child in children
    )
    all_keys = union_all(
        [parent.select(*keys, F.lit(True).alias("_holds")), *child_keys]
    )
    return all_keys.groupBy(*keys).agg(
        F.count_if(is_parent).alias("_holders"),
        F.count_if(~is_parent).alias("_referrers"),
    )


def same_row_count(name: str, df: DataFrame, other_df: DataFrame) -> Rule:
    """Require equal row counts. The violation count is the absolute difference."""
    signs = df.select(F.lit(1).alias("_sign")).union(other_df.select(F.lit(-1)))
    return Rule(name, signs.agg(F.sum("_sign").alias("_gap")), F.abs("_gap"))


def covered(
    name: str, df: DataFrame, target: DataFrame, keys: Sequence[str], by: str
) -> Rule:
    """Require every row's key to exist in ``target`` with a non-null value in column ``by``.

    A row counts as one violation if its key is missing, and otherwise as one per matching target
    row where ``by`` is null.
    """
    null_counts = target.groupBy(*keys).agg(
        F.count_if(F.col(by).isNull()).alias("_gaps")
    )
    return Rule(name, lookup(df, null_counts, keys), F.coalesce("_gaps", F.lit(1)))


def build_report(rules: Iterable[Rule]) -> DataFrame:
    """Return one row per rule with ``check_name``, ``severity``, ``violations`` and ``status``."""
    return build_suite_report({"all": rules}).drop(
        "suite", "suite_passed", "run_passed"
    )


def build_suite_report(suites: Mapping[str, Iterable[Rule]]) -> DataFrame:
    """Return the ``build_report`` columns plus ``suite``, ``suite_passed`` and ``run_passed``.

    Each scan emits only violating rows, and a single aggregation sums them for all rules.
    """
    suite_rules = [(suite, rule) for suite, rules in suites.items() for rule in rules]
    violations_df = _violating_rows(rule for _, rule in suite_rules)
    results = (
        _result_struct(suite, rule, F.coalesce(F.sum(column), F.lit(0)))
        for (suite, rule), column in zip(suite_rules, violations_df.columns)
    )
    failed_suites = F.filter("_results", lambda result: result["status"] == "FAIL")[
        "suite"
    ]
    return (
        violations_df.agg(F.array(*results).alias("_results"))
        .select(F.inline("_results"), failed_suites.alias("_failed"))
        .withColumn("suite_passed", ~F.array_contains("_failed", F.col("suite")))
        .withColumn("run_passed", F.size("_failed") == 0)
        .drop("_failed")
    )


def _violating_rows(rules: Iterable[Rule]) -> DataFrame:
    """Return the rows that violate any rule, with one violation count column per rule, in order."""
    columns, counts_by_df = [], {}
    for i, rule in enumerate(rules):
        columns.append(f"_violations_{i}")
        counts_by_df.setdefault(rule.rows, {})[columns[-1]] = rule.violations
    violation_dfs = (
        df.withColumns(counts)
        .select(*counts)
        .filter(any_of(F.col(name) > 0 for name in counts))
        for df, counts in counts_by_df.items()
    )
    return union_all(violation_dfs, fill_missing=True).selectExpr(*columns)


def _result_struct(suite: str, rule: Rule, violations: Column) -> Column:
    status = F.when(violations == 0, "PASS").otherwise(
        _STATUS_WHEN_VIOLATED[rule.severity]
    )
    return F.struct(
        F.lit(suite).alias("suite"),
        F.lit(rule.name).alias("check_name"),
        F.lit(rule.severity).alias("severity"),
        violations.alias("violations"),
        status.alias("status"),
    )


def list_violations(rules: Iterable[Rule]) -> DataFrame:
    """Return one row per violation counted by ``build_report``, for rules with an ``offender``.

    The output has string columns ``check_name`` and ``offender``.
    """

    def select_violations(rule: Rule) -> DataFrame:
        source = rule if rule.details is None else expect_empty(rule.name, rule.details)
        return source.rows.select(
            F.lit(rule.name).alias("check_name"),
            F.col(rule.offender).cast("string").alias("offender"),
            source.violations.alias("violations"),
        )

    return repeat_rows(
        union_all(select_violations(rule) for rule in rules if rule.offender),
        "violations",
    )


def raise_on_failure(report: DataFrame) -> None:
    """Raise ``RuleViolationError`` listing the report's failed rules, if there are any."""
    failures = report.filter(F.col("status") == "FAIL")
    _raise_if_failed(failures.select("check_name", "violations").collect())


def enforce(rules: Iterable[Rule]) -> None:
    """Evaluate only error-level rules and raise like ``raise_on_failure``, without a report."""
    if error_rules := [rule for rule in rules if rule.severity == "error"]:
        totals = _violating_rows(error_rules).groupBy().sum().first()
        _raise_if_failed(
            [(rule.name, n) for rule, n in zip(error_rules, totals, strict=True) if n]
        )


def _raise_if_failed(failures: Sequence[tuple[str, int]]) -> None:
    if failures:
        names = ", ".join(
            f"{name} ({violations})" for name, violations in sorted(failures)
        )
        raise RuleViolationError(f"failed checks: {names}")
