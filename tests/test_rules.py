"""Check that each type of data quality rule reports exactly the expected violations."""

import pytest
from pyspark.sql import functions as F

from intakehouse.operators import rules
from tests.support import to_multiset, create_df


@pytest.fixture
def pets(spark):
    rows = [
        (1, 10, "a"),
        (1, 10, "b\n"),
        (2, 30, None),
        (None, None, "c"),
        (None, 20, "D"),
    ]
    return create_df(spark, "id int, owner int, name string", rows)


@pytest.fixture
def owners(spark):
    rows = [(10, "Oslo"), (20, None), (20, None), (None, "Bern")]
    return create_df(spark, "owner int, city string", rows)


def test_violation_counts_match_listed_violations(pets, owners):
    expected_violations = {
        rules.unique("unique", pets, ["id"], "name"): ["D", "a"],
        rules.not_null("not_null", pets, ["id", "name"]).naming("owner"): [
            "20",
            "30",
            None,
        ],
        rules.well_formed("well_formed", pets, "name", "[a-z]"): ["D", "b\n"],
        rules.implies("implies", pets, F.col("id") > 0, F.col("name") == "a").naming(
            "id"
        ): ["1"],
        rules.foreign_key("parent", pets, owners, {"owner": "owner"}).naming("owner"): [
            "30",
            None,
        ],
        rules.covered("covered", pets, owners, ["owner"], "city").naming("name"): [
            "D",
            "D",
            None,
        ],
        rules.expect_empty("empty", pets.filter("id > 5")).naming("id"): [],
    }
    assert to_multiset(
        rules.build_report(expected_violations), "check_name", "violations"
    ) == to_multiset(
        (rule.name, len(keys)) for rule, keys in expected_violations.items()
    )
    assert to_multiset(rules.list_violations(expected_violations)) == to_multiset(
        (rule.name, key) for rule, keys in expected_violations.items() for key in keys
    )


def test_primary_key_checks_uniqueness_and_referential_integrity(pets, owners):
    report = rules.build_report(rules.primary_key("owner", owners, ["owner"], [pets]))
    assert to_multiset(report, "check_name", "violations") == to_multiset(
        [("owner_repeated", 1), ("owner_missing", 1)]
    )


def test_errors_fail_their_suite_and_the_run_but_warnings_do_not(pets, owners):
    suites = {
        "soft": [rules.same_row_count("gap", owners, pets).as_warning()],
        "hard": [
            rules.same_row_count("same", pets, pets),
            rules.expect_empty("any", pets),
        ],
    }
    report = rules.build_suite_report(suites)
    assert to_multiset(report) == to_multiset(
        [
            ("soft", "gap", "warn", 1, "WARN", True, False),
            ("hard", "same", "error", 0, "PASS", False, False),
            ("hard", "any", "error", 5, "FAIL", False, False),
        ]
    )
    rules.raise_on_failure(report.filter("suite = 'soft'"))
    with pytest.raises(rules.RuleViolationError, match=r"^failed checks: any \(5\)$"):
        rules.raise_on_failure(report)


def test_enforce_reports_failed_error_rules_and_ignores_warnings(pets, owners):
    warning_rule = rules.expect_empty("noisy", pets).as_warning()
    passing_rule = rules.same_row_count("same", pets, pets)
    rules.enforce([warning_rule])
    rules.enforce([warning_rule, passing_rule])
    failing_rules = [
        rules.not_null("named", pets, ["name"]),
        rules.expect_empty("nobody", owners),
        rules.not_null("numbered", pets, ["id"]),
    ]
    message = r"^failed checks: named \(1\), nobody \(4\), numbered \(2\)$"
    with pytest.raises(rules.RuleViolationError, match=message):
        rules.enforce([warning_rule, passing_rule, *failing_rules])
