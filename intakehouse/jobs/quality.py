"""Data quality checks on a warehouse's persisted tables."""

from itertools import chain

from pyspark.sql import DataFrame

from intakehouse import schemas
from intakehouse.operators import rules
from intakehouse.plans import checks
from intakehouse.plans.star import Star
from intakehouse.sources.tables import Table
from intakehouse.sources.warehouse import Warehouse

QUALITY_LOG = Table(
    "audit",
    "quality_log",
    {
        "suite": "string",
        "check_name": "string",
        "severity": "string",
        "violations": "bigint",
        "status": "string",
        "run_passed": "boolean",
        "run_ts": "timestamp_ntz",
    },
    stamp="run_ts",
)


def run_checks(warehouse: Warehouse) -> DataFrame:
    """Count all violations of every check, append the report to the quality log and return it.

    Failed checks do not raise here; pass the report to ``rules.raise_on_failure`` for that.
    """
    warehouse.append(
        QUALITY_LOG, rules.build_suite_report(_build_check_suites(warehouse))
    )
    return warehouse.read_new(QUALITY_LOG, "checks").drop("run_ts")


def violations(warehouse: Warehouse) -> DataFrame:
    """Return the key of every violation that the checks count, so that it can be repaired."""
    return rules.list_violations(
        chain.from_iterable(_build_check_suites(warehouse).values())
    )


def _build_check_suites(warehouse: Warehouse) -> dict[str, list[rules.Rule]]:
    return checks.build_suites(
        Star(warehouse.read), warehouse.read(schemas.ACCEPTED_OFFERS)
    )
