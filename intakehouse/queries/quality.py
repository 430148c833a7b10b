"""Entry points for data quality checks, constraint enforcement and manual review samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakehouse import schemas
from intakehouse.jobs import gates, quality, transforms
from intakehouse.operators import rules
from intakehouse.plans import checks
from intakehouse.plans.star import Star
from intakehouse.queries import inputs


def check_applicant_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four quality checks on the SCD2 applicant dimension."""
    return rules.build_report(
        checks.applicant_rules(inputs.read_stored_star(spark, data_dir))
    )


def check_preference_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six quality checks on the preference fact table."""
    return rules.build_report(
        checks.fact_rules(inputs.read_stored_star(spark, data_dir))
    )


def check_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart and run its three quality checks on the written table."""
    warehouse = inputs.run_on_copy(spark, data_dir, transforms.rebuild_mart)
    mart_df = warehouse.read(schemas.ACCEPTED_OFFERS)
    return rules.build_report(checks.mart_rules(Star(warehouse.read), mart_df))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and log all thirteen quality checks, returning the report even if some fail."""
    warehouse = inputs.run_on_copy(spark, data_dir, transforms.rebuild_mart)
    report_df = quality.run_checks(warehouse)
    warehouse.publish()
    return report_df


def quality_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record key for each violation in the quality report."""
    return quality.violations(
        inputs.run_on_copy(spark, data_dir, transforms.rebuild_mart)
    )


def offers_below_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers made to applicants whose best score is below the course cutoff."""
    return checks.offers_below_cutoff(inputs.read_stored_star(spark, data_dir))


def constraint_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only tables whose incoming rows satisfy their constraints and return the results."""
    warehouse = inputs.create_working_copy(spark, data_dir)
    results_df = gates.load_within_constraints(warehouse)
    warehouse.publish()
    return results_df.drop("written")


def verification_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 2% of qualifications deterministically, stratified by type and verification status."""
    return checks.verification_sample(inputs.read_stored_star(spark, data_dir))


def order_constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the generic constraint rules to the TPC-H customer, orders, lineitem and part tables."""
    customers_df, orders_df, line_items_df, parts_df = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("customer", "orders", "lineitem", "part")
    )
    is_returned = F.col("l_returnflag") == "R"
    is_final = F.col("l_linestatus") == "F"
    has_lines_rule = rules.foreign_key(
        "order_has_lines", orders_df, line_items_df, {"o_orderkey": "l_orderkey"}
    )
    return rules.build_report(
        [
            rules.unique("line_key", line_items_df, ["l_orderkey", "l_linenumber"]),
            rules.not_null("order_not_null", orders_df, ["o_custkey", "o_orderdate"]),
            rules.foreign_key(
                "fk_customer", orders_df, customers_df, {"o_custkey": "c_custkey"}
            ),
            rules.foreign_key(
                "fk_order", line_items_df, orders_df, {"l_orderkey": "o_orderkey"}
            ),
            rules.foreign_key(
                "fk_part", line_items_df, parts_df, {"l_partkey": "p_partkey"}
            ),
            rules.implies("returned_is_final", line_items_df, is_returned, is_final),
            has_lines_rule.as_warning(),
        ]
    )
