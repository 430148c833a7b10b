"""Reports on applicant demographics over time, cohorts and entity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intakehouse.functions.cleaning import full_name
from intakehouse.functions.comparing import ascending
from intakehouse.functions.parsing import matches
from intakehouse.operators.as_of import month_end_counts
from intakehouse.operators.graphs import connected_components
from intakehouse.operators.joins import lookup
from intakehouse.operators.ranking import with_lag_and_lead
from intakehouse.operators.similarity import similar_pairs
from intakehouse.operators.versions import current_versions
from intakehouse.plans.feeds import APPLICANT_VERSIONS
from intakehouse.plans.star import Star, is_accepted
from intakehouse.sources.scratch import materialize

# Blocking key: names are compared only between registrations that match on these columns.
_BLOCKING_COLUMNS = ["date_of_birth", "postcode"]


def month_end_headcount(star: Star) -> DataFrame:
    """Count applicants by state at each month end, using the version valid on that date."""
    return month_end_counts(star.applicants, APPLICANT_VERSIONS, "state", "applicants")


def state_moves(star: Star) -> DataFrame:
    """Count interstate moves by year, with the mean duration in days of the preceding version."""
    versions = with_lag_and_lead(
        star.applicants.select("applicant_id", "applicant_sk", "valid_from", "state"),
        ["applicant_id"],
        ascending("valid_from", "applicant_sk"),
        F.struct("valid_from", "state"),
    )
    return (
        versions.filter(F.col("state") != F.col("previous.state"))
        .groupBy(
            F.year("valid_from").alias("move_year"),
            F.col("previous.state").alias("from_state"),
            F.col("state").alias("to_state"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("applicant_id").alias("applicants"),
            F.avg(F.datediff("valid_from", "previous.valid_from")).alias("mean_days"),
        )
    )


def returning_cohorts(star: Star) -> DataFrame:
    """Compute yearly retention and placements for cohorts defined by first application year."""
    year = F.col("application_year")
    # Both windows have one row per year in each partition.
    applicant_window = Window.partitionBy("applicant_id")
    cohort_window = Window.partitionBy("cohort_year").orderBy(year)
    return (
        star.dated_preferences()
        .groupBy("applicant_id", year)
        .agg(F.bool_or(is_accepted()).alias("placed"))
        .withColumns(
            {
                "cohort_year": F.min(year).over(applicant_window),
                "placed_in": F.min(F.when(F.col("placed"), year)).over(
                    applicant_window
                ),
            }
        )
        .groupBy("cohort_year", year)
        .agg(
            F.count("*").alias("applicants"),
            F.count_if(F.col("placed_in") == year).alias("first_placed"),
        )
        .withColumns(
            {
                "placed_so_far": F.sum("first_placed").over(cohort_window),
                "cohort_share": F.col("applicants")
                / F.first("applicants").over(cohort_window),
            }
        )
    )


def near_duplicates(star: Star, max_edits: int = 2) -> DataFrame:
    """Find pairs of current applicants with the same birth date and postcode and similar names."""
    return similar_pairs(
        _current_applicants_with_name(star),
        "applicant_id",
        _BLOCKING_COLUMNS,
        "name",
        max_edits,
    )


def consolidated_applicants(star: Star, max_edits: int = 2) -> DataFrame:
    """Resolve each current applicant to a ``person_id`` and attach that person's golden record.

    A person is a connected component of near duplicates, identified by its lowest applicant ID.
    Each attribute takes the latest non-null value across the person's ``registrations``.
    """
    applicants = materialize(_current_applicants_with_name(star))
    match_keys = [*_BLOCKING_COLUMNS, "name"]
    # Link exact matches to one representative, so only representatives need fuzzy matching.
    matchable = applicants.dropna(subset=match_keys)
    representatives = matchable.groupBy(*match_keys).agg(
        F.min("applicant_id").alias("first")
    )
    exact_edges = lookup(matchable, representatives, match_keys).select(
        "applicant_id", "first"
    )
    fuzzy_edges = similar_pairs(
        representatives, "first", _BLOCKING_COLUMNS, "name", max_edits
    ).drop("edits")
    components = connected_components(exact_edges.union(fuzzy_edges)).toDF(
        "applicant_id", "person_id"
    )
    members = applicants.join(components, "applicant_id", "left").withColumn(
        "person_id", F.coalesce("person_id", "applicant_id")
    )

    recency = F.struct("valid_from", "applicant_sk")
    latest_values = (
        F.max_by(name, F.when(F.isnotnull(name), recency)).alias(name)
        for name in APPLICANT_VERSIONS.tracked
    )
    golden_records = members.groupBy("person_id").agg(
        F.count("*").alias("registrations"), *latest_values
    )
    return lookup(
        members.select("applicant_id", "person_id"), golden_records, ["person_id"]
    )


def _current_applicants_with_name(star: Star) -> DataFrame:
    name = F.lower(full_name("first_name", "last_name"))
    return current_versions(star.applicants, APPLICANT_VERSIONS).withColumn(
        "name", name
    )


def identity_clusters(star: Star) -> DataFrame:
    """Cluster applicants transitively linked by a shared email or phone in any version."""
    contact_keys = ["kind", "value"]
    valid_phone = F.when(~matches(F.col("phone"), "0++"), F.col("phone"))
    contacts = (
        star.applicants.withColumn("phone", valid_phone)
        .unpivot("applicant_id", ["email", "phone"], *contact_keys)
        .filter(F.col("value") != "")
    )
    # Linking to each contact's lowest applicant ID gives the same components as linking all pairs.
    shared_contacts = (
        contacts.groupBy(*contact_keys)
        .agg(
            F.min("applicant_id").alias("lowest"),
            F.max("applicant_id").alias("highest"),
        )
        .filter(F.col("lowest") < F.col("highest"))
    )
    edges = lookup(contacts, shared_contacts, contact_keys, "inner").select(
        "applicant_id", "lowest"
    )
    components = connected_components(edges).toDF("applicant_id", "cluster_id")

    members = (
        star.applicants.select("applicant_id")
        .distinct()
        .join(components, "applicant_id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "applicant_id"))
    )
    cluster_sizes = components.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    return lookup(members, cluster_sizes, ["cluster_id"]).fillna(1, ["cluster_size"])
