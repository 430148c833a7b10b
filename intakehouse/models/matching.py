"""Unsupervised record linkage: estimate the probability that two registrations are one person.

Implements the Fellegi-Sunter model ("A Theory for Record Linkage", 1969). Each field of a pair is
equal, close or different, and each comparison level multiplies the match odds by its likelihood
ratio between matches and non-matches. Non-match rates (u) are estimated from random pairs; match
rates (m) are fitted to the candidate pairs by expectation maximisation.

A term frequency adjustment down-weights agreement on common values, so an agent's email or a
default birth date is weak evidence. No value is ever excluded.
"""

from math import log
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakehouse.functions.comparing import descending
from intakehouse.operators.joins import lookup, semi_join
from intakehouse.operators.ranking import first_per_key
from intakehouse.operators.similarity import similar_pairs
from intakehouse.plans.feeds import APPLICANTS
from intakehouse.session import concurrently
from intakehouse.sources.scratch import materialize

# Comparison fields, each with the maximum edit distance at which two values count as close.
FIELDS = {
    "first_name": 2,
    "last_name": 2,
    "date_of_birth": 1,
    "email": 2,
    "phone": 1,
    "postcode": 1,
}
DIFFERENT, CLOSE, EQUAL, MISSING = LEVELS = range(4)

# Each rule is (exact fields, fuzzy fields within edit distance 2). A pair that satisfies any rule
# is a candidate. The last two rules find people who changed their surname.
_BLOCKING_RULES = (
    (["date_of_birth"], ["first_name", "last_name"]),
    (["email"], ["first_name", "last_name"]),
    (["phone"], ["first_name", "last_name"]),
    (["postcode"], ["first_name", "last_name"]),
    (["date_of_birth", "email"], ["first_name"]),
    (["date_of_birth", "phone"], ["first_name"]),
)
_NAME_FIELDS = ("first_name", "last_name")
_EM_ITERATIONS = 100


class MatchWeights(NamedTuple):
    """Fitted weights for computing the log odds of a match.

    Attributes:
        prior: Log odds before any field is compared.
        by_level: Log odds added by each field and comparison level, for an average-frequency value.
        chance_agreement: Log probability that a non-matching pair agrees on each field.
    """

    prior: float
    by_level: np.ndarray
    chance_agreement: np.ndarray


def applicant_matches(dimension: DataFrame, raw_applicants: DataFrame) -> DataFrame:
    """Return candidate pairs (``id_a``, ``id_b``) with their match ``probability``.

    ``agreeing`` lists the fields that are equal. Uses each applicant's latest record, from either
    the dimension or unmerged log rows. Exact duplicates are paired with the lowest ID in their
    group, which represents the group in all other pairs. Every pair of distinct registrations
    that satisfies a blocking rule is scored.
    """
    applicants = _get_latest_registrations(dimension, raw_applicants)
    deduped = materialize(
        applicants.dropna(subset="applicant_id")
        .groupBy(*FIELDS)
        .agg(F.min("applicant_id").alias("applicant_id"), F.count("*").alias("copies"))
    )
    record_count = deduped.count()
    candidates, duplicates, random_patterns = concurrently(
        applicants.sparkSession,
        lambda: materialize(_compare_pairs(_candidate_pairs(deduped), deduped)),
        lambda: materialize(_exact_duplicate_pairs(applicants, deduped)),
        lambda: _count_patterns(
            _compare_pairs(_random_pairs(deduped, record_count), deduped), F.lit(1)
        ),
    )
    # Train on one pair per group of exact duplicates, regardless of group size.
    duplicate_examples = duplicates.dropDuplicates(["id_a"]).withColumn(
        "weight", F.lit(1)
    )
    # A registration's pairs with earlier ones share a total weight of 1. Otherwise a large group
    # with the same name would contribute quadratically and dominate the learned match pattern.
    pair_weights = candidates.groupBy("id_b").agg((1 / F.count("*")).alias("weight"))
    patterns = _count_patterns(
        lookup(candidates, pair_weights, ["id_b"]).unionByName(duplicate_examples),
        F.col("weight"),
    )
    weights = fit_weights(
        patterns, random_patterns, record_count * (record_count - 1) / 2
    )

    def field_weight(index: int) -> Column:
        level = F.col("levels")[index]
        log_freq = F.log(F.col("holders")[index]) - log(record_count or 1)
        tf_adjustment = F.when(
            level == EQUAL, float(weights.chance_agreement[index]) - log_freq
        ).otherwise(0)
        return F.lit(weights.by_level[index].tolist())[level] + tf_adjustment

    log_odds = sum(map(field_weight, range(len(FIELDS))), F.lit(weights.prior))
    equal_fields = (
        F.when(F.col("levels")[n] == EQUAL, name) for n, name in enumerate(FIELDS)
    )
    pairs = candidates.unionByName(duplicates)
    return lookup(pairs, _value_frequencies(applicants, pairs), ["id_a"]).select(
        "id_a",
        "id_b",
        (1 / (1 + F.exp(-log_odds))).alias("probability"),
        F.concat_ws(",", *equal_fields).alias("agreeing"),
    )


def _get_latest_registrations(
    dimension: DataFrame, raw_applicants: DataFrame
) -> DataFrame:
    """Return each applicant's latest record, lowercased. Log rows (null surrogate key) win ties."""
    log_records = APPLICANTS.candidates(raw_applicants).withColumnRenamed(
        "updated_date", "valid_from"
    )
    combined = dimension.unionByName(log_records, allowMissingColumns=True)
    latest = first_per_key(
        combined, ["applicant_id"], descending("valid_from", "applicant_sk")
    )
    values = (F.lower(F.col(name).cast("string")).alias(name) for name in FIELDS)
    return materialize(latest.select("applicant_id", *values).replace("", None))


def _exact_duplicate_pairs(applicants: DataFrame, deduped: DataFrame) -> DataFrame:
    """Pair each exact duplicate with its canonical (lowest-ID) record and add comparison levels."""
    canonical = deduped.filter(F.col("copies") > 1).withColumnRenamed(
        "applicant_id", "id_a"
    )
    pairs = lookup(
        applicants.withColumnRenamed("applicant_id", "id_b"),
        canonical,
        list(FIELDS),
        "inner",
    )
    levels = _comparison_levels(F.struct(*FIELDS), F.struct(*FIELDS))
    return pairs.filter(F.col("id_a") != F.col("id_b")).select("id_a", "id_b", levels)


def _value_frequencies(applicants: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each ``id_a`` in ``pairs``, count the distinct people sharing each of its field values.

    People are identified by name, or by birth date when counting name fields, so that repeat
    registrations do not inflate the frequency of a person's own values.
    """
    value_hashes = [F.xxhash64(F.lit(index), name) for index, name in enumerate(FIELDS)]
    entries = (
        F.struct(
            value_hash.alias("value"),
            F.xxhash64(
                *(["date_of_birth"] if name in _NAME_FIELDS else _NAME_FIELDS)
            ).alias("holder"),
        )
        for value_hash, name in zip(value_hashes, FIELDS)
    )
    exploded = applicants.select(F.inline(F.array(*entries)))
    counts = exploded.groupBy("value").agg(F.count_distinct("holder").alias("count"))
    hashed = applicants.select(
        F.col("applicant_id").alias("id_a"), F.array(*value_hashes).alias("values")
    )
    pair_values = semi_join(hashed, pairs, ["id_a"]).select(
        "id_a", F.posexplode("values").alias("place", "value")
    )
    field_counts = (
        F.max(F.when(F.col("place") == n, F.col("count"))) for n in range(len(FIELDS))
    )
    grouped = lookup(pair_values, counts, ["value"]).groupBy("id_a")
    return grouped.agg(F.array(*field_counts).alias("holders"))


def _candidate_pairs(applicants: DataFrame) -> DataFrame:
    entries = (
        F.struct(
            F.lit(rule_index).alias("rule"),
            F.concat(*exact_fields).alias("value"),
            F.concat_ws(" ", *fuzzy_fields).alias("text"),
        )
        for rule_index, (exact_fields, fuzzy_fields) in enumerate(_BLOCKING_RULES)
    )
    blocking_keys = applicants.select("applicant_id", F.inline(F.array(*entries)))
    blocking_keys = blocking_keys.filter(F.isnotnull("value") & (F.col("text") != ""))
    pairs = similar_pairs(
        blocking_keys, "applicant_id", ["rule", "value"], "text", max_edits=2
    )
    return pairs.select("id_a", "id_b").distinct()


def _random_pairs(applicants: DataFrame, record_count: int) -> DataFrame:
    """Sample presumed non-matches by hashing applicants into small buckets and pairing two in each."""
    id_hash = F.xxhash64("applicant_id")
    buckets = applicants.groupBy(F.pmod(id_hash, F.lit(record_count // 2 + 1)))
    pairs = buckets.agg(
        F.min_by("applicant_id", id_hash).alias("id_a"),
        F.max_by("applicant_id", id_hash).alias("id_b"),
    )
    return pairs.filter(F.col("id_a") != F.col("id_b")).select("id_a", "id_b")


def _compare_pairs(pairs: DataFrame, applicants: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        details = applicants.select("applicant_id", F.struct(*FIELDS))
        pairs = lookup(pairs, details.toDF(f"id_{side}", side), [f"id_{side}"], "inner")
    return pairs.select("id_a", "id_b", _comparison_levels(F.col("a"), F.col("b")))


def _comparison_levels(left: Column, right: Column) -> Column:
    def compare_field(name: str) -> Column:
        a, b = left[name], right[name]
        return (
            F.when(a.isNull() | b.isNull(), MISSING)
            .when(a == b, EQUAL)
            .when(F.levenshtein(a, b, FIELDS[name]) > 0, CLOSE)
            .otherwise(DIFFERENT)
        )

    return F.array(*map(compare_field, FIELDS)).alias("levels")


def _count_patterns(
    comparisons: DataFrame, weight: Column
) -> dict[tuple[int, ...], float]:
    """Sum pair weights by comparison pattern. At most 4 ** 6 patterns are collected."""
    # Use decimals so the result does not depend on summation order.
    sums = comparisons.groupBy("levels").agg(F.sum(weight.cast("decimal(24, 16)")))
    return {
        tuple(levels): float(total_weight) for levels, total_weight in sums.collect()
    }


def fit_weights(
    candidate_patterns: dict[tuple[int, ...], float],
    random_patterns: dict[tuple[int, ...], float],
    total_pairs: float,
) -> MatchWeights:
    """Fit the model to comparison pattern counts, treating non-candidate pairs as non-matches."""

    def one_hot(patterns: dict) -> np.ndarray:
        return np.eye(len(LEVELS))[
            np.array(list(patterns), int).reshape(-1, len(FIELDS))
        ]

    def log_rates(encoded: np.ndarray, pair_counts: np.ndarray) -> np.ndarray:
        level_counts = np.tensordot(pair_counts, encoded, 1)[:, :MISSING] + 1
        # Missing values carry no evidence, so they get zero weight.
        return np.pad(
            np.log(level_counts / level_counts.sum(axis=1, keepdims=True)),
            ((0, 0), (0, 1)),
        )

    encoded = one_hot(candidate_patterns)
    pair_counts = np.array(list(candidate_patterns.values()), float)
    log_u = log_rates(
        one_hot(random_patterns), np.array(list(random_patterns.values()), float)
    )
    matches = pair_counts / 2
    for _ in range(_EM_ITERATIONS):
        prior = np.log((matches.sum() + 1) / (total_pairs - matches.sum() + 1))
        by_level = log_rates(encoded, matches) - log_u
        matches = pair_counts / (
            1 + np.exp(-prior - np.tensordot(encoded, by_level, 2))
        )
    return MatchWeights(float(prior), by_level, log_u[:, EQUAL])
