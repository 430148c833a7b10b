"""Evaluate the models on held-out data."""

import random
import string
from collections import Counter
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakehouse import schemas
from intakehouse.models import forecast, matching, outcomes, recommendations, scores
from intakehouse.plans.star import Star
from intakehouse.queries import models, sql
from intakehouse.queries.inputs import read_stored_star
from intakehouse.reports.demand import course_demand
from tests.support import to_multiset, connect_duckdb, create_table_df

FACTS_SQL = f"""(
    SELECT *, application_year = max(application_year) OVER () AS is_latest
    FROM stored_preferences
    LEFT JOIN (SELECT course_sk, atar_cutoff FROM stored_courses) USING (course_sk)
    LEFT JOIN ({sql.statement("best_scores")}) USING (applicant_id)
    WHERE application_year IS NOT NULL)"""


def with_facts(star: Star, facts_df: DataFrame) -> Star:
    return star.replacing(schemas.FACT_PREFERENCE, facts_df)


def log_loss(labels: pd.Series, probabilities) -> float:
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def roc_auc(labels: pd.Series, predictions: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    u_statistic = predictions.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


def assert_beats_baselines(
    result, labelled: pd.DataFrame, max_loss_ratio: float
) -> None:
    latest = labelled[labelled.is_latest].merge(result.toPandas(), on="preference_id")
    base_rate = labelled[~labelled.is_latest].label.mean()
    assert len(latest) == labelled.is_latest.sum()
    assert (latest[result.columns[1]] == latest.label).all()
    loss = log_loss(latest.label, latest.probability)
    assert loss <= max_loss_ratio * log_loss(latest.label, base_rate)
    assert (
        roc_auc(latest.label, latest.probability)
        >= roc_auc(latest.label, latest.rule) - 0.01
    )


@pytest.fixture(params=["sample", "large"])
def real_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def test_offer_model_beats_base_rate_and_score_margin_baselines(spark, real_dir):
    labelled = connect_duckdb(real_dir).sql(f"""
        SELECT preference_id, is_latest, offer_status = 'Offered' AS label,
               coalesce(best_score - atar_cutoff, 0)::DOUBLE AS rule
        FROM {FACTS_SQL} WHERE offer_status IN ('Offered', 'Not Offered')""")
    assert_beats_baselines(models.predict_offers(spark, real_dir), labelled.df(), 0.8)


def test_acceptance_model_beats_base_rate_and_preference_order_baselines(
    spark, real_dir
):
    labelled = connect_duckdb(real_dir).sql(
        f"""
        SELECT preference_id, is_latest, response = 'Accepted' AS label,
               -coalesce(preference_order, 1e9) AS rule
        FROM {FACTS_SQL} WHERE offer_status = 'Offered' AND response IN ('Accepted', 'Declined')"""
    )
    assert_beats_baselines(
        models.predict_acceptances(spark, real_dir), labelled.df(), 0.98
    )


@pytest.mark.parametrize(
    ("query", "condition"),
    [
        (models.predict_offers, "true"),
        (models.predict_acceptances, "offer_status = 'Offered'"),
    ],
)
def test_predicts_probability_for_every_latest_year_row(
    spark, data_dir, query, condition
):
    expected = connect_duckdb(data_dir).sql(f"""
        SELECT preference_id FROM {FACTS_SQL} WHERE is_latest AND {condition}""")
    result = query(spark, data_dir).collect()
    assert to_multiset(row[:1] for row in result) == to_multiset(expected.fetchall())
    assert all(0 <= row.probability <= 1 for row in result)


def test_probability_defaults_to_half_without_training_data(spark, awkward_dir):
    star = read_stored_star(spark, awkward_dir)
    single_year_star = with_facts(
        star, star.preferences.where("application_year = 2023")
    )
    assert set(
        to_multiset(outcomes.predict_offers(single_year_star), "probability")
    ) == {(0.5,)}


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (outcomes.predict_offers, "offer_status"),
        (outcomes.predict_acceptances, "response"),
    ],
)
def test_latest_year_labels_do_not_leak_into_predictions(
    spark, awkward_dir, model, outcome
):
    star = read_stored_star(spark, awkward_dir)
    masked_label = F.when(
        F.col("application_year") < star.latest_year(), F.col(outcome)
    )
    masked_star = with_facts(star, star.preferences.withColumn(outcome, masked_label))
    expected, actual = (
        dict(model(s).select("preference_id", "probability").collect())
        for s in (star, masked_star)
    )
    assert actual == pytest.approx(expected)


def test_held_out_score_estimates_beat_mean_baseline(spark, real_dir):
    [(mean,)] = (
        connect_duckdb(real_dir)
        .sql("""
        SELECT avg(atar_score) FROM stored_qualifications
        WHERE qualification_type = 'Year 12' AND qualification_sk % 5 <> 0""")
        .fetchall()
    )
    held_out = (
        models.estimate_missing_scores(spark, real_dir).where("held_out").toPandas()
    )
    actual = held_out.atar_score.astype(float)
    assert np.linalg.norm(actual - held_out.estimate) <= 0.85 * np.linalg.norm(
        actual - mean
    )


def test_estimates_every_missing_or_held_out_year_12_score(spark, data_dir):
    expected = connect_duckdb(data_dir).sql("""
        SELECT qualification_id, atar_score IS NOT NULL, atar_score FROM stored_qualifications
        WHERE qualification_type = 'Year 12'
          AND (atar_score IS NULL OR qualification_sk % 5 = 0)""")
    result = models.estimate_missing_scores(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in result) == to_multiset(expected.fetchall())
    assert all(0 <= row.estimate <= 100 for row in result)


def test_held_out_scores_do_not_leak_into_estimates(spark, sample_dir):
    star = read_stored_star(spark, sample_dir)
    is_held_out = F.expr("qualification_type = 'Year 12' AND qualification_sk % 5 = 0")
    perturbed_score = F.when(is_held_out, F.col("atar_score") / 2).otherwise(
        F.col("atar_score")
    )
    perturbed_df = star.qualifications.withColumn("atar_score", perturbed_score)
    perturbed_star = star.replacing(schemas.DIM_QUALIFICATION, perturbed_df)
    expected, actual = (
        dict(
            scores.estimate_missing_scores(s)
            .select("qualification_id", "estimate")
            .collect()
        )
        for s in (star, perturbed_star)
    )
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize(
    ("known", "estimate"), [([], None), ([70], 70), ([70, 70], 70)]
)
def test_score_estimates_handle_empty_or_constant_training_data(
    spark, awkward_dir, known, estimate
):
    rows = (
        dict(
            qualification_sk=key,
            applicant_id=key,
            qualification_type="Year 12",
            atar_score=score,
        )
        for key, score in enumerate([None, *known], start=1)
    )
    qualifications = create_table_df(spark, schemas.DIM_QUALIFICATION, *rows)
    star = read_stored_star(spark, awkward_dir).replacing(
        schemas.DIM_QUALIFICATION, qualifications
    )
    assert to_multiset(scores.estimate_missing_scores(star), "estimate") == to_multiset(
        [(estimate,)]
    )


def preference_lists(data_dir: str) -> tuple[list[list[str]], dict[int, list[str]]]:
    """Return the preference lists of prior years, and the latest year's keyed by applicant ID."""
    rows = connect_duckdb(data_dir).sql(f"""
        SELECT application_year = max(application_year) OVER (), applicant_id,
               list(course_code ORDER BY position, course_code)
        FROM ({sql.statement("preference_lists")})
        GROUP BY application_year, applicant_id""").fetchall()
    return (
        [codes for is_latest, _, codes in rows if not is_latest],
        {applicant_id: codes for is_latest, applicant_id, codes in rows if is_latest},
    )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, real_dir):
    history, latest = preference_lists(real_dir)
    popular = [
        code
        for code, _ in Counter(c for codes in history for c in codes).most_common(6)
    ]
    baseline_hits = sum(
        len(set([code for code in popular if code != codes[0]][:5]) & set(codes))
        for codes in latest.values()
    )
    result = models.recommend_courses(spark, real_dir).collect()
    assert (
        sum(row.course_code in latest[row.applicant_id] for row in result)
        >= 1.4 * baseline_hits
    )


def test_recommends_five_valid_courses_excluding_first_preference(spark, data_dir):
    _, latest = preference_lists(data_dir)
    valid_codes = to_multiset(
        connect_duckdb(data_dir)
        .sql("SELECT course_code FROM stored_courses")
        .fetchall()
    )
    result = models.recommend_courses(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in result) == to_multiset(
        (a, n) for a in latest for n in range(1, 6)
    )
    assert len({(row.applicant_id, row.course_code) for row in result}) == len(result)
    for row in result:
        assert (row.course_code,) in valid_codes and row.course_code != latest[
            row.applicant_id
        ][0]


def test_latest_year_lower_preferences_do_not_leak_into_recommendations(
    spark, sample_dir
):
    star = read_stored_star(spark, sample_dir)
    is_prior_year = F.col("application_year") < star.latest_year()
    masked_df = star.preferences.where(is_prior_year | (F.col("preference_order") == 1))
    masked_result = to_multiset(
        recommendations.recommend_courses(with_facts(star, masked_df))
    )
    assert masked_result and masked_result <= to_multiset(
        recommendations.recommend_courses(star)
    )


def test_held_out_year_forecast_beats_previous_year_baseline(spark, real_dir):
    star = read_stored_star(spark, real_dir)
    is_prior_year = F.col("application_year") < star.latest_year()
    train_star = with_facts(star, star.preferences.where(is_prior_year))
    demand = (
        course_demand(star).toPandas().set_index(["application_year", "course_code"])
    )
    actual = demand.loc[star.latest_year()]
    baseline = demand.loc[train_star.latest_year()]
    predicted = (
        forecast.forecast_course_demand(train_star).toPandas().set_index("course_code")
    )
    predicted = predicted.loc[actual.index]

    for measure in ("preferences", "acceptances"):
        error = np.linalg.norm(predicted[measure] - actual[measure])
        assert error <= 0.9 * np.linalg.norm(baseline[measure] - actual[measure])
    assert actual.preferences.between(predicted.low, predicted.high).mean() >= 0.9


def test_every_course_gets_a_consistent_forecast(spark, data_dir):
    courses = (
        connect_duckdb(data_dir)
        .sql("SELECT course_code FROM stored_courses")
        .fetchall()
    )
    result = models.forecast_course_demand(spark, data_dir).collect()
    assert to_multiset(row[:1] for row in result) == to_multiset(courses)
    for row in result:
        assert 0 <= row.low <= row.preferences <= row.high
        assert 0 <= row.acceptances <= row.preferences


def test_matching_distinguishes_duplicates_from_name_collisions_and_siblings(spark):
    # All applicants and contact details are synthetic.
    rng = random.Random(0)

    def random_string(alphabet: str = string.ascii_lowercase, length: int = 8) -> str:
        return "".join(rng.choices(alphabet, k=length))

    def make_applicant() -> dict:
        return {
            "first_name": random_string(),
            "last_name": random_string(),
            "date_of_birth": date(1990, 1, 1) + timedelta(days=rng.randrange(5_000)),
            "email": (
                "agent@x.test" if rng.random() < 0.2 else f"{random_string()}@x.test"
            ),
            "phone": random_string(string.digits, 10),
            "postcode": random_string("0123", 4),
        }

    applicants, expected_pairs = [make_applicant() for _ in range(2_000)], set()
    for i, original in enumerate(applicants[:150]):
        changed_field = rng.choice(["last_name", "email", "phone", "postcode"])
        name_variant = original["first_name"][: rng.choice([7, 8])]
        expected_pairs.add((i, len(applicants)))
        applicants.append(
            original
            | {
                "first_name": name_variant,
                changed_field: make_applicant()[changed_field],
            }
        )
    for original in applicants[150:250]:
        shared_fields = rng.choice(
            [("first_name", "last_name"), ("last_name", "phone", "postcode")]
        )
        applicants.append(
            make_applicant() | {name: original[name] for name in shared_fields}
        )
    for original, registrations in zip((250, 251), (40, 5_000)):
        expected_pairs |= {
            (original, len(applicants) + offset) for offset in range(registrations - 1)
        }
        applicants += [applicants[original]] * (registrations - 1)
    # Non-matches that share only a common name and their agent's email address.
    agent_client_fields = {
        "first_name": "sam",
        "last_name": "hill",
        "email": "agent@x.test",
    }
    applicants += [make_applicant() | agent_client_fields for _ in range(30)]

    rows = (details | {"applicant_id": i} for i, details in enumerate(applicants))
    dimension = create_table_df(spark, schemas.DIM_APPLICANT, *rows)
    pairs = matching.applicant_matches(dimension, schemas.RAW_APPLICANTS.scan(spark))
    assert (
        set(to_multiset(pairs.where("probability > 0.5"), "id_a", "id_b"))
        == expected_pairs
    )
    assert pairs.count() < len(applicants)


def test_name_collision_with_lower_id_does_not_drop_candidate_pairs(spark):
    # All applicants and contact details are synthetic.
    applicants = [
        ("sam", "hill", date(1970, 5, 5), "namesake@x.test", "0111111111", "2000"),
        ("sam", "hill", date(2001, 2, 3), "sam.hill@x.test", "0222222222", "2000"),
        ("sam", "hill", date(2001, 2, 4), "sam_hill@x.test", "0222222223", "2000"),
        ("sam", "hil", date(2001, 2, 5), "samhill@x.test", "0222222224", "2000"),
    ]
    rows = (
        dict(zip(matching.FIELDS, details), applicant_id=i)
        for i, details in enumerate([*applicants, applicants[1]])
    )
    dimension = create_table_df(spark, schemas.DIM_APPLICANT, *rows)
    pairs = matching.applicant_matches(dimension, schemas.RAW_APPLICANTS.scan(spark))
    assert to_multiset(pairs, "id_a", "id_b") == to_multiset(
        [*combinations(range(4), 2), (1, 4)]
    )


def test_matches_are_distinct_ordered_pairs_with_a_probability(spark, data_dir):
    result = models.learn_applicant_matches(spark, data_dir).collect()
    assert len({row[:2] for row in result}) == len(result)
    assert all(row.id_a < row.id_b and 0 <= row.probability <= 1 for row in result)
