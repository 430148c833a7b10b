"""Check reports against hand-calculated results on a small star schema. All data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from intakehouse import schemas
from intakehouse.plans.star import Star
from intakehouse.reports import applicants, merit, offers
from tests.support import to_multiset, create_table_df


def date_in_may(day: int | None) -> date | None:
    return day and date(2024, 5, day)


LAW, ART = 1, 2
COURSES = [
    (LAW, "LAW", "AB", Decimal(80), True),
    (ART, "ART", None, Decimal(60), False),
]
STATES = {1: "NW", 2: "NW", 3: "SE", 4: "SE", 5: None, 6: "NW"}
# Applicant 1's best score is 90, and applicant 5 has no score.
SCORES = [(1, 70), (1, 90), (2, 85), (3, 85), (4, 75), (5, None), (6, 80)]
# Columns: preference ID, applicant, course, year, offer status, offer day, response, response day.
FACTS = [
    ("a", 1, LAW, 2024, "Offered", 1, "Accepted", 3),
    ("b", 2, LAW, 2024, "Offered", 1, "Pending", 2),
    ("c", 3, LAW, 2024, "Not Offered", None, "Accepted", 2),
    ("d", 4, LAW, 2024, "Offered", 3, "Declined", 2),
    ("e", 4, LAW, 2024, "Offered", None, None, None),
    ("f", 5, LAW, 2024, "Offered", 4, "Accepted", None),
    ("g", 6, LAW, 2024, "Not Offered", None, None, None),
    ("h", 5, ART, 2024, "Offered", 2, "Declined", 5),
    ("i", 1, ART, 2024, "Not Offered", None, None, None),
    ("j", 1, LAW, None, "Not Offered", None, None, None),
]


def build_star(spark, tables: dict) -> Star:
    return Star(lambda table: create_table_df(spark, table, *tables[table]))


@pytest.fixture(scope="module")
def star(spark) -> Star:
    def to_records(columns: str, rows) -> list[dict]:
        return [dict(zip(columns.split(), row)) for row in rows]

    facts = (
        (
            preference_id,
            applicant,
            applicant,
            course,
            COURSES[course - 1][1],
            year,
            status,
            date_in_may(offer_day),
            response,
            date_in_may(response_day),
        )
        for preference_id, applicant, course, year, status, offer_day, response, response_day in FACTS
    )
    tables = {
        schemas.DIM_COURSE: to_records(
            "course_sk course_code institution_code atar_cutoff is_active", COURSES
        ),
        schemas.DIM_APPLICANT: to_records("applicant_sk state", STATES.items()),
        schemas.DIM_QUALIFICATION: to_records("applicant_id atar_score", SCORES),
        schemas.FACT_PREFERENCE: to_records(
            "preference_id applicant_id applicant_sk course_sk course_code application_year "
            "offer_status offer_date response response_date",
            facts,
        ),
    }
    return build_star(spark, tables)


def test_effective_cutoffs_use_lower_median_for_even_counts(star):
    assert to_multiset(merit.effective_cutoffs(star)) == to_multiset(
        [("LAW", 2024, 80, 5, 4, 75, 75, 90), ("ART", 2024, 60, 1, 0, None, None, None)]
    )


def test_merit_list_ranks_ties_equally_and_deduplicates_preferences(star):
    law = [(1, 90, 1), (2, 85, 2), (3, 85, 2), (6, 80, 4), (4, 75, 5), (5, None, None)]
    art = [(1, 90, 1), (5, None, None)]
    assert to_multiset(merit.merit_list(star)) == to_multiset(
        [("LAW", 2024, *row, 5) for row in law]
        + [("ART", 2024, *row, 1) for row in art]
    )


def test_passed_over_requires_strictly_lower_scoring_offer_on_active_course(star):
    assert to_multiset(merit.passed_over_applicants(star)) == to_multiset(
        [("c", 3, LAW, 2024, 85, 2), ("g", 6, LAW, 2024, 80, 2)]
    )


def test_funnel_rollup_counts_distinct_applicants_and_separates_nulls_from_subtotals(
    star,
):
    assert to_multiset(offers.offer_funnel(star)) == to_multiset(
        [
            (0, None, None, None, 6, 4, 2, 0.5),
            (1, 2024, None, None, 6, 4, 2, 0.5),
            (1, None, None, None, 1, 0, 0, None),
            (2, 2024, "AB", None, 6, 4, 2, 0.5),
            (2, 2024, None, None, 2, 1, 0, 0.0),
            (2, None, "AB", None, 1, 0, 0, None),
            (3, 2024, "AB", "NW", 3, 2, 1, 0.5),
            (3, 2024, "AB", "SE", 2, 1, 0, 0.0),
            (3, 2024, "AB", None, 1, 1, 1, 1.0),
            (3, 2024, None, "NW", 1, 0, 0, None),
            (3, 2024, None, None, 1, 1, 0, 0.0),
            (3, None, "AB", "NW", 1, 0, 0, None),
        ]
    )


def test_offer_closes_only_on_dated_response_and_never_before_offer_date(star):
    assert to_multiset(offers.open_offer_backlog(star)) == to_multiset(
        [
            ("AB", date_in_may(1), 2, 0, 2),
            ("AB", date_in_may(3), 1, 2, 1),
            ("AB", date_in_may(4), 1, 0, 2),
            (None, date_in_may(2), 1, 0, 1),
            (None, date_in_may(5), 0, 1, 0),
        ]
    )


def test_consolidates_transitive_name_matches_with_latest_non_null_values(spark):
    # The first and third names have edit distance 4; the fourth record has a different postcode.
    people = [
        ("Anna", "0800", "old@x.test", "041"),
        ("Annika", "0800", "new@x.test", None),
        ("Annikaja", "0800", None, None),
        ("Anna", "0900", None, "042"),
    ]
    versions = [
        dict(
            zip(("first_name", "postcode", "email", "phone"), person), last_name="Reyl"
        )
        | dict(applicant_sk=i, applicant_id=i, valid_from=date_in_may(i))
        | dict(date_of_birth=date(2005, 1, 2), is_current=True)
        for i, person in enumerate(people, start=1)
    ]
    result = applicants.consolidated_applicants(
        build_star(spark, {schemas.DIM_APPLICANT: versions})
    )
    columns = [
        "applicant_id",
        "person_id",
        "registrations",
        "first_name",
        "email",
        "phone",
    ]
    assert to_multiset(result, *columns) == to_multiset(
        [
            (applicant_id, 1, 3, "Annikaja", "new@x.test", "041")
            for applicant_id in (1, 2, 3)
        ]
        + [(4, 4, 1, "Anna", None, "042")]
    )
