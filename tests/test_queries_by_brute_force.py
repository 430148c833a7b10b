"""Check queries that have no reference SQL against brute-force results and exact counts."""

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from intakehouse.plans.audits import JOIN_KEYS
from intakehouse.plans.feeds import FEEDS
from intakehouse.queries import quality, reports, sql, staging
from tests.support import to_multiset, connect_duckdb


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_allocation_matches_sequential_reference(spark, data_dir):
    db = connect_duckdb(data_dir)
    accepted_sql = """SELECT DISTINCT application_year, course_code, applicant_id
                  FROM stored_preferences WHERE response = 'Accepted'"""
    capacity = Counter(
        (year, code) for year, code, _ in db.sql(accepted_sql).fetchall()
    )
    ranked_applicants = db.sql(f"""
        SELECT application_year, applicant_id, list(course_code ORDER BY position, course_code)
        FROM ({sql.statement("preference_lists")})
        JOIN ({sql.statement("best_scores")}) USING (applicant_id)
        GROUP BY application_year, applicant_id, best_score
        ORDER BY best_score DESC, applicant_id""")
    expected = []
    for year, applicant_id, codes in ranked_applicants.fetchall():
        available = [
            (code, rank)
            for rank, code in enumerate(codes, start=1)
            if capacity[year, code] > 0
        ]
        code, choice_no = available[0] if available else (None, None)
        capacity[year, code] -= 1
        expected.append((year, applicant_id, code, choice_no))
    assert to_multiset(reports.allocate_places(spark, data_dir)) == to_multiset(
        expected
    )


def test_course_standing_solves_the_pagerank_equations(spark, data_dir):
    db = connect_duckdb(data_dir)
    codes = db.sql("SELECT DISTINCT course_code FROM stored_preferences").fetchall()
    course_index = {code: i for i, (code,) in enumerate(codes)}
    size = len(course_index)
    adjacency = np.zeros((size, size))
    for src, dst in db.sql(f"""
        WITH listed AS ({sql.statement("preference_lists")})
        SELECT a.course_code, b.course_code
        FROM listed AS a JOIN listed AS b USING (applicant_id, application_year)
        WHERE b.position < a.position""").fetchall():
        adjacency[course_index[src], course_index[dst]] += 1
    transitions = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
    transitions /= transitions.sum(axis=1, keepdims=True)
    pagerank = np.linalg.solve(
        np.eye(size) - 0.85 * transitions.T, np.full(size, 0.15) / size
    )

    result = reports.course_standing(spark, data_dir).collect()
    assert sorted(row.course_code for row in result) == sorted(course_index)
    for row in result:
        assert row.standing == pytest.approx(
            pagerank[course_index[row.course_code]], rel=1e-8
        )
        assert row.wins == adjacency[:, course_index[row.course_code]].sum()


def test_raw_profile_is_exact_except_for_distinct_counts(spark, data_dir):
    db = connect_duckdb(data_dir)
    result = staging.approx_raw_profile(spark, data_dir).collect()
    assert (
        len({(row.table_name, row.column_name) for row in result}) == len(result) == 37
    )
    for table, column, *metrics, approx_distinct in result:
        [(*expected, exact_distinct)] = db.sql(f"""
            SELECT count(*), count(*) - count(v), count(*) FILTER (trim(v, ' ') = ''),
                   count(*) FILTER (upper(trim(v, ' ')) IN ('NULL', 'NIL', 'N/A')),
                   count(*) FILTER (trim(v, ' ') NOT IN ('', v)), max(length(v)), count(DISTINCT v)
            FROM (SELECT {column} AS v FROM {table})""").fetchall()
        assert metrics == expected
        assert is_within_tolerance(approx_distinct, exact_distinct)


def test_approx_applicant_reach_is_within_tolerance(spark, data_dir):
    facts = defaultdict(list)
    for institution, year, applicant_id in connect_duckdb(data_dir).sql("""
        SELECT institution_code, application_year, applicant_id
        FROM stored_preferences JOIN stored_courses USING (course_sk)
        WHERE application_year IS NOT NULL""").fetchall():
        facts[institution, year].append(applicant_id)

    result = reports.approx_applicant_reach(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in result) == to_multiset(facts)
    for (
        institution,
        year,
        preference_count,
        applicant_count,
        cumulative_count,
    ) in result:
        ids_to_date = (
            ids for (code, y), ids in facts.items() if code == institution and y <= year
        )
        assert preference_count == len(facts[institution, year])
        assert is_within_tolerance(applicant_count, len(set(facts[institution, year])))
        assert is_within_tolerance(cumulative_count, len(set().union(*ids_to_date)))


def test_approx_score_percentiles_are_within_rank_tolerance(spark, data_dir):
    by_course = connect_duckdb(data_dir).sql(f"""
        SELECT course_code, list(best_score ORDER BY best_score)
        FROM stored_preferences JOIN ({sql.statement("best_scores")}) USING (applicant_id)
        GROUP BY ALL""")
    scores = dict(by_course.fetchall())
    result = reports.approx_score_percentiles(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in result) == to_multiset(
        (code, percentile) for code in scores for percentile in (10, 25, 50, 75, 90)
    )
    for code, percentile, n, score in result:
        ranks = [
            rank for rank, value in enumerate(scores[code], start=1) if value == score
        ]
        assert n == len(scores[code])
        assert any(abs(rank - n * percentile / 100) <= 0.01 * n + 1 for rank in ranks)


def test_hot_keys_are_all_found_and_counted_exactly(spark, data_dir):
    db, expected = connect_duckdb(data_dir), []
    for table, columns in JOIN_KEYS.items():
        for column in columns:
            expected += db.sql(f"""
                SELECT '{table.name}', '{column}', {column}, count(*),
                       (SELECT count(*) FROM {table.name}) AS total
                FROM {table.name} WHERE {column} IS NOT NULL
                GROUP BY {column} HAVING 200 * count(*) >= total""").fetchall()
    assert to_multiset(staging.approx_hot_keys(spark, data_dir)) == to_multiset(
        expected
    )


def test_verification_sample_is_proportional_to_stratum_size(spark, data_dir):
    query = "SELECT qualification_id, qualification_type, verified FROM stored_qualifications"
    population = connect_duckdb(data_dir).sql(query).fetchall()
    sizes = Counter(row[1:] for row in population)

    sample = quality.verification_sample(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in sample) <= to_multiset(population)
    assert Counter(row[1:] for row in sample) == {
        (*stratum, size): math.ceil(size / 50) for stratum, size in sizes.items()
    }


def test_verification_sample_is_not_biased_by_key_order(spark, large_dir):
    halves = connect_duckdb(large_dir).sql("""
        SELECT qualification_id, ntile(2) OVER (stratum ORDER BY qualification_sk) = 1
        FROM stored_qualifications
        WINDOW stratum AS (PARTITION BY qualification_type, verified)
        QUALIFY count(*) OVER stratum >= 50""")
    is_lower_half = dict(halves.fetchall())
    ids = (
        row.qualification_id
        for row in quality.verification_sample(spark, large_dir).collect()
    )
    sampled_flags = [is_lower_half[key] for key in ids if key in is_lower_half]
    assert abs(np.mean(sampled_flags) - 0.5) <= 2 / math.sqrt(len(sampled_flags))


def test_quarantine_contains_rejected_raw_rows_unmodified(spark, data_dir):
    db = connect_duckdb(data_dir)
    result = staging.set_aside_rows(spark, data_dir).collect()
    files = db.sql(
        f"""SELECT entity, load_ts, source_file, bad_rows
                       FROM ({sql.statement("strict_cast_gate")}) WHERE bad_rows > 0"""
    ).fetchall()
    counts_by_file = Counter(
        (row.entity, row.load_ts, row.source_file) for row in result
    )
    assert counts_by_file == {file[:3]: file[3] for file in files}
    for feed in FEEDS:
        quarantined_rows = to_multiset(
            (*json.loads(row.fields).values(), row.load_ts, row.source_file)
            for row in result
            if row.entity == feed.entity
        )
        assert quarantined_rows <= to_multiset(db.table(feed.log.name).fetchall())
