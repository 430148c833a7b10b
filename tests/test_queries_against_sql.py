"""Check that each query with a reference SQL statement returns exactly the same result."""

from functools import partial

import pytest

from intakehouse.queries import (
    dimensions,
    facts,
    lifecycle,
    loads,
    quality,
    reports,
    sql,
    staging,
    streams,
)
from intakehouse.session import concurrently
from tests.support import to_multiset, connect_duckdb

QUERIES = {
    name: function
    for module in (
        dimensions,
        facts,
        lifecycle,
        loads,
        quality,
        reports,
        staging,
        streams,
    )
    for name, function in vars(module).items()
    if sql.has_statement(name) and function.__module__ == module.__name__
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    def assert_matches_sql(data_dir: str) -> None:
        result = QUERIES[name](spark, data_dir)
        expected = connect_duckdb(data_dir).sql(sql.statement(name))
        assert result.columns == expected.columns, data_dir
        assert to_multiset(result) == to_multiset(expected.fetchall()), data_dir

    concurrently(
        spark,
        *(
            partial(assert_matches_sql, path)
            for path in (sample_dir, awkward_dir, empty_dir)
        )
    )
