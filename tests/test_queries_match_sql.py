"""Tests comparing each query with its reference SQL on DuckDB, where one exists."""

import pytest

from reelgauge.registry import get_all_queries
from tests.support import assert_same_rows, run_duckdb_sql, get_reference_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


def check(spark, query_name: str, data_dir: str) -> int:
    actual = QUERIES[query_name](spark, data_dir).toArrow()
    assert_same_rows(
        actual, run_duckdb_sql(get_reference_sql(QUERIES[query_name]), data_dir)
    )
    return actual.num_rows


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_shared_tables(spark, shared_dir, name):
    assert check(spark, name, shared_dir) > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_rows(on_odd_rows, odd_dir, name):
    actual = on_odd_rows(name).rows
    assert_same_rows(actual, run_duckdb_sql(get_reference_sql(QUERIES[name]), odd_dir))
    assert actual.num_rows > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    check(spark, name, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_return_expected_row_counts_on_empty_tables(
    spark, empty_dir, name
):
    expected_counts = {
        "movie_quantiles_approx": 4,
        "movie_cardinality_approx": 11,
        "distinct_visitors_approx": 1,
    }
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_counts.get(
        name, 0
    )
