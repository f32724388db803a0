"""Tests that compare every query with a SQL equivalent against DuckDB."""

import pytest

from tabfit.queries import (
    cleaning,
    encoding,
    features,
    maintenance,
    profiling,
    roc,
    splitting,
    streams,
)
from tests.support import assert_matches_sql, data_dir, get_physical_plan

QUERY_MODULES = (
    profiling,
    cleaning,
    splitting,
    features,
    encoding,
    roc,
    maintenance,
    streams,
)

parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(getattr(module, name), sql, id=name)
        for module in QUERY_MODULES
        for attr_name, sql in vars(module).items()
        if attr_name.endswith("_SQL")
        and hasattr(module, name := attr_name[:-4].lower())
    ],
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, query, sql):
    input_dir = data_dir("sf0.001")
    result_df = query(spark, input_dir)
    assert_matches_sql(result_df, sql, input_dir)
    for slow_node in ("EvalPython", "CartesianProduct", "NestedLoopJoin"):
        assert slow_node not in get_physical_plan(result_df)


@parametrize_queries
def test_matches_sql_on_edge_cases_using_large_table_code_paths(
    spark, odd_tables, as_if_large, query, sql
):
    assert_matches_sql(query(spark, odd_tables), sql, odd_tables)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_tables, query, sql):
    assert_matches_sql(query(spark, empty_tables), sql, empty_tables)
