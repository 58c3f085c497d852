"""Check that every query with a SQL equivalent matches DuckDB's result for that SQL."""

import re

import pytest

from flowmart.queries import discover_queries
from flowmart.sql import has_sql, read_query_sql
from tests.support import assert_matches_sql, recorded_plans

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if has_sql(query)]

# Queries that return one row per column, table, category or rank, regardless of the input.
FIXED_ROW_COUNTS = {
    "flow_column_profile": 49,
    "feature_correlations": 38,
    "category_stock": 3,
    "rank_histogram": 5,
    "shop_tables_load": 5,
    "shop_changes_run": 5,
    "shop_reports_run": 6,
    "shop_lifecycle_run": 16,
}
# Queries with an inherently sequential step, which therefore runs in Python.
SEQUENTIAL_REPLAY_QUERIES = {
    "attack_spread",
    "place_orders",
    "stock_changes_in_order",
    "shop_changes_run",
    "shop_lifecycle_run",
}


def assert_plans_scale(name, plans):
    banned_operators = (
        "Cartesian|NestedLoop"
        if name in SEQUENTIAL_REPLAY_QUERIES
        else "Cartesian|NestedLoop|Python|Arrow|Pandas"
    )
    assert not re.findall(banned_operators, "".join(plans))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, read_query_sql(QUERIES[name])
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, many_blocks, name):
    with recorded_plans() as plans:
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir),
            awkward_dir,
            read_query_sql(QUERIES[name]),
        )
    assert_plans_scale(name, plans)


@pytest.mark.parametrize("name", QUERIES)
def test_row_count_and_plan_scalability_on_empty_tables(spark, empty_dir, name):
    with recorded_plans() as plans:
        assert len(QUERIES[name](spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(
            name, 0
        )
    assert_plans_scale(name, plans)
