"""Every query with a reference SQL statement returns the same columns, types and rows as that statement."""

from __future__ import annotations

import pytest

from branchbook.queries.catalogue import QUERIES, STATEMENTS
from tests.comparing import assert_matches_sql

parametrize_queries = pytest.mark.parametrize("name", STATEMENTS)


def check(spark, name, data_dir):
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, STATEMENTS[name])


@parametrize_queries
def test_matches_sql_on_edge_case_tables(spark, awkward, name):
    check(spark, name, awkward)


@parametrize_queries
def test_matches_sql_on_provided_dataset(spark, delivered, name):
    check(spark, name, f"{delivered}/sf0.001")


@pytest.mark.parametrize(
    "name", ["tree_levels", "enrich_by_tree", "attach_locations", "refresh_late_hours"]
)
def test_core_joins_match_sql_on_irregular_tables_without_broadcast(
    spark, odd, no_broadcast, name
):
    check(spark, name, odd)


@pytest.mark.exhaustive
@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty, name):
    check(spark, name, empty)


@pytest.mark.exhaustive
@parametrize_queries
def test_matches_sql_without_broadcast(spark, awkward, no_broadcast, name):
    check(spark, name, awkward)
