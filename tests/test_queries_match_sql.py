"""Test that every query with reference SQL returns exactly the same result as that SQL."""

import pytest

from stridelake.catalog import discover_queries, read_reference_sql
from tests.support.compare import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if read_reference_sql(query)
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_store, name):
    query = QUERIES[name]
    assert_matches_sql(
        query(spark, sample_store), read_reference_sql(query), sample_store
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_without_auto_broadcast(
    spark, awkward_store, configure, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    query = QUERIES[name]
    assert_matches_sql(
        query(spark, awkward_store), read_reference_sql(query), awkward_store
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_store_returns_no_rows(spark, empty_store, name):
    assert QUERIES[name](spark, empty_store).collect() == []
