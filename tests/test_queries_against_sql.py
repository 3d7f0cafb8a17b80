"""Tests that every query with an exact result matches its reference SQL in DuckDB."""

import re

import pytest

from feedtide.plans.catalog import discover_queries, load_query_sql
from feedtide.sources.tables import SCHEMAS
from tests import feed
from tests.compare import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(
    name for name, query in QUERIES.items() if load_query_sql(query)
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return feed.write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_and_avoids_slow_operators_on_sample_data(
    spark, sample_dir, capsys, name
):
    result_df = QUERIES[name](spark, sample_dir)
    assert_matches_sql(result_df, QUERIES[name], sample_dir)
    result_df.explain()
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|SinglePartition", capsys.readouterr().out
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), QUERIES[name], awkward_dir)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_handles_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).toArrow().num_rows == (
        96 if name == "forecast_hourly_posts" else 0
    )
