"""Check that queries match their reference SQL, run in DuckDB, on the sample corpus."""

import duckdb
import pytest

from feedtide.llm import queries
from feedtide.plans.catalog import load_query_sql
from tests.compare import assert_tables_equal


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_duplicates,
        queries.benchmark_contamination,
        queries.near_duplicates,
    ],
)
def test_query_matches_duckdb_on_sample_corpus(spark, sample_dir, query):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(load_query_sql(query)).to_arrow_table()
    assert_tables_equal(query(spark, sample_dir).toArrow(), expected)
