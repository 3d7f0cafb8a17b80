"""Helpers for collecting Spark results and comparing them against DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from feedtide.plans.catalog import load_query_sql
from feedtide.sources.tables import SCHEMAS


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as tuples in ascending order."""
    df = df.select(*columns or ["*"])
    return [
        tuple(row.values())
        for row in collect_dicts(df.coalesce(1).sortWithinPartitions(*df.columns))
    ]


def run_sql(sql, data_dir):
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, query, data_dir):
    """Assert that the reference SQL for ``query`` returns rows over ``data_dir`` and that ``df`` matches them."""
    expected = run_sql(load_query_sql(query), data_dir)
    assert expected.num_rows
    assert_tables_equal(df.toArrow(), expected)


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert [(field.name, field.type) for field in _normalize_types(actual).schema] == [
        (field.name, field.type) for field in _normalize_types(expected).schema
    ]
    actual, expected = _sorted_rows(actual), _sorted_rows(expected)
    mismatches = [
        pair
        for pair in zip(actual, expected, strict=False)
        if not all(map(_values_match, *pair))
    ]
    assert mismatches[:3] == []
    assert len(actual) == len(expected)


def _normalize_types(table):
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sorted_rows(table):
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    table = _normalize_types(table).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
    return left == right
