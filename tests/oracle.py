"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

import importlib.util
import math
from pathlib import Path

import duckdb
import pyarrow as pa

from quotelake.catalog import QUERIES
from quotelake.sources.dataset import TABLES


def get_reference_sql(name):
    """Return a query's SQL from its sibling ``sql`` module, or None if it has no exact SQL equivalent."""
    module = QUERIES[name].__module__.rsplit(".", 1)[0] + ".sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


def run_sql(data_dir, sql, tables=tuple(TABLES)):
    """Run ``sql`` against a dataset's tables in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir) / name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_same_table(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding differences."""
    assert [(field.name, str(field.type)) for field in actual.schema] == [
        (field.name, str(field.type)) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: f.type == pa.float64())
    ]
    for actual_row, expected_row in zip(
        *(table.sort_by(sort_keys).to_pylist() for table in (actual, expected)),
        strict=True,
    ):
        assert actual_row == expected_row or all(
            _approx_equal(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row}\nis not\n{expected_row}"


def _approx_equal(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
