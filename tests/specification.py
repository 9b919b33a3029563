"""Helpers for comparing query results against their SQL specifications, run in DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from billsentry.plans.catalog import load_sql_specifications
from billsentry.schema import RAW_SCHEMAS

SPECIFICATIONS = load_sql_specifications()


def run_specification(name: str, data_dir: str) -> pa.Table:
    """Run the named query's SQL specification against the tables in ``data_dir``."""
    return run_sql(SPECIFICATIONS[name], data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the raw tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in RAW_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        return pa.table(conn.sql(sql))


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding error."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)

    if not all(actual[name].equals(expected[name]) for name in exact_columns):
        pairs = zip(
            actual.select(exact_columns).to_pylist(),
            expected.select(exact_columns).to_pylist(),
        )
        first_mismatch = next(((a, b) for a, b in pairs if a != b), None)
        raise AssertionError(
            f"{len(actual)} rows for {len(expected)}; first to differ: {first_mismatch}"
        )
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null())
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-12
        )
