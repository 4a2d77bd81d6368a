"""Helpers for comparing a DataFrame with a DuckDB query result, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from airshed.schemas import INPUT_SCHEMAS

TOLERANCE = {"rtol": 1e-7, "atol": 1e-7}


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run ``query`` in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            if (path := Path(data_dir, f"{table_name}.parquet")).exists():
                connection.execute(f"CREATE VIEW {table_name} AS FROM '{path}'")
        return pa.table(connection.sql(query))


def r_squared(actual, predicted) -> float:
    """Return the coefficient of determination (R squared) of ``predicted`` against ``actual``."""
    return 1 - np.mean((actual - predicted) ** 2) / np.var(actual)


def _get_sql_type(column: pa.ChunkedArray) -> str:
    return from_arrow_type(column.type, prefer_timestamp_ntz=True).simpleString()


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match. Floats are compared within a tolerance; null and NaN are distinct."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        actual_type = _get_sql_type(actual_col)
        expected_type = _get_sql_type(expected_col)
        assert (
            actual_type == expected_type
        ), f"{name} is {actual_type}, not {expected_type}"
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} has other nulls"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                err_msg=name,
                **TOLERANCE,
            )
        elif not actual_col.cast(expected_col.type).equals(expected_col):
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist(), strict=True)
            raise AssertionError(
                f"{name} differs: {[pair for pair in pairs if pair[0] != pair[1]][:3]}"
            )
