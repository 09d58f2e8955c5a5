"""Helpers for comparing Spark results with DuckDB query results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual, expected = (
        _sort_rows(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_column = actual[name]
        expected_column = expected[name]
        if actual_column.type == pa.float64():
            assert actual_column.is_null().equals(
                expected_column.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_column, expected_column, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_column.equals(expected_column), f"values differ in {name}"


def _sort_rows(table: pa.Table) -> pa.Table:
    fields_doubles_last = sorted(
        table.schema, key=lambda field: field.type == pa.float64()
    )
    return table.take(
        pc.sort_indices(
            table, [(field.name, "ascending") for field in fields_doubles_last]
        )
    )
