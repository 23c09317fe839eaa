"""Helpers for order-insensitive table comparison and for running SQL over input tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stationload.sources.schemas import INPUT_SCHEMAS


def run_sql(sql: str, input_dir: str | Path, **tables: pa.Table) -> pa.Table:
    """Run a DuckDB query over the input tables in `input_dir` and the given Arrow tables."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(input_dir) / f"{name}.parquet"
        if path.exists():
            path_glob = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{path_glob}')"
            )
    for name, table in tables.items():
        connection.register(name, table)
    return pa.table(connection.sql(sql))


def _sort_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and allowing 1e-9 float tolerance."""
    actual, expected = _sort_table(actual), _sort_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) of a small DataFrame as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
