"""Helpers for comparing Spark results with DuckDB queries over the same files."""

from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from hourbook.definitions import build_result_sql
from hourbook.schemas import SCHEMAS


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection to the tables in ``data_dir`` and two derived views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    for view in ("entries", "assignments"):
        connection.execute(f"CREATE VIEW {view} AS {build_result_sql(view)}")
    return connection


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str | Path, allow_empty: bool = True
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert allow_empty or expected.num_rows, "the tables give this job nothing to do"
    actual = result.toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows

    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-12
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i
                for i, (a, b) in enumerate(zip(actual_col, expected_col))
                if not a.equals(b)
            )
            rows = (
                actual.slice(mismatch_index, 1).to_pylist(),
                expected.slice(mismatch_index, 1).to_pylist(),
            )
            raise AssertionError(
                f"{field.name} differs: got {rows[0]}, expected {rows[1]}"
            )


def count_rows_as_text(df: DataFrame) -> Counter:
    """Count rows with non-null values converted to strings, to compare with handwritten rows."""
    return Counter(
        tuple(v if v is None else str(v) for v in row) for row in df.collect()
    )


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan once ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def query(sql: str, data_dir: str | Path) -> pd.DataFrame:
    with connect(data_dir) as connection:
        return connection.sql(sql).df()


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]
