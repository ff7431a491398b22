"""Assertion helpers for comparing a DataFrame with a DuckDB query result over the same input directory."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Metrics are stored with 8 decimal places, and the two engines may round the last digit differently.
STORED_PRECISION_TOLERANCE = 1.1e-8


def run_sql(query: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_close(actual: list, expected: list, rtol: float, atol: float) -> None:
    """Assert that two numeric lists are approximately equal and have None at the same positions."""
    assert [value is None for value in actual] == [value is None for value in expected]
    np.testing.assert_allclose(
        np.array(actual, dtype=float), np.array(expected, dtype=float), rtol, atol
    )


def assert_matches_sql(actual: DataFrame, query: str, input_dir: str) -> None:
    tolerance = STORED_PRECISION_TOLERANCE if "DECIMAL(16, 8)" in query else 1e-9
    assert_same_rows(actual, run_sql(query, input_dir), tolerance)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal schemas and rows, ignoring row order. Floating-point values are compared within ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    actual, expected = (
        table.sort_by([(f.name, "ascending") for f in sort_fields])
        for table in (actual, expected)
    )
    for field in sort_fields:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if actual_col.equals(expected_col):
            continue
        if pa.types.is_floating(field.type):
            match_mask = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-11,
                atol=tolerance,
            )
            match_mask |= (
                actual_col.is_null().to_numpy() & expected_col.is_null().to_numpy()
            )
        else:
            match_mask = np.array(
                [
                    left == right
                    for left, right in zip(
                        actual_col.to_pylist(), expected_col.to_pylist()
                    )
                ]
            )
        mismatch_indices = np.flatnonzero(~match_mask)
        assert not len(mismatch_indices), (
            f"{field.name} differs in {len(mismatch_indices)} rows, such as\n"
            f"{actual.take(mismatch_indices[:1]).to_pylist()} instead of\n{expected.take(mismatch_indices[:1]).to_pylist()}"
        )
