"""Helpers for order-insensitive result comparison and for querying the test tables with DuckDB."""

import gzip
import io
import re
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from exospark.schemas import TABLES


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def run_sql(folder: str, sql: str) -> pa.Table:
    with connect(folder) as connection:
        return pa.table(connection.sql(sql))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    collected = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, atol: float = 1e-10
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within a tolerance."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    fields = sorted(expected.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [
        (field.name, "ascending")
        for field in fields
        if not pa.types.is_nested(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields:
        actual_col, expected_col = actual[field.name], expected[field.name]
        assert actual_col.type == expected_col.type or pa.types.is_timestamp(
            field.type
        ), field.name
        assert actual_col.is_null().equals(expected_col.is_null()), field.name
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-7,
                atol,
                err_msg=field.name,
            )
        elif not actual_col.cast(expected_col.type).equals(expected_col):
            first_mismatch = next(
                i for i, (a, b) in enumerate(zip(actual_col, expected_col)) if a != b
            )
            assert (
                actual.slice(first_mismatch, 1).to_pylist()
                == expected.slice(first_mismatch, 1).to_pylist()
            )


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of all columns that are shuffled or broadcast in the physical plan of ``df``."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) (?:Broadcast)?Exchange\nInput \[\d+\]: (.*)", plan.getvalue()
    )
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def read_gzip_text(files: Iterable[Path]) -> str:
    """Decompress gzip files and concatenate their text in path order."""
    return b"".join(
        gzip.decompress(file.read_bytes()) for file in sorted(files)
    ).decode()
