"""Test helpers for comparing Spark results with DuckDB results or explicit expected rows."""

from __future__ import annotations

from functools import wraps
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Floating-point sums depend on summation order, so compare them with a tolerance.
RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-12


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def make_sql_parity_check(job, sql: str):
    """Build a check, named after the job, asserting that it returns the same rows as the SQL."""

    @wraps(job)
    def check(spark, data_dir):
        expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
        assert_arrow_tables_equal(job(spark, data_dir).toArrow(), expected)

    return check


def run_query(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(sql).fetchall()


def make_df(spark, schema: str, rows) -> DataFrame:
    """Create a small DataFrame via Arrow, so that no Python worker is needed."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(_make_arrow_table(arrow_schema, rows))


def _make_arrow_table(schema: pa.Schema, rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def assert_df_equal(result: DataFrame, expected: DataFrame) -> None:
    assert_arrow_tables_equal(result.toArrow(), expected.toArrow())


def assert_rows_equal(result: DataFrame, expected) -> None:
    """Assert that the result contains exactly the expected tuples, in any order."""
    actual = result.toArrow()
    assert_arrow_tables_equal(actual, _make_arrow_table(actual.schema, expected))


def assert_arrow_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_nested(actual_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
        elif pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                RELATIVE_TOLERANCE,
                ABSOLUTE_TOLERANCE,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), name
