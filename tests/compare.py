"""Helpers to query a data directory with DuckDB and compare tables ignoring row order."""

import os

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from bandcast.plans.shared_sql import TABLES
from bandcast.sources.tables import TABLE_SCHEMAS, table_path


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = table_path(data_dir, name)
            file_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.read_parquet(file_glob).create_view(name)
        return connection.sql(query).to_arrow_table()


def read_cte(data_dir: str, table: str, columns: str = "*") -> pd.DataFrame:
    """Read one of the reference queries' shared CTEs, ordered by line number."""
    return run_sql(
        data_dir, f"{TABLES} SELECT {columns} FROM {table} ORDER BY line_no"
    ).to_pandas()


def to_sorted_pandas(table: DataFrame, *sort_cols: str) -> pd.DataFrame:
    return (
        table.toArrow()
        .to_pandas()
        .sort_values(list(sort_cols or ["line_no"]), ignore_index=True)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, with a tolerance of 1e-10 for floats."""
    actual, expected = map(_sort_table, (actual, expected))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-10, atol=1e-10, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def _sort_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def get_physical_plan(table: DataFrame) -> str:
    return table._jdf.queryExecution().executedPlan().toString()
