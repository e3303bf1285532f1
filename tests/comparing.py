"""Helpers for comparing Spark results with DuckDB and with each other, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from almoner.queries.cross_check import load_sql


def connect(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def expected(folder: str | Path, name: str, select: str = "*") -> pa.Table:
    """Run the named cross-check SQL query against the tables in the folder and return the result."""
    with connect(folder) as connection:
        return connection.sql(
            f"SELECT {select} FROM ({load_sql(name)})"
        ).to_arrow_table()


def assert_tables_equal(
    actual_table: DataFrame | pa.Table, expected_table: DataFrame | pa.Table
) -> None:
    """Assert that two tables have the same columns, types and rows, within floating-point tolerance."""
    actual_table, expected_table = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual_table, expected_table)
    )
    assert _get_column_types(actual_table) == _get_column_types(expected_table)
    assert actual_table.num_rows == expected_table.num_rows
    for got, want in zip(
        _get_sorted_rows(actual_table), _get_sorted_rows(expected_table), strict=True
    ):
        assert got == want or all(map(_is_close, got, want)), f"{got} != {want}"


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def _is_close(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-10, abs_tol=1e-11) or (
            math.isnan(got) and math.isnan(want)
        )
    return got == want
