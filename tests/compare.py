"""Helpers to inspect results and query plans, compare unordered rows, and run the jobs' reference SQL in DuckDB."""

import math
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from farehouse.plans import sql

TABLES = (
    "trip_records",
    "trip_records_legacy",
    "trip_records_text",
    "zone_lookup",
    "zone_file_lines",
)


@cache
def _connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE TABLE {table} AS FROM read_parquet(?)",
            [str(data_dir / f"{table}.parquet")],
        )
    return connection


def run_reference_sql(data_dir: Path, job: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB and return the result."""
    return _connect_duckdb(data_dir).sql(sql.build_statement(job)).to_arrow_table()


def query_layers(data_dir: Path, query: str) -> list[tuple]:
    """Run a query against the layer CTEs and return its rows."""
    return _connect_duckdb(data_dir).sql(sql.with_layer_ctes(query)).fetchall()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so that rounding errors in sums cannot misalign the comparison."""
    columns = sorted(
        table.column_names,
        key=lambda name: (pa.types.is_floating(table[name].type), name),
    )
    table = table.sort_by([(name, "ascending") for name in columns])
    return list(zip(*(table[name].to_pylist() for name in columns)))


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(expected)
        )
    return found == expected


def assert_same_rows(
    found: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, including duplicates and ignoring order."""
    found, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (found, expected)
    )
    assert {field.name: field.type for field in found.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert found.num_rows == expected.num_rows
    for found_row, expected_row in zip(_sorted_rows(found), _sorted_rows(expected)):
        assert found_row == expected_row or all(
            map(_values_match, found_row, expected_row)
        ), f"{found_row} != {expected_row}"


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*(columns or ["*"])).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_tuples(df, column)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of `explain("formatted")` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
