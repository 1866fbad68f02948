"""Helpers for comparing results with each other and with DuckDB."""

import math
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from hailmill.plans.sql_parts import TRIPS
from hailmill.sources.inputs import TABLE_SCHEMAS, LAYOUT_TABLES


@cache
def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with the input tables from ``data_dir`` loaded.

    Tables are loaded through Arrow because Parquet statistics omit NaN, which misleads DuckDB.
    """
    connection = duckdb.connect()
    for name in {*TABLE_SCHEMAS, *LAYOUT_TABLES}:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.from_arrow(pq.read_table(path)).create(name)
    return connection


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    return duckdb_over(data_dir).cursor().sql(query).to_arrow_table()


def clean_table(data_dir: str) -> pd.DataFrame:
    """Load the clean trips from DuckDB into pandas, for checks that SQL cannot express."""
    return run_duckdb_query(f"SELECT * FROM {TRIPS}", data_dir).to_pandas()


def collect_records(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect the rows as dictionaries, sorted by ``sort_columns``."""
    rows = [row.asDict(recursive=True) for row in df.collect()]
    return sorted(rows, key=lambda row: [row[name] for name in sort_columns])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        if actual_row != expected_row:
            assert all(
                map(_values_match, actual_row, expected_row)
            ), f"{actual_row} != {expected_row}"


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return got == wanted
