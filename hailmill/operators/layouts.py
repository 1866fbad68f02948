"""Schema evolution: handle added or removed columns and changes in column name case or type."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql.types import FractionalType, StringType, StructField

from hailmill.functions import aliased_columns
from hailmill.functions.numbers import is_not_null_or_nan, to_exact_bigint
from hailmill.functions.text import literal, quoted
from hailmill.schema import (
    CONFORMED_SCHEMA,
    PARTITION_SCHEMA,
    REQUIRED_COLUMNS,
    ColumnTypes,
    find_common_type,
    cast_to_common_type,
)


def find_missing_required_columns(columns: Iterable[str]) -> list[str]:
    """Return the required columns missing from ``columns``, ignoring case."""
    existing_cols = {column.lower() for column in columns}
    return [name for name in REQUIRED_COLUMNS if name not in existing_cols]


def cast_known_columns(raw: DataFrame) -> DataFrame:
    """Rename and cast the known columns in ``raw`` to their declared names and types."""
    return raw.selectExpr(*map(_cast_to_declared_type, raw.schema.fields))


def add_missing_columns(df: DataFrame, schema: ColumnTypes) -> DataFrame:
    """Select the ``schema`` columns first, adding missing ones as nulls, then all other columns."""
    existing_cols = {column.lower(): quoted(column) for column in df.columns}
    schema_exprs = [
        f"{existing_cols.get(name, f'CAST(NULL AS {dtype})')} AS {name}"
        for name, dtype in schema.items()
    ]
    return df.selectExpr(
        *schema_exprs,
        *(existing_cols[name] for name in existing_cols if name not in schema),
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_type_widening(dfs: Iterable[DataFrame]) -> DataFrame:
    """Like ``union_by_name``, but first widen mismatched column types to a lossless common type."""
    dfs, dtypes_by_col = list(dfs), defaultdict(set)
    for df in dfs:
        for name, dtype in df.dtypes:
            dtypes_by_col[name.lower()].add(dtype)

    def widen_column(name: str, dtype: str) -> str:
        return f"{cast_to_common_type(name, dtype, find_common_type(dtypes_by_col[name.lower()]))} AS {quoted(name)}"

    return union_by_name(df.selectExpr(*starmap(widen_column, df.dtypes)) for df in dfs)


def conform_trip_schemas(*raw_dfs: DataFrame) -> DataFrame:
    """Conform raw trip DataFrames to a common schema and union them, keeping every row."""
    return union_with_type_widening(
        add_missing_columns(
            cast_known_columns(raw), {**PARTITION_SCHEMA, **CONFORMED_SCHEMA}
        )
        for raw in raw_dfs
    )


def detect_schema_drift(
    tables: Mapping[str, DataFrame], expected_schema: ColumnTypes
) -> DataFrame:
    """Compare each table with the expected schema, and count the populated rows per column."""
    return union_by_name(
        _detect_table_drift(name, table, expected_schema)
        for name, table in tables.items()
    )


def _cast_to_declared_type(field: StructField) -> str:
    name = field.name.lower()
    source_col = quoted(field.name)
    target_type = CONFORMED_SCHEMA.get(name)
    if target_type is None:
        return source_col
    if target_type == "bigint" and isinstance(field.dataType, FractionalType):
        return f"{to_exact_bigint(source_col)} AS {name}"
    if target_type != "string" and isinstance(field.dataType, StringType):
        # Spark's built-in cast error does not identify the source file.
        error_message = f"concat(input_file_name(), ' has a {name} that is no {target_type}: ', {source_col})"
        raise_expr = f"IF({source_col} IS NULL, NULL, raise_error({error_message}))"
        return (
            f"coalesce(try_cast({source_col} AS {target_type}), {raise_expr}) AS {name}"
        )
    return f"CAST({source_col} AS {target_type}) AS {name}"


def _detect_table_drift(
    table_name: str, table: DataFrame, expected_schema: ColumnTypes
) -> DataFrame:
    fields = {field.name.lower(): field for field in table.schema.fields}
    drift_structs = []
    for name in {**expected_schema, **fields}:
        field = fields.get(name)
        stored_type = field.dataType.simpleString() if field else None
        drift_structs.append(
            f"struct({literal(name)} AS column_name, {literal(stored_type)} AS stored_type,"
            f" {literal(expected_schema.get(name))} AS expected_type,"
            f" '{_classify_drift(stored_type, expected_schema.get(name))}' AS status,"
            f" {name in REQUIRED_COLUMNS} AS required,"
            f" {_count_populated(field) if field else '0L'} AS filled_rows)"
        )
    return table.agg(
        *aliased_columns(findings=f"array({', '.join(drift_structs)})")
    ).selectExpr(f"{literal(table_name)} AS source_table", "inline(findings)")


def _classify_drift(stored_type: str | None, expected_type: str | None) -> str:
    if stored_type is None:
        return "absent"
    if expected_type is None:
        return "extra"
    return "same" if stored_type == expected_type else "retyped"


def _count_populated(field: StructField) -> str:
    if isinstance(field.dataType, FractionalType):
        return f"count_if({is_not_null_or_nan(quoted(field.name))})"
    return f"count({quoted(field.name)})"
