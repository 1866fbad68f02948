"""Helpers for building small DataFrames from literal values, such as one status per month."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from hailmill.functions.text import quoted
from hailmill.schema import ColumnTypes, struct_array_ddl


def create_empty_df(spark: SparkSession, schema: ColumnTypes) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {quoted(name)}" for name, dtype in schema.items()
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: ColumnTypes
) -> DataFrame:
    """Create a DataFrame from ``rows``. Unlike ``createDataFrame``, this starts no Python workers."""
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    records_json = json.dumps(records, default=lambda value: value.isoformat())
    parsed = from_json(
        lit(records_json), struct_array_ddl(schema), {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))
