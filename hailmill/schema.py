"""Column names and schemas for raw and clean trips."""

from collections.abc import Iterable, Mapping

from hailmill.functions.text import quoted

ColumnTypes = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

FARE_COLUMN = "base_passenger_fare"
ROUTE_KEYS = ("pulocationid", "dolocationid")

# A file missing any of these columns cannot be cleaned.
REQUIRED_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    *ROUTE_KEYS,
    "trip_miles",
    FARE_COLUMN,
)

# Amounts that default to zero when missing.
CHARGE_COLUMNS = (
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "tips",
    "driver_pay",
)

# Charges added to the base fare to compute the trip total.
RIDER_CHARGE_COLUMNS = (
    "tolls",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "tips",
)

# Columns encoded as Y or N in the source data.
FLAG_COLUMNS = (
    "shared_request_flag",
    "shared_match_flag",
    "access_a_ride_flag",
    "wav_request_flag",
    "wav_match_flag",
)

# Rows are partitioned by their source file's month, which may differ from the pickup month.
PARTITION_SCHEMA = {"year": "int", "month": "int"}
PARTITION_KEYS = tuple(PARTITION_SCHEMA)

RAW_SCHEMA = {
    "hvfhs_license_num": "string",
    "dispatching_base_num": "string",
    "originating_base_num": "string",
    "request_datetime": "timestamp_ntz",
    "on_scene_datetime": "timestamp_ntz",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "trip_miles": "double",
    "trip_time": "bigint",
    FARE_COLUMN: "double",
    **dict.fromkeys(CHARGE_COLUMNS, "double"),
    **dict.fromkeys(FLAG_COLUMNS, "string"),
}

# The central business district (CBD) congestion fee only appears in newer files.
ADDED_COLUMN_TYPES = {"cbd_congestion_fee": "double"}

# Union of the columns from all known schema versions.
CONFORMED_SCHEMA = {**RAW_SCHEMA, **ADDED_COLUMN_TYPES}

CLEAN_SCHEMA = {
    **PARTITION_SCHEMA,
    **CONFORMED_SCHEMA,
    **dict.fromkeys(FLAG_COLUMNS, "boolean"),
    "trip_duration_minutes": "double",
    "total_amount": "double",
}

REJECTED_SCHEMA = {**PARTITION_SCHEMA, **CONFORMED_SCHEMA, "reason": "string"}

_LOSSLESS_SOURCE_TYPES = {
    "int": {"tinyint", "smallint", "int"},
    "bigint": {"tinyint", "smallint", "int", "bigint"},
    "double": {"tinyint", "smallint", "int", "float", "double"},
}


def find_common_type(data_types: Iterable[str]) -> str:
    """Return a lossless common type, widening numeric types or falling back to string."""
    distinct_types = set(data_types) - {"void"}
    if len(distinct_types) == 1:
        return distinct_types.pop()
    return next(
        (
            target
            for target, sources in _LOSSLESS_SOURCE_TYPES.items()
            if distinct_types <= sources
        ),
        "string",
    )


def cast_to_common_type(column: str, source_type: str, target_type: str) -> str:
    """Build SQL that casts a column to the type chosen by ``find_common_type``."""
    if target_type == "string" and source_type.startswith(("array", "map", "struct")):
        return f"to_json({quoted(column)})"
    return (
        quoted(column)
        if source_type == target_type
        else f"CAST({quoted(column)} AS {target_type})"
    )


def to_ddl(schema: ColumnTypes) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def struct_ddl(schema: ColumnTypes) -> str:
    """Return the DDL type for a struct with the given fields."""
    return f"struct<{to_ddl(schema)}>"


def struct_array_ddl(schema: ColumnTypes) -> str:
    """Return the DDL type for an array of structs with the given fields."""
    return f"array<{struct_ddl(schema)}>"
