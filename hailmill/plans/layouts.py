"""Schema evolution reports across the older, current and newer file layouts."""

from pyspark.sql import DataFrame, SparkSession

from hailmill.operators import layouts
from hailmill.operators.cleaning import clean_trips
from hailmill.operators.metrics import trip_summary
from hailmill.plans.sql_parts import (
    IS_CLEAN,
    DURATION_SECONDS,
    SUMMARY_MEASURES,
    with_file_period,
    filled,
)
from hailmill.schema import CONFORMED_SCHEMA, PARTITION_KEYS
from hailmill.sources.inputs import LAYOUT_TABLES, read_as_stored, read_table


def _read_layout_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name).selectExpr(f"'{name}' AS source_table", "*")
        for name in LAYOUT_TABLES
    ]


def conform_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the trips from all three layouts under a single conformed schema."""
    conformed = layouts.conform_trip_schemas(*_read_layout_tables(spark, data_dir))
    return conformed.selectExpr("source_table", *PARTITION_KEYS, *CONFORMED_SCHEMA)


CONFORM_TRIPS_SQL = f"""
SELECT 'raw_trips' AS source_table, * FROM {with_file_period("raw_trips")}
UNION ALL BY NAME
SELECT 'recent_trips' AS source_table, * FROM {with_file_period("recent_trips")}
UNION ALL BY NAME
SELECT 'early_trips' AS source_table, * REPLACE (
    CASE WHEN pulocationid = floor(pulocationid) THEN TRY_CAST(pulocationid AS BIGINT) END
        AS pulocationid,
    CASE WHEN dolocationid = floor(dolocationid) THEN TRY_CAST(dolocationid AS BIGINT) END
        AS dolocationid
) FROM {with_file_period("early_trips")}
"""


def layout_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift (missing, extra and retyped columns) in the older and newer files."""
    tables = {name: read_as_stored(spark, data_dir, name) for name in LAYOUT_TABLES}
    expected_types = dict(tables.pop("raw_trips").dtypes)
    return layouts.detect_schema_drift(tables, expected_types)


def _columns_sql(table: str) -> str:
    return f"""(
        SELECT column_name, CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS kind
        FROM (DESCRIBE {table})
    )"""


def _drift_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS source_table, column_name, stored.kind AS stored_type,
        expected.kind AS expected_type,
        CASE WHEN stored.kind = expected.kind THEN 'same'
            WHEN stored.kind <> expected.kind THEN 'retyped'
            WHEN stored.kind IS NULL THEN 'absent' ELSE 'extra' END AS status,
        column_name IN ('pickup_datetime', 'dropoff_datetime', 'pulocationid', 'dolocationid',
            'trip_miles', 'base_passenger_fare') AS required,
        coalesce(cells, 0) AS filled_rows
    FROM {_columns_sql(table)} stored
    FULL JOIN {_columns_sql("raw_trips")} expected USING (column_name)
    LEFT JOIN (
        UNPIVOT (
            SELECT count(CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE'
                OR CAST(COLUMNS(*) AS VARCHAR) NOT LIKE '%nan' THEN COLUMNS(*) END)
            FROM {table}
        ) ON COLUMNS(*) INTO NAME column_name VALUE cells
    ) USING (column_name)
    """


LAYOUT_DRIFT_REPORT_SQL = (
    f"{_drift_sql('early_trips')} UNION ALL {_drift_sql('recent_trips')}"
)


def mixed_layout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly summaries per layout; a metric is null if its source column is missing."""
    trips = layouts.union_by_name(
        map(clean_trips, _read_layout_tables(spark, data_dir))
    )
    return trip_summary(trips, ["source_table", "year"])


_FILLED_TIPS = f"{filled('tips')} AS tips"
_SHARED_REQUEST_FLAG = (
    "coalesce(shared_request_flag = 'Y', false) AS shared_request_flag"
)

MIXED_LAYOUT_SUMMARY_SQL = f"""
WITH trips AS (
    SELECT 'early_trips' AS source_table, * REPLACE ({_SHARED_REQUEST_FLAG}) FROM early_trips
    UNION ALL BY NAME
    SELECT 'raw_trips' AS source_table, * REPLACE ({_FILLED_TIPS}, {_SHARED_REQUEST_FLAG}) FROM raw_trips
    UNION ALL BY NAME
    SELECT 'recent_trips' AS source_table, * REPLACE ({_FILLED_TIPS}) FROM recent_trips
)
SELECT source_table, file_year AS year, {SUMMARY_MEASURES}
FROM (SELECT *, base_passenger_fare AS fare, {DURATION_SECONDS} AS seconds FROM trips WHERE {IS_CLEAN})
GROUP BY ALL
"""
