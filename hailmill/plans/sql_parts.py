"""DuckDB SQL fragments shared by the reports' reference queries.

They are written from the metric definitions, independently of the Spark expressions, so that a
bug in either implementation shows up as a mismatch.
"""


def rounded(expr: str) -> str:
    """Build SQL that rounds to two decimal places based on the binary floating-point value."""
    return f"CAST(printf('%.2f', {expr}) AS DOUBLE)"


def decimal_sum(expr: str) -> str:
    """Build SQL that sums in decimal arithmetic and casts the result to double."""
    return f"CAST(CAST(sum(CAST({expr} AS DECIMAL(38, 8))) AS VARCHAR) AS DOUBLE)"


def rounded_mean(expr: str) -> str:
    """Build SQL for a mean rounded to the published precision."""
    return rounded(f"{decimal_sum(expr)} / count(*)")


def filled(charge: str) -> str:
    """Build SQL that replaces a null or NaN charge with zero."""
    return f"CASE WHEN NOT isnan({charge}) THEN {charge} ELSE 0 END"


def normalize_code(column: str) -> str:
    """Build SQL that trims and uppercases a licence or base number, defaulting to ``UNKNOWN``."""
    return f"coalesce(nullif(upper(trim({column}, ' ')), ''), 'UNKNOWN')"


def seconds_between(start: str, end: str) -> str:
    """Build SQL for the seconds between two timestamps, each truncated to whole seconds."""
    return f"date_diff('second', date_trunc('second', {start}), date_trunc('second', {end}))"


def with_file_period(table: str) -> str:
    """Build a subquery that exposes a trip table's file period as ``year`` and ``month``."""
    return (
        "(SELECT file_year AS year, file_month AS month, * EXCLUDE (file_year, file_month)"
        f" FROM {table})"
    )


RAW_TRIPS = with_file_period("raw_trips")

HAS_KEYS = """pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
    AND NOT isnan(CAST(pulocationid AS DOUBLE)) AND NOT isnan(CAST(dolocationid AS DOUBLE))"""
IN_VALID_RANGES = """trip_miles > 0 AND trip_miles < 500 AND NOT isnan(trip_miles)
    AND base_passenger_fare >= 0 AND base_passenger_fare < 1000
    AND NOT isnan(base_passenger_fare)"""
IS_CLEAN = f"coalesce({HAS_KEYS} AND pickup_datetime < dropoff_datetime AND {IN_VALID_RANGES}, false)"

DURATION_SECONDS = seconds_between("pickup_datetime", "dropoff_datetime")

_RIDER_CHARGES = ("tolls", "sales_tax", "congestion_surcharge", "airport_fee", "tips")
_SERVICE_FLAG_PREFIXES = (
    "shared_request",
    "shared_match",
    "access_a_ride",
    "wav_request",
    "wav_match",
)

FILLED_CHARGES = ", ".join(
    f"{filled(c)} AS {c}" for c in (*_RIDER_CHARGES, "bcf", "driver_pay")
)
BOOLEAN_FLAGS = ", ".join(
    f"coalesce({s}_flag = 'Y', false) AS {s}_flag" for s in _SERVICE_FLAG_PREFIXES
)
TOTAL_AMOUNT = " + ".join(["base_passenger_fare", *map(filled, _RIDER_CHARGES)])

CLEAN_TRIPS = f"""(
    SELECT * REPLACE ({FILLED_CHARGES}, {BOOLEAN_FLAGS}),
        {DURATION_SECONDS} / 60 AS trip_duration_minutes, {TOTAL_AMOUNT} AS total_amount
    FROM {RAW_TRIPS} WHERE {IS_CLEAN}
)"""

# Clean trips plus the aliases and derived columns that most queries use.
TRIPS = f"""(
    SELECT *, base_passenger_fare AS fare, {DURATION_SECONDS} AS seconds,
        CAST(pickup_datetime AS DATE) AS pickup_date,
        CAST(hour(pickup_datetime) AS INT) AS hour,
        CAST(dayofweek(pickup_datetime) + 1 AS INT) AS day_of_week,
        ['Domingo', 'Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado']
            [dayofweek(pickup_datetime) + 1] AS day_name,
        {normalize_code("hvfhs_license_num")} AS operator
    FROM {CLEAN_TRIPS}
)"""

PATTERN_MEASURES = f"""count(*) AS total_trips, {rounded_mean("fare")} AS avg_fare,
    {rounded_mean("trip_miles")} AS avg_distance"""

SUMMARY_MEASURES = f"""count(*) AS total_trips, {rounded(decimal_sum("fare"))} AS total_revenue,
    {rounded_mean("fare")} AS avg_fare, {rounded_mean("trip_miles")} AS avg_distance,
    {rounded("sum(seconds) / (60 * count(*))")} AS avg_duration,
    {rounded(decimal_sum("tips"))} AS total_tips, {rounded_mean("tips")} AS avg_tips,
    CAST(sum(CAST(shared_request_flag AS INT)) AS BIGINT) AS shared_trips,
    {rounded("sum(CAST(shared_request_flag AS INT)) / count(*) * 100")} AS shared_trip_rate"""

YEARLY_SUMMARIES = f"(SELECT year, {SUMMARY_MEASURES} FROM {TRIPS} GROUP BY year)"
HOURS = f"(SELECT year, hour, {PATTERN_MEASURES} FROM {TRIPS} GROUP BY ALL)"
WEEKDAY_PATTERNS = f"(SELECT year, day_of_week, day_name, {PATTERN_MEASURES} FROM {TRIPS} GROUP BY ALL)"

FILE_QUALITY = f"""(
    SELECT year, month, count(*) AS original_records,
        count(*) FILTER ({IS_CLEAN}) AS clean_records,
        original_records - clean_records AS removed_records,
        {rounded("clean_records / original_records * 100")} AS quality_score_percent
    FROM {RAW_TRIPS} GROUP BY year, month
)"""

EXPECTED_MONTHS = """(
    SELECT CAST(2021 + i // 12 AS INT) AS year, CAST(i % 12 + 1 AS INT) AS month FROM range(60) t(i)
)"""

ALL_VERSION_ROWS = (
    f"(FROM {RAW_TRIPS} UNION ALL BY NAME FROM {with_file_period('redelivered_trips')})"
)
LATEST_VERSION_ROWS = f"""(
    FROM {ALL_VERSION_ROWS}
    QUALIFY delivered_at IS NOT DISTINCT FROM max(delivered_at) OVER (PARTITION BY year, month)
)"""
