"""Schemas of the published JSON documents, shared by readers and writers."""

from hailmill.schema import PARTITION_SCHEMA, struct_array_ddl, struct_ddl

DATA_QUALITY_SCHEMA = {
    "original_records": "bigint",
    "clean_records": "bigint",
    "removed_records": "bigint",
    "quality_score_percent": "double",
}
STATISTICS_SCHEMA = {
    "total_trips": "bigint",
    "avg_trip_miles": "double",
    "avg_trip_duration_min": "double",
    "avg_fare_usd": "double",
    "avg_tips_usd": "double",
    "total_revenue_usd": "double",
}

SUMMARY_SCHEMA = {
    "total_trips": "bigint",
    "total_revenue": "double",
    "avg_fare": "double",
    "avg_distance": "double",
    "avg_duration": "double",
    "total_tips": "double",
    "avg_tips": "double",
    "shared_trips": "bigint",
    "shared_trip_rate": "double",
}
YEAR_SUMMARY_SCHEMA = {"year": "int", **SUMMARY_SCHEMA}

_PATTERN_SCHEMA = {
    "total_trips": "bigint",
    "avg_fare": "double",
    "avg_distance": "double",
}
MONTHLY_ENTRY_SCHEMA = {**PARTITION_SCHEMA, **SUMMARY_SCHEMA}
HOURLY_ENTRY_SCHEMA = {"hour": "int", **_PATTERN_SCHEMA}
WEEKDAY_ENTRY_SCHEMA = {"day_of_week": "int", "day_name": "string", **_PATTERN_SCHEMA}

# Present once a year has been refreshed. Holds the previous trip count and the deliveries applied.
REVISION_SCHEMA = {
    "previous_trips": "bigint",
    "deliveries": struct_array_ddl({"month": "int", "delivered_at": "timestamp_ntz"}),
}

# ``delivered_at`` is present when the month was published from a redelivered file.
QUALITY_DOCUMENT_SCHEMA = {
    **PARTITION_SCHEMA,
    "timestamp": "string",
    "delivered_at": "timestamp_ntz",
    "data_quality": struct_ddl(DATA_QUALITY_SCHEMA),
    "statistics": struct_ddl(STATISTICS_SCHEMA),
}
MONTH_DOCUMENT_SCHEMA = {
    **PARTITION_SCHEMA,
    "timestamp": "string",
    "summary": struct_ddl(SUMMARY_SCHEMA),
    "hourly_patterns": struct_array_ddl(HOURLY_ENTRY_SCHEMA),
    "day_of_week_patterns": struct_array_ddl(WEEKDAY_ENTRY_SCHEMA),
}
YEAR_DOCUMENT_SCHEMA = {
    "year": "int",
    "timestamp": "string",
    "summary": struct_ddl(YEAR_SUMMARY_SCHEMA),
    "monthly_metrics": struct_array_ddl(MONTHLY_ENTRY_SCHEMA),
    "hourly_patterns": struct_array_ddl(HOURLY_ENTRY_SCHEMA),
    "day_of_week_patterns": struct_array_ddl(WEEKDAY_ENTRY_SCHEMA),
    "revision": struct_ddl(REVISION_SCHEMA),
}
INDEX_DOCUMENT_SCHEMA = {
    "timestamp": "string",
    "total_years": "int",
    "years_analyzed": "array<int>",
    "yearly_summaries": struct_array_ddl(YEAR_SUMMARY_SCHEMA),
}
