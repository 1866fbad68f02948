"""Display formatting for summary and pattern tables."""

from pyspark.sql import DataFrame

from hailmill.functions import aliased_columns
from hailmill.functions.text import (
    format_hour,
    format_dollars,
    miles,
    minutes,
    format_percentage,
    format_thousands,
)
from hailmill.operators.insights import with_estimated_revenue

# Column headings of the Spanish-language dashboard.
COLUMN_LABELS = {
    "year": "Año",
    "month": "Mes",
    "day_name": "Día",
    "hour": "Hora",
    "total_trips": "Viajes",
    "total_revenue": "Ingresos",
    "avg_fare": "Tarifa Promedio",
    "avg_distance": "Distancia Promedio",
    "avg_duration": "Duración Promedio",
    "avg_tips": "Propina Promedio",
    "avg_revenue_per_day": "Ingreso Promedio/Día",
    "shared_trip_rate": "Viajes Compartidos",
    "years_count": "Años Analizados",
}

_DISPLAY_FORMATS = {
    "hour": format_hour("hour"),
    "total_trips": format_thousands("total_trips"),
    "total_revenue": format_dollars("total_revenue", commas=True),
    "avg_fare": format_dollars("avg_fare"),
    "avg_distance": miles("avg_distance"),
    "avg_duration": minutes("avg_duration"),
    "avg_tips": format_dollars("avg_tips"),
    "avg_revenue_per_day": format_dollars("avg_revenue_per_day", commas=True),
    "shared_trip_rate": format_percentage("shared_trip_rate"),
}
_SALES_COLUMNS = ("total_trips", "total_revenue", "avg_fare", "avg_distance")


def format_measures(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` (all by default) and format the measures for display, preserving nulls."""
    display_exprs = {
        name: _DISPLAY_FORMATS.get(name, name) for name in columns or df.columns
    }
    return df.select(*aliased_columns(**display_exprs))


def with_column_labels(df: DataFrame) -> DataFrame:
    """Rename the columns of a display table to their dashboard headings."""
    return df.withColumnsRenamed(COLUMN_LABELS)


def format_annual_table(summaries: DataFrame) -> DataFrame:
    """Format the yearly summaries, ordered by year."""
    return format_measures(
        summaries.orderBy("year"), "year", *_SALES_COLUMNS, "avg_duration", "avg_tips"
    )


def format_hourly_table(hourly: DataFrame) -> DataFrame:
    """Format the hourly patterns, ordered by year and hour."""
    ordered = hourly.orderBy("year", "hour")
    return format_measures(
        ordered, "year", "hour", "total_trips", "avg_fare", "avg_distance"
    )


def format_weekly_table(weekly: DataFrame) -> DataFrame:
    """Format each year's day-of-week patterns and estimated revenue, starting with Sunday."""
    ordered = with_estimated_revenue(weekly).orderBy("year", "day_of_week")
    return format_measures(ordered, "year", "day_name", *_SALES_COLUMNS)
