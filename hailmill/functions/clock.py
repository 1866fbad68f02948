"""Date and time expressions for timezone-naive trip timestamps, independent of the session time zone."""

from datetime import date

# Day names used in published reports, starting with Sunday (day 1).
DAY_NAMES = ("Domingo", "Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado")

PICKUP_DATE = "CAST(pickup_datetime AS date)"
PICKUP_MONTH = "month(pickup_datetime)"
PICKUP_WEEKDAY = "dayofweek(pickup_datetime)"
PICKUP_HOUR = "hour(pickup_datetime)"


def epoch_seconds(timestamp: str) -> str:
    """Convert a timezone-naive timestamp to epoch seconds, dropping fractional seconds.

    ``unix_timestamp`` truncates towards the epoch, so before 1970 it can be one second too high.
    """
    offset = f"pmod(unix_timestamp({timestamp}) - second({timestamp}), 60)"
    return f"(unix_timestamp({timestamp}) - IF({timestamp} < TIMESTAMP_NTZ '1970-01-01', {offset}, 0))"


def seconds_between(start: str, end: str) -> str:
    """Return the seconds from ``start`` to ``end``, truncating each to whole seconds first."""
    return f"({epoch_seconds(end)} - {epoch_seconds(start)})"


TRIP_SECONDS = seconds_between("pickup_datetime", "dropoff_datetime")


def picked_up_between(start: date, end: date) -> str:
    """Build a filter for pickups in ``[start, end)`` that supports predicate pushdown."""
    return f"pickup_datetime >= TIMESTAMP_NTZ '{start}' AND pickup_datetime < TIMESTAMP_NTZ '{end}'"


def day_name(day_of_week: str) -> str:
    """Map a day-of-week number (1 = Sunday, 7 = Saturday) to its name."""
    names = ", ".join(f"'{name}'" for name in DAY_NAMES)
    return f"element_at(array({names}), {day_of_week})"


def month_index(year: str = "year", month: str = "month") -> str:
    """Return the number of months since year 0, so that months can be compared and subtracted."""
    return f"({year} * 12 + {month} - 1)"


def month_label(index: str) -> str:
    """Format a month index as ``YYYY-MM``, preserving nulls."""
    label = f"format_string('%04d-%02d', {index} div 12, {index} % 12 + 1)"
    return f"IF({index} IS NULL, NULL, {label})"
