"""Processing periods (months and years) and their partition filters."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from hailmill.schema import PARTITION_KEYS

DEFAULT_DATASET = "fhvhv"
DEFAULT_YEARS = range(2021, 2026)


class Month(NamedTuple):
    """The year and month that identify a monthly file."""

    year: int
    month: int

    @classmethod
    def parse(cls, path: str) -> "Month":
        """Parse the month from a path that starts with ``YYYY/MM``."""
        return cls(int(path[:4]), int(path[5:7]))

    def __str__(self) -> str:
        return f"{self.year:04d}/{self.month:02d}"


def expand_years_to_months(years: Iterable[int]) -> list[Month]:
    """Return all twelve months of each year."""
    return [Month(year, month) for year in years for month in range(1, 13)]


def collect_distinct_months(trips: DataFrame) -> list[Month]:
    """Collect the distinct month partitions in ``trips``, in ascending order."""
    return sorted(
        Month(*row) for row in trips.select(*PARTITION_KEYS).distinct().collect()
    )


def month_predicate(months: Iterable[tuple[int, int]]) -> str:
    """Build a SQL predicate for the given month partitions, in a form that supports pushdown."""
    months_by_year: dict[int, list[str]] = {}
    for year, month in months:
        months_by_year.setdefault(year, []).append(f"{month:d}")
    predicates = [
        f"year = {year:d} AND month IN ({', '.join(months_by_year[year])})"
        for year in months_by_year
    ]
    return f"({' OR '.join(predicates) or 'false'})"


def year_predicate(years: Iterable[int]) -> str:
    """Build a SQL predicate for the given year partitions."""
    years_sql = ", ".join(f"{year:d}" for year in years)
    return f"year IN ({years_sql})" if years_sql else "false"
