"""Build the monthly and yearly analysis documents and their index from the clean table."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from hailmill.errors import summarise_error
from hailmill.jobs.isolation import run_isolating_failures
from hailmill.operators.documents import analysis_index, month_analysis, year_analysis
from hailmill.periods import DEFAULT_YEARS, Month
from hailmill.sources.lake import Lake

log = logging.getLogger(__name__)


def analyse_months(
    lake: Lake, months: Iterable[Month] | None = None
) -> dict[Month, str]:
    """Publish documents for ``months`` (default: all stored months) and return errors by month.

    Only these months are read and overwritten. If a month has no trips, its document is removed.
    """

    def publish(batch: Sequence[Month]) -> None:
        lake.month_documents.write(month_analysis(lake.scan_clean_months(batch)), batch)

    target_months = lake.clean_trips.partitions() if months is None else months
    errors = run_isolating_failures(
        sorted({Month(*month) for month in target_months}),
        publish,
        lambda month: f"{lake.dataset}/year={month.year}/month={month.month}/",
    )
    return {month: summarise_error(error) for month, error in errors.items()}


def analyse_years(lake: Lake, years: Iterable[int] | None = None) -> dict[int, str]:
    """Publish documents for ``years`` (default: all stored years) and return errors by year.

    Only these years are read and overwritten. If a year has no trips, its document is removed.
    """

    def publish(batch: Sequence[int]) -> None:
        documents_df = year_analysis(lake.scan_clean_years(batch))
        lake.year_documents.write(documents_df, [(year,) for year in batch])

    target_years = (
        (year for year, _ in lake.clean_trips.partitions()) if years is None else years
    )
    errors = run_isolating_failures(
        sorted(set(target_years)), publish, lambda year: f"{lake.dataset}/year={year}/"
    )
    return {year: summarise_error(error) for year, error in errors.items()}


def read_summaries(lake: Lake, years: Iterable[int]) -> DataFrame:
    """Read the summaries from the saved documents for ``years``."""
    return lake.year_documents.read((year,) for year in years).select("summary.*")


def publish_index(lake: Lake, years: Iterable[int] = DEFAULT_YEARS) -> None:
    """Rebuild the index from the saved documents for ``years``."""
    lake.index.write(analysis_index(read_summaries(lake, years)))


def analyse_all(lake: Lake, years: Sequence[int] = DEFAULT_YEARS) -> dict[int, str]:
    """Analyse ``years``, index the non-empty ones that succeeded and return errors by year."""
    errors = analyse_years(lake, years)
    publish_index(lake, [year for year in years if year not in errors])
    log.info(
        "analysis: %d years done, %d failed", len(years) - len(errors), len(errors)
    )
    return errors
