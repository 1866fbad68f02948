"""Clean monthly raw files, load them into the clean table and write quality reports."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hailmill.jobs.triage import publish_valid_files
from hailmill.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean_trips,
    rejected_trips,
)
from hailmill.operators.documents import build_quality_documents
from hailmill.operators.layouts import (
    conform_trip_schemas,
    add_missing_columns,
    union_with_type_widening,
)
from hailmill.operators.quality import quality_report
from hailmill.periods import (
    DEFAULT_YEARS,
    Month,
    collect_distinct_months,
    expand_years_to_months,
)
from hailmill.schema import (
    CLEAN_SCHEMA,
    PARTITION_KEYS,
    PARTITION_SCHEMA,
    REJECTED_SCHEMA,
)
from hailmill.sources.frames import create_literal_df
from hailmill.sources.lake import Lake
from hailmill.sources.raw_files import list_landed_months, list_part_files
from hailmill.sources.scratch import cached

log = logging.getLogger(__name__)

_STATUS_TYPES = {
    **PARTITION_SCHEMA,
    "status": "string",
    "failure": "string",
    "clean_records": "bigint",
    "quality_score": "double",
    "error": "string",
}


class MonthStatus(NamedTuple):
    """The cleaning result for one month.

    A ``status`` of ``success`` includes the published row count and quality score. ``failed``
    includes an ``error`` and its category in ``failure``: ``missing_file``, ``unreadable``,
    ``missing_column`` or, for values of the wrong type, ``job_error``. ``superseded`` means the month
    was skipped because a redelivery replaced its raw file, and includes that redelivery's metrics.
    """

    year: int
    month: int
    status: str
    failure: str | None = None
    clean_records: int | None = None
    quality_score: float | None = None
    error: str | None = None


@dataclass(frozen=True)
class CleaningRun:
    """The per-month statuses of a cleaning run, in chronological order."""

    statuses: list[MonthStatus]

    @property
    def succeeded(self) -> list[Month]:
        """The months that were published."""
        return [Month(s.year, s.month) for s in self.statuses if s.status == "success"]

    @property
    def failed(self) -> list[Month]:
        """The months that could not be published."""
        return [Month(s.year, s.month) for s in self.statuses if s.status == "failed"]

    @property
    def errors(self) -> dict[Month, str]:
        """Error messages by month, excluding months with a missing raw file."""
        failures = (s for s in self.statuses if s.failure not in (None, "missing_file"))
        return {Month(s.year, s.month): s.error for s in failures}

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the statuses as a DataFrame."""
        return create_literal_df(spark, self.statuses, _STATUS_TYPES)

    def __str__(self) -> str:
        summary = f"{len(self.succeeded)} months succeeded, {len(self.failed)} failed"
        if self.failed:
            summary += f": {', '.join(map(str, self.failed))}"
        superseded_count = sum(s.status == "superseded" for s in self.statuses)
        return (
            f"{summary}; {superseded_count} kept as redelivered"
            if superseded_count
            else summary
        )


def write_clean(trips_df: DataFrame, lake: Lake, months: Iterable[Month] = ()) -> None:
    """Overwrite the monthly partitions in ``trips_df`` and clear any others listed in ``months``.

    Rows are written without a shuffle. Missing columns are filled with nulls, and new columns
    are added to the table schema.
    """
    lake.clean_trips.replace(add_missing_columns(trips_df, CLEAN_SCHEMA), months)


def write_quality_report(report_df: DataFrame, lake: Lake) -> None:
    """Save each row of a quality report as its month's JSON document."""
    lake.quality_reports.write(build_quality_documents(report_df))


def quarantine_rejected_rows(
    raw_df: DataFrame, lake: Lake, rules: CleaningRules = DEFAULT_RULES
) -> None:
    """Overwrite the rejected rows for each month in ``raw_df``, clearing months that now have none."""
    months = collect_distinct_months(raw_df) if lake.rejected_trips.partitions() else []
    lake.rejected_trips.replace(
        add_missing_columns(rejected_trips(raw_df, rules), REJECTED_SCHEMA), months
    )


def clean_month(
    lake: Lake, year: int, month: int, rules: CleaningRules = DEFAULT_RULES
) -> MonthStatus:
    """Clean and publish one month's raw file."""
    return clean_months(lake, [Month(year, month)], rules).statuses[0]


def backfill(
    lake: Lake,
    years: Iterable[int] = DEFAULT_YEARS,
    rules: CleaningRules = DEFAULT_RULES,
) -> CleaningRun:
    """Clean and publish every month of ``years``."""
    return clean_months(lake, expand_years_to_months(years), rules)


def clean_months(
    lake: Lake,
    months: Iterable[Month],
    rules: CleaningRules = DEFAULT_RULES,
    keep_rejected: bool = False,
    force: bool = False,
) -> CleaningRun:
    """Clean the raw files for ``months`` and overwrite their trips and quality reports.

    The files may have different schemas. Nothing is published for a failed month. Redelivered
    months are skipped unless ``force`` is set, which rebuilds them from their raw files.
    """
    target_months = set(months)
    statuses = {} if force else find_superseded_months(lake, target_months)
    files_by_month = list_part_files(
        lake, target_months.intersection(list_landed_months(lake)) - statuses.keys()
    )
    for missing_month in target_months - statuses.keys() - files_by_month.keys():
        statuses[missing_month] = _failed_status(
            missing_month, "missing_file", f"no raw file for {missing_month}"
        )

    def publish(raw_dfs: list[DataFrame], batch: list[Month]) -> None:
        statuses.update(_publish(raw_dfs, batch, lake, rules))
        for month in batch:
            lake.source_files.write(month, dict.fromkeys(files_by_month[month]))
        if keep_rejected:
            quarantine_rejected_rows(conform_trip_schemas(*raw_dfs), lake, rules)

    part_names = {
        f"{month}.parquet": [file.name for file in files]
        for month, files in files_by_month.items()
    }
    input_files = {name: parts or [name] for name, parts in part_names.items()}
    for name, failure in publish_valid_files(lake, input_files, publish).items():
        statuses[Month.parse(name)] = _failed_status(Month.parse(name), *failure)
    run = CleaningRun(sorted(statuses.values()))
    log.info("cleaning: %s", run)
    return run


def find_superseded_months(
    lake: Lake, months: Iterable[Month]
) -> dict[Month, MonthStatus]:
    """Return a status for each of ``months`` whose raw file was superseded by a redelivery."""
    reports_df = lake.quality_reports.read(months).filter("delivered_at IS NOT NULL")
    metric_cols = ("data_quality.clean_records", "data_quality.quality_score_percent")
    return {
        Month(year, month): MonthStatus(
            year, month, "superseded", None, clean_records, score
        )
        for year, month, clean_records, score in reports_df.select(
            *PARTITION_KEYS, *metric_cols
        ).collect()
    }


def _publish(
    raw_dfs: list[DataFrame], months: Sequence[Month], lake: Lake, rules: CleaningRules
) -> dict[Month, MonthStatus]:
    """Write the trips before the quality reports, so a report implies its trips were published.

    The reports are computed first because they read few columns, so most bad files fail fast.
    """
    months_df = create_literal_df(lake.spark, months, PARTITION_SCHEMA)
    metrics_df = quality_report(conform_trip_schemas(*raw_dfs), rules=rules)
    with cached(
        months_df.join(metrics_df, list(PARTITION_KEYS), "full").fillna(0)
    ) as report_df:
        scores = report_df.select(
            *PARTITION_KEYS, "clean_records", "quality_score_percent"
        ).collect()
        for month in months:
            lake.source_files.void(month)
        write_clean(
            union_with_type_widening(clean_trips(raw_df, rules) for raw_df in raw_dfs),
            lake,
            months,
        )
        write_quality_report(report_df, lake)
    return {
        Month(year, month): MonthStatus(
            year, month, "success", None, clean_records, score
        )
        for year, month, clean_records, score in scores
    }


def _failed_status(month: Month, failure: str, error: str) -> MonthStatus:
    return MonthStatus(*month, "failed", failure, error=error)
