"""Streaming ingestion of monthly raw files into the clean table."""

import logging
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hailmill.functions import aliased_columns
from hailmill.functions.clock import TRIP_SECONDS
from hailmill.functions.numbers import exact_sum
from hailmill.jobs.cleaning import find_superseded_months
from hailmill.jobs.triage import publish_valid_files
from hailmill.operators.cleaning import clean_trips
from hailmill.operators.layouts import add_missing_columns, union_with_type_widening
from hailmill.periods import Month
from hailmill.schema import CLEAN_SCHEMA, PARTITION_KEYS
from hailmill.sources.provenance import RawFile
from hailmill.sources.raw_files import (
    list_landed_months,
    list_part_files,
    stream_part_files,
)
from hailmill.streaming.job import MicroBatch, StreamJob

log = logging.getLogger(__name__)


class Ingest(StreamJob):
    """Ingests a stream of raw files with varying schemas into the table used by the batch jobs.

    Each month's manifest tracks files by path, size and timestamp, along with any error, so bad
    files do not fail the stream and processed files are not reopened. New part files are appended.
    A month is rebuilt from all its files if one has changed, or if an interrupted run left it
    without a manifest. Months superseded by a redelivery are skipped.
    """

    name = "ingest"

    def run(self, files_per_batch: int = 5) -> StreamingQuery:
        """Ingest all new raw files in the lake, ``files_per_batch`` at a time.

        The stream emits each path only once, so overwritten files are detected in a second pass.
        """
        query = self.catch_up(stream_part_files(self.lake, files_per_batch))
        for files in batched(self._replaced_files(), files_per_batch):
            self._take_in(files)
        return query

    def apply(self, batch: MicroBatch) -> None:
        self._take_in([RawFile(*row) for row in batch.rows.collect()])

    def failures(self) -> dict[str, str]:
        """Return the error for each file in the raw directory that failed ingestion."""
        return {
            file.name: error
            for month, files in list_part_files(
                self.lake, list_landed_months(self.lake)
            ).items()
            for file, error in self.lake.source_files.read(month).items()
            if error and file in files
        }

    def result(self) -> DataFrame:
        """Return control totals for each month in the clean table."""
        return (
            self.lake.clean_trips.read()
            .groupBy(*PARTITION_KEYS)
            .agg(
                *aliased_columns(
                    clean_records="count(*)",
                    total_amount=exact_sum("total_amount"),
                    total_minutes=f"sum({TRIP_SECONDS}) / 60",
                    shared_trips="count_if(shared_request_flag)",
                )
            )
        )

    def _replaced_files(self) -> list[RawFile]:
        """Return untracked files, invalidating any manifest that lists a missing published file."""
        manifests, pending = self.lake.source_files, []
        part_files = list_part_files(self.lake, list_landed_months(self.lake))
        for month in sorted(
            part_files.keys() - find_superseded_months(self.lake, part_files).keys()
        ):
            manifest, current_files = manifests.read(month), set(part_files[month])
            if any(
                file not in current_files
                for file, error in manifest.items()
                if not error
            ):
                manifests.void(month)
                manifest = {}
            pending += [file for file in part_files[month] if file not in manifest]
        return pending

    def _take_in(self, files: Sequence[RawFile]) -> None:
        months = {file.month for file in files}
        existing_months = set(self.lake.clean_trips.partitions())
        to_append = []
        to_overwrite = []
        for month in months - find_superseded_months(self.lake, months).keys():
            manifest = self.lake.source_files.read(month)
            new_files = [
                file for file in files if file.month == month and file not in manifest
            ]
            published_names = {
                file.name for file, error in manifest.items() if not error
            }
            if published_names and published_names.isdisjoint(
                file.name for file in new_files
            ):
                to_append += new_files
            elif new_files:
                to_overwrite += (
                    list_part_files(self.lake, [month])[month]
                    if month in existing_months
                    else new_files
                )
        self._publish(to_append, replace=False)
        self._publish(to_overwrite, replace=True)

    def _publish(self, files: Sequence[RawFile], replace: bool) -> None:
        def write_clean_trips(raw_dfs: list[DataFrame], months: list[Month]) -> None:
            trips = add_missing_columns(
                union_with_type_widening(
                    clean_trips(raw_df, self.rules) for raw_df in raw_dfs
                ),
                CLEAN_SCHEMA,
            )
            if replace:
                self.lake.clean_trips.replace(trips, months)
            else:
                self.lake.clean_trips.append(trips)

        file_groups = {file.name: [file.name] for file in files}
        manifests = {}
        for month in {file.month for file in files}:
            manifests[month] = {
                file: error
                for file, error in self.lake.source_files.read(month).items()
                if file.name not in file_groups and (error or not replace)
            }
            self.lake.source_files.void(month)
        failures = publish_valid_files(self.lake, file_groups, write_clean_trips)
        for name, failure in failures.items():
            log.warning("%s was not taken in: %s", name, failure.error)
        for file in files:
            manifests[file.month][file] = (
                failures[file.name].error if file.name in failures else None
            )
        for month, manifest in manifests.items():
            self.lake.source_files.write(month, manifest)
