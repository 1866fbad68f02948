"""Redelivery handling that keeps the latest version of each month, regardless of arrival order."""

from functools import cached_property

from pyspark.sql import DataFrame

from hailmill.functions import aliased_columns
from hailmill.functions.numbers import exact_sum
from hailmill.operators.cleaning import clean_trips
from hailmill.operators.deliveries import (
    DELIVERY_TYPES,
    Versions,
    find_newer_versions,
    get_latest_versions,
    filter_by_versions,
)
from hailmill.operators.layouts import add_missing_columns
from hailmill.schema import CLEAN_SCHEMA, FARE_COLUMN, PARTITION_KEYS
from hailmill.sources.frames import create_literal_df
from hailmill.sources.tables import PartitionedTable
from hailmill.streaming.job import MicroBatch, StreamJob, upsert_by


class Redeliveries(StreamJob):
    """Processes a stream of raw trips versioned by ``delivered_at``.

    For each month in a batch, a newer version overwrites the existing data, additional rows of the
    current version are appended, and older versions are ignored.
    """

    name = "redeliveries"

    @cached_property
    def trips(self) -> PartitionedTable:
        """The clean trips from each month's latest version."""
        return self.log_table("trips", CLEAN_SCHEMA, *PARTITION_KEYS)

    @cached_property
    def versions(self) -> PartitionedTable:
        """Each month's latest version and the batch in which it first appeared."""
        return self.table(
            "versions", {**DELIVERY_TYPES, "since_batch": "bigint"}, "year"
        )

    def apply(self, batch: MicroBatch) -> None:
        incoming_versions = get_latest_versions(batch.rows)
        newer_versions = find_newer_versions(
            incoming_versions, get_latest_versions(self.versions.read())
        )
        records = [
            (*month, version, batch.id) for month, version in newer_versions.items()
        ]
        updates_df = create_literal_df(self.lake.spark, records, self.versions.types)
        batch.merge_into(self.versions, updates_df, upsert_by(PARTITION_KEYS))

        # Use the stored batch ID so that a replay makes the same overwrite-or-append decision.
        to_overwrite, to_append = {}, {}
        for year, month, version, since_batch in self.versions.read().collect():
            if ((year, month), version) in incoming_versions.items():
                (to_overwrite if since_batch == batch.id else to_append)[
                    year, month
                ] = version
        if to_overwrite or to_append:
            stale_partitions = [
                partition
                for partition in self.trips.partitions()
                if partition[:2] in to_overwrite
            ]
            batch.append_to(
                self.trips,
                self._clean(batch.rows, to_overwrite | to_append),
                stale_partitions,
            )

    def result(self) -> DataFrame:
        """Return the version, trip count, revenue and tips for each month with clean trips."""
        aggregations = {
            "total_trips": "count(*)",
            "total_revenue": exact_sum(FARE_COLUMN),
            "total_tips": exact_sum("tips"),
        }
        monthly_totals = (
            self.trips.read()
            .groupBy(*PARTITION_KEYS)
            .agg(*aliased_columns(**aggregations))
        )
        return monthly_totals.join(self.versions.read(), list(PARTITION_KEYS)).select(
            *DELIVERY_TYPES, *aggregations
        )

    def _clean(self, deliveries: DataFrame, versions: Versions) -> DataFrame:
        raw_df = filter_by_versions(deliveries, versions).drop("delivered_at")
        return add_missing_columns(clean_trips(raw_df, self.rules), CLEAN_SCHEMA)
