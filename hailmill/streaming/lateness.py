"""Routing of late-arriving trips to a side table without dropping any."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from hailmill.functions import aliased_columns
from hailmill.functions.clock import PICKUP_MONTH, month_index
from hailmill.functions.numbers import exact_sum
from hailmill.operators.cleaning import clean_trips
from hailmill.operators.joins import LookupTable
from hailmill.operators.layouts import add_missing_columns, union_by_name
from hailmill.schema import CLEAN_SCHEMA, FARE_COLUMN, PARTITION_KEYS, PARTITION_SCHEMA
from hailmill.sources.scratch import cached
from hailmill.sources.tables import PartitionedTable
from hailmill.streaming.job import MicroBatch, StreamJob, aggregate_by

_FILE_REPORT_TYPES = {
    **PARTITION_SCHEMA,
    "trips": "bigint",
    "late_trips": "bigint",
    "late_revenue": "double",
    "progress": "timestamp_ntz",
}

# A pickup dated after its file's month is a bad timestamp and must not advance event time.
_IS_PLAUSIBLE_PICKUP = (
    f"{month_index('year(pickup_datetime)', PICKUP_MONTH)} <= {month_index()}"
)
_MAX_EVENT_TIME = f"max(IF({_IS_PLAUSIBLE_PICKUP}, pickup_datetime, NULL))"

_CUTOFF_COLUMNS = ("cutoff", "old_cutoff")
_IS_LATE = "coalesce(pickup_datetime < cutoff, false)"
_WAS_LATE = "coalesce(pickup_datetime < old_cutoff, false)"


@dataclass(kw_only=True)
class LateTrips(StreamJob):
    """Splits each monthly file at a cutoff: earlier files' max event time minus ``delay_hours``.

    Spark's watermark advances only between batches and is skewed by bad timestamps, so each file's
    max event time is stored instead. Files normally arrive in order. An out-of-order file advances
    the cutoffs of later months, and any trips that become late are appended to the side table.
    """

    delay_hours: int = 24

    name = "late-trips"

    @cached_property
    def accepted(self) -> PartitionedTable:
        """The clean trips that were on time when they arrived."""
        return self.log_table("accepted", CLEAN_SCHEMA, *PARTITION_KEYS)

    @cached_property
    def late(self) -> PartitionedTable:
        """The side table of clean trips picked up before their file's cutoff."""
        return self.log_table("late", CLEAN_SCHEMA, *PARTITION_KEYS)

    @cached_property
    def files(self) -> PartitionedTable:
        """Per-file trip counts, late revenue and max event time."""
        return self.table("files", _FILE_REPORT_TYPES, "year")

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return add_missing_columns(clean_trips(raw_df, self.rules), CLEAN_SCHEMA)

    def apply(self, batch: MicroBatch) -> None:
        batch_stats = batch.rows.groupBy(*PARTITION_KEYS).agg(
            *aliased_columns(trips="count(*)", progress=_MAX_EVENT_TIME)
        )
        with cached(self._files_after(batch_stats)) as file_stats:
            cutoffs = LookupTable(
                file_stats.select(*PARTITION_KEYS, *_CUTOFF_COLUMNS), PARTITION_KEYS
            )
            affected_months = (
                file_stats.filter("known AND NOT cutoff <=> old_cutoff")
                .select(*PARTITION_KEYS)
                .collect()
            )
            incoming_df = cutoffs.attach_to(batch.rows)
            recheck_df = cutoffs.attach_to(self.accepted.read(affected_months)).filter(
                f"NOT {_WAS_LATE}"
            )

            with cached(
                union_by_name([incoming_df, recheck_df])
                .filter(_IS_LATE)
                .drop(*_CUTOFF_COLUMNS)
            ) as late_df:
                batch.append_to(self.late, late_df)
                batch.append_to(
                    self.accepted,
                    incoming_df.filter(f"NOT {_IS_LATE}").drop(*_CUTOFF_COLUMNS),
                )
                late_stats = late_df.groupBy(*PARTITION_KEYS).agg(
                    *aliased_columns(
                        late_trips="count(*)", late_revenue=exact_sum(FARE_COLUMN)
                    )
                )
                incoming_stats = file_stats.filter("trips > 0").select(
                    *batch_stats.columns
                )
                updates_df = union_by_name([incoming_stats, late_stats]).fillna(0)
                batch.merge_into(
                    self.files,
                    updates_df,
                    aggregate_by(PARTITION_KEYS, progress="max(progress)"),
                )

    def result(self) -> DataFrame:
        """Return each file's cutoff, on-time and late trip counts, and late revenue."""
        return self.files.read().select(
            *PARTITION_KEYS,
            *aliased_columns(
                cutoff=self._cutoff("progress"), on_time_trips="trips - late_trips"
            ),
            "late_trips",
            "late_revenue",
        )

    def on_time_trips(self) -> DataFrame:
        """Return the clean trips that are not in the side table."""
        cutoffs = LookupTable(
            self.result().select(*PARTITION_KEYS, "cutoff"), PARTITION_KEYS
        )
        return (
            cutoffs.attach_to(self.accepted.read())
            .filter(f"NOT {_IS_LATE}")
            .drop("cutoff")
        )

    def _files_after(self, batch_stats: DataFrame) -> DataFrame:
        """Return the batch stats and the old and new cutoffs for every file seen so far."""
        existing_df = self.files.read().selectExpr(
            *PARTITION_KEYS, "progress AS old_progress", "true AS known"
        )
        return batch_stats.join(existing_df, list(PARTITION_KEYS), "full").select(
            "*",
            *aliased_columns(
                old_cutoff=self._cutoff("old_progress"),
                cutoff=self._cutoff("greatest(progress, old_progress)"),
            ),
        )

    def _cutoff(self, event_time_expr: str) -> str:
        window_spec = (
            "ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        return f"max({event_time_expr}) OVER ({window_spec}) - INTERVAL {self.delay_hours:d} HOURS"
