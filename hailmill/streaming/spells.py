"""Sessionization of trips into busy periods per zone, regardless of arrival order."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from hailmill.functions import aliased_columns
from hailmill.operators.spells import (
    SESSION_SCHEMA,
    merge_sessions,
    to_single_pickup_sessions,
)
from hailmill.schema import FARE_COLUMN
from hailmill.sources.tables import PartitionedTable
from hailmill.streaming.job import MicroBatch, StreamJob


@dataclass(kw_only=True)
class BusySpells(StreamJob):
    """Appends each batch's sessions and merges them on read.

    A batch never reads or rewrites existing data, so its cost does not grow with the history.
    Sessions of any size are kept, since a late trip can extend one session or merge two.
    """

    gap_minutes: int = 15
    min_trips: int = 3

    name = "busy-spells"

    @cached_property
    def spells(self) -> PartitionedTable:
        """Per-batch sessions, partitioned by start year."""
        return self.log_table(
            "spells", {**SESSION_SCHEMA, "spell_year": "int"}, "spell_year"
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.filter(self.rules.is_clean).select(
            "pulocationid", "pickup_datetime", FARE_COLUMN
        )

    def apply(self, batch: MicroBatch) -> None:
        sessions = merge_sessions(
            to_single_pickup_sessions(batch.rows), self.gap_minutes
        )
        batch.append_to(
            self.spells,
            sessions.select("*", *aliased_columns(spell_year="year(first_pickup)")),
        )

    def result(self) -> DataFrame:
        """Return sessions with at least ``min_trips`` trips, including those still open."""
        merged_sessions = merge_sessions(self.spells.read(), self.gap_minutes)
        return merged_sessions.filter(f"total_trips >= {self.min_trips:d}")
