"""Running totals by hour, borough and operator, upserted into stored tables after each batch."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import window

from hailmill.functions import aliased_columns
from hailmill.functions.clock import PICKUP_DATE
from hailmill.functions.numbers import exact_sum
from hailmill.functions.text import OPERATOR
from hailmill.operators.cleaning import clean_trips
from hailmill.operators.metrics import hourly_patterns
from hailmill.operators.zones import with_pickup_borough
from hailmill.schema import FARE_COLUMN
from hailmill.shapes import HOURLY_ENTRY_SCHEMA
from hailmill.sources.tables import PartitionedTable
from hailmill.streaming.job import MicroBatch, StreamJob, aggregate_by, upsert_by

_SALES_TYPES = {"total_trips": "bigint", "total_revenue": "double"}
_SALES_AGGREGATIONS = {
    "total_trips": "count(*)",
    "total_revenue": exact_sum(FARE_COLUMN),
}


@dataclass(kw_only=True)
class StatefulTotals(StreamJob):
    """Base class for stateful aggregations whose state grows with the time range, not trip volume.

    Every batch runs one task per state partition, and each task reports on all partitions to the
    driver, so ``state_partitions`` overrides the session's shuffle partition count. Trips are
    pre-aggregated map-side. The partition count is fixed once a checkpoint is created.
    """

    state_partitions: int = 8

    output_mode = "update"

    def settings(self) -> dict[str, str]:
        return super().settings() | {
            "spark.sql.shuffle.partitions": str(self.state_partitions)
        }


class HourlyPatterns(StatefulTotals):
    """Computes the dashboard's hourly patterns. State holds exact sums in 24 rows per year."""

    name = "hourly-patterns"

    @cached_property
    def hours(self) -> PartitionedTable:
        """One row per year and hour."""
        return self.table("hours", {"year": "int", **HOURLY_ENTRY_SCHEMA}, "year")

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return hourly_patterns(clean_trips(raw_df, self.rules))

    def apply(self, batch: MicroBatch) -> None:
        batch.merge_into(self.hours, batch.rows, upsert_by(["year", "hour"]))

    def result(self) -> DataFrame:
        """Return the trip count, mean fare and mean distance for each year and hour."""
        return self.hours.read()


@dataclass(kw_only=True)
class BoroughDemand(StatefulTotals):
    """Aggregates demand by pickup borough and hourly tumbling window, with one state row each."""

    zones: DataFrame

    name = "borough-demand"

    @cached_property
    def windows(self) -> PartitionedTable:
        """One row per borough and hour, partitioned by window start year."""
        schema = {"borough": "string", "window_start": "timestamp_ntz", **_SALES_TYPES}
        return self.table("windows", {**schema, "window_year": "int"}, "window_year")

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return (
            with_pickup_borough(raw_df.filter(self.rules.is_clean), self.zones)
            .groupBy("borough", window("pickup_datetime", "1 hour"))
            .agg(*aliased_columns(**_SALES_AGGREGATIONS))
            .select(
                "*",
                *aliased_columns(
                    window_start="window.start", window_year="year(window.start)"
                ),
            )
            .drop("window")
        )

    def apply(self, batch: MicroBatch) -> None:
        batch.merge_into(
            self.windows, batch.rows, upsert_by(["borough", "window_start"])
        )

    def result(self) -> DataFrame:
        """Return the trip count and revenue for each borough and hour."""
        return self.windows.read().drop("window_year")


@dataclass(kw_only=True)
class SlidingRevenue(StreamJob):
    """Aggregates trips and revenue per operator over ``days``-day windows that slide daily.

    Each batch is pre-aggregated by date, so daily totals rather than individual trips are exploded
    into the overlapping windows. The output table is the only state.
    """

    days: int = 7

    name = "sliding-revenue"

    @cached_property
    def windows(self) -> PartitionedTable:
        """One row per operator and window, partitioned by window start year."""
        schema = {
            "operator": "string",
            "first_date": "date",
            "last_date": "date",
            **_SALES_TYPES,
        }
        return self.table("windows", {**schema, "window_year": "int"}, "window_year")

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.filter(self.rules.is_clean).select(
            *aliased_columns(operator=OPERATOR, pickup_date=PICKUP_DATE), FARE_COLUMN
        )

    def apply(self, batch: MicroBatch) -> None:
        offset_days = self.days - 1
        updates_df = (
            batch.rows.groupBy("operator", "pickup_date")
            .agg(*aliased_columns(**_SALES_AGGREGATIONS))
            .selectExpr(
                "*",
                f"explode(sequence(pickup_date - {offset_days}, pickup_date)) AS first_date",
            )
            .select(
                "*",
                *aliased_columns(
                    last_date=f"first_date + {offset_days}",
                    window_year="year(first_date)",
                ),
            )
            .drop("pickup_date")
        )
        window_keys = ["operator", "first_date", "last_date", "window_year"]
        batch.merge_into(self.windows, updates_df, aggregate_by(window_keys))

    def result(self) -> DataFrame:
        """Return the trip count and revenue for each operator and window."""
        return self.windows.read().drop("window_year")
