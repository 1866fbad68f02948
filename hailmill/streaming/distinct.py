"""Streaming trip deduplication, regardless of how often or how far apart duplicates arrive."""

from functools import cached_property

from pyspark.sql import DataFrame

from hailmill.functions import aliased_columns
from hailmill.functions.clock import PICKUP_DATE, PICKUP_MONTH, epoch_seconds
from hailmill.functions.numbers import exact_sum
from hailmill.operators.cleaning import clean_trips
from hailmill.operators.joins import LookupTable
from hailmill.operators.layouts import add_missing_columns, union_by_name
from hailmill.operators.ranking import get_top_k_per_group
from hailmill.operators.repeats import with_digest
from hailmill.schema import CLEAN_SCHEMA, FARE_COLUMN
from hailmill.sources.scratch import cached
from hailmill.sources.tables import PartitionedTable
from hailmill.streaming.job import BATCH_ID, MicroBatch, StreamJob

_DISTINCT_TRIP_TYPES = {
    **CLEAN_SCHEMA,
    "digest": "binary",
    "pickup_date": "date",
    "pickup_period": "int",
}

# The digest alone is a sufficient key, but time ordering improves compression and data skipping by date.
_DEDUP_KEY = ["pickup_datetime", "digest"]

# Pickup minutes are encoded as bitmaps of 64 minutes per bucket, so a year takes about 8,200 rows.
_PICKUP_MINUTE = f"({epoch_seconds('pickup_datetime')} div 60)"
_MINUTE_BUCKET = f"shiftright({_PICKUP_MINUTE}, 6)"
_MINUTE_BIT = f"shiftleft(1L, int({_PICKUP_MINUTE} & 63))"


class DistinctTrips(StreamJob):
    """Appends the clean trips whose digest is not already in the target table.

    Deduplicating against the table avoids unbounded streaming state. Duplicates share a pickup time,
    so each batch reads only the existing keys for its pickup dates and filters them to its pickup
    minutes. A single shuffle deduplicates the batch both against those keys and within itself.
    """

    name = "distinct-trips"

    @cached_property
    def trips(self) -> PartitionedTable:
        """The deduplicated clean trips, partitioned by pickup month (``YYYYMM``)."""
        return self.log_table("trips", _DISTINCT_TRIP_TYPES, "pickup_period")

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        period_expr = f"year(pickup_datetime) * 100 + {PICKUP_MONTH}"
        date_columns = aliased_columns(
            pickup_date=PICKUP_DATE, pickup_period=period_expr
        )
        return raw_df.filter(self.rules.is_clean).select("*", *date_columns)

    def apply(self, batch: MicroBatch) -> None:
        by_bucket = batch.rows.groupBy(
            "pickup_period", "pickup_date", *aliased_columns(span=_MINUTE_BUCKET)
        )
        with cached(
            by_bucket.agg(*aliased_columns(bits=f"bit_or({_MINUTE_BIT})"))
        ) as bitmaps_df:
            existing_keys_df = self.known_trips(bitmaps_df).filter(
                f"{BATCH_ID} != {batch.id}"
            )
            combined_df = union_by_name([with_digest(batch.rows), existing_keys_df])
            deduped_df = get_top_k_per_group(
                combined_df,
                _DEDUP_KEY,
                f"{BATCH_ID} NULLS LAST, year, month",
                1,
                "copy",
            )
            new_df = deduped_df.filter(f"{BATCH_ID} IS NULL").drop("copy", BATCH_ID)
            batch.append_to(
                self.trips,
                add_missing_columns(
                    clean_trips(new_df, self.rules), _DISTINCT_TRIP_TYPES
                ),
            )

    def known_trips(self, bitmaps_df: DataFrame) -> DataFrame:
        """Return the keys and batch IDs of stored trips whose pickup minute is set in ``bitmaps_df``.

        If the bitmaps do not fit in memory, other trips from the same dates are also included.
        """
        if not self.trips.storage.exists(self.trips.path):
            return self.trips.read([]).select(*_DEDUP_KEY, BATCH_ID)
        date_rows = (
            bitmaps_df.select("pickup_period", "pickup_date").distinct().collect()
        )
        dates_sql = ", ".join(f"DATE '{date}'" for _, date in date_rows) or "NULL"
        existing_df = self.trips.read((period,) for period, _ in date_rows).filter(
            f"pickup_date IN ({dates_sql})"
        )
        bitmap_lookup = LookupTable(
            bitmaps_df.groupBy("span").agg(*aliased_columns(bits="bit_or(bits)")),
            ["span"],
        )
        if bitmap_lookup.fits_in_memory:
            joined_df = bitmap_lookup.attach_to(
                existing_df.select("*", *aliased_columns(span=_MINUTE_BUCKET)), "inner"
            )
            existing_df = joined_df.filter(f"(bits & {_MINUTE_BIT}) != 0")
        return existing_df.select(*_DEDUP_KEY, BATCH_ID)

    def result(self) -> DataFrame:
        """Return the distinct trip count, total revenue and total miles per pickup date."""
        return (
            self.trips.read()
            .groupBy("pickup_date")
            .agg(
                *aliased_columns(
                    distinct_trips="count(*)",
                    total_revenue=exact_sum(FARE_COLUMN),
                    total_miles=exact_sum("trip_miles"),
                )
            )
        )
