"""Streaming validation into clean and rejected tables, with a running monthly quality score."""

from functools import cached_property

from pyspark.sql import DataFrame

from hailmill.functions import aliased_columns
from hailmill.operators.cleaning import clean_trips, rejected_trips
from hailmill.operators.layouts import add_missing_columns
from hailmill.operators.quality import QUALITY_SCORE_EXPRS, cleaning_funnel
from hailmill.schema import (
    CLEAN_SCHEMA,
    PARTITION_KEYS,
    PARTITION_SCHEMA,
    REJECTED_SCHEMA,
)
from hailmill.shapes import DATA_QUALITY_SCHEMA
from hailmill.sources.tables import PartitionedTable
from hailmill.streaming.job import MicroBatch, StreamJob, aggregate_by


class QualityMonitor(StreamJob):
    """Routes each incoming row to either the clean or the rejected table and counts it once.

    Batches are not cached because rereading their Parquet files is cheaper than building a cache.
    """

    name = "quality"

    @cached_property
    def clean(self) -> PartitionedTable:
        """The clean trips processed so far."""
        return self.log_table("clean", CLEAN_SCHEMA, *PARTITION_KEYS)

    @cached_property
    def rejected(self) -> PartitionedTable:
        """The rows rejected so far, with their rejection reasons."""
        return self.log_table("rejected", REJECTED_SCHEMA, *PARTITION_KEYS)

    @cached_property
    def scores(self) -> PartitionedTable:
        """Record counts and quality score per month."""
        return self.table("scores", {**PARTITION_SCHEMA, **DATA_QUALITY_SCHEMA}, "year")

    def apply(self, batch: MicroBatch) -> None:
        raw_df = batch.rows
        batch.append_to(
            self.clean,
            add_missing_columns(clean_trips(raw_df, self.rules), CLEAN_SCHEMA),
        )
        batch.append_to(
            self.rejected,
            add_missing_columns(rejected_trips(raw_df, self.rules), REJECTED_SCHEMA),
        )
        funnel = cleaning_funnel(raw_df, rules=self.rules)
        counts = funnel.select(*PARTITION_KEYS, "original_records", "clean_records")
        batch.merge_into(self.scores, counts, _update_quality_scores)

    def result(self) -> DataFrame:
        """Return each month's record counts and quality score."""
        return self.scores.read()


def _update_quality_scores(stored: DataFrame, counts: DataFrame) -> DataFrame:
    return aggregate_by(PARTITION_KEYS)(stored, counts).select(
        "*", *aliased_columns(**QUALITY_SCORE_EXPRS)
    )
