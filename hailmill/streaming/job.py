"""Base classes for streaming jobs, providing checkpointing and idempotent micro-batch writes."""

import secrets
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from threading import Lock
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hailmill.functions import aliased_columns
from hailmill.functions.numbers import exact_sum
from hailmill.operators.cleaning import DEFAULT_RULES, CleaningRules
from hailmill.schema import ColumnTypes, to_ddl
from hailmill.session import overridden
from hailmill.sources.lake import Lake
from hailmill.sources.scratch import cached
from hailmill.sources.tables import Partition, PartitionedTable

BATCH_ID = "batch_id"

_START_LOCK = Lock()

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]
"""Computes the new contents of partitions from their existing rows and a batch's updates."""


def upsert_by(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that upserts rows by ``keys``."""

    def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return existing_df.join(updates_df, list(keys), "left_anti").unionByName(
            updates_df
        )

    return merge


def aggregate_by(keys: Sequence[str], **agg_overrides: str) -> MergeFunction:
    """Return a merge function that aggregates by ``keys``, summing columns unless overridden."""

    def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        sum_exprs = {
            name: exact_sum(name) if dtype == "double" else f"sum({name})"
            for name, dtype in updates_df.dtypes
            if name not in keys
        }
        combined_df = existing_df.select(*updates_df.columns).unionByName(updates_df)
        return combined_df.groupBy(*keys).agg(
            *aliased_columns(**sum_exprs | agg_overrides)
        )

    return merge


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent append and merge operations.

    Spark replays a batch if the query stopped before committing it. Each table supports only one
    write per batch. ``id`` is stable across replays and differs between checkpoints.
    """

    rows: DataFrame
    id: int

    def append_to(
        self,
        table: PartitionedTable,
        df: DataFrame,
        stale_partitions: Iterable[Partition] = (),
    ) -> None:
        """Append ``df`` to a ``StreamJob.log_table`` exactly once and clear ``stale_partitions``.

        Rows are written directly to batch-specific partitions. A replay rewrites them only if the
        first attempt did not finish, since later steps may have changed the inputs of ``df``.
        """
        marker_path = f"{table.path}/_last_batch"
        if table.storage.read_text(marker_path) != str(self.id):
            table.replace(
                df.withColumn(BATCH_ID, lit(self.id).cast("bigint")), stale_partitions
            )
            table.storage.write_text(marker_path, str(self.id))

    def merge_into(
        self, table: PartitionedTable, updates_df: DataFrame, merge_fn: MergeFunction
    ) -> None:
        """Merge updates into an aggregate table exactly once, rewriting only affected partitions.

        The result is first staged with a completion marker. A replay that finds the marker reuses
        the staged result and finishes publishing it.
        """
        staging_path = f"{table.path}/_staged/latest"
        marker_path = f"{staging_path}/_complete-{self.id}"
        with cached(updates_df):
            # Must also run on replay: Spark commits streaming state only when the batch is consumed.
            affected_partitions = (
                updates_df.select(*table.partition_by).distinct().collect()
            )
            if not table.storage.exists(marker_path):
                merged_df = merge_fn(
                    table.read(affected_partitions), updates_df
                ).select(*table.types)
                writer = merged_df.hint("rebalance", *table.partition_by).write.mode(
                    "overwrite"
                )
                writer.parquet(staging_path)
                table.storage.write_empty_file(marker_path)
        # Writing modifies the config of the DataFrame's session, so use the stream's own session.
        table.replace(
            self.rows.sparkSession.read.schema(to_ddl(table.types)).parquet(
                staging_path
            )
        )


@dataclass
class StreamJob(ABC):
    """Base class for jobs that write micro-batches, usually of raw trips, to lake tables."""

    lake: Lake
    rules: CleaningRules = DEFAULT_RULES

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    @property
    def checkpoint(self) -> str:
        """Checkpoint location for the stream's progress and state."""
        return f"{self.lake.stream_folder(self.name)}/checkpoint"

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Unused columns are pruned from the scan."""
        return raw_df

    def settings(self) -> dict[str, str]:
        """Return the stream's config overrides, which let AQE coalesce cached plans' partitions."""
        return {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

    @abstractmethod
    def apply(self, batch: MicroBatch) -> None:
        """Write one micro-batch of the prepared stream. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's report as of the latest batch."""

    def follow(self, raw_df: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Process new rows at a fixed trigger interval until the returned query is stopped."""
        return self._start(raw_df, processingTime=every)

    def catch_up(self, raw_df: DataFrame) -> StreamingQuery:
        """Process all data that arrived since the last run and return the terminated query."""
        query = self._start(raw_df, availableNow=True)
        query.awaitTermination()
        return query

    def table(
        self, name: str, schema: ColumnTypes, *partition_by: str
    ) -> PartitionedTable:
        """Return a table stored in this job's directory."""
        path = f"{self.lake.stream_folder(self.name)}/{name}"
        return PartitionedTable(self.lake.spark, path, schema, partition_by)

    def log_table(
        self, name: str, schema: ColumnTypes, *partition_by: str
    ) -> PartitionedTable:
        """Return a job table for appends, with the batch ID as an extra partition column."""
        return self.table(name, {**schema, BATCH_ID: "bigint"}, *partition_by, BATCH_ID)

    def _start(self, raw_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query. Spark clones the session on start, so the overrides can be temporary."""
        writer = self._writer(raw_df).trigger(**trigger)
        with _START_LOCK, overridden(raw_df.sparkSession, self.settings()):
            return writer.start()

    def _writer(self, raw_df: DataFrame) -> DataStreamWriter:
        first_id = self._first_batch_id()
        return (
            self.prepare(raw_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(
                lambda batch_df, batch_id: self.apply(
                    MicroBatch(batch_df, first_id + batch_id)
                )
            )
        )

    def _first_batch_id(self) -> int:
        """Return this checkpoint's persisted ID offset, since new checkpoints restart at batch 0."""
        storage = self.lake.storage
        if not storage.find(self.checkpoint, "first-batch-*"):
            storage.write_empty_file(
                f"{self.checkpoint}/first-batch-{secrets.randbits(62)}"
            )
        return int(storage.find(self.checkpoint, "first-batch-*")[0].rpartition("-")[2])
