"""Compact the small files that incremental loads leave in the clean table's monthly partitions.

All fragmented partitions are written to a staging directory in one job and their row counts are
validated. Each is then swapped in with two directory renames. The old files are kept in the lake's
compaction directory. A marker file records the swap in progress so the next run can roll it back.
"""

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from hailmill.periods import Month
from hailmill.schema import PARTITION_KEYS, PARTITION_SCHEMA
from hailmill.sources.frames import create_literal_df
from hailmill.sources.lake import Lake
from hailmill.sources.tables import PartitionedTable

TRIPS_PER_FILE = 1_000_000

_OUTCOME_TYPES = {
    **PARTITION_SCHEMA,
    "files_before": "int",
    "files_after": "int",
    "rewritten": "boolean",
}


class CompactionResult(NamedTuple):
    """The compaction result for one monthly partition."""

    year: int
    month: int
    files_before: int
    files_after: int
    rewritten: bool


def compact(lake: Lake, trips_per_file: int = TRIPS_PER_FILE) -> list[CompactionResult]:
    """Compact each month into the fewest files needed and return a result per non-empty month.

    Already compact months are skipped. If interrupted, rerun this before any other writer.
    """
    if trips_per_file < 1:
        raise ValueError("a file must hold at least one trip")
    _finalise_swap(lake)
    table = lake.clean_trips
    files_before = {month: table.data_files(month) for month in table.partitions()}
    trip_counts = _count_trips_by_month(table)
    fragmented = [
        m
        for m in trip_counts
        if len(files_before[m]) > -(-trip_counts[m] // trips_per_file)
    ]
    if fragmented:
        with lake.storage.temporary_folder(lake.compaction_folder) as staging_dir:
            _rewrite(table, fragmented, trips_per_file, staging_dir)
            staging_table = PartitionedTable(
                lake.spark, staging_dir, table.types, PARTITION_KEYS
            )
            if _count_trips_by_month(staging_table) != {
                month: trip_counts[month] for month in fragmented
            }:
                raise RuntimeError(
                    "the rewritten months differ in size; nothing was replaced"
                )
            for month in fragmented:
                if table.data_files(month) != files_before[month]:
                    raise RuntimeError(
                        f"{month} was written to meanwhile and was not replaced"
                    )
                _swap_partition(lake, staging_table, month)
    return [
        CompactionResult(
            *month,
            len(files_before[month]),
            len(table.data_files(month)),
            month in fragmented,
        )
        for month in trip_counts
    ]


def results_to_dataframe(
    spark: SparkSession, outcomes: Sequence[CompactionResult]
) -> DataFrame:
    """Return the compaction results as a DataFrame."""
    return create_literal_df(spark, outcomes, _OUTCOME_TYPES)


def _count_trips_by_month(table: PartitionedTable) -> dict[Month, int]:
    counts = table.read().groupBy(*PARTITION_KEYS).count().collect()
    return {
        Month(year, month): trip_count for year, month, trip_count in sorted(counts)
    }


def _rewrite(
    table: PartitionedTable, months: Sequence[Month], per_file: int, target: str
) -> None:
    """Copy ``months`` to ``target`` with all stored columns, in files of ``per_file`` rows.

    Only the last file of a month may be smaller. A row's position is its index in its source file
    plus the row counts of the preceding files. A large month is therefore spread over as many
    tasks as it has output files, and the partitioning is deterministic across retries.
    """
    reader = table.spark.read.options(basePath=table.path, mergeSchema=True)
    source_df = reader.parquet(*map(table.folder_of, months))
    metadata = source_df.metadataColumn("_metadata")
    indexed_df = source_df.select(
        *PARTITION_KEYS,
        metadata.file_name.alias("file"),
        metadata.row_index.alias("place"),
        struct("*").dropFields(*PARTITION_KEYS).alias("trip"),
    )
    offset_expr = (
        "sum(count) OVER (PARTITION BY year, month ORDER BY file) - count AS earlier"
    )
    offsets_df = (
        indexed_df.groupBy(*PARTITION_KEYS, "file")
        .count()
        .selectExpr(*PARTITION_KEYS, "file", offset_expr)
    )
    (
        indexed_df.join(offsets_df, [*PARTITION_KEYS, "file"])
        .selectExpr(*PARTITION_KEYS, "trip", "earlier + place AS position")
        .repartition(*PARTITION_KEYS, expr(f"position DIV {per_file}"))
        .sortWithinPartitions(*PARTITION_KEYS, "position")
        .select(*PARTITION_KEYS, "trip.*")
        .write.option("maxRecordsPerFile", per_file)
        .parquet(target, mode="append", partitionBy=list(PARTITION_KEYS))
    )


def _swap_marker_path(lake: Lake) -> str:
    return f"{lake.compaction_folder}/_swap"


def _swap_partition(lake: Lake, staging_table: PartitionedTable, month: Month) -> None:
    backup_subdir = f"{month}/{uuid.uuid4().hex}"
    partition_dir = lake.clean_trips.folder_of(month)
    lake.storage.replace_text(
        _swap_marker_path(lake), json.dumps([month, backup_subdir])
    )
    try:
        lake.storage.move(partition_dir, f"{lake.compaction_folder}/{backup_subdir}")
        lake.storage.move(staging_table.folder_of(month), partition_dir)
    finally:
        _finalise_swap(lake)


def _finalise_swap(lake: Lake) -> None:
    """Restore the backup if the last swap left its partition missing, then clear the swap marker."""
    if marker := lake.storage.read_text(_swap_marker_path(lake)):
        month, backup_subdir = json.loads(marker)
        partition_dir = lake.clean_trips.folder_of(month)
        if not lake.storage.exists(partition_dir):
            lake.storage.move(
                f"{lake.compaction_folder}/{backup_subdir}", partition_dir
            )
        lake.storage.write_empty_file(_swap_marker_path(lake))
