"""Parquet tables with Hive-style (``key=value``) partitioning and per-partition overwrites."""

import json
import re
from collections.abc import Iterable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from hailmill.functions.text import quoted
from hailmill.schema import ColumnTypes, find_common_type, cast_to_common_type, to_ddl
from hailmill.session import overridden
from hailmill.sources.frames import create_empty_df
from hailmill.sources.storage import Storage

Partition = tuple[int, ...]
"""Values of the partition columns, outermost first."""

_MAX_ROWS_PER_FILE = 20_000_000

# Roughly one million trips in Parquet format.
_MAX_PARTITION_BYTES = 32 * 1024 * 1024
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

# Covers more than a year of monthly partitions. Each writer buffers at most one compressed row group.
_MAX_CONCURRENT_WRITERS = 16
_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class PartitionedTable:
    """A table with a declared schema and integer partition columns. It reads as empty until written."""

    spark: SparkSession
    path: str
    types: ColumnTypes
    partition_by: tuple[str, ...]

    @cached_property
    def storage(self) -> Storage:
        """The file system backing the table."""
        return Storage(self.spark, self.path)

    def partitions(self) -> list[Partition]:
        """List the partitions that have a folder, including truncated ones, in ascending order."""
        pattern = "/".join(f"{name}=*" for name in self.partition_by)
        split_paths = (
            folder.split("/") for folder in self.storage.find(self.path, pattern)
        )
        return sorted(
            tuple(int(segment.split("=")[1]) for segment in segments)
            for segments in split_paths
        )

    def folder_of(self, partition: Partition) -> str:
        """Return the path of a partition's folder."""
        segments = (
            f"{name}={value}" for name, value in zip(self.partition_by, partition)
        )
        return "/".join([self.path, *segments])

    def data_files(self, partition: Partition) -> list[str]:
        """Return the sorted names of a partition's Parquet files."""
        return self.storage.find(self.folder_of(partition), "[!._]*")

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing any others.

        Partition prefixes are accepted: ``(2024,)`` selects every month of 2024.
        """
        return self._scan(self.types, partitions)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for ``df`` with this table's partitioning and per-file row limit."""
        writer = df.write.option("maxRecordsPerFile", _MAX_ROWS_PER_FILE)
        return writer.partitionBy(*self.partition_by)

    def replace(self, df: DataFrame, partitions: Iterable[Partition] = ()) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``partitions``.

        All other partitions are untouched, and nothing changes if computing ``df`` fails. Dynamic
        partition overwrite skips partitions that receive no rows. These are detected by checking
        whether their old files still exist, which avoids a second pass over ``df``.
        """
        old_files = {
            folder: self.storage.find_one(f"{folder}/[!._]*")
            for folder in map(self.folder_of, set(partitions))
        }
        with _limit_write_task_memory(df.sparkSession):
            writer = self.writer(df).mode("overwrite")
            writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)
        for folder, old_file in old_files.items():
            if old_file and self.storage.exists(old_file):
                empty_df = create_empty_df(self.spark, self.types).drop(
                    *self.partition_by
                )
                empty_df.write.parquet(folder, mode="overwrite")

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table. Unlike ``replace``, this is not idempotent."""
        with _limit_write_task_memory(df.sparkSession):
            self.writer(df).mode("append").parquet(self.path)

    def _scan(
        self, schema: ColumnTypes, partitions: Iterable[Partition] | None
    ) -> DataFrame:
        requested_paths = (
            [self.path] if partitions is None else map(self.folder_of, set(partitions))
        )
        existing_paths = sorted(filter(self.storage.exists, requested_paths))
        if not existing_paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        return reader.parquet(*existing_paths).selectExpr(*map(quoted, schema))


class SchemaEvolvingTable(PartitionedTable):
    """A partitioned table that also stores undeclared columns, tracking them in ``_columns.json``.

    When a load has a different type for such a column, the column is widened to a common type.
    Existing files are not rewritten: the new type is stored under a versioned column name, and reads
    coalesce the versions. Files therefore never have conflicting types, even for external readers.
    """

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the declared columns, then the extra columns, which are null for loads without them."""
        read_schema = dict(self.types)
        select_exprs = list(map(quoted, self.types))
        for name, type_history in self._extra_columns().items():
            versions = _versioned_column_types(name, type_history)
            cast_exprs = ", ".join(
                cast_to_common_type(*version, type_history[-1])
                for version in versions.items()
            )
            read_schema |= versions
            select_exprs.append(f"coalesce({cast_exprs}) AS {quoted(name)}")
        return self._scan(read_schema, partitions).selectExpr(*select_exprs)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for ``df``, recording schema changes before any data file is written."""
        known_columns = self._extra_columns()
        evolved_columns = dict(known_columns)
        select_exprs = list(map(quoted, self.types))
        for column, dtype in df.dtypes:
            if column not in self.types:
                type_history = known_columns.get(name := column.lower(), [])
                common_type = find_common_type([*type_history[-1:], dtype])
                evolved_columns[name] = (
                    type_history
                    if common_type in type_history
                    else [*type_history, common_type]
                )
                *_, latest_name = _versioned_column_types(name, evolved_columns[name])
                select_exprs.append(
                    f"{cast_to_common_type(column, dtype, common_type)} AS {quoted(latest_name)}"
                )
        if evolved_columns != known_columns:
            self.storage.replace_text(
                f"{self.path}/_columns.json", json.dumps(evolved_columns, indent=2)
            )
        return super().writer(df.selectExpr(*select_exprs))

    def _extra_columns(self) -> dict[str, list[str]]:
        """Return the type history of each undeclared column, with the current type last."""
        return json.loads(self.storage.read_text(f"{self.path}/_columns.json") or "{}")


def _limit_write_task_memory(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits the memory used by partitioned write tasks.

    By default, a task sorts all its uncompressed rows by partition, using several times its input
    size. Here it keeps one writer open per partition and only sorts the rows remaining once
    ``_MAX_CONCURRENT_WRITERS`` are open. Small input splits keep that fallback sort small too.
    An existing session writer limit is preserved, as is a smaller split size.
    """
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(_MAX_PARTITION_BYTES_KEY).lower()
    ).groups()
    split_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    overrides = (
        {_MAX_PARTITION_BYTES_KEY: str(_MAX_PARTITION_BYTES)}
        if split_bytes > _MAX_PARTITION_BYTES
        else {}
    )
    if int(spark.conf.get(_MAX_CONCURRENT_WRITERS_KEY)) <= 0:
        # Never restored: that would fail a write that another thread has just planned without a sort.
        spark.conf.set(_MAX_CONCURRENT_WRITERS_KEY, str(_MAX_CONCURRENT_WRITERS))
    return overridden(spark, overrides)


def _versioned_column_types(name: str, type_history: list[str]) -> ColumnTypes:
    return {
        f"{name}__v{index + 1}" if index else name: dtype
        for index, dtype in enumerate(type_history)
    }
