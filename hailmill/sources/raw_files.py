"""List, read and export the monthly raw files at ``raw-data/{dataset}/{year}/{MM}.parquet``."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hailmill.errors import SPARK_ERRORS, summarise_error
from hailmill.periods import Month
from hailmill.schema import (
    CONFORMED_SCHEMA,
    PARTITION_KEYS,
    RAW_SCHEMA,
    ColumnTypes,
    to_ddl,
)
from hailmill.sources.frames import create_empty_df
from hailmill.sources.lake import RAW_FOLDER, Lake
from hailmill.sources.provenance import RawFile

_MONTHLY_FILE_GLOB = "[0-9][0-9][0-9][0-9]/[0-9][0-9].parquet"
_PARQUET_TYPE_WIDENINGS = {("int", "bigint"), ("int", "double"), ("float", "double")}
_MAX_PARALLEL_INSPECTIONS = 16
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# A corrupt or missing file must fail its month, even if the session is configured to ignore it.
_STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}


class InspectionResult(NamedTuple):
    """A file's read schema (``layout``), or the ``error`` raised while reading its footers."""

    layout: ColumnTypes | None
    error: str | None


def list_landed_months(lake: Lake) -> list[Month]:
    """List the months that have a raw file, ignoring files that do not match the naming pattern."""
    return [
        Month.parse(path)
        for path in lake.storage.find(lake.raw_folder, _MONTHLY_FILE_GLOB)
    ]


def list_raw_files(lake: Lake) -> DataFrame:
    """List each monthly file's root-relative ``file_path`` and ``size_bytes``, reading only metadata."""
    if not list_landed_months(lake):
        return create_empty_df(
            lake.spark, {"file_path": "string", "size_bytes": "bigint"}
        )
    listing_df = lake.spark.read.load(
        f"{lake.raw_folder}/{_MONTHLY_FILE_GLOB}", "binaryFile"
    )
    path_expr = (
        f"format_string('{RAW_FOLDER}/{lake.dataset}/%04d/%02d.parquet', year, month)"
    )
    return (
        _with_period(listing_df, lake)
        .groupBy(*PARTITION_KEYS)
        .sum("length")
        .selectExpr(f"{path_expr} AS file_path", "`sum(length)` AS size_bytes")
    )


def list_part_files(lake: Lake, months: Iterable[Month]) -> dict[Month, list[RawFile]]:
    """List the file or part files for each of the given landed months, excluding empty files."""
    files_by_month = {month: [] for month in months}
    if files_by_month:
        listing_df = lake.spark.read.load(
            list(map(lake.raw_file, files_by_month)), "binaryFile"
        )
        for file in sorted(
            RawFile(*row) for row in _as_raw_files(listing_df, lake).collect()
        ):
            files_by_month[file.month].append(file)
    return files_by_month


def stream_part_files(lake: Lake, files_per_batch: int) -> DataFrame:
    """Stream the ``RawFile`` fields of each file or part file as it lands, reading only metadata."""
    reader = lake.spark.readStream.schema(_BINARY_FILE_SCHEMA).options(
        **_stream_options(files_per_batch)
    )
    return _as_raw_files(
        reader.load(f"{lake.raw_folder}/{_MONTHLY_FILE_GLOB}", "binaryFile"), lake
    )


def resolve_read_schema(file_schema: ColumnTypes) -> ColumnTypes:
    """Return the read schema for a file, applying the declared types where possible.

    A column keeps its stored type only if it is undeclared or Parquet cannot widen it on read,
    as with IDs stored as doubles. ``layouts.cast_known_columns`` casts the latter afterwards.
    """
    declared_types = {name: CONFORMED_SCHEMA.get(name.lower()) for name in file_schema}
    return {
        name: (
            declared_types[name]
            if (dtype, declared_types[name]) in _PARQUET_TYPE_WIDENINGS
            else dtype
        )
        for name, dtype in file_schema.items()
    }


def inspect_files(
    lake: Lake, part_files: Mapping[str, Sequence[str]]
) -> dict[str, InspectionResult]:
    """Resolve read schemas from Parquet footers. ``part_files`` maps each file or folder to its parts.

    Inputs whose first part files share a schema are inspected in one Spark job. Merging all schemas
    at once would hide a column missing from one input. A group is split only on a conflict or error.
    """

    def inspect_schema(*names: str) -> InspectionResult:
        try:
            reader = lake.spark.read.options(mergeSchema=True, **_STRICT_READ_OPTIONS)
            dtypes = reader.parquet(
                *(f"{lake.raw_folder}/{name}" for name in names)
            ).dtypes
        except SPARK_ERRORS as error:
            return InspectionResult(None, summarise_error(error))
        return InspectionResult(resolve_read_schema(dict(dtypes)), None)

    names_by_schema, results = defaultdict(list), {}
    for name, (first_part, *_) in part_files.items():
        if schema := lake.storage.parquet_schema(f"{lake.raw_folder}/{first_part}"):
            names_by_schema[schema].append(name)
    for (column_count, _), names in names_by_schema.items():
        group_result = inspect_schema(*names)
        if group_result.layout and len(group_result.layout) == column_count:
            results |= dict.fromkeys(names, group_result)
    with ThreadPoolExecutor(_MAX_PARALLEL_INSPECTIONS) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(lake.spark)(inspect_schema), name
            )
            for name in part_files.keys() - results.keys()
        }
        return results | {name: future.result() for name, future in futures.items()}


def scan_raw_files(
    lake: Lake, file_names: Iterable[str], schema: ColumnTypes
) -> DataFrame:
    """Read raw files that share a ``schema`` in a single scan."""
    reader = lake.spark.read.schema(to_ddl(schema)).options(**_STRICT_READ_OPTIONS)
    return _with_period(
        reader.parquet(*(f"{lake.raw_folder}/{name}" for name in file_names)), lake
    )


def scan_raw_months(
    lake: Lake, months: Iterable[Month], schema: ColumnTypes = RAW_SCHEMA
) -> DataFrame:
    """Read full months that share a ``schema``, which defaults to the current raw schema."""
    return scan_raw_files(lake, (f"{month}.parquet" for month in months), schema)


def stream_raw_files(
    lake: Lake, files_per_batch: int, schema: ColumnTypes = CONFORMED_SCHEMA
) -> DataFrame:
    """Stream rows from the monthly files as they land, oldest file first.

    Files may omit columns in ``schema`` or store them as narrower types.
    """
    path_glob = f"{lake.raw_folder}/{_MONTHLY_FILE_GLOB}"
    return _with_period(
        stream_files(lake.spark, path_glob, schema, files_per_batch), lake
    )


def stream_files(
    spark: SparkSession, path: str, schema: ColumnTypes, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a folder or glob, without skipping old, corrupt or missing files."""
    reader = spark.readStream.schema(to_ddl(schema)).options(
        **_stream_options(files_per_batch)
    )
    return reader.parquet(path)


def export_monthly_files(
    raw_df: DataFrame, lake: Lake, rows_per_part: int = 10**7
) -> list[Month]:
    """Seed a lake from a table of raw trips and return the months written.

    Rows are written in one pass without a shuffle, so each month becomes a folder of part files.
    Existing files are never overwritten.
    """
    with lake.storage.temporary_folder(f"{lake.root}/_incoming") as staging_dir:
        writer = raw_df.write.option("maxRecordsPerFile", rows_per_part).partitionBy(
            *PARTITION_KEYS
        )
        writer.parquet(staging_dir, mode="append")
        paths_by_month = {
            Month(
                *(int(segment.partition("=")[2]) for segment in path.split("/"))
            ): path
            for path in lake.storage.find(staging_dir, "year=*/month=*")
        }
        if conflicting_months := paths_by_month.keys() & set(list_landed_months(lake)):
            raise FileExistsError(lake.raw_file(min(conflicting_months)))
        for month, path in paths_by_month.items():
            lake.storage.move(f"{staging_dir}/{path}", lake.raw_file(month))
    return sorted(paths_by_month)


def _stream_options(files_per_batch: int) -> dict[str, object]:
    # A newly copied file can keep a years-old modification time, so maxFileAge must not exclude it.
    return {
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
        **_STRICT_READ_OPTIONS,
    }


def _relative_path_expr(path_column: str, lake: Lake) -> str:
    return f"substring_index({path_column}, '/{RAW_FOLDER}/{lake.dataset}/', -1)"


def _as_raw_files(listing_df: DataFrame, lake: Lake) -> DataFrame:
    relative_path = _relative_path_expr("path", lake)
    return listing_df.selectExpr(
        relative_path, "length", "unix_millis(modificationTime)"
    ).toDF(*RawFile._fields)


def _with_period(df: DataFrame, lake: Lake) -> DataFrame:
    relative_path = _relative_path_expr("_metadata.file_path", lake)
    return df.drop(*PARTITION_KEYS).selectExpr(
        f"int(substr({relative_path}, 1, 4)) AS year",
        f"int(substr({relative_path}, 6, 2)) AS month",
        "*",
    )
