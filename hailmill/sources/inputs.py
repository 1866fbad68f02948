"""Readers for the input tables, each stored as a Parquet file or folder in one data directory.

Trip tables identify each row's monthly source file with ``file_year`` and ``file_month``. The
library renames these to ``year`` and ``month``.
"""

from pyspark.sql import DataFrame, SparkSession

from hailmill.schema import RAW_SCHEMA, to_ddl
from hailmill.sources.raw_files import stream_files
from hailmill.sources.storage import Storage

_FILE_PERIOD_SCHEMA = {"file_year": "int", "file_month": "int"}
_COLUMN_RENAMES = {"file_year": "year", "file_month": "month"}

# Trip tables in the older, current and newer schema versions.
LAYOUT_TABLES = ("early_trips", "raw_trips", "recent_trips")

# Tables not listed here have their schema inferred from their files.
TABLE_SCHEMAS = {
    "raw_trips": {**_FILE_PERIOD_SCHEMA, **RAW_SCHEMA},
    "redelivered_trips": {
        "delivered_at": "timestamp_ntz",
        **_FILE_PERIOD_SCHEMA,
        **RAW_SCHEMA,
    },
    "zones": {
        "location_id": "bigint",
        "borough": "string",
        "zone_name": "string",
        "service_zone": "string",
    },
    "landing_files": {
        "file_path": "string",
        "size_bytes": "bigint",
        "modified_at": "timestamp_ntz",
    },
    "download_attempts": {
        "dataset": "string",
        **_FILE_PERIOD_SCHEMA,
        "attempt_no": "int",
        "http_status": "int",
        "size_bytes": "bigint",
        "error_text": "string",
    },
}


def read_as_stored(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with the exact column names and types stored in its files."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table and apply the library's column names."""
    reader = (
        spark.read.schema(to_ddl(TABLE_SCHEMAS[table_name]))
        if table_name in TABLE_SCHEMAS
        else spark.read
    )
    return reader.parquet(f"{data_dir}/{table_name}.parquet").withColumnsRenamed(
        _COLUMN_RENAMES
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a file stream. Each micro-batch defaults to one file per core."""
    path = f"{data_dir}/{table_name}.parquet"
    if not Storage(spark, path).is_folder(path):
        # The streaming file source only accepts a single file if its path is a glob.
        path = f"{data_dir}/{{{table_name}.parquet}}"
    files_per_batch = files_per_batch or spark.sparkContext.defaultParallelism
    stream_df = stream_files(spark, path, TABLE_SCHEMAS[table_name], files_per_batch)
    return stream_df.withColumnsRenamed(_COLUMN_RENAMES)
