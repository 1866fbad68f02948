"""Synthetic trips, files and tables for the tests, including deliberately invalid ones."""

import itertools
import math
import os
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from hailmill.operators.cleaning import clean_trips
from hailmill.periods import Month
from hailmill.schema import (
    CHARGE_COLUMNS,
    FARE_COLUMN,
    PARTITION_SCHEMA,
    FLAG_COLUMNS,
    RAW_SCHEMA,
    ROUTE_KEYS,
    ColumnTypes,
    to_ddl,
)
from hailmill.sources.inputs import TABLE_SCHEMAS
from hailmill.sources.lake import Lake

NAN = math.nan

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "void": pa.null(),
}
_landing_times = itertools.count(1_700_000_000, 60)


def omit_columns(schema: ColumnTypes, *names: str) -> dict[str, str]:
    """Return a copy of the schema without the named columns."""
    return {name: dtype for name, dtype in schema.items() if name not in names}


TRIP_TYPES = {**PARTITION_SCHEMA, **RAW_SCHEMA}
DELIVERED_TYPES = {**TRIP_TYPES, "delivered_at": "timestamp_ntz"}
EARLY_SCHEMA = {
    **omit_columns(RAW_SCHEMA, "bcf", "tips", "driver_pay", "access_a_ride_flag"),
    **dict.fromkeys(ROUTE_KEYS, "double"),
    "airport_fee": "int",
}
RECENT_SCHEMA = {
    **omit_columns(
        dict(reversed(RAW_SCHEMA.items())), "shared_request_flag", "shared_match_flag"
    ),
    **dict.fromkeys((*ROUTE_KEYS, "trip_time"), "int"),
    "cbd_congestion_fee": "double",
}
TABLE_TYPES = {
    **TABLE_SCHEMAS,
    "early_trips": {"file_year": "int", "file_month": "int", **EARLY_SCHEMA},
    "recent_trips": {"file_year": "int", "file_month": "int", **RECENT_SCHEMA},
}


def at(timestamp: str | datetime) -> datetime:
    """Parse an ISO wall-clock timestamp, passing datetimes through unchanged."""
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def trip(
    pickup="2024-01-07 08:00", minutes=30.0, route=(1, 2), fare=20.0, **changes
) -> dict:
    """Build a trip partitioned by pickup month, by default a valid five-mile Sunday morning trip."""
    pickup_time = at(pickup)
    return {
        "year": pickup_time.year,
        "month": pickup_time.month,
        "hvfhs_license_num": "LX1",
        "dispatching_base_num": "B1",
        "originating_base_num": "B1",
        "request_datetime": pickup_time - timedelta(minutes=5),
        "on_scene_datetime": pickup_time - timedelta(minutes=1),
        "pickup_datetime": pickup_time,
        "dropoff_datetime": pickup_time + timedelta(minutes=minutes),
        **dict(zip(ROUTE_KEYS, route)),
        "trip_miles": 5.0,
        "trip_time": int(minutes * 60),
        FARE_COLUMN: fare,
        **dict(zip(CHARGE_COLUMNS, (1.0, 0.5, 2.0, 2.75, 0.0, 3.0, 15.0))),
        **dict.fromkeys(FLAG_COLUMNS, "N"),
        **changes,
    }


def make_boundary_trips() -> list[dict]:
    """Return 17 trips covering the boundaries of every cleaning rule, of which 7 are valid."""
    return [
        trip(),
        trip(pickup_datetime=None),
        trip(dolocationid=None),
        trip(minutes=0),
        trip(minutes=-1),
        *(trip(trip_miles=miles) for miles in (0.0, 500.0, None, NAN)),
        *(trip(fare=fare) for fare in (-0.01, 1000.0, 0.0)),
        trip(**dict.fromkeys(CHARGE_COLUMNS)),
        trip(shared_request_flag="Y", wav_request_flag="y", wav_match_flag=None),
        trip(tips=-1.0),
        trip("2024-01-07 08:00:00.9", dropoff_datetime=at("2024-01-07 08:00:01.1")),
        trip(),
    ]


def make_arrow_table(rows: Iterable[dict], schema: ColumnTypes) -> pa.Table:
    """Build an Arrow table from the rows, keeping only the columns in ``schema``."""
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )
    records = [
        {"file_year": row.get("year"), "file_month": row.get("month"), **row}
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: ColumnTypes = TRIP_TYPES
) -> DataFrame:
    """Build a DataFrame from the rows, using the raw trip schema by default."""
    return spark.createDataFrame(make_arrow_table(rows, schema), to_ddl(schema))


def make_clean_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from raw trips and apply the cleaning rules."""
    return clean_trips(make_df(spark, rows))


def write_parquet_file(path: Path, rows: Iterable[dict], schema: ColumnTypes) -> Path:
    """Write a Parquet file atomically, with a modification time that increases on each call."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(make_arrow_table(rows, schema), temp_path)
    os.utime(temp_path, (mtime := next(_landing_times), mtime))
    return temp_path.replace(path)


def land(
    lake: Lake,
    year: int,
    month: int,
    rows: list[dict],
    schema: ColumnTypes = RAW_SCHEMA,
) -> Path:
    """Write a monthly raw file to the lake."""
    return write_parquet_file(Path(lake.raw_file(Month(year, month))), rows, schema)


def corrupt_data_pages(path: Path) -> None:
    """Overwrite a Parquet file's data pages with invalid bytes, leaving its footer readable."""
    content = path.read_bytes()
    footer_size = int.from_bytes(content[-8:-4], "little") + 8
    path.write_bytes(
        content[:4]
        + b"\xff" * (len(content) - footer_size - 4)
        + content[-footer_size:]
    )


def run_with_injected_failure(job, stream, target, method_name, after_calls=1):
    """Run the job, injecting a failure once ``method_name`` has returned ``after_calls`` times."""
    original, calls = getattr(target, method_name), []

    def call_then_fail(*args):
        calls.append(original(*args))
        if len(calls) == after_calls:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target, method_name, call_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job.catch_up(stream)


def write_tables(directory: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all input tables and return the directory. Tables not provided are written empty."""
    for name, schema in TABLE_TYPES.items():
        write_parquet_file(directory / f"{name}.parquet", tables.get(name, []), schema)
    return str(directory)


def data_files(directory: str | Path) -> set[tuple[Path, int]]:
    """Return ``(path, mtime_ns)`` for each published data file and document under a directory."""
    paths = filter(
        Path.is_file,
        [*Path(directory).rglob("part-*"), *Path(directory).rglob("*.json")],
    )
    return {
        (path, path.stat().st_mtime_ns) for path in paths if "_staged" not in path.parts
    }


def make_edge_case_trips(
    count: int, partitions: list[tuple[int, int]], seed: int
) -> list[dict]:
    """Generate trips around calendar and DST boundaries, with ties, duplicates and dirty values."""
    rng = random.Random(seed)
    boundary_times = [
        "2023-12-31 23:30",
        "2024-01-31 23:40",
        "2024-02-29 12:00",
        "2024-03-10 01:45",
        "2024-11-03 00:50",
        "2025-01-01 00:00",
    ]
    edge_values = {
        "hvfhs_license_num": [None, "", " lx1 ", "LX2", "\tLX2"],
        "dispatching_base_num": [None, " ", "b1", "código 'x'\n"],
        "request_datetime": [None, at("2030-01-01")],
        "pickup_datetime": [None],
        "dropoff_datetime": [None, at("2001-01-01")],
        "pulocationid": [None, 0, 999],
        "dolocationid": [None, -1, 999],
        "trip_miles": [None, NAN, 0.0, 0.001, 499.999, 500.0, math.inf, 1.23456],
        "trip_time": [None, -60, 2**31 - 1],
        FARE_COLUMN: [None, NAN, -0.01, 0.0, 999.99, 1000.0, 2.675],
        **dict.fromkeys(CHARGE_COLUMNS, [None, NAN, -6.15, 0.0]),
        **dict.fromkeys(FLAG_COLUMNS, [None, "", "Y", "Y", "y", "Y ", "Ｙ"]),
    }
    rows = []
    for _ in range(count):
        outlier_time = rng.choice(["1969-12-31 23:30", "2041-06-01 10:00"])
        pickup_time = at(
            outlier_time if rng.random() < 0.04 else rng.choice(boundary_times)
        )
        pickup_time += timedelta(
            minutes=5 * rng.randrange(24), microseconds=rng.choice([0, 0, 1, 9e5])
        )
        row = trip(
            pickup_time,
            minutes=rng.choice([0.001, 5, 10, 10, 15, 30, 60, 361, 3000]),
            route=(rng.choice([1, 1, 1, 2, 3, 4]), rng.randrange(1, 6)),
            fare=rng.choice([10.0, 10.25, rng.randrange(9000) / 100]),
            trip_miles=rng.choice([1.0, 2.0, 20.0, rng.randrange(1, 30000) / 1000]),
            **dict(zip(PARTITION_SCHEMA, rng.choice(partitions))),
        )
        row |= {
            name: rng.choice(edge_values[name])
            for name in rng.sample(sorted(edge_values), 2)
        }
        rows.append(row)
        while rng.random() < 0.15:
            rows.append(row | dict(zip(PARTITION_SCHEMA, rng.choice(partitions))))
    rng.shuffle(rows)
    return rows


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate a small set of edge-case rows for every input table."""
    raw_trips = [
        *make_edge_case_trips(
            600, [(2023, 12), (2024, 1), (2024, 3), (2025, 1), (2026, 2)], seed=1
        ),
        *make_boundary_trips(),
        trip("2021-05-01", dolocationid=None),
        trip("2022-02-01"),
    ]
    january_trips = [
        row for row in raw_trips if (row["year"], row["month"]) == (2024, 1)
    ]
    deliveries = {
        "2026-03-08 02:30:00.000001": january_trips[10:]
        + make_edge_case_trips(20, [(2024, 1)], seed=2),
        "2026-03-08 02:30:00": [
            *january_trips[:-10],
            trip("2022-02-01", fare=-1.0),
            trip("2020-06-01"),
        ],
    }
    early_trips = make_edge_case_trips(60, [(2020, 3), (2020, 9), (2020, 10)], seed=3)
    early_trips += [trip("2020-10-01", route=(NAN, 1.0))]
    zones = [
        (1, "North", "Field", "Airport"),
        (2, "North", "Field", "Core"),
        (3, "Südend ", None, "airport"),
        (4, None, "Edge", None),
        (7, "Unknown", "Unvisited", "Airport"),
    ]
    file_sizes = {
        "2021/01": 1_000_000,
        "2021/02": 999_999,
        "2021/3": 10**9,
        "2024/01": 0,
    }
    attempts = [
        *[
            (2, 1, 503, None),
            (2, 2, 200, 999_999),
            (2, 3, 200, 10**6),
            (2, 3, 200, 10**6),
        ],
        *[(3, 1, 404, None), (3, 2, 200, 10**6)],
        *[(4, 2, 404, None), (4, 2, 200, 10**6)],
        *[
            (5, 0, 404, None),
            (5, 1, None, 10**6),
            (5, 2, 200, None),
            (5, 4, 200, 10**6),
        ],
        (1, 1, 404, None),
    ]
    return {
        "raw_trips": raw_trips,
        "redelivered_trips": [
            row | {"delivered_at": at(timestamp)}
            for timestamp, rows in deliveries.items()
            for row in rows
        ],
        "early_trips": [row | {"airport_fee": None} for row in early_trips],
        "recent_trips": [
            row | {"cbd_congestion_fee": row["tolls"]}
            for row in make_edge_case_trips(60, [(2026, 1), (2026, 2)], seed=4)
        ],
        "zones": [dict(zip(TABLE_TYPES["zones"], zone)) for zone in zones],
        "landing_files": [
            {"file_path": f"raw-data/fhvhv/{name}.parquet", "size_bytes": size}
            for name, size in file_sizes.items()
        ],
        "download_attempts": [
            dict(zip(TABLE_TYPES["download_attempts"], ("fhvhv", 2021, *attempt)))
            for attempt in attempts
        ],
    }
