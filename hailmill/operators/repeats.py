"""Duplicate trip detection. Trips have no ID, so all raw columns form the deduplication key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from hailmill.functions import aliased_columns
from hailmill.functions.clock import month_index, month_label
from hailmill.operators.layouts import conform_trip_schemas
from hailmill.schema import (
    CONFORMED_SCHEMA,
    FARE_COLUMN,
    RAW_SCHEMA,
    REQUIRED_COLUMNS,
    ROUTE_KEYS,
)


def find_duplicate_candidates(raw: DataFrame, words: int = 1 << 21) -> DataFrame:
    """Return all duplicated rows, plus a few false positives, while shuffling only hashes.

    Each repeated hash sets two bits in a blocked Bloom filter of ``words`` 64-bit words. This bounds
    the broadcast size, and false positives stay rare up to about ten duplicated trips per word.
    """
    digest_expr = f"xxhash64({', '.join(REQUIRED_COLUMNS)}) AS digest"
    word_index = f"pmod(digest >> 12, {words:d})"
    bitmask = "shiftleft(1L, int(digest & 63)) | shiftleft(1L, int((digest >> 6) & 63))"
    bloom_filter = (
        raw.selectExpr(digest_expr)
        .groupBy("digest")
        .count()
        .filter("count > 1")
        .groupBy(*aliased_columns(word=word_index))
        .agg(*aliased_columns(marks=f"bit_or({bitmask})"))
    )
    hashed_trips = raw.selectExpr("*", digest_expr).select(
        "*", *aliased_columns(word=word_index, bits=bitmask)
    )
    return (
        hashed_trips.join(broadcast(bloom_filter), "word")
        .filter("(marks & bits) = bits")
        .select(raw.columns)
    )


def repeated_trips(raw: DataFrame) -> DataFrame:
    """Return one row per duplicated trip, with its copy count and a summary of its source files.

    Only duplicate candidates are compared on all columns. Partial aggregation collapses duplicates
    before each shuffle, so even a heavily duplicated row causes no skew.
    """
    with_file_index = raw.select(*RAW_SCHEMA, *aliased_columns(file=month_index()))
    agg_exprs = aliased_columns(
        copies="count(*)",
        file_count="size(collect_set(file))",
        first="min(file)",
        last="max(file)",
    )
    candidate_counts = (
        find_duplicate_candidates(with_file_index).groupBy(*RAW_SCHEMA).agg(*agg_exprs)
    )
    return candidate_counts.filter("copies > 1").select(
        "pickup_datetime",
        "dropoff_datetime",
        *ROUTE_KEYS,
        FARE_COLUMN,
        "copies",
        "file_count",
        *aliased_columns(
            first_file=month_label("first"), last_file=month_label("last")
        ),
    )


def with_digest(raw: DataFrame) -> DataFrame:
    """Add ``digest``: a SHA-256 hash of the raw values, identical for duplicates across files."""
    # Adding zero normalises -0.0 to 0.0; the two compare equal but serialise differently.
    struct_fields = ", ".join(
        f"{name} + 0D AS {name}" if dtype == "double" else name
        for name, dtype in CONFORMED_SCHEMA.items()
    )
    json_options = "map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS', 'ignoreNullFields', 'true')"
    digest_expr = f"unhex(sha2(to_json(struct({struct_fields}), {json_options}), 256))"
    return conform_trip_schemas(raw).select("*", *aliased_columns(digest=digest_expr))
