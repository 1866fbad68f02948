"""Trip validation rules and normalisation of valid trips.

The rules are defined once, so the filter, the funnel, the quality report and the quarantine
stay consistent. Cleaning is one filter and one projection: it never shuffles, and it works on
both streaming and batch DataFrames.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hailmill.functions.clock import TRIP_SECONDS
from hailmill.functions.numbers import is_not_null_or_nan, or_zero
from hailmill.schema import (
    CHARGE_COLUMNS,
    FARE_COLUMN,
    FLAG_COLUMNS,
    RIDER_CHARGE_COLUMNS,
)

HAS_KEYS = (
    "(pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL"
    f" AND {is_not_null_or_nan('pulocationid')} AND {is_not_null_or_nan('dolocationid')})"
)
IN_TIME_ORDER = "(pickup_datetime < dropoff_datetime)"


@dataclass(frozen=True)
class CleaningRules:
    """Bounds for a valid trip. Only ``min_fare`` is inclusive, to allow free rides."""

    min_miles: float = 0.0
    max_miles: float = 500.0
    min_fare: float = 0.0
    max_fare: float = 1000.0

    @property
    def miles_in_range(self) -> str:
        """SQL predicate for a valid distance. NaN fails it, as Spark sorts NaN above every number."""
        low = f"double('{self.min_miles}')"
        high = f"double('{self.max_miles}')"
        return f"(trip_miles > {low} AND trip_miles < {high})"

    @property
    def fare_in_range(self) -> str:
        """SQL predicate for a valid fare."""
        low = f"double('{self.min_fare}')"
        high = f"double('{self.max_fare}')"
        return f"({FARE_COLUMN} >= {low} AND {FARE_COLUMN} < {high})"

    @property
    def checks(self) -> dict[str, str]:
        """SQL predicates in evaluation order, keyed by rejection reason."""
        return {
            "missing_key": HAS_KEYS,
            "time_order": IN_TIME_ORDER,
            "miles_range": self.miles_in_range,
            "fare_range": self.fare_in_range,
        }

    @property
    def is_clean(self) -> str:
        """SQL predicate that is true if a trip passes every check; false or null otherwise."""
        return f"({' AND '.join(self.checks.values())})"

    @property
    def rejection_reason(self) -> str:
        """SQL expression naming the first check that a trip fails; null for a valid trip."""
        cases = [
            f"WHEN {check} IS NOT TRUE THEN '{reason}'"
            for reason, check in self.checks.items()
        ]
        return f"CASE {' '.join(cases)} END"


DEFAULT_RULES = CleaningRules()


def require_trip_keys(raw: DataFrame) -> DataFrame:
    """Keep trips that have both timestamps and both zone ids."""
    return raw.filter(HAS_KEYS)


def require_time_order(raw: DataFrame) -> DataFrame:
    """Keep trips that end strictly after they start."""
    return raw.filter(IN_TIME_ORDER)


def require_valid_ranges(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Keep trips whose distance and fare lie within the bounds."""
    return raw.filter(f"{rules.miles_in_range} AND {rules.fare_in_range}")


def fill_charges(raw: DataFrame) -> DataFrame:
    """Fill null and NaN charges with zero. Negative charges are kept and missing columns skipped."""
    return raw.withColumns(
        {name: expr(or_zero(name)) for name in _present(raw, CHARGE_COLUMNS)}
    )


def normalize_flags(raw: DataFrame) -> DataFrame:
    """Convert the flags to booleans: true for exactly ``Y``, false for anything else."""
    return raw.withColumns(
        {name: expr(f"{name} <=> 'Y'") for name in _present(raw, FLAG_COLUMNS)}
    )


def trip_duration(raw: DataFrame) -> DataFrame:
    """Add ``trip_duration_minutes``, from times cut to whole seconds."""
    return raw.withColumn("trip_duration_minutes", expr(f"{TRIP_SECONDS} / 60"))


def total_amount(raw: DataFrame) -> DataFrame:
    """Add ``total_amount``: the fare plus rider charges. Missing charges count as zero."""
    addends = [FARE_COLUMN, *map(or_zero, _present(raw, RIDER_CHARGE_COLUMNS))]
    return raw.withColumn("total_amount", expr(" + ".join(addends)))


def clean_trips(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Drop invalid trips and normalise the rest. Other columns and duplicate rows pass through."""
    return (
        raw.filter(rules.is_clean)
        .transform(fill_charges)
        .transform(normalize_flags)
        .transform(trip_duration)
        .transform(total_amount)
    )


def rejected_trips(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the invalid rows unchanged, with the first failed check as ``reason``."""
    return raw.withColumn("reason", expr(rules.rejection_reason)).filter(
        "reason IS NOT NULL"
    )


def _present(df: DataFrame, names: tuple[str, ...]) -> list[str]:
    existing_columns = {column.lower() for column in df.columns}
    return [name for name in names if name in existing_columns]
