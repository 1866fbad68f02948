"""Lookup joins that avoid data skew from hot keys by broadcasting or salting."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class LookupTable:
    """A lookup table, unique on ``keys``, to be joined to a much larger DataFrame.

    Its size is estimated once, and it is broadcast if it fits ``limit_bytes``. Otherwise the join
    is salted: the table is replicated ``salts`` times and each key's rows are spread across the
    replicas. Estimating the size evaluates ``table``, so materialise it if it is costly to compute.
    """

    table: DataFrame
    keys: Sequence[str]
    limit_bytes: int = BROADCAST_LIMIT_BYTES
    salts: int = 64

    @cached_property
    def fits_in_memory(self) -> bool:
        """Whether the table's JSON-serialised size is within the broadcast limit."""
        (size_bytes,) = self.table.selectExpr(
            "sum(octet_length(to_json(struct(*))))"
        ).first()
        return (size_bytes or 0) <= self.limit_bytes

    def attach_to(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Add the lookup columns to ``df`` with a ``left`` or ``inner`` join."""
        if self.fits_in_memory:
            return df.join(broadcast(self.table), list(self.keys), how)
        # Salting by partition ID spreads even identical rows, and is stable across task retries.
        salted = df.selectExpr("*", f"spark_partition_id() % {self.salts} AS salt")
        replicated = self.table.selectExpr(
            "*", f"explode(sequence(0, {self.salts - 1})) AS salt"
        )
        return salted.join(replicated.hint("merge"), [*self.keys, "salt"], how).drop(
            "salt"
        )
