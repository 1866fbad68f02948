"""Interleave sources to target weights using proportionate-fair (Pfair) scheduling.

Each source is randomly ordered and split into blocks. With weight w, its block j is released at slot
floor(j / w) and is due before slot ceil((j + 1) / w). Each slot is assigned to the released block
with the earliest deadline. This meets every deadline, so after any number of slots each source is
less than one block from its target. The schedule repeats with a period equal to the sum of the
weights, so Spark computes one period, in parallel intervals, and derives later slots arithmetically.

Sources not listed in the weights, including the null source, share the weight under ``None``;
without that entry their rows get no slot. A weighted source with no rows is left out of the schedule.
Deadline ties are broken by source sort order. Duplicate rows and rows with a null id are all
scheduled. A null or negative size is treated as 0. Other columns are preserved unless an output
column has the same name.
"""

import heapq
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from math import gcd

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hailmill.llm.frames import aggregate, unwrap_rows, wrap_rows
from hailmill.sources.frames import create_literal_df
from hailmill.sources.scratch import materialise

Weights = Mapping[str | None, int] | DataFrame

_RANGE_ROWS = 20_000
_MIN_RANGE_BITS = 8
_TASK_SLOTS = 100_000
_STRETCH_SLOTS = 1024
_STRETCH_GROWTH = 16

# The queue key (`lane`) is never null and sorts in source order, with the shared queue last.
_SHARED_LANE = "'1'"
_LANE = f"coalesce(concat('0', source), {_SHARED_LANE}) AS lane"


@dataclass(frozen=True)
class BlockConfig:
    """Block settings: ``size`` units per block, with a row's units given by the SQL in ``units``.

    By default each row is one unit. With ``units="length(text)"`` the weights apply to characters,
    and a row belongs to the block in which it starts. A source is used up to ``epochs`` times.
    """

    size: int = 1
    units: str = "1"
    epochs: int = 1
    seed: int = 0

    @property
    def row_units(self) -> str:
        """SQL expression for a row's unit count, which is never null or negative."""
        return f"greatest(CAST({self.units} AS bigint), 0)"


def pfair_period(shares: Sequence[int]) -> list[list[int]]:
    """Return the slots assigned to each source in one period of ``sum(shares)`` slots."""
    period = sum(shares)
    slots: list[list[int]] = [[] for _ in shares]
    pending = [(0, source) for source in range(len(shares))]
    released: list[tuple[int, int]] = []
    for slot in range(period):
        while pending and pending[0][0] <= slot:
            _, source = heapq.heappop(pending)
            deadline = -(-(len(slots[source]) + 1) * period // shares[source])
            heapq.heappush(released, (deadline, source))
        _, source = heapq.heappop(released)
        slots[source].append(slot)
        heapq.heappush(pending, (len(slots[source]) * period // shares[source], source))
    return slots


def compute_damped_weights(
    docs: DataFrame, config: BlockConfig = BlockConfig(), exponent: float = 0.5
) -> DataFrame:
    """Return ``source, weight`` rows that downweight large sources without oversampling any source.

    Each source is weighted by its size. A source above the mean size is damped to
    ``mean * (size / mean) ** exponent``, rounded down, and a source with zero units gets weight 1.
    """
    rows = docs.selectExpr(
        "CAST(source AS string) AS source", f"{config.row_units} AS units"
    )
    sizes = materialise(aggregate(rows, ["source"], "sum(units) AS units"))
    mean = sizes.filter("units > 0").selectExpr("avg(units)").first()[0] or 1
    damped_sql = f"least(units, floor({mean}D * pow(units / {mean}D, {exponent}D)))"
    weight_sql = f"greatest(if(units > {mean}D, {damped_sql}, units), 1) AS weight"
    return sizes.selectExpr("source", weight_sql)


def _build_weighted_queues(docs: DataFrame, weights: Weights) -> DataFrame:
    """Return ``source, lane, weight`` for each positive weight."""
    if not isinstance(weights, DataFrame):
        schema = {"source": "string", "weight": "bigint"}
        weights = create_literal_df(docs.sparkSession, weights.items(), schema)
    typed_weights = weights.selectExpr(
        "string(source) AS source", "bigint(weight) AS weight"
    )
    queues = materialise(typed_weights.selectExpr("source", _LANE, "weight"))
    if not queues.filter("weight < 0").isEmpty():
        raise ValueError("weights must not be negative")
    return queues.filter("weight > 0")


def _assign_queues(
    docs: DataFrame, queues: DataFrame, config: BlockConfig
) -> DataFrame:
    """Wrap each row and add its source's queue (or the shared queue) and a random sort key."""
    rows = wrap_rows(
        docs,
        "CAST(source AS string) AS source",
        f"{config.row_units} AS units",
        f"xxhash64({config.seed}, doc_id) AS lot",
    )
    range_bits = max(_MIN_RANGE_BITS, (docs.count() // _RANGE_ROWS).bit_length())
    return rows.join(queues, "source", "left").selectExpr(
        "row",
        "units",
        "lot",
        f"coalesce(lane, {_SHARED_LANE}) AS lane",
        f"shiftright(lot, {64 - range_bits}) AS lot_range",
    )


def _preceding_units_sql(partition_by: str, order_by: str) -> str:
    window_spec = (
        f"PARTITION BY {partition_by} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    )
    return f"sum(units) OVER ({window_spec}) - units"


def _scheduling_window(block: str, period: int) -> tuple[str, str]:
    """Return SQL for a block's release and deadline, using decimals to avoid 64-bit overflow."""
    start = f"CAST({block} AS decimal(19, 0)) * {period}"
    return (
        f"{start} DIV share AS release",
        f"({start} + {period} - 1) DIV share + 1 AS deadline",
    )


def _assign_slots_per_interval(
    blocks: DataFrame, slots: DataFrame, length: int
) -> DataFrame:
    """Assign each slot the released block with the earliest deadline in its interval, or nulls.

    A block belongs to the interval of ``length`` slots that contains its ``near`` slot.
    """

    def schedule_interval(interval: pa.Table) -> pa.Table:
        candidates = interval.filter(interval["lane"].is_valid()).drop_columns(
            ["place", "stretch"]
        )
        candidates = candidates.sort_by(
            [("deadline", "ascending"), ("lane", "ascending")]
        )
        pending = sorted(
            zip(candidates["release"].to_pylist(), range(len(candidates))), reverse=True
        )
        free_slots = interval["place"].drop_null().sort()
        released = []
        assigned = []
        for slot in free_slots.to_pylist():
            while pending and pending[-1][0] <= slot:
                heapq.heappush(released, pending.pop()[1])
            assigned.append(heapq.heappop(released) if released else None)
        return candidates.take(pa.array(assigned, pa.int64())).append_column(
            "place", free_slots
        )

    blocks_and_slots = blocks.selectExpr(
        "lane", "turn", "release", "deadline", f"near DIV {length} AS stretch"
    ).unionByName(
        slots.selectExpr("place", f"place DIV {length} AS stretch"),
        allowMissingColumns=True,
    )
    schema = "lane string, turn bigint, release bigint, deadline bigint, place bigint"
    return blocks_and_slots.groupBy("stretch").applyInArrow(schedule_interval, schema)


def _assign_slots_by_deadline(
    blocks: DataFrame, slots: DataFrame, end: int, length: int
) -> DataFrame:
    """Assign blocks to ``slots`` before ``end``, matching a sequential earliest-deadline-first pass.

    A block due within an interval takes priority over all blocks due after it. Blocks whose windows
    cross a boundary (at most one per queue and boundary) can therefore be mapped to an interval by
    scheduling them into the slots left idle. This is solved recursively with longer intervals.
    """
    resolved = blocks.selectExpr("*", "release AS near")
    if length < end:
        in_interval = (
            f"release DIV {length} = (deadline - 1) DIV {length} AND deadline <= {end}"
        )
        resolved = resolved.filter(in_interval)
        idle_slots = materialise(
            _assign_slots_per_interval(resolved, slots, length).filter("lane IS NULL")
        )
        crossing = _assign_slots_by_deadline(
            blocks.filter(f"NOT ({in_interval})"),
            idle_slots,
            end,
            length * _STRETCH_GROWTH,
        )
        resolved = resolved.unionByName(crossing.withColumnRenamed("place", "near"))
    return _assign_slots_per_interval(resolved, slots, length).filter(
        "lane IS NOT NULL"
    )


def _schedule_first_period(queues: DataFrame, period: int) -> DataFrame:
    """Return ``lane, turn, place`` for one period, stopping early if all queues are exhausted."""
    max_deadline = (
        queues.selectExpr(*_scheduling_window("dry_block", period))
        .selectExpr("max(deadline)")
        .first()[0]
    )
    end = min(period, max_deadline or 0)
    num_partitions = end // _TASK_SLOTS + 1
    last_block_sql = f"(CAST(share AS decimal(19, 0)) * {end} - 1) DIV {period} AS last"
    blocks = (
        queues.selectExpr("lane", "share", last_block_sql)
        .selectExpr("*", f"explode(sequence(0L, last, {_RANGE_ROWS}L)) AS first")
        .repartition(num_partitions)
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {_RANGE_ROWS - 1}, last))) turn",
        )
        .selectExpr("lane", "turn", *_scheduling_window("turn", period))
    )
    slots = queues.sparkSession.range(0, end, numPartitions=num_partitions).toDF(
        "place"
    )
    scheduled = _assign_slots_by_deadline(
        materialise(blocks), slots, end, _STRETCH_SLOTS
    )
    return materialise(scheduled.select("lane", "turn", "place"))


def schedule_sources(
    docs: DataFrame, weights: Weights, config: BlockConfig = BlockConfig()
) -> DataFrame:
    """Add ``weight, epoch, block, release, deadline, slot, in_mix`` to rows with a ``source``.

    ``weights`` are integers in the target ratio, given as a mapping or as a DataFrame with one
    ``source, weight`` row per source. The output has one row per input row and epoch.
    The mix ends as soon as any source is exhausted, since the ratio can no longer hold; later rows
    keep their slots but are not ``in_mix``. Sorting by ``slot`` gives the training order.
    """
    weighted_queues = _build_weighted_queues(docs, weights)
    rows = _assign_queues(docs, weighted_queues, config)
    # Compute running totals per sort-key range, so no window partition holds an entire source.
    ranges = materialise(
        aggregate(rows, ["lane", "lot_range"], "sum(units) AS units")
        .selectExpr(
            "lane",
            "lot_range",
            f"{_preceding_units_sql('lane', 'lot_range')} AS range_start",
            "sum(units) OVER (PARTITION BY lane) AS total",
        )
        .join(weighted_queues.selectExpr("lane", "weight AS share"), "lane", "left")
    )
    queues = (
        ranges.filter("share IS NOT NULL").select("lane", "share", "total").distinct()
    )
    total_share, distinct_shares = queues.selectExpr(
        "coalesce(sum(share), 1)", "collect_set(share)"
    ).first()
    divisor = gcd(total_share, *distinct_shares)
    period = total_share // divisor
    share = expr(f"share DIV {divisor}")
    num_blocks_sql = (
        f"greatest((total * {config.epochs} + {config.size - 1}) DIV {config.size}, 1)"
    )
    queues = queues.select(
        "lane", share.alias("share"), expr(num_blocks_sql).alias("dry_block")
    )
    period_schedule = _schedule_first_period(queues, period)

    def with_slot(df: DataFrame, block: str) -> DataFrame:
        indexed = df.selectExpr("*", f"{block} % share AS turn")
        slot_sql = f"{block} DIV share * {period} + place AS slot"
        return indexed.join(period_schedule, ["lane", "turn"], "left").selectExpr(
            "*", slot_sql
        )

    cutoff_slot = (
        with_slot(queues, "dry_block").selectExpr("coalesce(min(slot), 0)").first()[0]
    )
    rows_with_blocks = (
        rows.join(ranges.withColumn("share", share), ["lane", "lot_range"])
        .selectExpr(
            "*", f"range_start + {_preceding_units_sql('lane, lot_range', 'lot')} AS at"
        )
        .selectExpr("*", f"explode(sequence(0, {config.epochs - 1})) AS epoch")
        .selectExpr(
            "*", f"if(share > 0, epoch * total + at, NULL) DIV {config.size} AS block"
        )
    )
    scheduled = with_slot(rows_with_blocks, "block").selectExpr(
        "*",
        f"share / {period} AS weight",
        *_scheduling_window("block", period),
        f"coalesce(slot < {cutoff_slot}, false) AS in_mix",
    )
    return unwrap_rows(
        scheduled, "weight", "epoch", "block", "release", "deadline", "slot", "in_mix"
    )


def mix_sources(
    docs: DataFrame, weights: Weights, config: BlockConfig = BlockConfig()
) -> DataFrame:
    """Return the rows of the mix in training order, with the same columns as ``docs``.

    Only keys are scheduled. Full rows are shuffled twice: once to attach slots and once to sort.
    """
    keys = ["doc_id", "source", "units"]
    rows = wrap_rows(docs, "doc_id", "source", f"{config.row_units} AS units")
    schedule = schedule_sources(
        rows.select(keys), weights, replace(config, units="units")
    )
    slots = schedule.filter("in_mix").select(*keys, "epoch", "slot")
    # Keys may be duplicated or null: the nth row with a key gets that key's nth slot in each epoch.
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    rows_with_slots = (
        rows.unionByName(slots, allowMissingColumns=True)
        .repartition(*keys)
        .selectExpr(
            "*", f"row_number() OVER ({partition_clause}, epoch ORDER BY slot) AS copy"
        )
        .selectExpr(
            "row",
            "epoch",
            f"collect_list(slot) OVER ({partition_clause}, copy) AS slots",
        )
        .filter("epoch IS NULL")
        .selectExpr("row", "explode(slots) AS slot")
    )
    return unwrap_rows(rows_with_slots.orderBy("slot"))
