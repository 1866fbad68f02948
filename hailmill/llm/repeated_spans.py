"""Exact substring deduplication with suffix arrays, for a corpus of any size.

A window is a substring of ``length`` bytes within one text. A byte is removed if it is covered by a
window that also occurs earlier, either under a smaller ``doc_id`` or earlier in the same text.
Suffix arrays are built per shard, so identical windows must be shuffled to the same shard:

1. Compute each window's anchor (minimizer), the minimum hash of its fixed-size substrings.
   Identical windows have the same anchor, and adjacent windows usually share one.
2. Count the anchors. A window whose anchor occurs once cannot be a duplicate. Every other anchor
   gets a routing key (``home``) from the location of one occurrence, which keeps passages together.
3. Shuffle excerpts to shards by routing key. Within a shard, adjacent suffix array entries with a
   common prefix of ``length`` bytes are identical windows, and all but the earliest are duplicates.
4. Salt frequent anchors across several shards to limit skew. The first occurrences from each shard
   are then compared in another pass, with longer anchors, until no anchor needs salting.

Hashes are only used for partitioning. Matching compares bytes, so a hash collision adds work but
never changes the result.

Null text is treated as empty, and text shorter than a window is unchanged. Null ids sort last.
Different texts with the same id are ordered by hash. Rows with the same id and text count as one
document and get the same result. Other columns are preserved unless an output column replaces them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hailmill.llm import arrays
from hailmill.llm.frames import TEXT, unwrap_rows, wrap_rows
from hailmill.llm.spans import (
    DOCUMENT_KEY_COLUMNS,
    DOCUMENT_KEY_EXPRS,
    uncovered_parts_sql,
    uncovered_ranges,
)
from hailmill.llm.suffix_array import common_prefix_lengths, suffix_array
from hailmill.sources.scratch import materialise

# An excerpt holds a document's ``bytes`` from ``start`` to ``stop``. Duplicate spans have null ``bytes``.
_EXCERPT_SCHEMA = (
    "rank bigint, text_key bigint, start bigint, stop bigint, bytes binary"
)
_OCCURRENCE_DTYPE = np.dtype([("anchor", "<u8"), ("home", "<u4"), ("count", "<u4")])

_ANCHOR_SHARES = (0.32, 0.8, 1.0)
_STRETCH_BITS = 11


@dataclass(frozen=True)
class SizeLimits:
    """Byte sizes of a text chunk, a block of chunks and a shard, plus an anchor's copies per shard.

    These limits bound task memory and do not affect the result.
    """

    chunk: int = 1 << 16
    block: int = 1 << 22
    shard: int = 1 << 20
    copies: int = 256


class _Runs(NamedTuple):
    """Runs of consecutive windows: excerpt index, start offset in the excerpt, and window count."""

    excerpt: np.ndarray
    offset: np.ndarray
    windows: np.ndarray

    def take(self, selection: np.ndarray) -> "_Runs":
        return _Runs(*(column[selection] for column in self))

    def merged(self, *labels: np.ndarray) -> tuple["_Runs", np.ndarray]:
        """Merge contiguous runs with equal labels. Also return each merged run's first input index."""
        window_offsets = arrays.lengths_to_offsets(self.windows)
        run_starts = arrays.find_run_starts(
            self.excerpt, self.offset - window_offsets[:-1], *labels
        )
        window_counts = np.diff(window_offsets[run_starts], append=window_offsets[-1])
        return (
            _Runs(self.excerpt[run_starts], self.offset[run_starts], window_counts),
            run_starts,
        )


class _ExcerptBuffer:
    """The excerpts of one block or shard, stored in a contiguous byte buffer."""

    def __init__(self, table: pa.Table, length: int):
        self.length = length
        self.rank, self.text_key, self.start = (
            table[c].to_numpy() for c in (*DOCUMENT_KEY_COLUMNS, "start")
        )
        self.data, self.offsets = arrays.to_byte_buffer(table["bytes"].combine_chunks())

    def places(self, runs: _Runs) -> dict[str, np.ndarray]:
        start = self.start[runs.excerpt] + runs.offset
        return {
            "rank": self.rank[runs.excerpt],
            "text_key": self.text_key[runs.excerpt],
            "start": start,
            "stop": start + runs.windows + self.length - 1,
        }

    def cut(self, runs: _Runs) -> pa.Array:
        sizes = runs.windows + self.length - 1
        positions = arrays.expand_ranges(
            self.offsets[runs.excerpt] + runs.offset, sizes
        )
        return arrays.to_binary_array(
            self.data[positions], arrays.lengths_to_offsets(sizes)
        )


def _substring_hashes(data: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Hash the ``size`` bytes at each position, starting from eight bytes and doubling the width."""
    covered = min(size, 8)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    hashes = np.ndarray(len(data) - covered + 1, "<u8", padded, strides=(1,))
    hashes = hashes << np.uint64(64 - 8 * covered)
    for multiplier in arrays.mix64(np.arange(1, 65) + 64 * seed) | np.uint64(1):
        mixed = hashes * multiplier
        mixed ^= mixed >> np.uint64(32)
        step = min(covered, size - covered)
        if not step:
            break
        hashes = mixed[:-step] + hashes[step:]
        covered = covered + step
    return mixed


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _pack_occurrences(
    occurrences: np.ndarray, keys: np.ndarray, key_column: str
) -> dict[str, pa.Array]:
    """Pack occurrences into one binary value per partition key, which is far cheaper than a row each."""
    order = np.argsort(keys, kind="stable")
    group_starts = arrays.find_run_starts(keys[order])
    payloads = arrays.to_binary_array(
        occurrences[order], np.append(group_starts, len(order))
    )
    return {
        key_column: keys[order[group_starts]].astype(np.int64),
        "sightings": payloads,
    }


def _unpack_occurrences(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the unpacked occurrences and the source row index of each."""
    data, offsets = arrays.to_byte_buffer(packed["sightings"].combine_chunks())
    return data.view(_OCCURRENCE_DTYPE), arrays.owners(
        offsets // _OCCURRENCE_DTYPE.itemsize
    )


def _aggregate_occurrences(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum ``home`` and total ``count`` per anchor, and each input's group index."""
    order = np.argsort(occurrences["anchor"])
    ordered = occurrences[order]
    group_starts = arrays.find_run_starts(ordered["anchor"])
    totals = ordered[group_starts]
    totals["home"] = np.minimum.reduceat(ordered["home"], group_starts)
    totals["count"] = np.minimum(
        np.add.reduceat(ordered["count"], group_starts, dtype=np.int64), 2**32 - 1
    )
    group_idx = np.empty(len(order), np.int64)
    group_idx[order] = arrays.owners(np.append(group_starts, len(order)))
    return totals, group_idx


@dataclass(frozen=True)
class _DeduplicationPass:
    """One deduplication pass over ``volume`` bytes of excerpts, with the per-task logic of each stage."""

    number: int
    volume: int
    length: int
    sizes: SizeLimits

    @property
    def blocks(self) -> int:
        return ceil(self.volume / self.sizes.block)

    def anchored_runs(self, excerpts: _ExcerptBuffer) -> tuple[_Runs, np.ndarray]:
        """Group all windows into runs that share an anchor occurrence. Return the runs and anchors."""
        anchor_fraction = _ANCHOR_SHARES[min(self.number, len(_ANCHOR_SHARES) - 1)]
        anchor_size = ceil(anchor_fraction * self.length)
        batches = [(*np.zeros((3, 0), np.int64), np.zeros(0, np.uint64))]
        for first, last in arrays.iter_slice_bounds(excerpts.offsets, 1 << 15):
            bounds = excerpts.offsets[first : last + 1]
            data = excerpts.data[bounds[0] : bounds[-1]]
            bounds = bounds - bounds[0]
            hashes = _substring_hashes(data, anchor_size, self.number)
            anchors = _sliding_minimum(hashes, self.length - anchor_size + 1)
            ends = bounds[1:] - self.length + 1
            is_run_start = np.ones(len(anchors) + 1, bool)
            anchor_expires = anchors[:-1] == hashes[: len(anchors) - 1]
            is_run_start[1:-1] = (anchors[1:] != anchors[:-1]) | anchor_expires
            is_run_start[bounds[:-1]] = is_run_start[ends] = True
            starts = np.flatnonzero(is_run_start)
            starts, window_counts = starts[:-1], np.diff(starts)
            excerpt_idx = np.searchsorted(bounds, starts, "right") - 1
            columns = (
                excerpt_idx + first,
                starts - bounds[excerpt_idx],
                window_counts,
                anchors[starts],
            )
            in_bounds = starts < ends[excerpt_idx]
            batches.append([column[in_bounds] for column in columns])
        *run_columns, anchors = map(np.concatenate, zip(*batches))
        return _Runs(*run_columns), anchors

    def sight(self, block: pa.Table) -> pa.Table:
        """Pre-aggregate a block's anchor counts and hash-partition them by anchor (``district``)."""
        excerpts = _ExcerptBuffer(block, self.length)
        runs, anchors = self.anchored_runs(excerpts)
        offset_buckets = (excerpts.start[runs.excerpt] + runs.offset) >> _STRETCH_BITS
        occurrences = np.empty(len(anchors), _OCCURRENCE_DTYPE)
        occurrences["anchor"] = anchors
        occurrences["home"] = arrays.mix64(
            excerpts.text_key[runs.excerpt] + offset_buckets
        )
        occurrences["count"] = 1
        totals, _ = _aggregate_occurrences(occurrences)
        partition_ids = arrays.mix64(totals["anchor"]) % np.uint64(self.blocks)
        packed = _pack_occurrences(totals, partition_ids, "district")
        source_blocks = np.full(len(packed["district"]), block["block"][0].as_py())
        return pa.table({**packed, "sender": source_blocks})

    def census(self, partition: pa.Table) -> pa.Table:
        """Return, for each source block, the global totals of its anchors that occur more than once."""
        occurrences, row_idx = _unpack_occurrences(partition)
        totals, group_idx = _aggregate_occurrences(occurrences)
        is_repeated = totals["count"][group_idx] > 1
        source_blocks = partition["sender"].to_numpy()[row_idx[is_repeated]]
        return pa.table(
            _pack_occurrences(totals[group_idx[is_repeated]], source_blocks, "block")
        )

    def route(self, block: pa.Table, anchor_counts: pa.Table) -> pa.Table:
        """Extract the windows with repeated anchors and assign them to shards."""
        excerpts = _ExcerptBuffer(
            block if anchor_counts.num_rows else block[:0], self.length
        )
        runs, anchors = self.anchored_runs(excerpts)
        totals, _ = _aggregate_occurrences(_unpack_occurrences(anchor_counts)[0])
        lookup_idx = np.minimum(
            np.searchsorted(totals["anchor"], anchors), len(totals) - 1
        )
        is_repeated = totals["anchor"][lookup_idx] == anchors
        runs = runs.take(is_repeated)
        totals = totals[lookup_idx[is_repeated]]
        # Round up to a power of four so that anchors in the same passage usually get the same fan-out.
        exponents = np.ceil(
            np.log2(np.maximum(totals["count"] / self.sizes.copies, 1)) / 2
        )
        fanout = np.uint64(1) << (2 * exponents).astype(np.uint64)
        excerpt_hashes = arrays.mix64(
            arrays.mix64(excerpts.rank) + excerpts.start.astype(np.uint64)
        )
        excerpt_hashes += excerpts.text_key.astype(np.uint64)
        salt = excerpt_hashes[runs.excerpt] % fanout
        num_shards = np.uint64(ceil(self.volume / self.sizes.shard))
        shard_ids = (
            arrays.mix64(salt << np.uint64(32) | totals["home"]) % num_shards
        ).astype(np.int64)
        runs, run_starts = runs.merged(shard_ids, fanout > 1)
        routing = {
            "shard": shard_ids[run_starts],
            "spread": (fanout[run_starts] > 1) & (num_shards > 1),
        }
        return pa.table(
            {**excerpts.places(runs), "bytes": excerpts.cut(runs), **routing}
        )

    def judge(self, shard: pa.Table) -> pa.Table:
        """Return a shard's duplicate spans, plus first occurrences (with bytes) of salted windows."""
        excerpts = _ExcerptBuffer(shard, self.length)
        excerpt_idx = arrays.owners(excerpts.offsets)
        offsets = np.arange(len(excerpt_idx)) - excerpts.offsets[excerpt_idx]
        is_full_window = offsets + self.length <= np.diff(excerpts.offsets)[excerpt_idx]
        order = suffix_array(excerpts.data, self.length)
        order = order[is_full_window[order]]
        group_starts = np.flatnonzero(
            common_prefix_lengths(excerpts.data, order, self.length) < self.length
        )
        group_idx = arrays.owners(np.append(group_starts, len(order)))

        doc_keys = np.column_stack([excerpts.rank, excerpts.text_key])
        doc_idx = np.unique(doc_keys, axis=0, return_inverse=True)[1].ravel()
        sort_keys = ((doc_idx << 32) + excerpts.start)[excerpt_idx[order]] + offsets[
            order
        ]
        is_duplicate = (
            sort_keys > np.minimum.reduceat(sort_keys, group_starts)[group_idx]
        )
        earliest = np.flatnonzero(~is_duplicate)
        earliest = earliest[arrays.find_run_starts(group_idx[earliest])]
        is_salted = shard["spread"].to_numpy()[excerpt_idx[order]]
        unresolved = earliest[
            np.logical_or.reduceat(is_salted & ~is_duplicate, group_starts)
        ]

        def build_runs(selection: np.ndarray) -> _Runs:
            positions = np.sort(order[selection])
            return _Runs(
                excerpt_idx[positions],
                offsets[positions],
                np.ones(len(positions), np.int64),
            ).merged()[0]

        duplicate_runs = build_runs(is_duplicate)
        unresolved_runs = build_runs(unresolved)
        null_bytes = pa.nulls(len(duplicate_runs.excerpt), pa.binary())
        return pa.concat_tables(
            pa.table({**excerpts.places(runs), "bytes": content})
            for runs, content in (
                (duplicate_runs, null_bytes),
                (unresolved_runs, excerpts.cut(unresolved_runs)),
            )
        )

    def run(self, excerpts: DataFrame) -> DataFrame:
        """Count anchors, route windows and find duplicates in one job that shuffles ``excerpts`` once."""
        block_expr = f"pmod(xxhash64(rank, text_key, start), {self.blocks}) AS block"
        blocks = excerpts.selectExpr(
            *DOCUMENT_KEY_COLUMNS, "start", "bytes", block_expr
        ).groupBy("block")
        anchor_counts = (
            blocks.applyInArrow(
                lambda table: self.sight(table),
                "district bigint, sightings binary, sender bigint",
            )
            .groupBy("district")
            .applyInArrow(
                lambda table: self.census(table), "block bigint, sightings binary"
            )
        )
        routed_schema = f"{_EXCERPT_SCHEMA}, shard bigint, spread boolean"
        return (
            blocks.cogroup(anchor_counts.groupBy("block"))
            .applyInArrow(
                lambda table, counts: self.route(table, counts), routed_schema
            )
            .groupBy("shard")
            .applyInArrow(lambda table: self.judge(table), _EXCERPT_SCHEMA)
        )


def _split_into_chunks(docs: DataFrame, length: int, sizes: SizeLimits) -> DataFrame:
    """Split texts into overlapping excerpts that contain every window exactly once."""
    texts = docs.selectExpr(*DOCUMENT_KEY_EXPRS, f"binary({TEXT}) AS bytes")
    starts_expr = f"sequence(0L, bigint(length(bytes) - {length}), {sizes.chunk}L)"
    return texts.selectExpr(
        "*", f"explode(if(length(bytes) < {length}, NULL, {starts_expr})) AS start"
    ).selectExpr(
        *DOCUMENT_KEY_COLUMNS,
        "start",
        f"substring(bytes, int(start + 1), {sizes.chunk + length - 1}) AS bytes",
    )


def _run_passes(docs: DataFrame, length: int, sizes: SizeLimits) -> Iterator[DataFrame]:
    excerpts = _split_into_chunks(docs, length, sizes)
    for pass_number in count():
        total_bytes = excerpts.selectExpr("sum(length(bytes))").first()[0]
        if not total_bytes:
            return
        pass_output = materialise(
            _DeduplicationPass(pass_number, total_bytes, length, sizes).run(excerpts)
        )
        yield pass_output.filter("bytes IS NULL").drop("bytes")
        excerpts = pass_output.filter("bytes IS NOT NULL")


def find_repeated_spans(
    docs: DataFrame, length: int = 100, sizes: SizeLimits = SizeLimits()
) -> DataFrame:
    """Return ``rank, text_key, start, stop`` byte ranges that cover exactly the duplicate windows."""
    spans = docs.selectExpr(*DOCUMENT_KEY_EXPRS, "0L AS start", "0L AS stop").limit(0)
    for pass_spans in _run_passes(docs, length, sizes):
        spans = spans.unionByName(pass_spans)
    return spans


def remove_repeated_spans(
    docs: DataFrame, length: int = 100, sizes: SizeLimits = SizeLimits()
) -> DataFrame:
    """Add the deduplicated text as ``kept``, along with ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``kept`` is binary because a removed span may start or end inside a multi-byte character.
    """
    gaps = materialise(uncovered_ranges(find_repeated_spans(docs, length, sizes)))
    deduplicated = (
        wrap_rows(docs, *DOCUMENT_KEY_EXPRS)
        .join(gaps, list(DOCUMENT_KEY_COLUMNS), "left")
        .selectExpr("*", "row.text AS text")
        .selectExpr("*", f"binary({TEXT}) AS bytes")
        .selectExpr(
            "row",
            f"if(gaps IS NULL, bytes, binary(concat_ws('', {uncovered_parts_sql('bytes')}))) AS kept",
            "bigint(length(bytes)) AS n_bytes",
            "bigint(coalesce(array_size(gaps), 0)) AS n_spans",
        )
        .selectExpr("*", "n_bytes - length(kept) AS n_removed")
    )
    return unwrap_rows(deduplicated, "kept", "n_bytes", "n_removed", "n_spans")
