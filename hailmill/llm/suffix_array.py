"""Suffix array construction by two-stage sorting, for the byte buffer of a single task.

Only S-type suffixes (those smaller than their successor) are sorted directly. Every L-type suffix
starts one byte before a smaller suffix, so a left-to-right scan of the buckets induces their order
without any comparisons.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hailmill.llm import arrays

_PAIR_BATCH_SIZE = 4096


def _prefixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return a view of the first ``depth`` bytes of each suffix, zero-padded."""
    return sliding_window_view(np.concatenate([data, np.zeros(depth, np.uint8)]), depth)


def _smaller_than_successor(data: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes, whose next differing byte is greater. Trailing zeros are also S-type."""
    run_starts = arrays.find_run_starts(data)
    is_s_type = np.append(data[run_starts[:-1]] < data[run_starts[1:]], True)
    return np.repeat(is_s_type, np.diff(run_starts, append=len(data)))


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by their first ``depth`` bytes (zero-padded)."""
    data = np.append(text, np.uint8(0))
    is_s_type = _smaller_than_successor(data)
    bucket_offsets = arrays.lengths_to_offsets(np.bincount(data, minlength=256))
    s_suffixes = np.flatnonzero(is_s_type)
    s_suffixes = s_suffixes[np.argsort(data[s_suffixes], kind="stable")]
    s_bucket_offsets = arrays.lengths_to_offsets(
        np.bincount(data[s_suffixes], minlength=256)
    )
    prefixes = _prefixes(data, depth)
    has_l_predecessor = np.append(False, ~is_s_type[:-1])
    order = np.empty(len(data), np.int64)
    bucket_heads = bucket_offsets[:-1].tolist()

    def induce(suffixes: np.ndarray) -> None:
        l_suffixes = suffixes[has_l_predecessor[suffixes]] - 1
        l_suffixes = l_suffixes[np.argsort(data[l_suffixes], kind="stable")]
        starts = arrays.find_run_starts(data[l_suffixes]).tolist()
        for byte, start, stop in zip(
            data[l_suffixes[starts]].tolist(), starts, [*starts[1:], len(l_suffixes)]
        ):
            order[bucket_heads[byte] : bucket_heads[byte] + stop - start] = l_suffixes[
                start:stop
            ]
            bucket_heads[byte] += stop - start

    for byte in np.flatnonzero(np.diff(bucket_offsets)).tolist():
        cursor = bucket_offsets[byte]
        while cursor < bucket_heads[byte]:
            pending = order[cursor : bucket_heads[byte]]
            cursor = bucket_heads[byte]
            induce(pending)
        s_bucket = s_suffixes[s_bucket_offsets[byte] : s_bucket_offsets[byte + 1]]
        s_bucket = s_bucket[
            np.argsort(prefixes[s_bucket].view(f"V{depth}").ravel(), kind="stable")
        ]
        order[cursor : bucket_offsets[byte + 1]] = s_bucket
        induce(s_bucket)
    return order[order < len(text)]


def common_prefix_lengths(
    text: np.ndarray, order: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor in ``order``, capped at ``depth``."""
    prefixes = _prefixes(text, depth + 1)
    lengths = np.zeros(len(order), np.int64)
    for start in range(1, len(order), _PAIR_BATCH_SIZE):
        batch = prefixes[order[start - 1 : start + _PAIR_BATCH_SIZE]]
        mismatches = batch[1:] != batch[:-1]
        mismatches[:, depth] = True
        lengths[start : start + _PAIR_BATCH_SIZE] = mismatches.argmax(axis=1)
    lengths[1:] = np.minimum(lengths[1:], len(text) - np.maximum(order[1:], order[:-1]))
    return lengths
