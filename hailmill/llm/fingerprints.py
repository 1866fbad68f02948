"""Edit-tolerant fingerprints using context-triggered piecewise hashing (CTPH).

A rolling hash over a seven-byte window splits a text into chunks of roughly the block size, and
each chunk contributes one character. An edit changes only the characters of the affected chunks.
The format is ``block_size:signature:signature``. The second signature uses twice the block size, so
texts of somewhat different lengths still have a block size in common.

Signatures cover the whole text and are never truncated. Consecutive repeats of a chunk or a short
cycle of chunks are collapsed, so separator lines and repeated words or lines do not dominate. Texts
that differ only in the number of such repeats can share a fingerprint.

Null text is treated as empty, and the fingerprint of an empty text is ``2::``. A fingerprint
depends only on the text, so identical texts have identical fingerprints. Every row gets one,
regardless of its other columns.
"""

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from hailmill.llm import arrays

CONTEXT_BYTES = 7
TARGET_PIECES = 64

_BASE64_ALPHABET = np.frombuffer(
    (ascii_uppercase + ascii_lowercase + digits + "+/").encode(), np.uint8
)
_ONE = np.uint64(1)
_PAIR_BATCH_SIZE = 2048
_CYCLE_PIECES = 16
_WORD_BITS = 64


def _rolling_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash the window ending at each byte. Ineligible cut points get the maximum hash value."""
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = (windows >> np.uint64(64 - 8 * CONTEXT_BYTES)) * np.uint64(
        arrays.GOLDEN_GAMMA
    )
    hashes += np.uint64(arrays.GOLDEN_GAMMA)
    lengths = np.diff(offsets)
    hashes[
        arrays.expand_ranges(offsets[:-1], np.minimum(lengths, CONTEXT_BYTES - 1))
    ] = ~np.uint64(0)
    hashes[offsets[1:][lengths > 0] - 1] = ~np.uint64(0)
    return hashes


def _trigger_thresholds(levels: np.ndarray) -> np.ndarray:
    """Return the thresholds below which a hash ends a chunk at block sizes up to ``2 ** level``."""
    return _ONE << (64 - levels).astype(np.uint64)


def _select_block_levels(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Estimate each text's log2 block size from its length, then lower it if chunks are too few."""
    levels = np.ceil(np.log2(np.maximum(np.diff(offsets) / TARGET_PIECES, 2))).astype(
        np.int64
    )
    for text_index, level in enumerate(levels.tolist()):
        text_hashes = hashes[offsets[text_index] : offsets[text_index + 1]]
        while (
            level > 1
            and np.count_nonzero(text_hashes < 1 << 64 - level) < TARGET_PIECES // 3
        ):
            level -= 1
        levels[text_index] = level
    return levels


def _build_signatures(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each text's chunk hashes as one character each, collapsing consecutive repeats."""
    text_ids = arrays.owners(offsets)
    for period in range(1, _CYCLE_PIECES + 1):
        is_repeat = np.zeros(len(hashes), bool)
        is_repeat[period:] = (hashes[period:] == hashes[:-period]) & (
            text_ids[period:] == text_ids[:-period]
        )
        run_starts = arrays.find_run_starts(is_repeat)
        full_cycles = (
            np.diff(run_starts, append=len(is_repeat)) // period * is_repeat[run_starts]
        )
        repeat_indices = arrays.expand_ranges(run_starts, full_cycles * period)
        hashes = np.delete(hashes, repeat_indices)
        text_ids = np.delete(text_ids, repeat_indices)
    chars = _BASE64_ALPHABET[hashes % np.uint64(len(_BASE64_ALPHABET))]
    signature_offsets = np.searchsorted(text_ids, np.arange(len(offsets)))
    return arrays.to_binary_array(chars, signature_offsets).cast(pa.string())


def compute_fingerprints(texts: pa.Array) -> pa.Array:
    """Compute the fingerprint of each text."""
    data, offsets = arrays.to_byte_buffer(texts)
    hashes = _rolling_hashes(data, offsets)
    levels = _select_block_levels(hashes, offsets)
    thresholds = np.repeat(_trigger_thresholds(levels), np.diff(offsets))
    cut_points = np.flatnonzero(hashes < thresholds)
    fine = np.union1d(cut_points + 1, offsets)
    coarse = np.union1d(
        cut_points[hashes[cut_points] < thresholds[cut_points] >> _ONE] + 1, offsets
    )
    starts = np.append(fine[:-1], coarse[:-1])
    ends = np.append(fine[1:], coarse[1:])
    chunk_hashes = arrays.hash_ranges(data, starts, ends)
    signatures = (
        _build_signatures(level_hashes, np.searchsorted(bounds, offsets))
        for level_hashes, bounds in zip(
            np.split(chunk_hashes, [len(fine) - 1]), (fine, coarse)
        )
    )
    return pc.binary_join_element_wise(
        pa.array(1 << levels).cast(pa.string()), *signatures, ":"
    )


def _signatures_to_matrix(signatures: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.to_byte_buffer(signatures)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), _WORD_BITS), np.uint8)
    matrix[np.arange(_WORD_BITS) < lengths[:, None]] = data
    return matrix, lengths


def _short_edit_distances(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute vectorised edit distances for signatures whose bit vectors fit in a 64-bit word."""
    (pattern, pattern_len), (text, text_len) = _signatures_to_matrix(
        left
    ), _signatures_to_matrix(right)
    distances = np.where(pattern_len > 0, pattern_len, text_len)
    last_row_mask = np.where(
        pattern_len > 0, _ONE << (np.maximum(pattern_len, 1) - 1).astype(np.uint64), 0
    )
    v_pos = np.full(len(pattern_len), ~np.uint64(0))
    v_neg = np.zeros(len(pattern_len), np.uint64)
    for column in range(text_len.max(initial=0)):
        match_mask = np.packbits(
            pattern == text[:, column, None], axis=1, bitorder="little"
        )
        match_mask = match_mask.view("<u8").ravel()
        diag_zero = ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        delta = (h_pos & last_row_mask > 0).astype(np.int64) - (
            h_neg & last_row_mask > 0
        )
        distances += delta * (column < text_len)
        h_pos, h_neg = h_pos << _ONE | _ONE, h_neg << _ONE
        v_pos = h_neg | ~(diag_zero | h_pos)
        v_neg = h_pos & diag_zero
    return distances


def _long_edit_distance(left: str, right: str) -> int:
    """Compute one pair's edit distance using integers as wide as the longer signature."""
    text, pattern = sorted((left, right), key=len)
    pattern_bytes = np.frombuffer(pattern.encode(), np.uint8)
    match_masks = {
        char: int.from_bytes(
            np.packbits(pattern_bytes == ord(char), bitorder="little"), "little"
        )
        for char in set(text)
    }
    distance = len(pattern)
    last_row = len(pattern) - 1
    full_mask = (1 << len(pattern)) - 1
    v_pos, v_neg = full_mask, 0
    for match_mask in map(match_masks.get, text):
        diag_zero = (
            ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask | v_neg
        ) & full_mask
        h_pos = v_neg | full_mask ^ (diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_row) - (h_neg >> last_row)
        h_pos, h_neg = h_pos << 1 | 1, h_neg << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & full_mask
        v_neg = h_pos & diag_zero
    return distance


def edit_distances(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute row-wise Levenshtein distances of signatures with Myers's bit-vector algorithm."""
    sides = left, right
    is_short = (
        np.maximum(*(pc.binary_length(side).to_numpy() for side in sides)) <= _WORD_BITS
    )
    distances = np.zeros(len(left), np.int64)
    distances[is_short] = _short_edit_distances(
        *(side.filter(is_short) for side in sides)
    )
    distances[~is_short] = [
        *map(
            _long_edit_distance, *(side.filter(~is_short).to_pylist() for side in sides)
        )
    ]
    return distances


def compute_fingerprint_similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return one minus the normalised edit distance, maximised over the common block sizes."""
    sides = [pc.split_pattern(side, ":") for side in (left, right)]
    block_sizes = [
        pc.list_element(side, 0).cast(pa.int64()).to_numpy() for side in sides
    ]
    scores = np.zeros(len(left))
    for scales in ((1, 1), (2, 2), (1, 2), (2, 1)):
        rows = np.flatnonzero(block_sizes[0] * scales[0] == block_sizes[1] * scales[1])
        signatures = [
            pc.list_element(side, scale).take(rows)
            for side, scale in zip(sides, scales)
        ]
        max_len = np.maximum(
            *(pc.binary_length(side).to_numpy() for side in signatures)
        )
        scores[rows] = np.maximum(
            scores[rows], 1 - edit_distances(*signatures) / np.maximum(max_len, 1)
        )
    return scores


def fingerprint(text: Column | str) -> Column:
    """Return a column with the fingerprint of each text."""

    @arrow_udf("string")
    def piecewise_hash(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_fingerprints(batch) for batch in arrays.iter_slices(texts)]
        )

    return piecewise_hash(coalesce(text, lit("")))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprint columns, from 0 to 1.

    Identical fingerprints score 1 and those with no common block size score 0. The result is null
    if either input is null.
    """

    @arrow_udf("double")
    def compare(first: pa.Array, second: pa.Array) -> pa.Array:
        null_mask = pc.or_(first.is_null(), second.is_null()).to_numpy(
            zero_copy_only=False
        )
        sides = first.fill_null("2::"), second.fill_null("2::")
        scores = [
            compute_fingerprint_similarities(
                *(side[start : start + _PAIR_BATCH_SIZE] for side in sides)
            )
            for start in range(0, len(first), _PAIR_BATCH_SIZE)
        ]
        return pa.array(np.concatenate(scores), mask=null_mask)

    return compare(left, right)
