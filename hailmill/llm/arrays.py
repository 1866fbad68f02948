"""NumPy and Arrow helpers for vectorised text processing."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

# SplitMix64 generator constants.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent item index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a string or binary array without nulls."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = texts.buffers()
    is_large = texts.type in (pa.large_string(), pa.large_binary())
    count = texts.offset + len(texts) + 1
    offsets = np.frombuffer(offset_buffer, np.int64 if is_large else np.int32, count)[
        texts.offset :
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``values`` at ``offsets``."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, data_buffer]
    )


def iter_slice_bounds(
    offsets: np.ndarray, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield item ranges of at most ``limit`` elements. An oversized item gets its own range."""
    start, count = 0, len(offsets) - 1
    while start < count:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, end
        start = end


def iter_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of whole texts, about ``limit`` bytes each, to bound task memory usage."""
    for start, end in iter_slice_bounds(to_byte_buffer(texts)[1], limit):
        yield texts[start:end]


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a position-independent 64-bit hash of each ``values[start:end]``."""
    count = len(values)
    powers = np.cumprod(np.full(count + 1, GOLDEN_GAMMA, np.uint64))
    prefix_sums = np.zeros(count + 1, np.uint64)
    np.cumsum(values * powers[:count], out=prefix_sums[1:])
    aligned = (prefix_sums[ends] - prefix_sums[starts]) * powers[count - starts]
    inverse_power = np.uint64(pow(GOLDEN_GAMMA, -count, 1 << 64))
    return mix64(aligned * inverse_power + (ends - starts).astype(np.uint64))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase and split texts on whitespace; return the flattened words and per-text offsets."""
    # Arrow reads one character past trailing whitespace, so pad the last text with a valid one.
    padded = pc.utf8_lower(pa.concat_arrays([texts, pa.array(["."], texts.type)]))
    word_lists = pc.utf8_split_whitespace(padded[:-1])
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()]
    return (words if non_empty.all() else words.filter(non_empty)), offsets


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    data, offsets = to_byte_buffer(words)
    return hash_ranges(data, offsets[:-1], offsets[1:])


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities with a numerically stable sigmoid."""
    return np.exp(-np.logaddexp(0.0, -log_odds))
