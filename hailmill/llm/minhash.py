"""Word n-gram shingling, MinHash LSH banding and exact Jaccard similarity within a single task."""

from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa

from hailmill.llm import arrays

_SHINGLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts by Jaccard similarity on shingles of ``words`` words.

    Texts match at or above ``threshold``. A pair at the threshold is detected with probability
    ``recall``, and more similar pairs with a higher probability.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128

    def banding(self) -> tuple[int, int]:
        """Return the ``(bands, rows_per_band)`` that meet the target recall.

        Uses as many rows per band as possible to minimise false-positive candidates.
        """
        for rows_per_band in range(self.max_hashes, 0, -1):
            collision_prob = self.threshold**rows_per_band
            num_bands = (
                ceil(log(1 - self.recall) / np.log1p(-collision_prob))
                if collision_prob < 1
                else 1
            )
            if num_bands * rows_per_band <= self.max_hashes:
                return num_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all shingles and each text's offsets into them.

    A text with fewer than ``shingle_size`` words produces a single shingle.
    """
    words, word_offsets = arrays.split_words(texts)
    counts = np.maximum(np.diff(word_offsets) - shingle_size + 1, 1)
    starts = arrays.expand_ranges(word_offsets[:-1], counts)
    ends = np.minimum(starts + shingle_size, np.repeat(word_offsets[1:], counts))
    return arrays.hash_ranges(
        arrays.hash_words(words), starts, ends
    ), arrays.lengths_to_offsets(counts)


def shingle_sets(texts: pa.Array, shingle_size: int) -> pa.Array:
    """Return each text's distinct shingle hashes as one binary value."""
    return pa.concat_arrays(
        [_distinct_shingles(chunk, shingle_size) for chunk in arrays.iter_slices(texts)]
    )


def _distinct_shingles(texts: pa.Array, shingle_size: int) -> pa.Array:
    hashes, offsets = shingles(texts, shingle_size)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    distinct_indices = arrays.find_run_starts(hashes, arrays.owners(offsets))
    return arrays.to_binary_array(
        hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)
    )


def band_hashes(texts: pa.Array, similarity: SimilarityConfig) -> np.ndarray:
    """Return a matrix with one row per text and one hash per band of its MinHash signature."""
    num_bands, rows_per_band = similarity.banding()
    hashes, offsets = shingles(texts, similarity.words)
    # Odd integers form a multiplicative group modulo 2**32, so each odd multiplier permutes them.
    values = hashes.astype(np.uint32) | np.uint32(1)
    multipliers = arrays.mix64(np.arange(1, num_bands * rows_per_band + 1)).astype(
        np.uint32
    ) | np.uint32(1)
    permuted = np.empty_like(values)
    min_hashes = [
        np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), offsets[:-1])
        for multiplier in multipliers
    ]
    combined = arrays.mix64(np.arange(1, num_bands + 1))[:, None]
    for row in np.reshape(min_hashes, (rows_per_band, num_bands, len(texts))):
        combined = arrays.mix64(combined + row)
    return combined.T.view(np.int64)


def jaccard_matrix(sets: pa.Array, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise Jaccard similarity of the ``shingle_sets`` at ``left`` and ``right``."""
    data, offsets = arrays.to_byte_buffer(sets)
    hashes = data.view(np.uint64)
    offsets = offsets // 8
    order = np.argsort(hashes)
    doc_freqs = np.diff(arrays.find_run_starts(hashes[order]), append=len(order))
    text_indices = arrays.owners(offsets)[order[np.repeat(doc_freqs > 1, doc_freqs)]]
    shingle_offsets = arrays.lengths_to_offsets(doc_freqs[doc_freqs > 1])
    intersection_sizes = np.zeros((len(left), len(right)))
    for start in range(0, len(shingle_offsets) - 1, _SHINGLE_BATCH_SIZE):
        batch_offsets = shingle_offsets[start : start + _SHINGLE_BATCH_SIZE + 1]
        incidence = np.zeros((len(sets), len(batch_offsets) - 1), np.float32)
        incidence[
            text_indices[batch_offsets[0] : batch_offsets[-1]],
            arrays.owners(batch_offsets),
        ] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    set_sizes = np.diff(offsets)
    return intersection_sizes / (
        set_sizes[left, None] + set_sizes[right] - intersection_sizes
    )
