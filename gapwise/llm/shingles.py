"""Shingling, min-max hash signatures and exact Jaccard comparison within bounded groups."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from gapwise.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    mix64,
    concat_ranges,
    row_sums,
    find_run_bounds,
)
from gapwise.llm.words import Words, window_hashes

# Maximum cells of the set-by-shingle matrix to materialize at once when counting intersections.
_MAX_MATRIX_CELLS = 4 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard threshold and LSH parameters for near-duplicate detection.

    Each band stores the minimum and maximum hash per permutation, so the defaults produce 240
    values from 120 hash evaluations. The false negative rate across the 40 bands is about
    1 in 200,000 at a similarity of 0.8, and 1 in 170 million at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    permutations_per_band: int = 3
    seed: int = 42

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if min(self.shingle_words, self.bands, self.permutations_per_band) < 1:
            raise ValueError("shingle words, bands and permutations must be at least 1")

    def is_met(self, intersection_size, size, other_size):
        """Check whether Jaccard similarity meets the threshold. Accepts ints, arrays or columns."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return (
            intersection_size * ratio.denominator
            >= (size + other_size - intersection_size) * ratio.numerator
        )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and the per-text bounds.

    A text with fewer than ``width`` words yields one shingle. A text with no words yields none.
    """
    words = Words(texts, fold=True)
    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    bounds = sizes_to_bounds(sizes)
    padded = np.concatenate((words.hashes, np.zeros(width, np.uint64)))
    hashes = window_hashes(padded, width)[concat_ranges(words.bounds[:-1], sizes)]
    for count in range(1, width):
        short_rows = np.flatnonzero(words.counts == count)
        word_hashes = words.hashes[
            concat_ranges(words.bounds[short_rows], words.counts[short_rows])
        ]
        hashes[bounds[short_rows]] = window_hashes(word_hashes, count)[::count]
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    distinct_indices = find_run_bounds(hashes, np.repeat(np.arange(len(sizes)), sizes))[
        :-1
    ]
    return hashes[distinct_indices], np.searchsorted(distinct_indices, bounds)


def min_max_signatures(
    shingles: np.ndarray, bounds: np.ndarray, n_permutations: int, seed: int
) -> np.ndarray:
    """Compute the minimum and maximum hash, indexed by permutation and set (Ji et al., 2013).

    The probability that two sets share a given extreme equals their Jaccard similarity. The two
    extremes are sampled without replacement, so averaging them gives slightly lower variance
    than averaging two minima.
    """
    nonempty_rows = np.flatnonzero(np.diff(bounds))
    starts = bounds[nonempty_rows]
    # Multiplying by an odd number permutes the odd 32-bit integers.
    odd_hashes = shingles.astype(np.uint32) | 1
    random_values = mix64(
        np.arange(1, n_permutations + 1, dtype=np.uint64) * GOLDEN_GAMMA + seed % 2**64
    )
    signatures = np.zeros((n_permutations, len(bounds) - 1, 2), np.uint32)
    permuted = np.empty_like(odd_hashes)
    for min_max, multiplier in zip(signatures, random_values.astype(np.uint32) | 1):
        np.multiply(odd_hashes, multiplier, out=permuted)
        min_max[nonempty_rows, 0] = np.minimum.reduceat(permuted, starts)
        min_max[nonempty_rows, 1] = np.maximum.reduceat(permuted, starts)
    return signatures


def band_keys(
    shingles: np.ndarray, bounds: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Compute each set's LSH bucket key per band, seeded by band to keep the buckets separate."""
    bands = config.bands
    permutations_per_band = config.permutations_per_band
    signatures = min_max_signatures(
        shingles, bounds, bands * permutations_per_band, config.seed
    )
    keys = np.arange(bands, dtype=np.uint64)[:, None]
    for min_max in signatures.view(np.uint64).reshape(permutations_per_band, bands, -1):
        keys = mix64(keys * GOLDEN_GAMMA + min_max)
    return keys.T


def find_spanning_edges(
    shingles: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    config: SimilarityConfig,
) -> list[tuple[int, int]]:
    """Return the edges of a spanning forest that connects the labels of similar sets."""
    sizes = np.diff(bounds)
    _, shingle_ids, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[shingle_ids] > 1
    n_shared = row_sums(is_shared, bounds)
    is_candidate = config.is_met(n_shared, sizes, n_shared)
    if len(set(labels[is_candidate].tolist())) < 2:
        return []
    intersections = _count_intersections(
        shingle_ids[is_shared & np.repeat(is_candidate, sizes)], n_shared[is_candidate]
    )
    sizes = sizes[is_candidate]
    labels = labels[is_candidate]
    edges = []
    for row, intersection_sizes in enumerate(intersections):
        is_similar = config.is_met(
            intersection_sizes.astype(np.int64), sizes[row], sizes
        )
        for other_label in set(labels[is_similar & (labels != labels[row])].tolist()):
            edges.append((int(labels[row]), other_label))
            labels[labels == other_label] = labels[row]
    return edges


def _count_intersections(shingle_ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    rows = np.repeat(np.arange(len(sizes)), sizes)
    distinct_ids, columns = np.unique(shingle_ids, return_inverse=True)
    intersections = np.zeros((len(sizes), len(sizes)), np.int32)
    block_width = min(max(_MAX_MATRIX_CELLS // len(sizes), 1), len(distinct_ids))
    for start in range(0, len(distinct_ids), block_width):
        in_block = (columns >= start) & (columns < start + block_width)
        matrix = np.zeros((len(sizes), block_width), np.float32)
        matrix[rows[in_block], columns[in_block] - start] = 1
        intersections += (matrix @ matrix.T).astype(np.int32)
    return intersections
