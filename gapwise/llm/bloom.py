"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

Counts are quantised to logarithmic levels, and a key at level ``q`` is inserted as the ``q``
members ``(key, 1) .. (key, q)``. A lookup probes successive levels until one is absent. Levels are
never underestimated, and the probability of overestimating by ``d`` is the false-positive rate
raised to the power ``d``.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from gapwise.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges


@dataclass(frozen=True)
class LogFrequencyCode:
    """Bloom filter codec for counts. Ten bits per member give a 0.8% false-positive rate."""

    base: float = 2.0
    bits_per_member: int = 10

    def __post_init__(self):
        if self.base <= 1 or self.bits_per_member < 1:
            raise ValueError(
                "the base must be above 1, and a member needs at least one bit"
            )

    @cached_property
    def _floors(self) -> np.ndarray:
        """The minimum count for each level, starting at level 1."""
        return np.unique(
            np.ceil(self.base ** np.arange(math.log(2**64, self.base) + 1))
        )

    @cached_property
    def _n_probes(self) -> int:
        return max(round(self.bits_per_member * math.log(2)), 1)

    def levels(self, counts: np.ndarray) -> np.ndarray:
        """Quantise counts to levels. A count of 0 maps to level 0."""
        return np.searchsorted(self._floors, counts, side="right")

    def typical_counts(self, levels: np.ndarray) -> np.ndarray:
        """Return the geometric midpoint of each level's count range."""
        midpoints = np.sqrt(self._floors[:-1] * (self._floors[1:] - 1))
        return np.concatenate(([0.0], midpoints))[levels]

    def write(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Encode distinct keys and their counts in a filter sized to fit, and return its bytes."""
        levels = self.levels(counts)
        members = _members(
            np.repeat(keys, levels), concat_ranges(np.ones_like(levels), levels)
        )
        bits = np.zeros(8 * (len(members) * self.bits_per_member // 8 + 8), bool)
        for probe in range(self._n_probes):
            bits[_bit_positions(members, probe, np.uint64(len(bits)))] = True
        return np.packbits(bits, bitorder="little")

    def read(
        self,
        filters: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        keys: np.ndarray,
    ) -> np.ndarray:
        """Look up each key's level in its corresponding filter, ``filters[start:end]``."""
        levels = np.zeros(len(keys), np.int16)
        n_bits = (8 * (ends - starts)).astype(np.uint64)
        candidates = np.arange(len(keys))
        for level in range(1, len(self._floors)):
            members = _members(keys[candidates], np.array([level]))
            for probe in range(self._n_probes):
                positions = _bit_positions(members, probe, n_bits[candidates])
                hits = np.flatnonzero(
                    filters[starts[candidates] + (positions >> 3)] >> (positions & 7)
                    & 1
                )
                candidates = candidates[hits]
                members = members[hits]
            if not len(candidates):
                break
            levels[candidates] = level
        return levels


def _members(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    return mix64(keys + levels.astype(np.uint64) * GOLDEN_GAMMA)


def _bit_positions(members: np.ndarray, probe: int, n_bits: np.ndarray) -> np.ndarray:
    multiplier = np.uint64(pow(int(GOLDEN_GAMMA), probe, 2**64))
    return ((members * multiplier >> 32) * n_bits >> 32).view(np.int64)
