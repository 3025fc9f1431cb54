import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gapwise.llm.packing import shortest_pack_first
from tests.llm import brute_force

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), max_size=80))
def test_packing_patterns_match_worst_fit_decreasing(lengths):
    patterns = shortest_pack_first(Counter(lengths), capacity=16)
    packed_counts = Counter()
    for pack_size, runs, n_packs in patterns:
        assert pack_size == sum(length * repeats for length, repeats in runs)
        packed_counts.update({length: repeats * n_packs for length, repeats in runs})
    assert packed_counts == Counter(lengths) and len(patterns) <= 2 * len(packed_counts)
    pack_sizes = sorted(
        pack_size for pack_size, _, n_packs in patterns for _ in range(n_packs)
    )
    assert pack_sizes == brute_force.worst_fit_decreasing(lengths, capacity=16)
