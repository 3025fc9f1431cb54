import random

import numpy as np
import pytest
from gapwise.llm.quality_rules import estimate_accuracies
from tests.llm.corpus import generate_low_quality_text, generate_prose

LABEL_SCHEMA = "doc_id long, quality int"
EDGE_CASE_ROWS = [(-1, None), (-2, ""), (None, "no id"), (-3, "twice"), (-3, "twice")]


@pytest.fixture(scope="module")
def graded():
    """Return (doc_id, text) rows in which every fifth text is low quality."""
    rng = random.Random(9)
    return [
        (
            i,
            (
                generate_prose(rng, rng.randint(30, 300))
                if i % 5
                else generate_low_quality_text(rng, i)
            ),
        )
        for i in range(400)
    ]


def test_estimates_rule_accuracies_without_labels():
    rng = np.random.default_rng(2)
    accuracy_on_good = np.array([0.99, 0.9, 0.8, 0.95, 0.6])
    accuracy_on_bad = np.array([0.7, 0.9, 0.85, 0.5, 0.55])
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((100_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((100_000, 5)) < 0.8)
    model = estimate_accuracies((), *np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
