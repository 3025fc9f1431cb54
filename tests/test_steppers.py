"""Property-based tests for executor-side code, using generated streams."""

import json

import numpy as np
from hypothesis import settings
from hypothesis import strategies as st
from gapwise.operators.bayes import predictions
from gapwise.operators.scorers import WindowSeparation
from gapwise.operators.selection import STRATEGIES
from gapwise.operators.tree import TreeNode, TreeSettings
from gapwise.plans.recurrence import to_json
from gapwise.policy import BUDGET_POLICIES, Policy
from tests.support.tables import CATEGORICAL_FEATURES, NUMERIC_FEATURES

FEATURE_COUNTS_JSON = '{"n_numeric": 5, "n_categorical": 3}'

hypothesis_settings = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)
policies = st.builds(
    Policy,
    strategy=st.sampled_from(STRATEGIES),
    k=st.integers(1, 9),
    window_size=st.integers(1, 25),
    cost_strategy=st.sampled_from(["equal", "increasing", "decreasing"]),
    budget_policy=st.sampled_from(BUDGET_POLICIES),
    budget_rate=st.sampled_from([0, 0.25, 1, 4]),
    feedback=st.booleans(),
)
seeds = st.integers(0, 2**32)
cuts = st.sets(st.integers(1, 89), max_size=6)


def stream(seed, size=90):
    """Generate records with many nulls and ties, labelled mostly by ``x`` and ``color``."""
    rng = np.random.default_rng(seed)

    def inject_nulls(values, missing_rate):
        return {
            name: None if rng.random() < missing_rate else value
            for name, value in values.items()
        }

    records = []
    for _ in range(size):
        values = {
            name: round(rng.normal(), int(rng.integers(3))) for name in NUMERIC_FEATURES
        }
        values |= {
            name: "abcdefgh"[: rng.integers(n)]
            for name, n in zip(CATEGORICAL_FEATURES, (2, 3, 9))
        }
        label = f"{values['x'] > 0} {values['color']}" if rng.random() < 0.9 else "rare"
        records.append(
            inject_nulls(values, 0.3)
            | {"label": label, "truth": inject_nulls(values, 0.1)}
        )
    return records


def test_serialized_window_is_compact_and_restores_exact_scores():
    scorer = WindowSeparation(5, 1, 200)
    for i, numbers in enumerate(np.random.default_rng(0).random((300, 5)).tolist()):
        scorer.learn(
            "abc"[i % 3], [*numbers[:4], numbers[4] if i % 7 else None, "uv"[i % 2]]
        )
    assert len(to_json(scorer)) < 200 * 5 * 14
    for state_json in (to_json(scorer), to_json({"window": list(scorer.window)})):
        restored = WindowSeparation(5, 1, 200)
        restored.restore(json.loads(state_json))
        assert restored.scores() == scorer.scores()


def test_low_gain_leaf_backs_off_categorical_split_attempts(monkeypatch):
    original_level_tests = TreeNode._level_tests
    calls = []
    monkeypatch.setattr(
        TreeNode,
        "_level_tests",
        lambda leaf: calls.append(leaf) or original_level_tests(leaf),
    )
    rng = np.random.default_rng(0)
    leaf = TreeNode(TreeSettings(), 1, 1)
    call_counts = []
    for _ in range(4):
        calls.clear()
        labels, levels = (
            rng.integers(n, size=20_000).astype(str).astype(object) for n in (3, 50)
        )
        leaf.advance(
            {
                "label": labels,
                "numbers": np.ones((20_000, 1)),
                "levels": levels[:, None],
            }
        )
        call_counts.append(len(calls))
    assert leaf.test is None and 2 * call_counts[-1] < call_counts[0] < 100
