"""Incremental decision trees, one per live stream.

This is the Hoeffding tree of Domingos and Hulten (2000) with the adaptive naive Bayes leaves of
Holmes, Kirkby and Pfahringer (2005). MLlib fits a single tree to a static table; it does not
support thousands of streams that each need their own tree updated at every record.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import e, log, log2, sqrt

import numpy as np

from gapwise.operators.bayes import (
    NaiveBayes,
    joint_predictions,
    predict_then_learn,
    lengths_to_slices,
)
from gapwise.plans.recurrence import Recurrence, RowBatch, StreamProcessor, take

# Candidate split thresholds for numeric features, in standard deviations from the mean.
_SPLIT_OFFSETS = np.linspace(-1.5, 1.5, 13)
# A logistic curve with this slope approximates the normal CDF to within 0.01.
_LOGISTIC_SLOPE = 1.702
# Information gain tolerance in bits, well above any floating-point rounding error.
_EPSILON = 1e-9


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters that control when a leaf splits.

    A split is attempted every ``grace_period`` records. The leaf splits once the best feature beats
    the second best with error probability ``risk``, or they are known to be within ``tie`` bits.
    """

    grace_period: int = 100
    risk: float = 1e-7
    tie: float = 0.05
    max_depth: int = 6


def build_tree_recurrence(settings: TreeSettings = TreeSettings()) -> Recurrence:
    """Build a recurrence that predicts each packed record and then trains on it."""
    return joint_predictions(partial(TreeNode, settings), _predict_and_grow)


class TreeNode(StreamProcessor):
    """A leaf, or a split node with a ``test`` and children for pass, fail and missing values.

    ``unexplained`` holds, per categorical feature, a lower bound on the weighted entropy (in bits)
    left after splitting on any level. More records only increase that entropy, so it bounds the
    gain until the levels are next evaluated. A leaf with low gain therefore scans its levels less
    and less often without missing a split.
    """

    remembers = ("model", "bayes_lead", "fallback", "test", "children")

    def __init__(
        self, settings: TreeSettings, n_numeric: int, n_categorical: int, depth: int = 0
    ):
        self.settings = settings
        self.widths = (n_numeric, n_categorical)
        self.depth = depth
        self.model = NaiveBayes(*self.widths)
        self.bayes_lead = 0
        self.fallback = None
        self.test = None
        self.children = []
        self.unexplained = [0.0] * n_categorical

    def restore(self, state: dict) -> None:
        super().restore(state)
        self.children = [self._child(None) for _ in state["children"]]
        for child, child_state in zip(self.children, state["children"]):
            child.restore(child_state)

    def advance(self, rows: RowBatch) -> dict[str, list]:
        return {
            "predicted": _predict_and_grow([self], rows, [len(rows["label"])]).tolist()
        }

    def leaves(
        self, rows: RowBatch, indices: np.ndarray
    ) -> Iterator[tuple["TreeNode", np.ndarray]]:
        """Route the rows at ``indices`` down the tree, yielding each leaf with its row indices."""
        if not len(indices):
            return
        if self.test is None:
            yield self, indices
            return
        kind, feature_idx, split_value = self.test
        values = rows[kind][indices, feature_idx]
        if kind == "numbers":
            branches = np.where(np.isnan(values), 2, values > split_value)
        else:
            branches = np.where(
                np.equal(values, None), 2, values != np.array(split_value, object)
            )
        for branch, child in enumerate(self.children):
            yield from child.leaves(rows, indices[branches == branch])

    def room(self) -> int | None:
        """Return the number of records until the next split attempt, or None at maximum depth."""
        if self.depth >= self.settings.max_depth:
            return None
        grace_period = self.settings.grace_period
        return grace_period - int(sum(self.model.sizes.tolist())) % grace_period

    def consider_split(self) -> None:
        """Split this leaf if the records seen so far meet the Hoeffding split criterion."""
        class_sizes = self.model.sizes
        settings = self.settings
        if len(class_sizes) < 2:
            return
        hoeffding_bound = log2(len(class_sizes)) * sqrt(
            -log(settings.risk) / (2 * class_sizes.sum())
        )
        numeric_splits = self._numeric_tests()
        max_gains = (
            _weighted_entropy(self.model.n_present.T) - self.unexplained
        ) / class_sizes.sum() + _EPSILON
        if all(gain < hoeffding_bound for gain, _ in numeric_splits) and all(
            max_gains < hoeffding_bound
        ):
            return
        candidates = [*numeric_splits, *self._level_tests(), (0.0, None), (0.0, None)]
        (best_gain, test), (second_gain, _) = sorted(
            candidates, key=lambda split: -split[0]
        )[:2]
        if best_gain - second_gain > hoeffding_bound or hoeffding_bound < min(
            settings.tie, best_gain
        ):
            majority = self.model.majority()
            self.test, self.children = test, [self._child(majority) for _ in range(3)]
            self.model = NaiveBayes(*self.widths)

    def _numeric_tests(self) -> list[tuple[float, tuple]]:
        """Find each numeric feature's best threshold, assuming a normal distribution per class."""
        count, total, sum_squares = self.model.moments.transpose(1, 2, 0)
        offset = total / np.maximum(count, 1)
        mean = self.model.origin.T + offset
        variance = np.maximum(sum_squares / np.maximum(count, 1) - offset**2, 1e-24)
        weight = count / np.maximum(count.sum(axis=1, keepdims=True), 1)
        overall_mean = (weight * mean).sum(axis=1, keepdims=True)
        overall_std = np.sqrt(
            (weight * (variance + (mean - overall_mean) ** 2)).sum(
                axis=1, keepdims=True
            )
        )
        thresholds = overall_mean + overall_std * _SPLIT_OFFSETS
        z = (thresholds[..., None] - mean[:, None]) / np.sqrt(variance[:, None])
        counts_below = count[:, None] * (1 + np.tanh(_LOGISTIC_SLOPE * z / 2)) / 2
        gains = self._gains(counts_below, count[:, None])
        best_indices = enumerate(gains.argmax(axis=1))
        return [
            (gains[i, j], ("numbers", i, float(thresholds[i, j])))
            for i, j in best_indices
        ]

    def _level_tests(self) -> list[tuple[float, tuple]]:
        """Find each categorical feature's best one-vs-rest split and update ``unexplained``.

        A level seen only once is not predictive of its class, so it is skipped. Across n records it
        reduces the weighted entropy by at most log2(e * n) bits.
        """
        n_classes = len(self.model.sizes)
        n = self.model.sizes.sum()
        splits = []
        entropy = _weighted_entropy(self.model.n_present.T)
        for i, level_counts in enumerate(self.model.level_counts):
            max_reduction = log2(e * n)
            if levels := [
                level
                for level, class_counts in level_counts.items()
                if sum(class_counts) > 1
            ]:
                counts = [
                    level_counts[level] + [0] * (n_classes - len(level_counts[level]))
                    for level in levels
                ]
                gains = self._gains(np.array(counts, float), self.model.n_present[:, i])
                splits.append((gains.max(), ("levels", i, levels[gains.argmax()])))
                max_reduction = max(max_reduction, n * gains.max())
            self.unexplained[i] = entropy[i] - max_reduction
        return splits

    def _gains(self, n_passing: np.ndarray, n_present: np.ndarray) -> np.ndarray:
        """Compute information gain per leaf record, penalizing features with many missing values."""
        return (
            _weighted_entropy(n_present)
            - _weighted_entropy(n_passing)
            - _weighted_entropy(n_present - n_passing)
        ) / self.model.sizes.sum()

    def _child(self, fallback: str | None) -> "TreeNode":
        child = TreeNode(self.settings, *self.widths, self.depth + 1)
        child.fallback = fallback
        return child


def _predict_and_grow(
    trees: Sequence[TreeNode], rows: RowBatch, lengths: Sequence[int]
) -> np.ndarray:
    """Predict and train, batching the independent leaves up to each one's next split attempt."""
    predicted = np.empty(len(rows["label"]), object)
    pending = [
        (tree, np.arange(span.start, span.stop))
        for tree, span in zip(trees, lengths_to_slices(lengths))
    ]
    while routed := [
        leaf_rows
        for node, indices in pending
        for leaf_rows in node.leaves(rows, indices)
    ]:
        row_limits = {leaf: leaf.room() for leaf, _ in routed}
        chunks = [indices[: row_limits[leaf]] for leaf, indices in routed]
        batch_indices, counts = np.concatenate(chunks), list(map(len, chunks))
        predicted[batch_indices] = _predict_in_leaves(
            list(row_limits), take(rows, batch_indices), counts
        )
        for (leaf, limit), n in zip(row_limits.items(), counts):
            if n == limit:
                leaf.consider_split()
        pending = [
            (leaf, indices[n:])
            for (leaf, indices), n in zip(routed, counts)
            if n < len(indices)
        ]
    return predicted


def _predict_in_leaves(
    leaves: Sequence[TreeNode], rows: RowBatch, counts: Sequence[int]
) -> np.ndarray:
    """Predict with naive Bayes or the majority class, whichever has been more accurate per leaf."""
    majority, bayes = predict_then_learn([leaf.model for leaf in leaves], rows, counts)
    lead_deltas = (bayes == rows["label"]).astype(int) - (majority == rows["label"])
    cumulative_lead = np.append(0, lead_deltas.cumsum())
    bounds = np.cumsum([0, *counts])
    lead_offsets = (
        np.array([leaf.bayes_lead for leaf in leaves]) - cumulative_lead[bounds[:-1]]
    )
    predicted = np.where(
        lead_offsets.repeat(counts) + cumulative_lead[:-1] >= 0, bayes, majority
    )
    for leaf, lead in zip(
        leaves, (lead_offsets + cumulative_lead[bounds[1:]]).tolist()
    ):
        leaf.bayes_lead = lead
    fallbacks = np.array([leaf.fallback for leaf in leaves], object).repeat(counts)
    return np.where(np.equal(predicted, None), fallbacks, predicted)


def _weighted_entropy(counts: np.ndarray) -> np.ndarray:
    """Return the entropy of the class counts along the last axis, multiplied by their total."""
    probabilities = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1e-12)
    return -(counts * np.log2(np.maximum(probabilities, 1e-12))).sum(axis=-1)
