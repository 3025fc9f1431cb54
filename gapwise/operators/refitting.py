"""Per-stream decision trees, periodically refitted on a sliding window of records.

Each prediction depends only on a bounded window of earlier records, so all blocks of a long stream
can be predicted in parallel and the tree adapts to concept drift. MLlib would need a separate job
for each of these thousands of small trees.
"""

from collections import defaultdict
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby

import numpy as np

from gapwise.operators.bayes import predictions
from gapwise.plans.recurrence import RowBatch, StreamProcessor, scan_with_lookback, take
from gapwise.plans.streams import Streams

# Number of quantile bins per feature. The bin edges are the candidate split thresholds.
_BINS = 32


@dataclass(frozen=True)
class RefitSettings:
    """Settings for refitting a tree every ``refit_every`` records on the last ``training_rows``.

    Until the first scheduled refit, the tree is refitted whenever the record count doubles. A split
    must leave at least ``min_leaf`` records on each side and reduce the count-weighted Gini
    impurity by more than ``min_gain``.
    """

    refit_every: int = 100
    training_rows: int = 500
    max_depth: int = 8
    min_leaf: int = 3
    min_gain: float = 2.0

    def __post_init__(self):
        if min(self.refit_every, self.training_rows, self.min_leaf) < 1:
            raise ValueError(
                "refit_every, training_rows and min_leaf must be at least 1"
            )

    def fitted_at(self, seq: int) -> int:
        """Return the stream's record count when the tree that predicts ``seq`` was fitted."""
        return seq - seq % self.refit_every or 1 << seq.bit_length() >> 1


def predict_tree(
    records: Streams, settings: RefitSettings = RefitSettings()
) -> Streams:
    """Classify packed records, replacing ``numbers`` and ``levels`` with ``predicted``."""
    learner = predictions(partial(RefittedTree, settings))
    seq_learner = replace(learner, inputs=learner.inputs | {"seq": "seq"}, settings={})
    return scan_with_lookback(
        records, seq_learner, settings.training_rows + settings.refit_every
    )


class RefittedTree(StreamProcessor):
    """Predicts consecutive records, returning None where the training window is unavailable."""

    def __init__(self, settings: RefitSettings):
        self.settings, self.tail = settings, None

    def advance(self, rows: RowBatch) -> dict[str, list]:
        settings = self.settings
        buffer = rows
        predicted = []
        if self.tail:
            buffer = {
                name: np.concatenate([self.tail[name], rows[name]]) for name in rows
            }
        self.tail = take(
            buffer, slice(-settings.training_rows - settings.refit_every, None)
        )
        offset = int(buffer["seq"][0])
        for end, seqs in groupby(rows["seq"].tolist(), settings.fitted_at):
            test_idx = np.array(list(seqs)) - offset
            start = max(end - settings.training_rows, 0)
            if offset <= start < end:
                tree = _Tree(
                    take(buffer, slice(start - offset, end - offset)), settings
                )
                predicted.extend(tree.predict(take(buffer, test_idx)))
            else:
                predicted.extend([None] * len(test_idx))
        return {"predicted": predicted}


@dataclass(frozen=True)
class _SplitNode:
    """A three-way split on a feature: at or below ``last_bin``, above it, or missing.

    Each branch is either another split or a class index.
    """

    feature: int
    last_bin: int
    branches: tuple = ()

    def branch_of(self, bins: np.ndarray) -> np.ndarray:
        feature_bins = bins[:, self.feature]
        return (feature_bins > self.last_bin).astype(int) + (feature_bins == _BINS)


class _Tree:
    def __init__(self, rows: RowBatch, settings: RefitSettings):
        self.settings = settings
        self.labels, targets = np.unique(rows["label"], return_inverse=True)
        self.level_values = [
            self._level_values(column, targets) for column in rows["levels"].T
        ]
        matrix = self._points(rows)
        quantile_idx = (
            np.arange(1, _BINS)[:, None] * (~np.isnan(matrix)).sum(axis=0) // _BINS
        )
        self.cuts = np.take_along_axis(np.sort(matrix, axis=0), quantile_idx, axis=0)
        self.root = self._grow(self._bins(matrix), targets, depth=0, fallback=0)

    def predict(self, rows: RowBatch) -> np.ndarray:
        return self.labels[_traverse_tree(self.root, self._bins(self._points(rows)))]

    def _level_values(
        self, levels: np.ndarray, targets: np.ndarray
    ) -> dict[str, float]:
        """Target-encode each level as its mean class index.

        Levels with fewer than ``min_leaf`` records are treated as missing.
        """
        by_level = defaultdict(list)
        for level, target in zip(levels.tolist(), targets.tolist()):
            by_level[level].append(target)
        by_level.pop(None, None)
        min_count = self.settings.min_leaf
        return {
            level: sum(y) / len(y)
            for level, y in by_level.items()
            if len(y) >= min_count
        }

    def _points(self, rows: RowBatch) -> np.ndarray:
        columns = zip(self.level_values, rows["levels"].T.tolist())
        encoded = [
            np.array(list(map(mapping.get, levels)), float)
            for mapping, levels in columns
        ]
        return np.column_stack([rows["numbers"], *encoded])

    def _bins(self, matrix: np.ndarray) -> np.ndarray:
        return np.where(
            np.isnan(matrix), _BINS, (matrix > self.cuts[:, None]).sum(axis=0)
        )

    def _grow(self, bins: np.ndarray, targets: np.ndarray, depth: int, fallback: int):
        settings = self.settings
        class_counts = np.bincount(targets)
        majority = int(class_counts.argmax()) if len(targets) else fallback
        purity_threshold = _weighted_gini_purity(class_counts) + settings.min_gain
        if (
            depth == settings.max_depth
            or len(targets) <= purity_threshold
            or not bins.size
        ):
            return majority
        shape = bins.shape[1], _BINS + 1, len(class_counts)
        flat_idx = (np.arange(shape[0]) * shape[1] + bins) * shape[2] + targets[:, None]
        histogram = np.bincount(flat_idx.ravel(), minlength=np.prod(shape)).reshape(
            shape
        )
        left = histogram[:, :_BINS].cumsum(axis=1)
        right = left[:, -1:] - left
        is_valid = np.minimum(left.sum(axis=2), right.sum(axis=2)) >= settings.min_leaf
        purities = is_valid * (
            _weighted_gini_purity(left)
            + _weighted_gini_purity(right)
            + _weighted_gini_purity(histogram[:, _BINS:])
        )
        if purities.max() <= purity_threshold:
            return majority
        split = _SplitNode(*divmod(int(purities.argmax()), _BINS))
        masks = split.branch_of(bins) == np.arange(3)[:, None]
        branches = (
            self._grow(bins[mask], targets[mask], depth + 1, majority) for mask in masks
        )
        return replace(split, branches=tuple(branches))


def _traverse_tree(node: _SplitNode | int, bins: np.ndarray) -> np.ndarray:
    if not isinstance(node, _SplitNode):
        return np.full(len(bins), node)
    branch_idx = node.branch_of(bins)
    predicted = np.empty(len(bins), int)
    for i in set(branch_idx.tolist()):
        predicted[branch_idx == i] = _traverse_tree(
            node.branches[i], bins[branch_idx == i]
        )
    return predicted


def _weighted_gini_purity(counts: np.ndarray) -> np.ndarray:
    """Return ``record count * (1 - Gini impurity)``, given class counts on the last axis."""
    return np.einsum("...c,...c", counts, counts) / np.maximum(
        np.einsum("...c->...", counts), 1
    )
