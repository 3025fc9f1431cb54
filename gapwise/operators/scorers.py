"""Online feature scorers, updated per record, for merits that depend on earlier purchases."""

from abc import ABC, abstractmethod
from base64 import b64decode, b64encode
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Sequence
from math import dist, fsum, sqrt

import numpy as np

from gapwise.plans.recurrence import Checkpointable

FeatureValues = list[float | str | None]

_FIXED_POINT_SCALE = 2.0**60


class Scorer(Checkpointable, ABC):
    """Scores one stream's features. Subclass it to acquire features by a custom metric."""

    @abstractmethod
    def learn(self, label: str, values: FeatureValues) -> None:
        """Update the scorer with one record, including its acquired values.

        ``values`` holds scaled numeric values, then categorical levels, with None where missing.
        """

    @abstractmethod
    def scores(self) -> list[float | None]:
        """Return one score per feature, with None for any that cannot be scored or acquired yet."""


class WindowSeparation(Scorer):
    """Computes class separation (see `gapwise.operators.separation`) over a sliding window.

    Scores depend only on the window contents, so a restored scorer gives bit-identical results.
    """

    def __init__(self, n_numeric: int, n_categorical: int, window_size: int):
        self.window_size = window_size
        self.window = deque()
        self.n_numeric = n_numeric
        self.n_categorical = n_categorical
        self.numeric = self.categorical = None

    def learn(self, label: str, values: FeatureValues) -> None:
        if self.numeric is None:
            self._count_window()
        self.window.append((label, values))
        self._count(label, values, 1)
        if len(self.window) > self.window_size:
            self._count(*self.window.popleft(), -1)

    def learn_all(self, records: Iterable[tuple[str, FeatureValues]]) -> None:
        """Add a batch of records. Window statistics are recomputed lazily."""
        self.window = deque([*self.window, *records][-self.window_size :])
        self.numeric = self.categorical = None

    def scores(self) -> list[float | None]:
        if self.numeric is None:
            self._count_window()
        return self.numeric.scores() + [stats.score() for _, stats in self.categorical]

    def snapshot(self) -> dict:
        """Serialize the window by column. Numeric values are binary-encoded for size and speed."""
        columns = list(zip(*[values for _, values in self.window]))
        return {
            "labels": [label for label, _ in self.window],
            "numbers": b64encode(
                np.array(columns[: self.n_numeric], "<f8").tobytes()
            ).decode(),
            "levels": columns[self.n_numeric :],
        }

    def restore(self, state: dict) -> None:
        """Restore the window from a columnar or row-oriented snapshot."""
        if "window" in state:
            return self.learn_all(state["window"])
        shape = self.n_numeric, len(state["labels"])
        numbers = np.frombuffer(b64decode(state["numbers"]), "<f8").reshape(shape)
        columns = [
            *np.where(np.isnan(numbers), None, numbers).tolist(),
            *state["levels"],
        ]
        self.learn_all(zip(state["labels"], zip(*columns)))

    def _count_window(self) -> None:
        self.numeric = _ClassMeans(self.n_numeric)
        self.categorical = [
            (self.n_numeric + i, _CategoricalFeatureStats())
            for i in range(self.n_categorical)
        ]
        by_class = defaultdict(list)
        for label, values in self.window:
            by_class[label].append(values)
        for label, records in by_class.items():
            columns = list(zip(*records))
            self.numeric.admit(label, columns)
            for position, stats in self.categorical:
                for level, n in Counter(columns[position]).items():
                    if level is not None:
                        stats.count(label, level, n)

    def _count(self, label: str, values: FeatureValues, delta: int) -> None:
        self.numeric.count(label, values, delta)
        for position, stats in self.categorical:
            if values[position] is not None:
                stats.count(label, values[position], delta)


class MeanSpread(Scorer):
    """Pluggable scorer: the range of each numeric feature's class means over all records."""

    remembers = ("totals",)

    def __init__(self, n_numeric: int, n_categorical: int):
        self.totals = [{} for _ in range(n_numeric)]
        self.unrated = [None] * n_categorical

    def learn(self, label: str, values: FeatureValues) -> None:
        for by_class, value in zip(self.totals, values):
            if value is not None:
                total, count = by_class.get(label, (0.0, 0))
                by_class[label] = (total + value, count + 1)

    def scores(self) -> list[float | None]:
        class_means = [
            [total / n for total, n in by_class.values()] for by_class in self.totals
        ]
        return [
            max(means) - min(means) if means else None for means in class_means
        ] + self.unrated


class _ClassMeans:
    """Per-class means of numeric features. Fixed-point sums avoid rounding drift on removal."""

    def __init__(self, n_numeric: int):
        self.features = [(position, {}, {}) for position in range(n_numeric)]
        self.changed, self.latest = {}, [None] * n_numeric

    def admit(self, label: str, columns: Sequence[FeatureValues]) -> None:
        """Initialize a new class's statistics from all its records, one column per feature."""
        for (position, sums, means), column in zip(self.features, columns):
            if scaled := [
                int(value * _FIXED_POINT_SCALE) for value in column if value is not None
            ]:
                self.changed[position] = means
                total, n = sums[label] = sum(scaled), len(scaled)
                means[label] = float(total) / n

    def count(self, label: str, values: FeatureValues, delta: int) -> None:
        signed_scale = delta * _FIXED_POINT_SCALE
        for (position, sums, means), value in zip(self.features, values):
            if value is not None:
                self.changed[position] = means
                total, n = sums.get(label, (0, 0))
                total, n = sums[label] = total + int(value * signed_scale), n + delta
                if n:
                    means[label] = float(total) / n
                else:
                    del sums[label], means[label]

    def scores(self) -> list[float | None]:
        for position, means in self.changed.items():
            sorted_means = sorted(means.values())
            n = len(means)
            spread = dist(sorted_means, [sum(sorted_means) / n] * n) if n else None
            self.latest[position] = spread and spread * sqrt(n) / _FIXED_POINT_SCALE
        self.changed.clear()
        return self.latest


class _ClassLevelCounts:
    """Level counts for one class. ``common`` maps each other class to (pair key, shared levels)."""

    def __init__(self):
        self.counts, self.size, self.common = {}, 0, {}


class _CategoricalFeatureStats:
    """Incremental statistics for one categorical feature.

    Distances are recomputed only for pairs that include a class in ``changed``.
    """

    def __init__(self):
        self.classes = {}
        self.changed = set()
        self.distances = {}

    def count(self, label: str, level: str, delta: int) -> None:
        class_stats = self.classes.get(label) or self._admit(label)
        n = class_stats.counts[level] = class_stats.counts.get(level, 0) + delta
        class_stats.size += delta
        self.changed.add(class_stats)
        if n == delta:
            for other, (_, shared_levels) in class_stats.common.items():
                if level in other.counts:
                    shared_levels.add(level)
        elif n == 0:
            del class_stats.counts[level]
            for _, shared_levels in class_stats.common.values():
                shared_levels.discard(level)
            if not class_stats.size:
                self._dismiss(label)

    def score(self) -> float | None:
        changed, distances = self.changed, self.distances
        while changed:
            a = changed.pop()
            counts_a, size_a = a.counts, a.size
            for b, (pair_key, shared_levels) in a.common.items():
                if b in changed:
                    continue
                counts_b, size_b, overlap = b.counts, b.size, 0
                for level in shared_levels:
                    scaled_a = counts_a[level] * size_b
                    scaled_b = counts_b[level] * size_a
                    overlap += scaled_a if scaled_a < scaled_b else scaled_b
                n_levels = len(counts_a) + len(counts_b) - len(shared_levels)
                distances[pair_key] = (2.0 - 2 * overlap / (size_a * size_b)) / n_levels
        return fsum(distances.values()) if self.classes else None

    def _admit(self, label: str) -> _ClassLevelCounts:
        added = _ClassLevelCounts()
        for other_label, other in self.classes.items():
            added.common[other] = other.common[added] = (
                frozenset((label, other_label)),
                set(),
            )
        self.classes[label] = added
        return added

    def _dismiss(self, label: str) -> None:
        removed = self.classes.pop(label)
        self.changed.remove(removed)
        for other in removed.common:
            pair_key, _ = other.common.pop(removed)
            self.distances.pop(pair_key, None)
