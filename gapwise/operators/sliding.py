"""Per-record feature merits, computed over a sliding window of preceding records or at random.

Both operators add a ``merits`` array with one value per feature, null if the feature has no merit.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from gapwise.features import Features
from gapwise.functions.draws import DEFAULT_SEED, uniform
from gapwise.functions.money import Amount, money, score_per_cost
from gapwise.functions.sql import array, derive, quoted
from gapwise.operators.scaling import scale_running
from gapwise.plans.recurrence import (
    Recurrence,
    RowBatch,
    StreamProcessor,
    scan_with_lookback,
    take,
)
from gapwise.plans.streams import Streams

DEFAULT_WINDOW = 100

# Records are scored in chunks to bound the size of the (records, classes, levels) array.
_MAX_STEP_ROWS = 256
_MAX_STEP_CELLS = 4_000_000


def compute_sliding_merits(
    records: Streams,
    features: Features,
    window_size: int,
    costs: Sequence[Amount],
    keep: Sequence[str] = (),
) -> Streams:
    """Score each record's features by class separation over the preceding observed records.

    Numeric values are scaled once, on arrival. The output has ``gaps``, ``scores``, ``merits`` and
    the SQL expressions in ``keep``. A SQL window frame would re-aggregate all its rows for every
    record, class and level, whereas this needs one cumulative sum per block of records.
    """
    numeric_cols = {
        f"_number_{i}": quoted(name) for i, name in enumerate(features.numeric)
    }
    levels_sql = array(
        (f"string({quoted(name)})" for name in features.categorical), "string"
    )
    projected = scale_running(
        records.derive(**numeric_cols), list(numeric_cols)
    ).select(
        *keep,
        f"{features.gaps} AS gaps",
        "string(label) AS _label",
        f"{levels_sql} AS _levels",
        *numeric_cols,
    )
    recurrence = Recurrence(
        partial(SlidingSeparation, window_size),
        inputs={
            "label": "_label",
            "numbers": array(numeric_cols, "double"),
            "levels": "_levels",
        },
        outputs={"scores": "array<double>"},
        consumes=["_label", "_levels", *numeric_cols],
    )
    scored = scan_with_lookback(projected, recurrence, window_size)
    merits = [
        score_per_cost(f"scores[{i}]", money(cost)) for i, cost in enumerate(costs)
    ]
    return scored.derive(merits=array(merits, "double"))


def random_merits_sql(
    gaps_sql: str, identity: Sequence[str], seed: int = DEFAULT_SEED
) -> str:
    """Build SQL that assigns a uniform random merit to each missing feature and null to the rest."""
    return f"transform({gaps_sql}, (gap, i) -> if(gap, {uniform(seed, 'merit', 'i', *identity)}, NULL))"


def random_merits(
    rows: DataFrame, identity: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a ``merits`` column using `random_merits_sql`. Requires a ``gaps`` column."""
    return derive(rows, merits=random_merits_sql("gaps", identity, seed))


def explode_merits(rows: DataFrame, features: Features) -> DataFrame:
    """Explode ``merits`` into one row per record and feature with a non-null ``merit``."""
    cells = rows.selectExpr("*", "posexplode_outer(merits) AS (feature_idx, merit)")
    return derive(
        cells.where("merit IS NOT NULL"), feature=f"{features.name_array}[feature_idx]"
    )


class SlidingSeparation(StreamProcessor):
    """Scores consecutive records, buffering the last ``window_size`` of them between batches."""

    def __init__(self, window_size: int):
        self.window_size = window_size
        self.tail: RowBatch | None = None

    def advance(self, rows: RowBatch) -> dict[str, np.ndarray]:
        n_lookback = 0
        if self.tail:
            n_lookback = len(self.tail["label"])
            rows = {
                name: np.concatenate([self.tail[name], rows[name]]) for name in rows
            }
        self.tail = take(rows, slice(-self.window_size, None))

        max_span_rows = min(len(rows["label"]), self.window_size + _MAX_STEP_ROWS)
        cells_per_row = min(len(set(rows["label"])), max_span_rows) * max_span_rows
        chunk_size = min(max(_MAX_STEP_CELLS // cells_per_row, 1), _MAX_STEP_ROWS)
        starts = range(n_lookback, len(rows["label"]), chunk_size)
        return {
            "scores": np.vstack(
                [self._score(rows, start, start + chunk_size) for start in starts]
            )
        }

    def _score(self, rows: RowBatch, start: int, end: int) -> np.ndarray:
        span = slice(max(start - self.window_size, 0), end)
        windows = _Windows(rows["label"][span], start - span.start, self.window_size)
        categorical_scores = [
            windows.level_distances(levels) for levels in rows["levels"][span].T
        ]
        return np.column_stack(
            [windows.mean_distances(rows["numbers"][span]), *categorical_scores]
        )


class _Windows:
    """Sliding windows over a chunk. The first ``n_lookback`` rows only fill the initial window."""

    def __init__(self, labels: np.ndarray, n_lookback: int, size: int):
        self.classes, class_names = pd.factorize(labels)
        self.shape = (len(labels) - n_lookback + 1, len(class_names))
        entry_window = np.arange(len(labels)) + 1 - n_lookback
        self.enters = np.maximum(entry_window, 0) * len(class_names) + self.classes
        self.leaves = (
            np.minimum(entry_window + size, self.shape[0] - 1) * len(class_names)
            + self.classes
        )

    def totals(self, bins: np.ndarray, weights: np.ndarray, n_bins: int) -> np.ndarray:
        """Sum weights by window, class and bin, as a cumulative sum of row entries minus exits."""
        n_cells = self.shape[0] * self.shape[1] * n_bins
        entering, leaving = (
            np.bincount(
                (indices[:, None] * n_bins + bins).ravel(), weights.ravel(), n_cells
            )
            for indices in (self.enters, self.leaves)
        )
        return (entering - leaving).reshape(*self.shape, n_bins)[:-1].cumsum(axis=0)

    def mean_distances(self, values: np.ndarray) -> np.ndarray:
        present = ~np.isnan(values)
        bins = np.arange(values.shape[1])
        counts = self.totals(bins, present, len(bins))
        sums = self.totals(bins, np.where(present, values, 0), len(bins))
        has_values = counts > 0
        n_classes = np.where(has_values.any(axis=1), has_values.sum(axis=1), np.nan)
        means = sums * has_values / np.maximum(counts, 1)
        deviations = (means - (means.sum(axis=1) / n_classes)[:, None]) * has_values
        return np.sqrt(n_classes * (deviations**2).sum(axis=1))

    def level_distances(self, levels: np.ndarray) -> np.ndarray:
        codes = pd.factorize(levels)[0] + 1
        # Levels that occur only once cannot be shared by two classes, so they all map to bin 0.
        is_repeated = np.bincount(codes, codes > 0) > 1
        bins = (is_repeated.cumsum() * is_repeated)[codes]
        counts = self.totals(bins[:, None], codes > 0, bins.max() + 1)
        class_sizes = counts.sum(axis=2)
        has_level = counts[..., 1:] > 0
        n_levels = counts[..., 0] + has_level.sum(axis=2)
        frequencies = counts[..., 1:] / np.maximum(class_sizes, 1)[..., None]
        score = np.where(class_sizes.any(axis=1), 0.0, np.nan)
        for i in range(1, self.shape[1]):
            overlap = np.minimum(frequencies[:, :i], frequencies[:, i, None])
            union_size = (
                n_levels[:, :i]
                + n_levels[:, i, None]
                - np.count_nonzero(overlap, axis=2)
            )
            both_present = class_sizes[:, :i] * class_sizes[:, i, None] > 0
            score += (
                both_present * (2 - 2 * overlap.sum(axis=2)) / np.maximum(union_size, 1)
            ).sum(axis=1)
        return np.maximum(score, 0)
