"""Prequential (test-then-train) naive Bayes: predict each record from earlier ones in its stream.

The model consists of additive counts and moments, so a long stream needs no sequential pass:
Spark sums the statistics of the preceding blocks, and all blocks are scored in parallel.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from functools import partial
from itertools import accumulate, groupby, pairwise

import numpy as np
from pyspark.sql import DataFrame

from gapwise.functions.sql import aggregate, derive, comma_separated
from gapwise.operators.records import PACKED_INPUTS, PACKED_WIDTHS
from gapwise.plans.recurrence import (
    ProcessorOutputs,
    Recurrence,
    RowBatch,
    StreamProcessor,
    ProcessorInputs,
    advance,
    advance_in_place,
    take,
)
from gapwise.plans.streams import RunningAggregate, Streams

VARIANCE_FLOOR = 0.01
TIE_MARGIN = 1e-6

# Records are scored in steps to bound the size of the (records, classes, features) array.
_MAX_STEP_CELLS = 200_000

# Takes learners, their concatenated rows and the row count per learner; returns all predictions.
JointPredictor = Callable[
    [Sequence[StreamProcessor], RowBatch, Sequence[int]], np.ndarray
]


def predict_naive_bayes(records: Streams) -> Streams:
    """Replace the ``numbers`` and ``levels`` columns of packed records with ``predicted``.

    Numeric features are Gaussian per class, and categorical features use Laplace smoothing. A
    feature is used only if every class seen so far has a value for it. Ties go to the smallest
    label. Unlabelled records get a prediction but do not update the model.
    """
    keys, sizes = records.keys, records.sizes

    def predict_short_streams(rows: DataFrame) -> DataFrame:
        recurrence = joint_predictions(NaiveBayes, _predict_labels)
        if rows is records.in_order:
            return advance_in_place(rows, keys, recurrence)
        return advance(rows, keys, recurrence, sizes.tasks, dealt_by=records.dealt_by)

    def predict_long_streams(rows: DataFrame) -> DataFrame:
        blocks = derive(rows, _block=f"seq div {sizes.block_rows}")
        prior_stats = _compute_prior_statistics(blocks, keys)
        recurrence = joint_predictions(_BlockModel, _predict_labels)
        return advance(
            blocks, [*keys, "_block"], recurrence, sizes.tasks, prior_stats
        ).drop("_block")

    predicted = records.by_length(predict_short_streams, predict_long_streams)
    return replace(predicted, in_order=predicted.short, sorted_by=(), dealt_by=())


def predictions(learner: type[StreamProcessor]) -> Recurrence:
    """Build the recurrence that runs a learner over packed records."""
    outputs = {"predicted": "string"}
    return Recurrence(
        learner, PACKED_INPUTS, outputs, PACKED_WIDTHS, ["numbers", "levels"]
    )


def joint_predictions(
    learner: type[StreamProcessor], predict: JointPredictor
) -> Recurrence:
    """Like `predictions`, but batch streams with matching input shapes into one ``predict`` call.

    This amortizes NumPy's per-call overhead, which dominates the run time on short streams.
    """
    return replace(predictions(learner), advance_all=partial(_advance_jointly, predict))


def lengths_to_slices(lengths: Sequence[int]) -> list[slice]:
    """Return consecutive slices with the given lengths."""
    return [slice(*bounds) for bounds in pairwise(accumulate(lengths, initial=0))]


class NaiveBayes(StreamProcessor):
    """Incremental naive Bayes model with one row of statistics per entry in ``classes``.

    ``moments`` holds each numeric feature's count, sum and sum of squares, shifted by ``origin``
    to preserve precision for large values. ``level_counts`` maps a level to its count per class.
    """

    remembers = (
        "classes",
        "sizes",
        "origin",
        "moments",
        "n_present",
        "n_levels",
        "level_counts",
    )

    def __init__(self, n_numeric: int, n_categorical: int):
        self.classes: dict[str, int] = {}
        self.sizes = np.zeros(0)
        self.origin = np.zeros((0, n_numeric))
        self.moments = np.zeros((0, 3, n_numeric))
        self.n_present = np.zeros((0, n_categorical))
        self.n_levels = [0] * n_categorical
        self.level_counts = [{} for _ in range(n_categorical)]

    def advance(self, rows: RowBatch) -> dict[str, list]:
        return {
            "predicted": _predict_labels([self], rows, [len(rows["label"])]).tolist()
        }

    def majority(self) -> str:
        """Return the most frequent label so far, breaking ties by the smallest label."""
        return min(
            self.classes, key=lambda label: (-self.sizes[self.classes[label]], label)
        )

    def admit(self, labels: Sequence[str]) -> list[int]:
        """Register unseen classes and return each label's class index, or -1 for a null label."""
        classes = self.classes
        class_ids = [
            -1 if label is None else classes.setdefault(label, len(classes))
            for label in labels
        ]
        if n_new := len(self.classes) - len(self.sizes):
            for name in ("sizes", "origin", "moments", "n_present"):
                stats = getattr(self, name)
                setattr(
                    self,
                    name,
                    np.concatenate([stats, np.zeros((n_new, *stats.shape[1:]))]),
                )
        return class_ids


def predict_then_learn(
    models: Sequence[NaiveBayes], rows: RowBatch, lengths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's majority label and most probable label, computed before training on it.

    Both are None until a label has been seen. ``rows`` concatenates the rows of all ``models``,
    and ``lengths`` gives the row count per model.
    """
    labels = rows["label"].tolist()
    class_ids = []
    start = 0
    for model, span in zip(models, lengths_to_slices(lengths)):
        class_ids += model.admit(labels[span])
    majority, predicted = np.full((2, len(class_ids)), None)
    for step in _split_into_steps(
        models, lengths, _MAX_STEP_CELLS // (rows["numbers"].shape[1] + 1)
    ):
        span = slice(start, start + sum(step.values()))
        majority[span], predicted[span] = _MultiModelStep(step, class_ids[span]).run(
            take(rows, span)
        )
        start = span.stop
    return majority, predicted


class _MultiModelStep:
    """One vectorized test-then-train step over several models. ``own`` is each row's class index.

    A *slot* is a (model, class) pair; an empty final slot pads the models with fewer classes.
    Each slot has one *entry* for its initial totals and one after each of its rows. Indexed by row
    and class, ``slots`` gives the slot and ``before`` gives its last entry before that row.
    """

    def __init__(self, lengths: dict[NaiveBayes, int], own: list[int]):
        self.models = list(lengths)
        self.own = own
        n_rows = list(lengths.values())
        n_classes = [len(model.classes) for model in self.models]
        self.row_spans = lengths_to_slices(n_rows)
        self.slot_spans = lengths_to_slices(n_classes)
        classes = np.arange(max(*n_classes, 1))
        widths = np.array(n_classes)[:, None]
        slots = np.where(
            classes < widths, widths.cumsum(axis=0) - widths + classes, widths.sum()
        )
        self.slots = slots.repeat(n_rows, axis=0)
        self.is_class = self.slots < widths.sum()
        label_mask = np.array(own)[:, None] == classes
        self.labelled, self.own_slots = label_mask.any(axis=1), self.slots[label_mask]
        n_entries = np.bincount(self.own_slots, minlength=widths.sum() + 1) + 1
        self.bounds = np.append(0, n_entries.cumsum())
        n_seen = label_mask.cumsum(axis=0) - label_mask
        n_seen -= n_seen[[span.start for span in self.row_spans]].repeat(n_rows, axis=0)
        self.before = self.bounds[self.slots] + n_seen
        self.own_entries = self.before[label_mask] + 1

    def run(self, rows: RowBatch) -> tuple[np.ndarray, np.ndarray]:
        """Predict as described in `predict_then_learn` and update the models in place."""
        with np.errstate(all="ignore"):
            class_counts = self._learn("sizes", 1)[self.before]
            log_probs = [
                self._densities(rows["numbers"]),
                self._frequencies(rows["levels"]),
            ]
            log_probs = np.concatenate(log_probs, axis=2)
            log_probs[class_counts == 0] = 0
            unusable = np.isnan(log_probs).any(axis=1, keepdims=True)
            log_prior = np.log(class_counts)
            return self._best(
                log_prior, log_prior + np.where(unusable, 0, log_probs).sum(axis=2)
            )

    def _best(self, *scores: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the top label per row for each score matrix, or None if no class has been seen."""
        labels = [label for model in self.models for label in model.classes]
        ranks = {label: rank for rank, label in enumerate([*sorted(set(labels)), None])}
        slot_ranks = np.array([ranks[label] for label in (*labels, None)])[self.slots]
        scores = np.stack(scores)
        max_score = scores.max(axis=2, keepdims=True)
        tied = (scores >= max_score - TIE_MARGIN) & (max_score > -np.inf)
        return tuple(
            np.array(list(ranks), object)[
                np.where(tied, slot_ranks, ranks[None]).min(axis=2)
            ]
        )

    def _gather(self, name: str) -> np.ndarray:
        stats = [getattr(model, name) for model in self.models]
        return np.concatenate([*stats, np.zeros((1, *stats[0].shape[1:]))])

    def _hand_back(self, name: str, by_slot: np.ndarray) -> None:
        for model, span in zip(self.models, self.slot_spans):
            getattr(model, name)[...] = by_slot[span]

    def _learn(self, name: str, increments: np.ndarray | int) -> np.ndarray:
        """Add the labelled rows' increments to a statistic and return its value at every entry.

        Each slot is accumulated separately and in order, so other slots never affect its rounding.
        """
        totals = self._gather(name)
        entries = np.empty((self.bounds[-1], *totals.shape[1:]))
        entries[self.bounds[:-1]], entries[self.own_entries] = totals, increments
        for start, end in pairwise(self.bounds.tolist()):
            if end - start > 1:
                slot_entries = entries[start:end]
                np.add.accumulate(slot_entries, out=slot_entries)
        self._hand_back(name, entries[self.bounds[1:] - 1])
        return entries

    def _densities(self, numbers: np.ndarray) -> np.ndarray:
        """Return log densities by row, class and feature; NaN if the row or class has no value."""
        train_values = numbers[self.labelled]
        slots = self.own_slots
        origin = self._gather("origin")
        present = ~np.isnan(train_values)
        row, feature = np.nonzero(present & (self._gather("moments")[slots, 0] == 0))
        _, first = np.unique(slots[row] * numbers.shape[1] + feature, return_index=True)
        origin[slots[row[first]], feature[first]] = train_values[
            row[first], feature[first]
        ]
        self._hand_back("origin", origin)
        offset = np.where(present, train_values - origin[slots], 0)
        moments = self._learn("moments", np.stack([present, offset, offset**2], axis=1))
        count, total, sum_squares = moments.transpose(1, 0, 2)
        mean = total / count
        variance = np.maximum(sum_squares / count - mean**2, VARIANCE_FLOOR)
        deviation = (
            numbers[:, None] - origin.take(self.slots, 0) - mean.take(self.before, 0)
        )
        log_normalizer = np.log(2 * np.pi * variance).take(self.before, 0)
        return -0.5 * (log_normalizer + deviation**2 / variance.take(self.before, 0))

    def _frequencies(self, levels: np.ndarray) -> np.ndarray:
        """Return log frequencies by row, class and categorical feature; NaN as in `_densities`."""
        flat_counts = []
        cardinalities = []
        present = np.not_equal(levels, None)
        for feature, column in enumerate(levels.T.tolist()):
            for model, span in zip(self.models, self.row_spans):
                level_counts = model.level_counts[feature]
                cardinality = model.n_levels[feature]
                n_classes = len(model.classes)
                for level, class_id in zip(column[span], self.own[span]):
                    cardinalities.append(cardinality)
                    if level is None:
                        continue
                    if class_id < 0:
                        flat_counts += (level_counts.get(level, []) + [0] * n_classes)[
                            :n_classes
                        ]
                        continue
                    if (class_counts := level_counts.get(level)) is None:
                        class_counts = level_counts[level] = [0] * n_classes
                        cardinality += 1
                    elif len(class_counts) < n_classes:
                        class_counts += [0] * (n_classes - len(class_counts))
                    flat_counts += class_counts
                    class_counts[class_id] += 1
                model.n_levels[feature] = cardinality
        counts = np.full((levels.shape[1], *self.slots.shape), np.nan)
        counts[present.T[..., None] & self.is_class] = np.fromiter(
            flat_counts, np.int64, len(flat_counts)
        )
        n_levels = np.array(cardinalities, float).reshape(levels.T.shape).T[:, None]
        n_present = self._learn("n_present", present[self.labelled]).take(
            self.before, 0
        )
        probabilities = (counts.transpose(1, 2, 0) + 1) / (n_present + n_levels)
        return np.where(n_present > 0, np.log(probabilities), np.nan)


class _BlockModel(NaiveBayes):
    """A model initialized from the output of `_compute_prior_statistics`."""

    def restore(self, saved: list[dict]) -> None:
        self.admit([stat["label"] for stat in saved if stat["kind"] != "variety"])
        for stat in saved:
            class_id = self.classes.get(stat["label"])
            feature = stat["feature"]
            n = stat["n"]
            match stat["kind"]:
                case "class":
                    self.sizes[class_id] = n
                case "number":
                    self.origin[class_id, feature] = stat["origin"]
                    self.moments[class_id, :, feature] = (
                        n,
                        stat["total"],
                        stat["squares"],
                    )
                case "present":
                    self.n_present[class_id, feature] = n
                case "level":
                    level_counts = self.level_counts[feature]
                    level_counts.setdefault(stat["level"], [0] * len(self.classes))[
                        class_id
                    ] = n
                case "variety":
                    self.n_levels[feature] = n


def _predict_labels(
    models: Sequence[NaiveBayes], rows: RowBatch, lengths: Sequence[int]
) -> np.ndarray:
    return predict_then_learn(models, rows, lengths)[1]


def _advance_jointly(
    predict: JointPredictor, turns: ProcessorInputs
) -> ProcessorOutputs:
    for _, group in groupby(
        turns, lambda pair: [column.shape[1:] for column in pair[1].values()]
    ):
        learners, batches = zip(*group)
        lengths = [len(batch["label"]) for batch in batches]
        rows = {
            name: np.concatenate([batch[name] for batch in batches])
            for name in batches[0]
        }
        predicted = predict(learners, rows, lengths).tolist()
        yield from zip(
            learners,
            ({"predicted": predicted[span]} for span in lengths_to_slices(lengths)),
        )


def _split_into_steps(
    models: Sequence[NaiveBayes], lengths: Sequence[int], max_cells: int
) -> Iterator[dict[NaiveBayes, int]]:
    """Split the models' rows into steps where rows * classes stays within ``max_cells``."""
    step, n_rows, max_classes = {}, 0, 1
    for model, remaining in zip(models, lengths):
        while remaining:
            max_classes = max(max_classes, len(model.classes))
            chunk_size = min(max(max_cells // max_classes, 1) - n_rows, remaining)
            if chunk_size > 0:
                step[model], n_rows, remaining = (
                    chunk_size,
                    n_rows + chunk_size,
                    remaining - chunk_size,
                )
            else:
                yield step
                step, n_rows, max_classes = {}, 0, 1
    if step:
        yield step


def _compute_prior_statistics(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each block's initial ``state``, including only the levels that occur in the block."""
    stat_keys = [*keys, "kind", "feature", "level"]
    contributions = """
        inline(concat(
            array(('class', 0, '', 0D)),
            transform(numbers, (v, i) -> ('number' AS col1, i AS col2, '' AS col3, v AS col4)),
            transform(levels, (v, i) -> ('present', i AS col2, '', nvl2(v, 0D, NULL))),
            transform(levels, (v, i) -> ('level', i AS col2, v AS col3, 0D))
        )) AS (kind, feature, level, value)"""
    cells = blocks.selectExpr(*keys, "_block", "label", contributions).where(
        "level IS NOT NULL"
    )
    block_stats = aggregate(
        cells,
        [*stat_keys, "label", "_block"],
        n="count(value, label)",
        mean="avg(value)",
        variance="var_pop(value)",
    )
    sums = {
        "n": "n",
        "total": "n * (mean - origin)",
        "squares": "n * (variance + pow(mean - origin, 2))",
    }
    prior_stats = derive(
        _densify_counts(block_stats, keys, stat_keys),
        **{
            name: RunningAggregate("sum", value, before=True).over(
                [*stat_keys, "label"], ["_block"]
            )
            for name, value in sums.items()
        },
    )
    stat_struct = "struct(kind, feature, level, label, n, origin, total, squares)"
    return aggregate(
        prior_stats.where("n > 0"),
        [*keys, "_block"],
        state=f"to_json(collect_list({stat_struct}))",
    )


def _densify_counts(
    block_stats: DataFrame, keys: Sequence[str], stat_keys: Sequence[str]
) -> DataFrame:
    """Expand each statistic in a block to one row per class seen for it so far, with ``origin``.

    Also adds rows of kind ``variety``, which count a feature's levels first seen in that block.
    """
    first_seen = "min(if(n > 0, struct(_block AS block, mean AS origin, label), NULL))"
    with_first_seen = derive(
        block_stats.repartition(*stat_keys),
        debut=f"{first_seen} OVER (PARTITION BY {comma_separated(stat_keys)}, label)",
    )
    by_block = aggregate(
        derive(
            with_first_seen,
            debuts=f"collect_set(debut) OVER (PARTITION BY {comma_separated(stat_keys)})",
        ),
        [*stat_keys, "_block"],
        debuts="first(debuts)",
        own="map_from_entries(collect_list(if(n > 0, (label, (n, mean, variance)), NULL)))",
    )
    is_new = "kind = 'level' AND array_min(debuts.block) <=> _block"
    dense_rows_sql = f"""
        inline(concat(
            transform(
                filter(debuts, debut -> debut.block <= _block),
                debut -> named_struct('kind', kind, 'level', level, 'label', debut.label,
                                      'origin', debut.origin, 'own', own[debut.label])),
            if(kind IN ('level', 'present'),
               array(named_struct('kind', 'variety', 'level', '', 'label', '', 'origin', 0D, 'own',
                                  named_struct('n', bigint({is_new}), 'mean', 0D, 'variance', 0D))),
               array())))"""
    return aggregate(
        by_block.selectExpr(*keys, "feature", "_block", dense_rows_sql),
        [*stat_keys, "label", "_block"],
        n="sum(own.n)",
        origin="max(origin)",
        mean="max(own.mean)",
        variance="max(own.variance)",
    )
