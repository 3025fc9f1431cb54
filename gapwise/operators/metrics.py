"""Accuracy, Cohen's kappa and custom metrics comparing ``predicted`` with ``label``.

A row is scored when both are non-null. A metric with a zero denominator evaluates to 0.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from gapwise.functions.numbers import safe_divide
from gapwise.functions.sql import aggregate, derive, comma_separated, quoted
from gapwise.plans.cluster import pin
from gapwise.plans.recurrence import (
    Recurrence,
    RowBatch,
    StreamProcessor,
    advance_in_place,
)
from gapwise.plans.streams import RunningAggregate, Streams

IS_SCORED = "(label IS NOT NULL AND predicted IS NOT NULL)"

# `_chance` is the sum over classes of label count * prediction count. Products of counts use
# decimals because they overflow 64-bit integers at three billion rows.
_N = "cast(n_scored AS decimal(18,0))"
_METRICS = {
    "accuracy": safe_divide("_hits", "n_scored"),
    "kappa": safe_divide(f"{_N} * _hits - _chance", f"{_N} * n_scored - _chance"),
}
# Per-class counts, mapped to the delta that one event contributes to each.
_COUNTS = {
    "labelled": "if(_is_label, _change, 0)",
    "predicted": "if(_is_label, 0, _change)",
    "hits": "if(NOT _is_label AND label = predicted, _change, 0)",
}
_CLASS_SUMS = {
    "n_scored": "{labelled}",
    "_hits": "{hits}",
    "_chance": "cast({labelled} AS decimal(13,0)) * cast({predicted} AS decimal(13,0))",
}


@dataclass(frozen=True)
class ClassMetric:
    """A weighted mean of a per-class ``score``, excluding classes whose score is null.

    ``score`` and ``weight`` are SQL templates over the class counts ``{labelled}``,
    ``{predicted}`` and ``{hits}`` (true positives).
    """

    score: str
    weight: str = "1"

    def class_sums(self, name: str) -> dict[str, str]:
        """Return the numerator and denominator terms, cast to decimal so deltas sum exactly."""
        terms = {"total": f"({self.score}) * ({self.weight})", "weight": self.weight}
        is_included = (
            "{labelled} + {predicted} > 0 AND " + f"({self.score}) IS NOT NULL"
        )
        return {
            f"_{name}_{part}": f"cast(if({is_included}, {term}, 0) AS decimal(27,14))"
            for part, term in terms.items()
        }


BALANCED_ACCURACY = ClassMetric("try_divide({hits}, {labelled})")
MACRO_F1 = ClassMetric("try_divide(2 * {hits}, {labelled} + {predicted})")


def add_running_metrics(
    streams: Streams,
    window_size: int | None = None,
    measures: Mapping[str, ClassMetric] | None = None,
    in_place: bool = False,
) -> Streams:
    """Add cumulative or sliding-window ``n_scored``, ``accuracy``, ``kappa`` and ``measures``.

    Each row emits two events: one increments a class's label count, the other a class's prediction
    count. Every metric is built from sums over classes, and an event changes only its own class's
    term, so running sums suffice for any number of classes. A row leaving the window retracts
    both events.

    With ``in_place`` and no window or measures, short streams that are already ordered are
    processed within their existing partitions.
    """
    events, sums, metrics = (
        ["0, 2, true, 1", "0, 3, false, 1"],
        dict(_CLASS_SUMS),
        dict(_METRICS),
    )
    if window_size is not None:
        events += [f"{window_size}, 0, false, -1", f"{window_size}, 1, true, -1"]
    for name, measure in (measures or {}).items():
        sums |= measure.class_sums(name)
        metrics[name] = safe_divide(*measure.class_sums(name))
    keys, sizes = list(streams.keys), streams.sizes

    def sum_short_streams(rows: DataFrame) -> DataFrame:
        # Partition by the stream keys alone so downstream steps need no further shuffle.
        return _add_running_sums(
            _explode_events(rows.repartition(sizes.tasks, *keys), events), keys, sums
        )

    def sum_long_streams(rows: DataFrame) -> DataFrame:
        blocks = derive(
            _explode_events(rows, events), _block=f"seq div {sizes.block_rows}"
        )
        block_keys = [*keys, "_block"]
        class_keys = [*keys, "_block", "_class"]
        with_offsets = sizes.spread(blocks, class_keys).join(
            _compute_block_offsets(blocks, keys, sums), class_keys
        )
        return _add_running_sums(
            sizes.spread(with_offsets, block_keys), block_keys, sums, continues=True
        )

    output_cols = [*map(quoted, streams.frame.columns), "n_scored"]
    output_cols += [f"{sql} AS {quoted(name)}" for name, sql in metrics.items()]
    with_metrics = streams.by_length(sum_short_streams, sum_long_streams).where(
        "_event = 3"
    )
    with_metrics = with_metrics.transform(lambda rows: rows.selectExpr(*output_cols))
    if (
        window_size is not None
        or measures
        or not (in_place and _can_count_in_place(streams))
    ):
        return with_metrics
    recurrence = Recurrence(
        RunningMetricsState, RunningMetricsState.inputs, RunningMetricsState.outputs
    )
    return replace(
        with_metrics, short=advance_in_place(streams.short, keys, recurrence)
    )


def count_by_class(rows: DataFrame, by: Sequence[str], /, **sums: str) -> DataFrame:
    """Count labels, predictions and hits per group and class. Also supports streaming DataFrames.

    ``sums`` are additional SQL expressions to sum in the same pass.
    """
    exploded = derive(rows, _is_label="explode(array(true, false))")
    return aggregate(
        derive(exploded, _class="if(_is_label, label, predicted)"),
        [*by, "_class"],
        n_rows="count_if(_is_label)",
        _labels=f"count_if({IS_SCORED} AND _is_label)",
        _predictions=f"count_if({IS_SCORED} AND NOT _is_label)",
        _hits="count_if(_is_label AND label = predicted)",
        **{name: f"sum(if(_is_label, {value}, 0))" for name, value in sums.items()},
    )


def compute_metrics_from_counts(
    class_counts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Aggregate `count_by_class` into ``n_scored``, ``accuracy``, ``kappa`` and group totals."""
    sum_cols = [
        name
        for name in class_counts.columns
        if name not in by and not name.startswith("_")
    ]
    totals = aggregate(
        class_counts,
        by,
        **{name: f"sum({name})" for name in sum_cols},
        n_scored="sum(_labels)",
        _hits="sum(_hits)",
        _chance="sum(cast(_labels AS decimal(18,0)) * _predictions)",
    )
    return derive(totals, **_METRICS).drop("_hits", "_chance")


def compute_overall_metrics(
    rows: DataFrame, by: Sequence[str], /, **sums: str
) -> DataFrame:
    """Compute each group's overall metrics, ``n_rows`` and the given ``sums`` without sorting."""
    return compute_metrics_from_counts(count_by_class(rows, by, **sums), by)


class RunningMetricsState(StreamProcessor):
    """Stateful version of `add_running_metrics` that keeps a stream's counts across batches."""

    remembers = ("labels", "predictions", "n_scored", "hits", "chance")
    inputs = {"label": "label", "predicted": "predicted"}
    outputs = {"n_scored": "bigint", "accuracy": "double", "kappa": "double"}

    def __init__(self):
        self.labels = Counter()
        self.predictions = Counter()
        self.n_scored = self.hits = self.chance = 0

    def restore(self, saved: dict) -> None:
        super().restore(saved)
        self.labels, self.predictions = Counter(self.labels), Counter(self.predictions)

    def advance(self, rows: RowBatch) -> dict[str, Sequence]:
        metrics = map(self.add, rows["label"].tolist(), rows["predicted"].tolist())
        return dict(
            zip(self.outputs, zip(*[(self.n_scored, *values) for values in metrics]))
        )

    def add(self, label: str | None, predicted: str | None) -> tuple[float, float]:
        """Update the counts with one row and return the cumulative accuracy and kappa."""
        if label is not None and predicted is not None:
            self.labels[label] += 1
            self.chance += self.predictions[label] + self.labels[predicted]
            self.predictions[predicted] += 1
            self.n_scored += 1
            self.hits += label == predicted
        n = self.n_scored
        denominator = n * n - self.chance
        return self.hits / max(n, 1), (
            (n * self.hits - self.chance) / denominator if denominator else 0.0
        )


def _can_count_in_place(streams: Streams) -> bool:
    if streams.short is None or streams.short is not streams.in_order:
        return False
    dtypes = dict(streams.short.dtypes)
    return all(dtypes[name] == "string" for name in RunningMetricsState.inputs)


def _explode_events(rows: DataFrame, events: Sequence[str]) -> DataFrame:
    stack_sql = f"stack({len(events)}, {', '.join(events)}) AS (_delay, _event, _is_label, _change)"
    return derive(
        rows.selectExpr("*", stack_sql),
        seq="seq + _delay",
        _change=f"if({IS_SCORED}, _change, 0)",
        _class="coalesce(string(if(_is_label, label, predicted)), '')",
    )


def _term_delta_sql(term: str, deltas: Mapping[str, str]) -> str:
    """Return SQL for the change in a class's term, given the ``deltas`` already in its counts."""
    after = term.format(**{count: f"_{count}_now" for count in _COUNTS})
    before = term.format(
        **{count: f"(_{count}_now - {deltas[count]})" for count in _COUNTS}
    )
    return f"{after} - {before}"


def _add_running_sums(
    events: DataFrame,
    group_keys: Sequence[str],
    sums: Mapping[str, str],
    continues: bool = False,
) -> DataFrame:
    def running_sum_sql(value: str, by: Sequence[str], offset: str) -> str:
        return (
            RunningAggregate("sum", value).over(by, ["seq", "_event"])
            + f" + {offset}" * continues
        )

    class_keys = [*group_keys, "_class"]
    counts = {
        f"_{n}_now": running_sum_sql(delta, class_keys, f"_{n}_earlier")
        for n, delta in _COUNTS.items()
    }
    totals = {
        n: running_sum_sql(_term_delta_sql(term, _COUNTS), group_keys, f"{n}_start")
        for n, term in sums.items()
    }
    return derive(derive(events, **counts), **totals)


def _compute_block_offsets(
    blocks: DataFrame, keys: Sequence[str], sums: Mapping[str, str]
) -> DataFrame:
    """For each block and class in it, compute the class counts and sums over preceding blocks."""
    class_keys = [*keys, "_class"]
    delta_cols = {count: f"_{count}_added" for count in _COUNTS}
    delta_sums = {
        delta_cols[count]: f"sum({delta})" for count, delta in _COUNTS.items()
    }
    block_counts = pin(aggregate(blocks, [*class_keys, "_block"], **delta_sums))
    counts = {
        f"_{n}_now": RunningAggregate("sum", delta_cols[n]).over(class_keys, ["_block"])
        for n in _COUNTS
    }
    preceding_window = (
        f"OVER (PARTITION BY {comma_separated(keys)} ORDER BY _block"
        " RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return derive(block_counts, **counts).selectExpr(
        *class_keys,
        "_block",
        *(
            f"_{count}_now - {delta_cols[count]} AS _{count}_earlier"
            for count in _COUNTS
        ),
        *(
            f"nvl(sum({_term_delta_sql(sums[name], delta_cols)}) {preceding_window}, 0) AS {name}_start"
            for name in sums
        ),
    )
