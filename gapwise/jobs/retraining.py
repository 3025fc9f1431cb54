"""One classifier for all streams, retrained on a calendar and scored period by period."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, from_json
from pyspark.sql.types import StructType

from gapwise.features import Features
from gapwise.functions.numbers import finite_or_null
from gapwise.functions.sql import aggregate, array, derive, text
from gapwise.functions.times import week_start
from gapwise.operators.metrics import compute_overall_metrics
from gapwise.operators.periodic import MAX_CLASSES, predict_by_period
from gapwise.operators.records import (
    IS_LABELLED,
    deduplicate_records,
    pack_features_sql,
)
from gapwise.plans.cluster import look_up, pin, releasing_scratch
from gapwise.plans.streams import RunningAggregate, order_table
from gapwise.sources.readings import get_labelled_samples
from gapwise.sources.store import publish_tables

# A level's class shares start from this many records, spread evenly over the classes.
_PRIOR_RECORDS = 2
# Every model reads and sorts its examples anew, and plain columns are much cheaper than maps. So up
# to this many counts, those of the most frequent classes, get columns. The others stay in maps.
_PLAIN_COUNTS = 60


@releasing_scratch()
def predict_daily(
    observed: DataFrame,
    classifier: Estimator,
    output: str,
    lookback: int | None = None,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Predict each ``event_day`` from earlier days: the last ``lookback`` with data, or all.

    A number gives its value, or 0 for a gap. A level gives the share of each class among its
    records of all earlier days, so every level counts however many there are. Every feature also
    gives a flag for a gap. Stores the ``predictions``, which it gives, and daily ``metrics``.
    """
    features = Features.of(observed)
    numeric = range(len(features.numeric))
    categorical = range(len(features.categorical))
    columns = [
        "record_id AS example_id",
        "date(event_ts) AS period",
        *pack_features_sql(features),
    ]
    records = pin(
        deduplicate_records(observed.where(IS_LABELLED), features).selectExpr(*columns)
    )
    room = _PLAIN_COUNTS // max(len(categorical), 1)
    ranked = (
        aggregate(records, ["label"], n="count(*)").orderBy(desc("n")).take(room + 1)
    )
    plain = {row.label: place for place, row in enumerate(ranked[:room])}

    def count(i: int, name: str) -> str:
        return (
            f"_count_{i}_{plain[name]}"
            if name in plain
            else f"_counts_{i}[{text(name)}]"
        )

    def vector(classes: Sequence[str], _: Sequence[date]) -> Column:
        parts = [f"nvl(_number_{i}, 0D), double(_number_{i} IS NULL)" for i in numeric]
        parts += [f"double(_gap_{i})" for i in categorical]
        parts += [
            f"(nvl({count(i, name)}, 0) + {_PRIOR_RECORDS / len(classes)}D)"
            f" / (nvl(_total_{i}, 0) + {_PRIOR_RECORDS})"
            for i in categorical
            for name in classes
        ]
        return array_to_vector(expr(array(["0D", *parts], "double")))

    history = pin(_count_prior_levels(records))
    cells = {f"_number_{i}": f"numbers[{i}]" for i in numeric}
    cells |= {f"_level_{i}": f"levels[{i}]" for i in categorical}
    cells |= {f"_gap_{i}": f"levels[{i}] IS NULL" for i in categorical}
    examples = derive(records, **cells).drop("numbers", "levels")
    for i in categorical:
        counts = [f"earlier.counts[{text(name)}] AS {count(i, name)}" for name in plain]
        counts += [f"earlier.counts AS _counts_{i}"] if len(ranked) > room else []
        own = history.where(f"i = {i}").selectExpr(
            "period", f"level AS _level_{i}", f"earlier.total AS _total_{i}", *counts
        )
        examples = look_up(examples, own, ["period", f"_level_{i}"], "left").drop(
            f"_level_{i}"
        )
    predicted = predict_by_period(examples, classifier, vector, lookback, max_classes)
    return _store(predicted, "record_id", "event_day", output)


@releasing_scratch()
def predict_samples_weekly(
    samples: DataFrame,
    classifier: Estimator,
    output: str,
    lookback: int | None = None,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Like `predict_daily`, for samples of named readings and by ``week_start``.

    Every name has its own slot in a sparse vector, and a missing reading counts as 0. A week's
    model has slots for just the names of earlier weeks, so later names cannot affect it.
    """
    sample = ["example_id", "period", "label"]
    entries = (
        get_labelled_samples(samples)
        .dropDuplicates(["sample_id"])
        .selectExpr(
            "sample_id AS example_id",
            f"{week_start('event_ts')} AS period",
            "label",
            "posexplode_outer(entries) AS (place, entry)",
        )
    )
    last = finite_or_null("double(max_by(entry.reading, place))")
    readings = aggregate(
        derive(entries, name="entry.feature"), [*sample, "name"], reading=last
    )
    index = _build_name_index(samples)
    # There is one row for each week, however many names there are.
    debuts = aggregate(index, ["debut"], n="count(*)").collect()

    def vector(_: Sequence[str], weeks: Sequence[date]) -> Column:
        n_known = sum(row.n for row in debuts if row.debut <= weeks[-1])
        return _to_sparse_vector(
            f"filter(cells, cell -> cell.slot < {n_known})", max(n_known, 1)
        )

    slotted = look_up(readings, index.drop("debut"), ["name"], "left")
    cells = "sort_array(collect_list(nvl2(reading, struct(slot, reading), NULL)))"
    examples = aggregate(slotted, sample, cells=cells)
    predicted = predict_by_period(examples, classifier, vector, lookback, max_classes)
    return _store(predicted, "sample_id", "week_start", output)


def _build_name_index(samples: DataFrame) -> DataFrame:
    """Each name's ``slot``, in order of its ``debut`` week and then of the name itself."""
    mentions = get_labelled_samples(samples).selectExpr(
        f"{week_start('event_ts')} AS period", "explode(entries.feature) AS name"
    )
    names = aggregate(mentions, ["name"], debut="min(period)")
    numbered = order_table(names, ["debut", "name"]).frame
    return numbered.selectExpr("name", "debut", "int(seq) AS slot")


def _count_prior_levels(examples: DataFrame) -> DataFrame:
    """For each level and period that has it, its records of each class in all earlier periods."""
    level = ["i", "level"]
    cells = examples.selectExpr("period", "label", "posexplode(levels) AS (i, level)")
    counts = aggregate(
        cells.where("level IS NOT NULL"), [*level, "period", "label"], n="count(*)"
    )
    classes = "collect_set(label) OVER (PARTITION BY i, level)"
    by_period = aggregate(
        derive(counts, classes=classes),
        [*level, "period"],
        classes="first(classes)",
        counts="map_from_entries(collect_list(struct(label, n)))",
    )
    before = RunningAggregate("sum", "counts[label]", before=True).over(
        [*level, "label"], ["period"]
    )
    summed = derive(derive(by_period, label="explode(classes)"), n=before)
    earlier = "struct(map_from_entries(collect_list(struct(label, n))) AS counts, sum(n) AS total)"
    return aggregate(summed.where("n > 0"), [*level, "period"], earlier=earlier)


def _to_sparse_vector(cells: str, size: int) -> Column:
    """No built-in function makes a sparse vector, but the JSON reader does, without Python."""
    fields = (
        f"'type', 0, 'size', {size}, 'indices', {cells}.slot, 'values', {cells}.reading"
    )
    written = expr(f"to_json(named_struct('vector', named_struct({fields})))")
    return from_json(written, StructType().add("vector", VectorUDT()))["vector"]


def _store(predicted: DataFrame, identity: str, period: str, output: str) -> DataFrame:
    named = predicted.withColumnsRenamed({"example_id": identity, "period": period})
    stored = publish_tables(output, predictions=named)["predictions"].read()
    publish_tables(output, metrics=compute_overall_metrics(stored, [period]))
    return stored
