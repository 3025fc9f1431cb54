"""Walk-forward prediction with any MLlib classifier: train on earlier periods, predict the next.

An *example* has an ``example_id``, a ``period``, a ``label`` and the inputs to its feature vector.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row

from gapwise.functions.sql import aggregate, array, derive, text
from gapwise.plans.cluster import pin, run_concurrently

MAX_CLASSES = 100_000
_TRAINING_ROWS_PER_TASK = 50_000
# Each concurrent fit caches its training data. Above this limit the caches would spill to disk.
_CACHED_ROWS_PER_CORE = 1_000_000

_NULL_PREDICTIONS = {
    "predicted": "string(NULL)",
    "chances": "cast(NULL AS map<string, double>)",
}


def predict_by_period(
    examples: DataFrame,
    classifier: Estimator,
    build_vector: Callable[[Sequence[str], Sequence[date]], Column],
    lookback: int | None = None,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Return each example's ``predicted`` label and class probabilities (``chances``).

    Both are null in the first period, which has no training data.

    Args:
        examples: One row per ``example_id``, with a string ``label``.
        classifier: An estimator that reads the default ``features`` and ``label`` columns.
        build_vector: Builds the feature vector column for the given training classes and periods.
        lookback: Number of preceding periods to train on. Defaults to all of them.
        max_classes: Maximum number of (period, class) pairs to collect to the driver.
    """
    pinned_df = pin(examples.hint("rebalance", "period"), partition_by=["period"])
    counts = aggregate(pinned_df, ["period", "label"], n="count(*)").take(
        max_classes + 1
    )
    if len(counts) > max_classes:
        raise ValueError(
            f"over {max_classes} combinations of period and class: raise max_classes"
        )
    periods = sorted({row.period for row in counts})

    def filter_periods(selected_periods: Sequence[date]) -> DataFrame:
        dates = ", ".join(f"DATE'{period}'" for period in selected_periods)
        return pinned_df.where(f"period IN ({dates or 'NULL'})")

    def get_training_window(index: int) -> tuple[list[date], list[Row]]:
        window = periods[max(index - lookback, 0) if lookback else 0 : index]
        return window, [row for row in counts if window[0] <= row.period <= window[-1]]

    def predict_period(index: int) -> DataFrame:
        train_periods, train_counts = get_training_window(index)
        # MLlib samples per partition. Partitioning based only on the training rows keeps the
        # model independent of other periods, input order and cluster size.
        n_partitions = 1 + sum(row.n for row in train_counts) // _TRAINING_ROWS_PER_TASK
        train_df = filter_periods(train_periods).repartition(n_partitions, "example_id")
        classes = sorted({row.label for row in train_counts})
        features = build_vector(classes, train_periods)
        return _fit_and_predict(
            classifier,
            train_df.sortWithinPartitions("example_id").withColumn(
                "features", features
            ),
            filter_periods([periods[index]]).withColumn("features", features),
            classes,
        )

    spark = examples.sparkSession
    indices = range(1, len(periods))
    max_rows = max(
        (sum(row.n for row in get_training_window(i)[1]) for i in indices), default=1
    )
    concurrency = max(
        spark.sparkContext.defaultParallelism * _CACHED_ROWS_PER_CORE // max_rows, 1
    )
    scored_dfs = run_concurrently(
        spark, [partial(predict_period, i) for i in indices], concurrency
    )
    first_df = derive(
        filter_periods(periods[:1]).select("example_id", "period", "label"),
        **_NULL_PREDICTIONS,
    )
    return reduce(DataFrame.union, scored_dfs, first_df)


def _fit_and_predict(
    classifier: Estimator,
    train_df: DataFrame,
    test_df: DataFrame,
    classes: Sequence[str],
) -> DataFrame:
    labels_sql = array(map(text, classes), "string")
    if len(classes) == 1:
        scored_df = derive(test_df, prediction="0", probability="array(1D)")
    else:
        scored_df = _fit(classifier, train_df, labels_sql, len(classes)).transform(
            test_df
        )
        if "probability" in scored_df.columns:
            scored_df = scored_df.withColumn(
                "probability", vector_to_array("probability")
            )
        else:
            one_hot_sql = (
                f"transform({labels_sql}, (name, i) -> double(i = prediction))"
            )
            scored_df = derive(scored_df, probability=one_hot_sql)
    return scored_df.selectExpr(
        "example_id",
        "period",
        "label",
        f"{labels_sql}[int(prediction)] AS predicted",
        f"map_from_arrays({labels_sql}, probability) AS chances",
    )


def _fit(
    classifier: Estimator, df: DataFrame, labels_sql: str, n_classes: int
) -> Model:
    indexed_df = df.selectExpr(
        f"array_position({labels_sql}, label) - 1D AS label", "features"
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    cached_df = indexed_df.withMetadata("label", label_metadata).persist()
    try:
        return classifier.copy().fit(cached_df)
    finally:
        cached_df.unpersist()
