"""Queries that score features by class separation over entire tables and streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gapwise.features import Features
from gapwise.functions.money import score_per_cost
from gapwise.functions.numbers import quantize_score, finite_or_null
from gapwise.functions.sql import aggregate, derive
from gapwise.operators.costs import COST_SCHEDULES, scheduled_cost, with_merit
from gapwise.operators.entropy import information_gain
from gapwise.operators.records import STREAM_KEYS
from gapwise.operators.sampling import sample_exact_size
from gapwise.operators.separation import (
    MEAN_DISTANCE,
    IS_PRESENT,
    compute_categorical_separation,
    compute_class_statistics,
    get_labelled_cells,
    add_level_frequencies,
    compute_numeric_separation,
    rank_features,
    compute_table_merits,
)
from gapwise.plans.cluster import look_up
from gapwise.sources.readings import (
    DATASET_KEYS,
    collect_feature_lists,
    explode_feature_positions,
    get_labelled_samples,
    deduplicate_readings,
    explode_readings,
)
from gapwise.sources.tables import (
    EMBEDDINGS,
    FEATURE_PRICES,
    FEATURES,
    INSTANCES,
    SPARSE_RECORDS,
)

SAMPLE_PER_CLASS = 2000
SPARSE_TOP_K = 2

_NUMERIC = Features(FEATURES.numeric)
_CATEGORICAL = Features(categorical=FEATURES.categorical)
_STREAM_FEATURE_KEYS = (*STREAM_KEYS, "feature")


def class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each numeric feature per stream and class."""
    return _compute_stream_statistics(spark, data_dir, _NUMERIC).selectExpr(
        *_STREAM_FEATURE_KEYS, "label", "n AS n_values", "mean AS mean_value"
    )


def class_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each categorical level per feature and class, across all streams."""
    cells_df = get_labelled_cells(INSTANCES.read(spark, data_dir), _CATEGORICAL)
    frequencies_df = add_level_frequencies(
        compute_class_statistics(cells_df, ["feature"]), ["feature"]
    )
    return frequencies_df.selectExpr(
        "feature", "label", "cat", "n AS n_records", "share AS frequency"
    )


def aed_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between class means per stream and unscaled numeric feature."""
    stats_df = _compute_stream_statistics(spark, data_dir, _NUMERIC)
    return compute_numeric_separation(
        stats_df, _STREAM_FEATURE_KEYS, scaled=False
    ).drop("n_values")


def aed_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between class level frequencies per stream and categorical feature."""
    stats_df = _compute_stream_statistics(spark, data_dir, _CATEGORICAL)
    return compute_categorical_separation(stats_df, _STREAM_FEATURE_KEYS).drop(
        "n_values"
    )


def feature_merits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's merit (class separation per unit of list price) across all streams."""
    records_df = INSTANCES.read(spark, data_dir)
    prices_df = FEATURE_PRICES.read(spark, data_dir)
    merits_df = compute_table_merits(records_df, FEATURES, prices_df)
    return merits_df.selectExpr(
        "feature", "kind", "aed", "double(cost) AS cost", "merit"
    )


def merit_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by merit within each stream."""
    records_df = INSTANCES.read(spark, data_dir)
    prices_df = FEATURE_PRICES.read(spark, data_dir)
    ranked_df = rank_features(
        compute_table_merits(records_df, FEATURES, prices_df, STREAM_KEYS), STREAM_KEYS
    )
    return ranked_df.select(*_STREAM_FEATURE_KEYS, "merit", "place")


def custom_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute merits per stream using information gain as a custom scoring function."""
    records_df = INSTANCES.read(spark, data_dir)
    prices_df = FEATURE_PRICES.read(spark, data_dir)
    merits_df = compute_table_merits(
        records_df, FEATURES, prices_df, STREAM_KEYS, measure=information_gain
    )
    return merits_df.select(*_STREAM_FEATURE_KEYS, "score", "merit")


def sampled_merits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate numeric class separation from a fixed-size random sample per class."""
    cells_df = get_labelled_cells(INSTANCES.read(spark, data_dir), _NUMERIC).where(
        IS_PRESENT
    )
    sampled_df = sample_exact_size(
        cells_df, ["feature", "label"], "record_id", SAMPLE_PER_CLASS
    )
    class_stats_df = aggregate(
        sampled_df, ["feature", "label", "n"], drawn="count(*)", mean="avg(num)"
    )
    return aggregate(
        class_stats_df,
        ["feature"],
        n_classes="int(count(*))",
        n_values="sum(n)",
        n_sampled="sum(drawn)",
        aed=MEAN_DISTANCE,
    )


def vector_merits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the dimensions of labelled embeddings by class separation."""
    elements_df = EMBEDDINGS.read(spark, data_dir).selectExpr(
        "label", "posexplode(embedding) AS (feature_idx, element)"
    )
    cells_df = derive(
        elements_df, num=finite_or_null("double(element)"), cat="string(NULL)"
    )
    stats_df = compute_class_statistics(cells_df, ["feature_idx"])
    scores_df = compute_numeric_separation(stats_df, ["feature_idx"], scaled=True)
    return rank_features(scores_df, (), "aed").drop("n_values")


def cost_adjusted_merit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each sparse dataset's features by merit under every cost schedule."""
    scores_df = _score_readings(
        get_labelled_samples(SPARSE_RECORDS.read(spark, data_dir))
    )
    feature_idx = col("feature_idx")
    n_features = col("n_features")
    cost_columns = {
        name: scheduled_cost(name, feature_idx, n_features) for name in COST_SCHEDULES
    }
    costs_df = scores_df.withColumns(cost_columns).unpivot(
        scores_df.columns, list(cost_columns), "cost_strategy", "cost"
    )
    merits_df = derive(costs_df, merit=score_per_cost("aed", "cost"))
    return rank_features(merits_df, [*DATASET_KEYS, "cost_strategy"]).selectExpr(
        *DATASET_KEYS,
        "cost_strategy",
        "feature",
        "aed",
        "double(cost) AS cost",
        "merit",
        "place",
    )


def sparse_k_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top-k missing features by merit for each sample of a wide, sparse dataset.

    To avoid densifying samples, rank once per dataset and filter out each sample's known features.
    """
    samples_df = get_labelled_samples(SPARSE_RECORDS.read(spark, data_dir))
    merits_df = with_merit(
        _score_readings(samples_df), FEATURE_PRICES.read(spark, data_dir)
    )
    entry_expr = f"struct(-{quantize_score('merit')}, feature_idx, feature, merit)"
    rankings_df = aggregate(
        merits_df, DATASET_KEYS, ranking=f"sort_array(collect_list({entry_expr}))"
    )
    candidates_expr = f"slice(ranking, 1, size(known) + {SPARSE_TOP_K})"
    missing_expr = f"filter({candidates_expr}, ranked -> NOT array_contains(known, ranked.feature))"
    top_k_expr = f"posexplode(slice({missing_expr}, 1, {SPARSE_TOP_K})) AS (i, best)"
    known_df = deduplicate_readings(samples_df).selectExpr(
        "sample_id", *DATASET_KEYS, "entries.feature AS known"
    )
    selected_df = look_up(known_df, rankings_df, DATASET_KEYS).selectExpr(
        "sample_id", *DATASET_KEYS, top_k_expr
    )
    return selected_df.selectExpr(
        "sample_id", "best.feature", *DATASET_KEYS, "i + 1 AS pick", "best.merit"
    )


def _compute_stream_statistics(
    spark: SparkSession, data_dir: str, features: Features
) -> DataFrame:
    cells_df = get_labelled_cells(
        INSTANCES.read(spark, data_dir), features, STREAM_KEYS
    )
    return compute_class_statistics(cells_df, _STREAM_FEATURE_KEYS)


def _score_readings(samples_df: DataFrame) -> DataFrame:
    feature_keys = [*DATASET_KEYS, "feature"]
    stats_df = compute_class_statistics(explode_readings(samples_df), feature_keys)
    scores_df = compute_numeric_separation(stats_df, feature_keys, scaled=True)
    return scores_df.join(
        explode_feature_positions(collect_feature_lists(samples_df)), feature_keys
    )
