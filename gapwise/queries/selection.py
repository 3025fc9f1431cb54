"""Queries for sliding-window merits and feature selection strategies at list prices."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gapwise.functions.numbers import approximate_quantiles, quantize_score
from gapwise.functions.sql import aggregate, derive, text
from gapwise.operators import history, sliding
from gapwise.operators.costs import cost_array, lookup_prices
from gapwise.operators.records import (
    IS_LABELLED,
    STREAM_KEYS,
    deduplicate_records,
    build_record_streams,
)
from gapwise.operators.selection import (
    STRATEGIES,
    best_set_within,
    selection_sql,
    quality_sql,
    add_merit_ranking,
    with_picks,
    with_request,
)
from gapwise.plans.cluster import pin
from gapwise.plans.streams import Streams
from gapwise.sources.tables import FEATURE_PRICES, FEATURES, INSTANCES

TOP_K = 2
PRICE_LIMIT = 2


def sliding_merits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature merits at each record over a window of the preceding 100 records."""
    scored_streams, _ = _score_records(spark, data_dir)
    return sliding.explode_merits(scored_streams.frame, FEATURES).selectExpr(
        "record_id",
        "feature",
        *STREAM_KEYS,
        "seq",
        "scores[feature_idx] AS aed",
        "merit",
    )


def random_merits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each missing value its own random merit, as a baseline for other scorers."""
    records_df = deduplicate_records(
        INSTANCES.read(spark, data_dir).where(IS_LABELLED), FEATURES
    )
    merits_df = sliding.random_merits(
        derive(records_df, gaps=FEATURES.gaps), ["record_id"]
    )
    return sliding.explode_merits(merits_df, FEATURES).select(
        "record_id", "feature", *STREAM_KEYS, "merit"
    )


def instance_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's quality as the mean merit of its known features."""
    scored_streams, _ = _score_records(spark, data_dir)
    n_known_expr = "size(array_remove(gaps, true)) AS n_known"
    return add_merit_ranking(scored_streams.frame).selectExpr(
        "record_id",
        *STREAM_KEYS,
        n_known_expr,
        "n_scored",
        f"{quality_sql()} AS quality",
    )


def k_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each record's top two missing features by merit."""
    return _select_by_strategy(spark, data_dir, "k-best")


def k_global_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each record's missing features that rank in the top two of all its features."""
    return _select_by_strategy(
        spark, data_dir, "k-global-best", "int(array_position(ranking, i)) AS place"
    )


def k_max_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to two missing features per record, each of which raises its mean merit."""
    mean_before_expr = f"{quality_sql('slice(picks, 1, n_earlier)')} AS mean_before"
    return _select_by_strategy(spark, data_dir, "k-max-mean", mean_before_expr)


def acquisition_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one request per record for its top missing features, with cost and quality gain."""
    scored_streams, costs_expr = _score_records(spark, data_dir)
    selected_df = with_picks(scored_streams.frame, "k-best", TOP_K).where(
        "size(picks) > 0"
    )
    return with_request(selected_df, costs_expr).selectExpr(
        "record_id",
        *STREAM_KEYS,
        "seq",
        f"{FEATURES.named('picks')} AS features",
        "double(cost) AS total_cost",
        f"{quality_sql()} AS quality_before",
        f"{quality_sql('picks')} AS quality_after",
        "gain",
    )


def custom_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build requests with a custom strategy: the best feature subset within a price limit."""
    scored_streams, costs_expr = _score_records(spark, data_dir)
    selected_df = with_picks(
        scored_streams.frame, partial(best_set_within, PRICE_LIMIT), costs=costs_expr
    )
    return with_request(selected_df.where("size(picks) > 0"), costs_expr).selectExpr(
        "record_id",
        *STREAM_KEYS,
        "seq",
        f"{FEATURES.named('picks')} AS features",
        "double(cost) AS total_cost",
        "gain",
    )


def strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests per stream and selection strategy, before applying any budget."""
    scored_streams, costs_expr = _score_records(spark, data_dir)
    map_entries = ", ".join(
        f"{text(name)}, {selection_sql(name, TOP_K)}" for name in STRATEGIES
    )
    selected_df = add_merit_ranking(scored_streams.frame).selectExpr(
        "*", f"explode(map({map_entries})) AS (strategy, picks)"
    )
    return aggregate(
        with_request(selected_df.where("size(picks) > 0"), costs_expr),
        [*STREAM_KEYS, "strategy"],
        n_requests="count(*)",
        n_features="sum(size(picks))",
        total_cost="double(sum(cost))",
        mean_gain="avg(gain)",
        n_negative=f"count_if({quantize_score('gain')} < 0)",
    )


def merit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot each feature's most recently used merit at every tenth record of a stream."""
    series_df = history.explode_merit_series(
        _build_merit_snapshots(spark, data_dir),
        [*STREAM_KEYS, "source_seq"],
        FEATURES.name_array,
    )
    return series_df.select(*STREAM_KEYS, "step", "feature", "source_seq", "merit")


def active_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the merit history to features that were active at any point in their stream."""
    return history.filter_active_series(
        _materialize_merit_series(spark, data_dir), STREAM_KEYS
    )


def merit_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, median and histogram of each active feature's merit history."""
    return history.compute_merit_distribution(
        _materialize_merit_series(spark, data_dir), STREAM_KEYS
    )


def merit_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive records with the same highest-merit feature in each stream."""
    scored_streams, _ = _score_records(spark, data_dir)
    return history.find_top_feature_runs(scored_streams).selectExpr(
        *STREAM_KEYS,
        "first_seq",
        "last_seq",
        f"{FEATURES.name_array}[leader] AS feature",
        "mean_merit",
        f"{FEATURES.name_array}[previous_leader] AS previous_feature",
    )


def merit_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's daily merit range and approximate quartiles across all streams."""
    scored_streams, _ = _score_records(spark, data_dir, "date(event_ts) AS event_day")
    quartiles_expr = approximate_quantiles("merit", [0.25, 0.5, 0.75])
    return aggregate(
        sliding.explode_merits(scored_streams.frame, FEATURES),
        ["event_day", "feature"],
        n_merits="count(*)",
        min_merit="min(merit)",
        p25=f"{quartiles_expr}[0]",
        p50=f"{quartiles_expr}[1]",
        p75=f"{quartiles_expr}[2]",
        max_merit="max(merit)",
    )


def _score_records(
    spark: SparkSession, data_dir: str, keep: str = "record_id"
) -> tuple[Streams, str]:
    """Return streams with sliding-window merits at list prices, and a SQL array of those prices."""
    costs = lookup_prices(FEATURE_PRICES.read(spark, data_dir), FEATURES.names)
    streams = build_record_streams(INSTANCES.read(spark, data_dir), FEATURES)
    scored_streams = sliding.compute_sliding_merits(
        streams, FEATURES, sliding.DEFAULT_WINDOW, costs, [keep]
    )
    return scored_streams, cost_array(costs)


def _select_by_strategy(
    spark: SparkSession, data_dir: str, strategy: str, *details: str
) -> DataFrame:
    scored_streams, _ = _score_records(spark, data_dir)
    selected_df = with_picks(scored_streams.frame, strategy, TOP_K)
    return selected_df.selectExpr(
        "*", "posexplode(picks) AS (n_earlier, i)"
    ).selectExpr(
        "record_id",
        f"{FEATURES.name_array}[i] AS feature",
        *STREAM_KEYS,
        "n_earlier + 1 AS pick",
        "merits[i] AS merit",
        *details,
    )


def _build_merit_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    scored_streams, _ = _score_records(spark, data_dir)
    filled_streams = history.forward_fill_merits(
        scored_streams.select("gaps", "merits")
    )
    return history.take_snapshots(filled_streams.frame).drop("gaps")


def _materialize_merit_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.explode_merit_series(
        pin(_build_merit_snapshots(spark, data_dir)), STREAM_KEYS, FEATURES.name_array
    )
