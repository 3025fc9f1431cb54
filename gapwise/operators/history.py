"""Run history: periodic snapshots of metrics, budget and merits, and their summaries."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from gapwise.functions.numbers import quantize_score
from gapwise.functions.sql import aggregate, derive
from gapwise.operators.selection import RANKING
from gapwise.plans.cluster import look_up
from gapwise.plans.streams import RunningAggregate, Streams, order_streams

SNAPSHOT_INTERVAL = 10
# A feature is active in a stream if its merit has ever exceeded this threshold.
ACTIVE_MERIT_THRESHOLD = 0.001
HISTOGRAM_BINS = 10

_IS_ACTIVE = (
    f"{quantize_score('merit')} > {quantize_score(f'{ACTIVE_MERIT_THRESHOLD}D')}"
)


def take_snapshots(df: DataFrame, interval: int = SNAPSHOT_INTERVAL) -> DataFrame:
    """Keep every n-th row of each stream, starting at the first, and rename ``seq`` to ``step``."""
    return df.where(f"seq % {interval} = 0").withColumnRenamed("seq", "step")


def build_run_history(
    steps: DataFrame,
    keys: Sequence[str],
    n_features: int | str,
    measures: Iterable[str] = (),
) -> DataFrame:
    """Snapshot a run's metrics, budget and last used ``merits``, filling missing merits with 0."""
    merits = f"transform(array_repeat(0D, {n_features}), (zero, i) -> nvl(get(merits, i), zero))"
    return take_snapshots(steps).selectExpr(
        *keys,
        "step",
        "kappa",
        "accuracy",
        *measures,
        "double(spent) AS budget_spent",
        "double((step + 1) * budget_rate) AS budget_received",
        "size(bought) AS features_acquired",
        f"{merits} AS merits",
    )


def forward_fill_merits(scored: Streams) -> Streams:
    """Forward-fill ``merits`` from the latest record with a missing value, at ``source_seq``."""
    has_gap = "array_contains(gaps, true)"
    return scored.running(
        {
            "source_seq": RunningAggregate("max", f"if({has_gap}, seq, NULL)"),
            "merits": RunningAggregate("last", f"if({has_gap}, merits, NULL)"),
        }
    )


def explode_merit_series(
    history: DataFrame, keep_cols: Sequence[str], names_sql: str
) -> DataFrame:
    """Explode to one row per snapshot and feature. ``names_sql`` is the array of feature names."""
    exploded = history.selectExpr(
        "*", f"posexplode({names_sql}) AS (feature_idx, feature)"
    )
    return exploded.selectExpr(
        *keep_cols, "step", "feature", "nvl(get(merits, feature_idx), 0D) AS merit"
    )


def filter_active_series(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the merit series of features that were ever active in their stream."""
    feature_keys = [*keys, "feature"]
    return look_up(
        series,
        series.where(_IS_ACTIVE).select(*feature_keys).distinct(),
        feature_keys,
        "semi",
    )


def compute_merit_distribution(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the range, exact median and equal-width histogram of each active feature's merits."""
    feature_keys = [*keys, "feature"]
    ranked = order_streams(series, feature_keys, ["merit", "step"]).overall(
        n="count(*)", low="min(merit)", high="max(merit)", active=f"any({_IS_ACTIVE})"
    )
    merit, low, high = (
        f"try_cast({quantize_score(name)} AS decimal(34,0))"
        for name in ("merit", "low", "high")
    )
    bin_index = f"({merit} - {low}) * {HISTOGRAM_BINS} div greatest({high} - {low}, 1)"
    binned = derive(
        ranked.frame.where("active"), bin=f"least({bin_index}, {HISTOGRAM_BINS - 1})"
    )
    return aggregate(
        binned,
        feature_keys,
        n_snapshots="count(*)",
        min_merit="min(merit)",
        median_merit="avg(if(seq IN ((n - 1) div 2, n div 2), merit, NULL))",
        max_merit="max(merit)",
        histogram=f"array({', '.join(f'count_if(bin = {i})' for i in range(HISTOGRAM_BINS))})",
    )


def get_final_scores(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each stream's kappa (rounded to three decimals) and budget at its last snapshot."""
    return aggregate(
        history,
        keys,
        final_kappa="bround(max_by(kappa, step), 3)",
        budget_spent="max_by(budget_spent, step)",
        budget_received="max_by(budget_received, step)",
    )


def find_top_feature_runs(scored: Streams) -> DataFrame:
    """Find runs of consecutive records in which the same feature has the highest positive merit.

    ``leader`` and ``previous_leader`` are feature indices.
    """
    with_leader = scored.select(
        f"if({quantize_score('array_max(merits)')} > 0, {RANKING}[0], -1) AS leader",
        "merits",
    ).select("leader", "get(merits, leader) AS merit")
    with_previous = with_leader.running(
        {
            "just_before": RunningAggregate("last", "leader", before=True),
            "previous_leader": RunningAggregate(
                "last", "nullif(leader, -1)", before=True
            ),
        }
    )
    run_start = RunningAggregate("max", "if(leader <=> just_before, NULL, seq)")
    return aggregate(
        with_previous.where("leader >= 0").running({"first_seq": run_start}).frame,
        [*scored.keys, "first_seq", "leader"],
        last_seq="max(seq)",
        mean_merit="avg(merit)",
        previous_leader="min_by(previous_leader, seq)",
    )
