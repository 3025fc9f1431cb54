"""Iteratively fill a table, buying one value per record and rescoring features each round.

Merit scores are global, so a record's purchases depend only on its missingness *pattern*: which
features are observed, which the provider can supply and which are unavailable. Records are
therefore aggregated by pattern once, and each round runs on the aggregates, not the full table.
"""

from itertools import count

from pyspark.sql import DataFrame

from gapwise.features import Features
from gapwise.functions.numbers import quantize_score
from gapwise.functions.sql import aggregate, cross_join_summary, derive, quoted
from gapwise.operators.costs import with_cost, with_merit
from gapwise.operators.records import (
    IS_LABELLED,
    deduplicate_records,
    unpivot_features,
    with_truth,
)
from gapwise.operators.selection import quality_sql, add_merit_ranking
from gapwise.operators.separation import (
    FEATURE_KEYS,
    compute_class_statistics,
    compute_separation,
)
from gapwise.plans.cluster import pin
from gapwise.sources.store import publish_tables

# A pattern has one status character per feature.
_KNOWN, _ON_OFFER, _UNKNOWN = "'k'", "'o'", "'u'"
_NO_PURCHASES = "cast(array() AS array<struct<round_no: int, i: int, merit: double>>)"


def fill_until_converged(
    observed: DataFrame, provider: DataFrame, prices: DataFrame, output: str
) -> DataFrame:
    """Buy each record's best missing feature until its mean merit stops improving, with no budget.

    Writes the ``filled`` table and returns purchase totals by ``round_no`` and feature.
    """
    features = Features.of(observed)
    joined = with_truth(
        deduplicate_records(observed.where(IS_LABELLED), features), provider, features
    )
    status_exprs = features.each(
        f"nvl2({{value}}, {_KNOWN}, nvl2({{truth}}, {_ON_OFFER}, {_UNKNOWN}))"
    )
    records = pin(derive(joined, _pattern=f"concat({', '.join(status_exprs)})"))
    candidate_stats = pin(_compute_candidate_statistics(records, features))
    patterns = aggregate(
        records, ["_pattern"], n_records="count(*)", purchases=_NO_PURCHASES
    )

    has_new_values = True
    for round_no in count(1):
        if has_new_values:
            patterns = cross_join_summary(
                patterns,
                _compute_merits(candidate_stats, patterns, prices, len(features.names)),
            )
        patterns = pin(_buy_best_feature(patterns, round_no))
        round_purchases = _explode_purchases(patterns).where(f"round_no = {round_no}")
        (has_new_values,) = round_purchases.selectExpr("any(is_filled)").first()
        if has_new_values is None:
            break

    publish_tables(
        output,
        filled=_fill_records(
            records, patterns, features, features.shield(observed).columns
        ),
    )
    return _build_round_report(patterns, prices, features)


def _compute_candidate_statistics(records: DataFrame, features: Features) -> DataFrame:
    """Compute class statistics globally for observed values and per pattern for provider values."""
    filled_exprs = dict(
        zip(features.names, features.each("coalesce({value}, {truth})"))
    )
    cells = unpivot_features(
        derive(records, **filled_exprs), features, ["label", "_pattern"]
    )
    pattern_expr = f"if(substr(_pattern, feature_idx + 1, 1) = {_KNOWN}, '', _pattern)"
    return compute_class_statistics(
        derive(cells, _pattern=pattern_expr), [*FEATURE_KEYS, "_pattern"]
    )


def _compute_merits(
    candidate_stats: DataFrame, patterns: DataFrame, prices: DataFrame, n_features: int
) -> DataFrame:
    """Compute ``merits`` from observed and purchased values. Ranges use observed values only."""
    joined = candidate_stats.join(
        patterns.select("_pattern", "purchases"), "_pattern", "left"
    )
    statistics = aggregate(
        joined.where("_pattern = '' OR array_contains(purchases.i, feature_idx)"),
        [*FEATURE_KEYS, "label", "cat"],
        n="sum(n)",
        mean="sum(n * mean) / sum(n)",
        low="min(if(_pattern = '', low, NULL))",
        high="max(if(_pattern = '', high, NULL))",
    )
    merit_map_expr = "map_from_entries(collect_list(struct(feature_idx, merit)))"
    scored = aggregate(
        with_merit(compute_separation(statistics, FEATURE_KEYS), prices),
        (),
        found=merit_map_expr,
    )
    return scored.selectExpr(
        f"transform(sequence(0, {n_features - 1}), i -> found[i]) AS merits"
    )


def _buy_best_feature(patterns: DataFrame, round_no: int) -> DataFrame:
    not_purchased = "NOT array_contains(purchases.i, i)"
    is_missing = f"letter = {_UNKNOWN} OR letter = {_ON_OFFER} AND {not_purchased}"
    missing_mask = f"transform(split(_pattern, ''), (letter, i) -> {is_missing})"
    ranked = add_merit_ranking(derive(patterns, gaps=missing_mask))
    improves_quality = (
        f"{quantize_score('merits[best]')} > {quantize_score(quality_sql())}"
    )
    purchase = f"named_struct('round_no', {round_no}, 'i', best, 'merit', merits[best])"
    return derive(
        ranked, best=f"get(filter(ranking, i -> gaps[i] AND {not_purchased}), 0)"
    ).selectExpr(
        "_pattern",
        "n_records",
        "merits",
        f"if({improves_quality}, purchases || array({purchase}), purchases) AS purchases",
    )


def _explode_purchases(patterns: DataFrame) -> DataFrame:
    purchases = patterns.selectExpr("_pattern", "n_records", "inline(purchases)")
    return derive(purchases, is_filled=f"substr(_pattern, i + 1, 1) = {_ON_OFFER}")


def _fill_records(
    records: DataFrame, patterns: DataFrame, features: Features, columns: list[str]
) -> DataFrame:
    joined = records.join(
        patterns.selectExpr("_pattern", "purchases.i AS bought"), "_pattern"
    )
    value_exprs = features.each(
        "if(array_contains(bought, {position}), {truth}, {value})"
    )
    filled = derive(
        joined,
        **dict(zip(features.names, value_exprs)),
        bought=features.named("bought"),
    )
    return filled.selectExpr(*map(quoted, columns), "bought")


def _build_round_report(
    patterns: DataFrame, prices: DataFrame, features: Features
) -> DataFrame:
    totals = aggregate(
        derive(_explode_purchases(patterns), feature=f"{features.name_array}[i]"),
        ["round_no", "feature", "merit"],
        n_bought="sum(n_records)",
        n_filled="sum(if(is_filled, n_records, 0))",
    )
    spent_expr = "double(n_bought * cost) AS spent"
    return with_cost(totals, prices).selectExpr(*totals.columns, spent_expr)
