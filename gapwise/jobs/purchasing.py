"""Plan purchases from observed values only, and merge the values that the provider delivers."""

from pyspark.sql import DataFrame

from gapwise.features import Features
from gapwise.functions.money import Amount, money
from gapwise.functions.numbers import quantize_score
from gapwise.functions.sql import aggregate, cross_join_summary, derive, quoted
from gapwise.operators.accounts import SimpleAccount
from gapwise.operators.budget import IS_REQUEST, approve_requests, with_rate
from gapwise.operators.costs import cost_array, lookup_prices
from gapwise.operators.records import (
    IS_LABELLED,
    STREAM_KEYS,
    to_truth_columns,
    deduplicate_records,
    build_record_streams,
    with_truth,
)
from gapwise.operators.selection import with_picks, with_request
from gapwise.operators.separation import (
    IS_PRESENT,
    get_labelled_cells,
    compute_table_merits,
)
from gapwise.operators.sliding import DEFAULT_WINDOW, compute_sliding_merits
from gapwise.plans.cluster import look_up, releasing_scratch
from gapwise.plans.streams import RunningAggregate, order_table
from gapwise.sources.store import StoredTable, publish_tables


@releasing_scratch()
def plan_purchases(
    observed: DataFrame,
    prices: DataFrame,
    settings: DataFrame,
    output: str,
    strategy: str = "k-best",
    k: int = 2,
    window_size: int = DEFAULT_WINDOW,
) -> tuple[DataFrame, DataFrame]:
    """Approve requests at list prices, subject to each stream's accrued budget.

    Writes and returns ``decisions`` (one row per request) and ``purchases`` (one row per cell).
    """
    features = Features.of(observed)
    costs = lookup_prices(prices, features.own_names)
    records = build_record_streams(observed, features)
    requests = (
        compute_sliding_merits(
            records, features, window_size, costs, keep=["record_id"]
        )
        .transform(with_picks, strategy, k)
        .transform(with_request, cost_array(costs))
        .select("record_id", "picks", "cost", "gain")
    )
    evaluated_requests = approve_requests(
        with_rate(requests, settings), SimpleAccount
    ).frame.where(IS_REQUEST)
    decision_rows = evaluated_requests.selectExpr(
        "record_id",
        *STREAM_KEYS,
        "seq",
        f"{features.named('picks')} AS features",
        "cost AS total_cost",
        "seq * budget_rate AS received",
        "approved",
        "spent",
    )
    decisions = publish_tables(output, decisions=decision_rows)["decisions"].read()
    purchases = decisions.where("approved").selectExpr(
        "record_id", "explode(features) AS feature"
    )
    return decisions, publish_tables(output, purchases=purchases)["purchases"].read()


@releasing_scratch()
def plan_pooled_budget(
    observed: DataFrame, prices: DataFrame, output: str, budget_rate: Amount = 1
) -> DataFrame:
    """Allocate the pooled budget to the missing values with the highest per-stream merit.

    Allocation stops at the first cell that exceeds the budget. Writes and returns ``purchases``.
    """
    features = Features.of(observed)
    merits = compute_table_merits(observed, features, prices, STREAM_KEYS).selectExpr(
        *STREAM_KEYS, "feature_idx", "merit", "greatest(cost, 0) AS cost"
    )
    missing_cells = get_labelled_cells(observed, features, STREAM_KEYS).where(
        f"NOT {IS_PRESENT}"
    )
    scored_cells = look_up(
        missing_cells.drop("num", "cat"), merits, [*STREAM_KEYS, "feature_idx"]
    )
    candidates = derive(scored_cells, turn=f"-{quantize_score('merit')}")
    ranked = order_table(candidates, ["turn", "record_id", "feature_idx"])
    budget_expr = f"count(DISTINCT record_id) * {money(budget_rate)}"
    budget = aggregate(observed.where(IS_LABELLED), (), budget=budget_expr)
    purchases = (
        cross_join_summary(
            ranked.running({"spent": RunningAggregate("sum", "cost")}).frame, budget
        )
        .where("spent <= budget")
        .select("record_id", "feature", *STREAM_KEYS, "merit", "cost", "spent")
    )
    return publish_tables(output, purchases=purchases)["purchases"].read()


def store_records(observed: DataFrame, path: str) -> StoredTable:
    """Write cleaned, deduplicated records to a table that purchases can be merged into."""
    records = deduplicate_records(observed, Features.of(observed))
    initial_records = derive(
        records, bought="cast(array() AS array<string>)", n_filled="0"
    )
    return StoredTable(observed.sparkSession, path, key=["record_id"]).replace(
        initial_records
    )


def merge_purchases(
    table: StoredTable, purchases: DataFrame, provider: DataFrame
) -> None:
    """Upsert purchased values into a table created by `store_records`.

    Only records with a new purchase are written, so the merge is idempotent.
    """
    records = table.read()
    features = Features.of(provider)
    purchases_by_record = aggregate(
        purchases, ["record_id"], _ordered="sort_array(collect_set(feature))"
    )
    matched = derive(
        records.join(purchases_by_record, "record_id"),
        _new="array_except(_ordered, bought)",
    )
    fill_condition = (
        "array_contains(_new, {name}) AND {value} IS NULL AND {truth} IS NOT NULL"
    )
    merged = derive(
        with_truth(matched.where("size(_new) > 0"), provider, features),
        **dict(
            zip(
                features.names,
                features.each(f"if({fill_condition}, {{truth}}, {{value}})"),
            )
        ),
        bought="bought || _new",
        n_filled=f"n_filled + {features.count_where(fill_condition)}",
    )
    table.upsert(merged.selectExpr(*map(quoted, records.columns)))


def find_undelivered_purchases(purchases: DataFrame, provider: DataFrame) -> DataFrame:
    """Return the purchases for which the provider has no value."""
    features = Features.of(provider)
    available_features = to_truth_columns(provider, features).selectExpr(
        "record_id", f"{features.names_where('{truth} IS NOT NULL')} AS on_offer"
    )
    joined = purchases.join(available_features, "record_id", "left")
    return joined.where("array_contains(on_offer, feature) IS NOT TRUE").drop(
        "on_offer"
    )
