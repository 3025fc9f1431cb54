"""Queries that acquire missing feature values for stored records."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gapwise.functions.money import money
from gapwise.functions.sql import aggregate, array, derive
from gapwise.functions.times import week_start
from gapwise.jobs import purchasing
from gapwise.jobs.acquisition import (
    purchase_totals,
    rejected_settings,
    run_acquisition,
    run_classification,
    run_configured,
)
from gapwise.jobs.loads import get_loaded_records_table, process_load
from gapwise.jobs.rescoring import fill_until_converged
from gapwise.operators.accounts import RuleAccount, overdraft_rule
from gapwise.operators.acquisition import acquire_by_merits, acquire_records
from gapwise.operators.budget import IS_REQUEST, with_rate
from gapwise.operators.costs import lookup_prices
from gapwise.operators.records import IS_LABELLED, STREAM_KEYS, build_record_streams
from gapwise.operators.scorers import MeanSpread
from gapwise.operators.sliding import compute_sliding_merits
from gapwise.plans.cluster import create_scratch_folder, run_concurrently
from gapwise.policy import Policy
from gapwise.sources.store import publish_tables
from gapwise.sources.tables import (
    FEATURE_PRICES,
    FEATURES,
    INSTANCES,
    STREAM_SETTINGS,
    read_observed_and_provider,
)

TIGHT_BUDGET_POLICY = Policy(
    k=1, window_size=20, budget_policy="simple", budget_rate=0.25, feedback=False
)

_RECORD_COLUMNS = ("record_id", *STREAM_KEYS, "seq")
_SPENT = "double(spent) AS spent"


def acquire_closed_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill records using the default policy, which feeds acquired values back into merit scores."""
    filled_df = run_acquisition(
        *read_observed_and_provider(spark, data_dir), create_scratch_folder(spark)
    )
    return filled_df.selectExpr(*_RECORD_COLUMNS, "bought", _SPENT, *FEATURES.names)


def acquire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests made by closed-loop acquisition at feature list prices."""
    policy = Policy(
        prices=lookup_prices(FEATURE_PRICES.read(spark, data_dir), FEATURES.names)
    )
    filled_df = run_acquisition(
        *read_observed_and_provider(spark, data_dir),
        create_scratch_folder(spark),
        policy,
    )
    return filled_df.where(IS_REQUEST).selectExpr(
        *_RECORD_COLUMNS,
        "requested AS features",
        "double(cost) AS total_cost",
        "gain",
        "approved",
        _SPENT,
    )


def acquire_and_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill and classify all records, including unlabelled ones, using the default policy."""
    filled_df = run_classification(
        *read_observed_and_provider(spark, data_dir), create_scratch_folder(spark)
    )
    return filled_df.selectExpr(
        *_RECORD_COLUMNS, "label", "bought", _SPENT, "n_gaps", "predicted"
    )


def acquire_random_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acquire missing values at random under the simple budget policy, as a baseline for scorers."""
    policy = Policy(scorer="random", budget_policy="simple")
    filled_df = run_acquisition(
        *read_observed_and_provider(spark, data_dir),
        create_scratch_folder(spark),
        policy,
    )
    return filled_df.selectExpr(
        *_RECORD_COLUMNS,
        "n_missing",
        "size(bought) AS n_bought",
        _SPENT,
        "bought",
        "n_filled",
    )


def acquire_sharded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase totals per stream and day, processing each day independently."""
    observed_df, provider_df = read_observed_and_provider(spark, data_dir)
    daily_df = derive(observed_df, event_day="date(event_ts)")
    shard_keys = [*STREAM_KEYS, "event_day"]
    filled_df = run_acquisition(
        daily_df, provider_df, create_scratch_folder(spark), keys=shard_keys
    )
    return purchase_totals(filled_df, shard_keys).drop("received")


def acquire_configured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase totals using per-stream settings, flagging streams with rejected settings."""
    observed_df, provider_df = read_observed_and_provider(spark, data_dir)
    settings_df = STREAM_SETTINGS.read(spark, data_dir)
    filled_df = run_configured(
        observed_df, provider_df, settings_df, create_scratch_folder(spark)
    )
    totals_df = purchase_totals(filled_df, STREAM_KEYS).drop("n_filled")
    accepted_df = totals_df.selectExpr(
        *STREAM_KEYS, "'ok' AS status", "* EXCEPT (stream_id)"
    )
    record_counts_df = aggregate(
        observed_df.where(IS_LABELLED),
        STREAM_KEYS,
        n_records="count(DISTINCT record_id)",
    )
    rejected_df = record_counts_df.join(
        rejected_settings(settings_df), list(STREAM_KEYS), "semi"
    )
    return accepted_df.unionByName(
        derive(rejected_df, status="'rejected'"), allowMissingColumns=True
    )


def acquire_with_plugins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run closed-loop acquisition with a custom scorer and budget rule."""
    observed_df, provider_df = read_observed_and_provider(spark, data_dir)
    policy = Policy(
        scorer=MeanSpread, budget_policy=partial(RuleAccount, overdraft_rule)
    )
    records_df = build_record_streams(observed_df, FEATURES, provider_df)
    with_rate_df = with_rate(records_df, STREAM_SETTINGS.read(spark, data_dir))
    decisions = acquire_records(
        with_rate_df,
        FEATURES,
        policy,
        keep=["record_id"],
        per_stream=["budget_rate"],
        keeps_values=False,
    )
    return decisions.frame.selectExpr(
        *_RECORD_COLUMNS, f"{FEATURES.named('bought')} AS bought", _SPENT
    )


def acquire_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process records in weekly incremental loads by arrival time, resuming each from saved state."""
    observed_df, provider_df = read_observed_and_provider(spark, data_dir)
    scratch_dir = create_scratch_folder(spark)
    arrival_week_expr = week_start("arrived_ts")
    weeks = sorted(
        week
        for (week,) in observed_df.selectExpr(arrival_week_expr).distinct().collect()
    )
    # Replay the last load to simulate a scheduler retry. An empty table runs as one empty load.
    for week in weeks + weeks[-1:] or [date.min]:
        load_df = observed_df.where(
            f"arrived_ts >= '{week}' AND arrived_ts < '{week + timedelta(7)}'"
        )
        process_load(load_df, provider_df, scratch_dir, week.toordinal())
    loaded_df = get_loaded_records_table(spark, scratch_dir).read()
    load_week_expr = f"date_add(DATE'{date.min}', int(load) - 1) AS week_start"
    return loaded_df.selectExpr(
        "record_id", *STREAM_KEYS, load_week_expr, "late", "seq", "bought", _SPENT
    )


def acquire_open_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate requests from observed values only, using list prices and per-stream budget rates."""
    decisions_df, _ = _plan_purchases(spark, data_dir, create_scratch_folder(spark))
    amount_columns = ("total_cost", "received", "spent")
    return derive(decisions_df, **{name: f"double({name})" for name in amount_columns})


def fill_acquired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored records after merging planned purchases twice to exercise idempotency."""
    observed_df, provider_df = read_observed_and_provider(spark, data_dir)
    scratch_dir = create_scratch_folder(spark)
    store_task = partial(
        purchasing.store_records, observed_df, f"{scratch_dir}/records"
    )
    table, (_, purchases_df) = run_concurrently(
        spark, [store_task, partial(_plan_purchases, spark, data_dir, scratch_dir)]
    )
    purchasing.merge_purchases(table, purchases_df, provider_df)
    publish_tables(
        scratch_dir,
        undelivered=purchasing.find_undelivered_purchases(purchases_df, provider_df),
    )
    purchasing.merge_purchases(table, purchases_df, provider_df)
    return table.read().selectExpr(
        "record_id",
        *STREAM_KEYS,
        "label",
        *FEATURES.names,
        "size(bought) AS n_bought",
        "n_filled",
    )


def spend_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend per feature under a tight budget, with each record limited to its top missing feature."""
    observed_df, provider_df = read_observed_and_provider(spark, data_dir)
    records_df = build_record_streams(observed_df, FEATURES, provider_df)
    policy = TIGHT_BUDGET_POLICY
    availability_expr = (
        f"{array(FEATURES.each('{truth} IS NOT NULL'), 'boolean')} AS on_offer"
    )
    costs = policy.costs(len(FEATURES.names))
    scored = compute_sliding_merits(
        records_df, FEATURES, policy.window_size, costs, [availability_expr]
    )
    agg_exprs = FEATURES.each(
        "named_struct('feature', {name}, 'n_missing', count_if(gaps[{position}]),"
        " 'n_requested', count_if(array_contains(picks, {position})),"
        " 'n_bought', count_if(array_contains(bought, {position})),"
        " 'n_filled', count_if(array_contains(bought, {position}) AND on_offer[{position}]))"
    )
    decisions_df = acquire_by_merits(scored, policy).frame
    feature_totals_df = decisions_df.selectExpr(
        f"inline(array({', '.join(agg_exprs)}))"
    )
    return derive(
        feature_totals_df, spent=f"double(n_bought * {money(policy.base_cost)})"
    )


def table_budget_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan purchases of missing values in merit order, using one budget pooled across all streams."""
    observed_df = INSTANCES.read(spark, data_dir)
    prices_df = FEATURE_PRICES.read(spark, data_dir)
    purchases_df = purchasing.plan_pooled_budget(
        observed_df, prices_df, create_scratch_folder(spark)
    )
    return derive(purchases_df, cost="double(cost)", spent="double(spent)")


def acquire_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill and rescore the whole table until convergence, returning the purchases per iteration."""
    observed_df, provider_df = read_observed_and_provider(spark, data_dir)
    prices_df = FEATURE_PRICES.read(spark, data_dir)
    return fill_until_converged(
        observed_df, provider_df, prices_df, create_scratch_folder(spark)
    )


def _plan_purchases(
    spark: SparkSession, data_dir: str, output: str
) -> tuple[DataFrame, DataFrame]:
    tables = (INSTANCES, FEATURE_PRICES, STREAM_SETTINGS)
    return purchasing.plan_purchases(
        *(table.read(spark, data_dir) for table in tables), output
    )
