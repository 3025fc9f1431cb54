"""Queries that apply budget rules to an external request log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gapwise.functions.money import Amount, money
from gapwise.functions.numbers import approximate_quantiles
from gapwise.functions.sql import aggregate, derive, text
from gapwise.operators import budget
from gapwise.operators.accounts import (
    INITIAL_SHARE,
    Account,
    PercentileAccount,
    RuleAccount,
    SimpleAccount,
    overdraft_rule,
)
from gapwise.operators.records import STREAM_KEYS
from gapwise.plans.streams import Streams
from gapwise.policy import BUDGET_POLICIES, Policy
from gapwise.sources.tables import REQUEST_LOG, STREAM_SETTINGS

GAIN_WINDOW_SIZE = 100
SWEPT_RATES = (0.25, 0.5, 1, 2)
TOP_PERCENTS = (5, 20, 50)

_ENTRY_COLUMNS = ("entry_id", *STREAM_KEYS, "seq")
_DECISION_COLUMNS = ("approved", "double(spent) AS spent")
_RECEIVED_BEFORE = "double(seq * budget_rate) AS received"


def budget_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stream's running balance, assuming every request is approved."""
    amount_exprs = (
        f"double({name}) AS {name}" for name in ("received", "spent", "balance")
    )
    return budget.with_running_balance(_load_entries(spark, data_dir)).frame.selectExpr(
        *_ENTRY_COLUMNS, *amount_exprs
    )


def simple_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approve requests whenever the accrued budget covers their cost."""
    decisions = budget.approve_requests(_load_entries(spark, data_dir), SimpleAccount)
    return _select_requests(decisions, _RECEIVED_BEFORE)


def ipf_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approve requests by gain percentile, with a threshold that adapts to spending."""
    decisions = budget.approve_requests(
        _load_entries(spark, data_dir), PercentileAccount
    )
    return _select_requests(decisions, "threshold")


def custom_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approve requests with a custom rule that allows a small overdraft for positive gains."""
    decisions = budget.approve_requests(
        _load_entries(spark, data_dir), partial(RuleAccount, overdraft_rule)
    )
    return _select_requests(decisions, _RECEIVED_BEFORE)


def percentile_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests whose gain is in the top 20% of their stream's recent gains."""
    entries = budget.build_request_streams(REQUEST_LOG.read(spark, data_dir))
    requests_df = budget.top_share_filter(entries, INITIAL_SHARE, GAIN_WINDOW_SIZE)
    return requests_df.select(*_ENTRY_COLUMNS, "n_gains", "cutoff", "passed")


def budget_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stream's spend and approved gain for every budget policy and swept rate."""
    runs = budget.build_request_streams(REQUEST_LOG.read(spark, data_dir)).repeat(
        budget_policy=[*map(text, BUDGET_POLICIES)],
        budget_rate=[*map(money, SWEPT_RATES)],
    )
    decisions = budget.approve_requests(
        runs, _open_account, {"name": "budget_policy", "rate": "budget_rate"}
    )
    totals_df = aggregate(
        decisions.frame,
        runs.keys,
        n_requests="count(gain)",
        n_approved="count_if(approved)",
        spent="double(max(spent))",
        received="double(count(*) * budget_rate)",
        gain_bought="sum(if(approved, gain, 0D))",
    )
    return derive(totals_df, budget_rate="double(budget_rate)")


def overspend_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, duration and peak debt of overspend episodes under the adaptive policy."""
    decisions = budget.approve_requests(
        _load_entries(spark, data_dir), PercentileAccount
    )
    return derive(budget.find_debt_episodes(decisions), peak_debt="double(peak_debt)")


def gain_cutoff_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate gain cutoffs for the top 5%, 20% and 50% of each stream's requests."""
    requests_df = budget.nullify_invalid_requests(
        REQUEST_LOG.read(spark, data_dir)
    ).where(budget.IS_REQUEST)
    summary_df = aggregate(
        requests_df.dropDuplicates(["entry_id"]),
        STREAM_KEYS,
        n_requests="count(*)",
        cutoffs=approximate_quantiles(
            "gain", [1 - percent / 100 for percent in TOP_PERCENTS]
        ),
    )
    cutoffs_expr = (
        f"inline(arrays_zip(array{TOP_PERCENTS}, cutoffs)) AS (top_percent, cutoff)"
    )
    return summary_df.selectExpr("*", cutoffs_expr).select(
        *STREAM_KEYS, "top_percent", "n_requests", "cutoff"
    )


def _load_entries(spark: SparkSession, data_dir: str) -> Streams:
    entries = budget.build_request_streams(REQUEST_LOG.read(spark, data_dir))
    return budget.with_rate(entries, STREAM_SETTINGS.read(spark, data_dir))


def _select_requests(decisions: Streams, budget_state_expr: str) -> DataFrame:
    return decisions.frame.where(budget.IS_REQUEST).selectExpr(
        *_ENTRY_COLUMNS, budget_state_expr, *_DECISION_COLUMNS
    )


def _open_account(name: str, rate: Amount) -> Account:
    return Policy(
        budget_policy=name, budget_rate=rate, budget_window=GAIN_WINDOW_SIZE
    ).open_account()
