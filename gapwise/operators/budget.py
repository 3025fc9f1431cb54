"""Budget accounting over request streams.

Every row accrues its stream's ``budget_rate``. A row with a ``gain`` and a ``cost`` is a request;
both are null on all other rows.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import partial
from math import isnan

from pyspark.sql import DataFrame

from gapwise.functions.money import (
    MICROS_TYPE,
    Amount,
    money_to_micros_sql,
    money,
    to_micros,
)
from gapwise.functions.numbers import finite_or_null
from gapwise.functions.sql import aggregate, derive, comma_separated
from gapwise.operators.accounts import Account
from gapwise.operators.records import STREAM_KEYS
from gapwise.plans.recurrence import Recurrence, RowBatch, StreamProcessor, scan_streams
from gapwise.plans.streams import RunningAggregate, Streams, order_streams

DEFAULT_RATE = 1
RATE_OR_DEFAULT = f"coalesce(budget_rate, {money(DEFAULT_RATE)})"
IS_REQUEST = "gain IS NOT NULL"
RATE_SETTING = {"rate": "budget_rate"}


def nullify_invalid_requests(log: DataFrame) -> DataFrame:
    """Set ``gain`` and ``cost`` to null unless the gain is finite and the cost is non-negative."""
    is_valid = f"{finite_or_null('gain')} IS NOT NULL AND cost >= 0"
    return derive(
        log, gain=f"if({is_valid}, gain, NULL)", cost=f"if({is_valid}, cost, NULL)"
    )


def build_request_streams(log: DataFrame) -> Streams:
    """Deduplicate a request log and order each stream by event time."""
    ordered = order_streams(
        nullify_invalid_requests(log), STREAM_KEYS, ["event_ts", "entry_id"]
    )
    return ordered.select("entry_id", "gain", "cost")


def filter_valid_rates(settings: DataFrame) -> DataFrame:
    """Return the keys and ``budget_rate`` of streams with a non-negative rate."""
    return settings.where("budget_rate >= 0").select(*STREAM_KEYS, "budget_rate")


def with_rate(streams: Streams, settings: DataFrame) -> Streams:
    """Add each stream's ``budget_rate``, falling back to the default if missing or negative."""
    return streams.join_in_order(filter_valid_rates(settings)).derive(
        budget_rate=RATE_OR_DEFAULT
    )


def with_running_balance(streams: Streams, cost_sql: str = "cost") -> Streams:
    """Add running ``received``, ``spent`` and ``balance``, charging ``cost_sql`` for each row."""
    totals = streams.running({"spent": RunningAggregate("sum", cost_sql)})
    return totals.derive(received="(seq + 1) * budget_rate").derive(
        balance="received - spent"
    )


def approval_recurrence(
    account_factory: Callable[..., Account], settings: Mapping[str, str] = RATE_SETTING
) -> Recurrence:
    """Build the recurrence that submits requests to an account configured with ``settings``."""
    return Recurrence(
        partial(_ApprovalStepper, account_factory),
        inputs={"gain": "gain", "cost": money_to_micros_sql("coalesce(cost, 0)")},
        outputs={"approved": "boolean", "threshold": "double", "spent": MICROS_TYPE},
        settings=settings,
    )


def approve_requests(
    streams: Streams,
    account_factory: Callable[..., Account],
    settings: Mapping[str, str] = RATE_SETTING,
) -> Streams:
    """Approve or reject requests in order, adding ``approved``, ``threshold`` and ``spent``."""
    return scan_streams(streams, approval_recurrence(account_factory, settings))


def approve_at_fixed_price(streams: Streams, price: Amount) -> Streams:
    """Reproduce `SimpleAccount` decisions for equally priced requests without a sequential pass.

    The cumulative rejection count is the running maximum of requests made minus requests the
    budget can cover.
    """
    n_affordable = (
        f"(seq * budget_rate) div {money(price)}" if to_micros(price) > 0 else "_asked"
    )
    excess = f"_asked - {n_affordable}"
    with_counts = streams.running(
        {"_asked": RunningAggregate("sum", f"int({IS_REQUEST})")}
    )
    return (
        with_counts.running({"_refused": RunningAggregate("max", excess, before=True)})
        .derive(
            approved=f"{IS_REQUEST} AND {excess} <= greatest(_refused, 0)",
            spent=f"(_asked - greatest(_refused, {excess}, 0)) * {money(price)}",
        )
        .drop("_asked", "_refused")
    )


def top_share_filter(streams: Streams, share: Amount, window_size: int) -> DataFrame:
    """Filter to requests and flag as ``passed`` those in the top ``share`` of recent gains.

    ``cutoff`` is the interpolated quantile a gain must reach among the ``n_gains`` in its window.
    """
    numerator, denominator = (1 - Fraction(str(share))).as_integer_ratio()

    def with_recent_gains(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        window = f"PARTITION BY {comma_separated(partition_keys)} ORDER BY seq ROWS {window_size - 1} PRECEDING"
        return derive(df, _gains=f"sort_array(collect_list(gain) OVER ({window}))")

    requests = streams.where(IS_REQUEST).running(
        {"_nth": RunningAggregate("sum", "1", before=True)}
    )
    windowed = requests.sliding(
        window_size - 1, with_recent_gains, position="_nth"
    ).frame
    scaled_index = f"((size(_gains) - 1) * {numerator}L)"
    lower = f"_gains[int({scaled_index} div {denominator})]"
    upper = f"_gains[int(({scaled_index} + {denominator - 1}) div {denominator})]"
    cutoff = f"{lower} + ({upper} - {lower}) * ({scaled_index} % {denominator} / {denominator})"
    return derive(
        windowed,
        n_gains="size(_gains)",
        cutoff=f"if(size(_gains) > 1, {cutoff}, NULL)",
        passed=f"size(_gains) > 1 AND gain >= {upper}",
    ).drop("_gains", "_nth")


def find_debt_episodes(decisions: Streams) -> DataFrame:
    """Return one row per run of consecutive rows where total spend exceeds the accrued budget."""
    with_debt = decisions.derive(debt="spent - (seq + 1) * budget_rate")
    last_solvent = RunningAggregate("max", "if(debt <= 0, seq, NULL)", before=True)
    runs = derive(
        with_debt.running({"last_solvent": last_solvent}).frame,
        first_seq="coalesce(last_solvent + 1, 0)",
    )
    # Keep the debt-free row that ends an episode in its group, so that `ongoing` becomes false.
    return aggregate(
        runs.where("debt > 0 OR seq > first_seq"),
        [*decisions.keys, "first_seq"],
        last_seq="max(if(debt > 0, seq, NULL))",
        peak_debt="max(debt)",
        peak_seq="min_by(seq, struct(-debt, seq))",
        n_approved="count_if(approved AND debt > 0)",
        ongoing="min(debt) > 0",
    )


class _ApprovalStepper(StreamProcessor):
    remembers = ("account", "seen")

    def __init__(self, account_factory: Callable[..., Account], **settings):
        self.account = account_factory(**settings)
        self.seen = 0

    def advance(self, rows: RowBatch) -> dict[str, list]:
        account = self.account
        approved = []
        thresholds = []
        spent = []
        for seq, (gain, cost) in enumerate(
            zip(rows["gain"].tolist(), rows["cost"].tolist()), self.seen
        ):
            is_request = not isnan(gain)
            approved.append(is_request and account.request(seq, gain, cost))
            thresholds.append(account.threshold if is_request else None)
            spent.append(account.spent)
        self.seen += len(spent)
        return {"approved": approved, "threshold": thresholds, "spent": spent}
