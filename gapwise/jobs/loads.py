"""Incremental acquisition over scheduled loads, each resuming from the previous load's state."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gapwise.features import Features
from gapwise.functions.sql import derive
from gapwise.operators.acquisition import (
    BOUGHT_SQL,
    Buyer,
    acquisition_recurrence,
    decision_columns,
    exact_columns,
    fill_packed,
)
from gapwise.operators.records import (
    EVENT_ORDER,
    STREAM_KEYS,
    pack_features_sql,
    build_record_streams,
    with_offers,
)
from gapwise.plans.cluster import (
    pin,
    releasing_scratch,
    run_concurrently,
    prefilter_by_keys,
)
from gapwise.plans.recurrence import RowBatch, StreamProcessor, scan_streams, take
from gapwise.policy import Policy
from gapwise.sources.store import StoredTable

_EVENT_ORDER_KEY = "struct(event_ts, record_id)"


def get_loaded_records_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of filled records from all loads processed so far."""
    return StoredTable(spark, f"{folder}/filled", key=["record_id"])


@releasing_scratch()
def process_load(
    load: DataFrame,
    provider: DataFrame,
    folder: str,
    number: int,
    policy: Policy = Policy(),
) -> None:
    """Process one load, upsert its records and save each stream's ranges, windows and budget.

    ``number`` must increase with each load. A record that precedes one already processed is
    flagged ``late``: it makes no purchases, accrues no budget and updates no statistics. A load
    always starts from the state saved before its number, so reruns and retries after a failure
    are idempotent and never charge twice.
    """
    spark = load.sparkSession
    features = Features.of(load)
    records_table = get_loaded_records_table(spark, folder)
    state_table = StoredTable(spark, f"{folder}/streams", key=STREAM_KEYS)
    if records_table.has_reached(number) and state_table.has_reached(number):
        return
    saved_state = (
        state_table.read(before=number) if state_table.versions(before=number) else None
    )
    decisions = pin(
        derive(
            _decide(load, provider, features, policy, saved_state), load=f"{number}L"
        )
    )
    new_state = decisions.where("state IS NOT NULL AND NOT late").selectExpr(
        *STREAM_KEYS, f"{_EVENT_ORDER_KEY} AS last_record", "state"
    )
    # A late row may duplicate a stored record, whose decision must not be overwritten.
    upsert_records = partial(
        records_table.upsert, decisions.drop("state"), number, insert_only_if="late"
    )
    run_concurrently(
        spark, [upsert_records, partial(state_table.upsert, new_state, number)]
    )


def _decide(
    load: DataFrame,
    provider: DataFrame,
    features: Features,
    policy: Policy,
    saved_state: DataFrame | None,
) -> DataFrame:
    records = build_record_streams(load, features, provider, pair=_join_provider_values)
    late_expr = "false"
    if saved_state is not None:
        records = records.join(saved_state.drop("state"))
        late_expr = f"coalesce({_EVENT_ORDER_KEY} <= last_record, false)"
    recurrence = acquisition_recurrence(policy)
    resumable_recurrence = replace(
        recurrence,
        start=partial(_ResumedBuyer, recurrence.start),
        inputs=recurrence.inputs | {"late": "late"},
        outputs=recurrence.outputs | {"_seq": "bigint"},
    )
    feature_exprs = [
        *exact_columns(features, load),
        *pack_features_sql(features, truth=True),
    ]
    rows = records.select(*EVENT_ORDER, f"{late_expr} AS late", *feature_exprs)
    decisions = scan_streams(
        rows,
        resumable_recurrence,
        saved_state and saved_state.drop("last_record"),
        save=True,
    ).frame
    return fill_packed(derive(decisions, seq="_seq", bought=BOUGHT_SQL)).selectExpr(
        *STREAM_KEYS,
        *EVENT_ORDER,
        "late",
        "seq",
        "label",
        *decision_columns(features, load),
        "state",
    )


def _join_provider_values(
    records: DataFrame, provider: DataFrame, features: Features
) -> DataFrame:
    """Join provider values, prefiltering by the load's keys to avoid shuffling the full table."""
    return with_offers(
        records,
        prefilter_by_keys(features.shield(provider), records, "record_id"),
        features,
    )


class _ResumedBuyer(StreamProcessor):
    """Skips late records, which sort first in their stream, and numbers the rest across loads."""

    remembers = ("buyer",)

    def __init__(self, buyer_factory: Callable[..., Buyer], **widths: int):
        self.buyer = buyer_factory(**widths)

    def advance(self, rows: RowBatch) -> dict[str, list]:
        n_late = int(rows["late"].sum())
        start_seq = self.buyer.seen
        decisions = dict.fromkeys(Buyer.outputs, ())
        if n_late < len(rows["late"]):
            decisions = self.buyer.advance(take(rows, slice(n_late, None)))
        decisions["_seq"] = range(start_seq, self.buyer.seen)
        return {
            name: [None] * n_late + list(values) for name, values in decisions.items()
        }
