"""Feature acquisition: find missing values, score and select them, check the budget, and fill.

Every code path adds the same columns: ``picks`` (feature indices, best first), their ``cost`` and
``gain``, ``approved``, ``bought``, cumulative ``spent`` and ``budget_rate``.

Merits that are independent of purchases are computed in parallel, and only the budget check is
sequential. Merits that depend on purchases form a feedback loop, which `Buyer` processes one
record at a time.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size, transform

from gapwise.features import Features, true_column
from gapwise.functions.money import MICROS_TYPE, money, to_micros
from gapwise.functions.numbers import SCORE_SCALE, quantize_score
from gapwise.functions.sql import array, derive, quoted
from gapwise.operators.budget import approve_requests, approve_at_fixed_price
from gapwise.operators.costs import COST_SCHEDULES, cost_array
from gapwise.operators.records import (
    PACKED_MISSING_MASK,
    PACKED_INPUTS,
    PACKED_WIDTHS,
    TEXT_LABEL,
    missing_count_sql,
    pack_features_sql,
    unpack_features_sql,
    replace_cells_sql,
)
from gapwise.operators.scaling import RunningMinMaxScaler
from gapwise.operators.scorers import FeatureValues
from gapwise.operators.selection import apply_selection_rule, with_picks, with_request
from gapwise.operators.sliding import (
    random_merits_sql,
    random_merits,
    compute_sliding_merits,
)
from gapwise.plans.recurrence import Recurrence, RowBatch, StreamProcessor, scan_streams
from gapwise.plans.streams import RunningAggregate, Streams
from gapwise.policy import Policy

TRUTH_INPUTS = {"true_numbers": "true_numbers", "true_levels": "true_levels"}
BOUGHT_SQL = "if(approved, picks, array())"
N_GAPS_SQL = f"size(array_remove({PACKED_MISSING_MASK}, false))"

_PACKED_VALUE_COLUMNS = ("numbers", "levels", *TRUTH_INPUTS)
# Clip scaled values so that squaring cannot overflow. The bound far exceeds any realistic value.
_MAX_MAGNITUDE = 1e150


def acquire_records(
    records: Streams,
    features: Features,
    policy: Policy,
    keep: Sequence[str] = (),
    per_stream: Sequence[str] = (),
    snapshot_interval: int | None = None,
    keeps_values: bool = True,
) -> Streams:
    """Run acquisition on records with feature columns and provider values; see `acquire`.

    The result is packed and filled, and also includes the SQL expressions in ``keep``.
    """
    value_exprs = pack_features_sql(features, truth=True)
    if policy.feedback or policy.scorer != "aed" or per_stream:
        setting_columns = [name for name in per_stream if name not in records.keys]
        id_columns = (
            ["record_id"] if policy.scorer == "random" or "scorer" in per_stream else []
        )
        packed = records.select(
            *dict.fromkeys([*keep, *id_columns]), *setting_columns, *value_exprs
        )
        return acquire(
            packed, policy, per_stream, snapshot_interval, keeps_values, features
        )
    costs = policy.costs(len(features.names))
    value_exprs = value_exprs if keeps_values else [TEXT_LABEL]
    scored = compute_sliding_merits(
        records, features, policy.window_size, costs, [*keep, *value_exprs]
    )
    decisions = acquire_by_merits(scored, policy, snapshot_interval)
    return (
        decisions.project(partial(fill_packed, features=features))
        if keeps_values
        else decisions
    )


def acquire(
    records: Streams,
    policy: Policy,
    per_stream: Sequence[str] = (),
    snapshot_interval: int | None = None,
    keeps_values: bool = True,
    features: Features | None = None,
) -> Streams:
    """Run acquisition on packed records, filling ``numbers`` and ``levels`` with purchased values.

    Args:
        records: Packed records with their ``true_`` ground-truth columns.
        policy: The acquisition policy.
        per_stream: Columns that override policy settings of the same name, or that supply the
            ``n_scaled`` and ``places`` arguments of `Buyer`.
        snapshot_interval: Interval of ``seq`` at which ``merits`` holds the last merits used.
        keeps_values: If False, drop the packed values, for callers that only need the decisions.
        features: The packed features, if they are the same for all streams; see `fill_packed`.
    """
    id_columns = (
        ["record_id"]
        if "record_id" in records.frame.columns
        else [*records.keys, "seq"]
    )
    if policy.scorer == "random" and not per_stream:
        scored = records.derive(gaps=PACKED_MISSING_MASK).transform(
            random_merits, id_columns, policy.seed
        )
        scored = scored if keeps_values else scored.drop(*_PACKED_VALUE_COLUMNS)
        decisions = acquire_by_merits(scored, policy, snapshot_interval)
    else:
        recurrence = acquisition_recurrence(
            policy, per_stream, snapshot_interval, keeps_values, id_columns
        )
        rate_sql = (
            "budget_rate" if "budget_rate" in per_stream else money(policy.budget_rate)
        )
        decisions = scan_streams(records, recurrence).derive(
            bought=BOUGHT_SQL, budget_rate=rate_sql
        )
    return (
        decisions.project(partial(fill_packed, features=features))
        if keeps_values
        else decisions
    )


def acquire_by_merits(
    scored: Streams, policy: Policy, snapshot_interval: int | None = None
) -> Streams:
    """Compute decisions from existing ``gaps`` and ``merits``. Provider values are not required."""
    requests = scored.project(partial(_build_requests, policy=policy))
    requests = requests.derive(budget_rate=money(policy.budget_rate))
    if snapshot_interval:
        last_used_merits = RunningAggregate(
            "last", "if(array_contains(gaps, true), merits, NULL)"
        )
        snapshot_sql = f"if(seq % {snapshot_interval} = 0, merits, NULL)"
        requests = requests.running({"merits": last_used_merits}).derive(
            merits=snapshot_sql
        )
    else:
        requests = requests.drop("merits")
    is_fixed_price = (
        policy.k == 1 and policy.prices is None and policy.cost_strategy == "equal"
    )
    if is_fixed_price and policy.budget_policy == "simple":
        decisions = approve_at_fixed_price(requests, policy.base_cost)
    else:
        decisions = approve_requests(requests, policy.open_account, settings={})
    return decisions.derive(bought=BOUGHT_SQL)


def fill_packed(records: DataFrame, features: Features | None = None) -> DataFrame:
    """Fill the ``bought`` values from the packed ground-truth columns, then drop those columns.

    If ``features`` is given, use one expression per feature: Spark generates code for these,
    whereas it interprets a lambda for each array element.
    """
    if features is None:
        fill_exprs = replace_cells_sql("bought", "true_numbers[i]", "true_levels[i]")
    else:
        indexed_exprs = enumerate(unpack_features_sql(features).values())
        n_numeric = len(features.numeric)
        elements = [
            f"if(array_contains(bought, {i}), {true_column(expr)}, {expr})"
            for i, expr in indexed_exprs
        ]
        fill_exprs = {
            "numbers": array(elements[:n_numeric], "double"),
            "levels": array(elements[n_numeric:], "string"),
        }
    return derive(records, **fill_exprs).drop(*TRUTH_INPUTS)


def exact_columns(features: Features, df: DataFrame) -> list[str]:
    """Return the columns to retain for `decision_columns`, since packing may lose precision."""
    high_precision = Features(tuple(_find_high_precision_features(features, df)))
    return high_precision.each("{value}") + high_precision.each("{truth}")


def decision_columns(features: Features, df: DataFrame) -> list[str]:
    """Return SQL for the stored output: filled features typed as in ``df``, and request columns."""
    dtypes = dict(features.shield(df).dtypes)
    value_exprs = unpack_features_sql(features)
    for name in _find_high_precision_features(features, df):
        exact_sql = f"nvl({quoted(name)}, {quoted(true_column(name))})"
        value_exprs[name] = f"nvl2({value_exprs[name]}, {exact_sql}, NULL)"
    indexed_exprs = enumerate(unpack_features_sql(features).values())
    filled_flags = [
        f"if(array_contains(bought, {i}), nvl2({expr}, 1, 0), 0)"
        for i, expr in indexed_exprs
    ]
    n_filled_sql = " + ".join(filled_flags) or "0"
    return [
        *(
            f"cast({expr} AS {dtypes[name]}) AS {quoted(name)}"
            for name, expr in value_exprs.items()
        ),
        f"{missing_count_sql(features)} + {n_filled_sql} AS n_missing",
        f"{features.named('picks')} AS requested",
        "cost",
        "gain",
        "approved",
        f"{features.named('bought')} AS bought",
        f"{n_filled_sql} AS n_filled",
        "spent",
    ]


def acquisition_recurrence(
    policy: Policy,
    per_stream: Sequence[str] = (),
    snapshot_interval: int | None = None,
    keeps_values: bool = True,
    id_columns: Sequence[str] = ("record_id",),
) -> Recurrence:
    """Build the feedback loop as a recurrence over packed records; see `acquire` for arguments.

    Random scores are derived from ``id_columns``, so batch, streaming and resumed runs match.
    """
    inputs = PACKED_INPUTS | TRUTH_INPUTS
    if policy.scorer == "random" or "scorer" in per_stream:
        inputs["draws"] = random_merits_sql(
            PACKED_MISSING_MASK, id_columns, policy.seed
        )
    return Recurrence(
        partial(Buyer, policy, snapshot_interval),
        inputs,
        outputs=Buyer.outputs,
        settings=PACKED_WIDTHS | {name: name for name in per_stream},
        consumes=() if keeps_values else _PACKED_VALUE_COLUMNS,
    )


def to_scorer_values(numbers: np.ndarray, levels: np.ndarray) -> list[FeatureValues]:
    """Convert numeric and categorical arrays to the per-record input format of a `Scorer`."""
    clipped = numbers.clip(-_MAX_MAGNITUDE, _MAX_MAGNITUDE)
    return np.hstack([np.where(np.isnan(numbers), None, clipped), levels]).tolist()


class Buyer(StreamProcessor):
    """Runs the feedback loop for one stream, using provider values only once they are purchased.

    Only the first ``n_scaled`` numeric features are scaled. ``places`` gives each packed feature's
    original column position, which determines its price and breaks ties. Unlabeled records do not
    update the scorer.
    """

    remembers = ("seen", "range", "scorer", "account", "merits")
    outputs = {
        "picks": "array<int>",
        "cost": MICROS_TYPE,
        "gain": "double",
        "approved": "boolean",
        "spent": MICROS_TYPE,
        "merits": "array<double>",
    }

    def __init__(
        self,
        policy: Policy,
        snapshot_interval: int | None,
        n_numeric: int,
        n_categorical: int,
        n_scaled: int | None = None,
        places: Sequence[int] | None = None,
        **overrides,
    ):
        self.policy = replace(policy, **overrides)
        self.snapshot_every = snapshot_interval
        self.places = places or range(n_numeric + n_categorical)
        costs_by_position = self.policy.costs(len(self.places))
        costs = [costs_by_position[position] for position in self.places]
        self.costs = [to_micros(cost) for cost in costs]
        self.divisors = [float(cost) if cost > 0 else 1.0 for cost in costs]
        self.range = RunningMinMaxScaler(n_numeric if n_scaled is None else n_scaled)
        self.scorer = self.policy.open_scorer(n_numeric, n_categorical)
        self.account = self.policy.open_account()
        self.seen, self.merits = 0, None

    def advance(self, rows: RowBatch) -> dict[str, Sequence]:
        numbers, true_numbers = self.range.scale(rows["numbers"], rows["true_numbers"])
        observed_values = to_scorer_values(numbers, rows["levels"])
        true_values = to_scorer_values(true_numbers, rows["true_levels"])
        random_scores = repeat(None)
        if self.policy.scorer == "random":
            random_scores = np.where(
                np.isnan(rows["draws"]), None, rows["draws"]
            ).tolist()
        decisions = map(
            self._decide, rows["label"], observed_values, true_values, random_scores
        )
        return dict(zip(Buyer.outputs, zip(*decisions)))

    def _decide(
        self,
        label: str | None,
        values: FeatureValues,
        true_values: FeatureValues,
        random_scores: FeatureValues,
    ) -> tuple:
        picks, cost, gain, approved = [], None, None, False
        if None in values:
            scores = zip(self.scorer.scores(), self.divisors)
            self.merits = random_scores or [
                score and score / divisor for score, divisor in scores
            ]
            picks, gain = self._request(values)
        if picks:
            cost = sum([self.costs[i] for i in picks])
            approved = self.account.request(self.seen, gain, cost)
        if approved and self.policy.feedback:
            for i in picks:
                values[i] = true_values[i]
        if label is not None and random_scores is None:
            self.scorer.learn(label, values)
        is_snapshot = self.snapshot_every and self.seen % self.snapshot_every == 0
        self.seen += 1
        return (
            picks,
            cost,
            gain,
            approved,
            self.account.spent,
            self.merits if is_snapshot else None,
        )

    def _request(self, values: FeatureValues) -> tuple[list[int], float | None]:
        """Return one record's picks and rounded gain, matching `gapwise.operators.selection`."""
        merits = self.merits
        strategy = self.policy.strategy
        k = self.policy.k
        include_observed = strategy == "k-global-best"
        candidates, total_merit, n_observed = [], 0.0, 0
        for i, merit in enumerate(merits):
            if merit is None:
                continue
            if values[i] is not None:
                total_merit = total_merit + merit
                n_observed = n_observed + 1
            if include_observed or values[i] is None:
                candidates.append((-round(merit * SCORE_SCALE), self.places[i], i))
        selected = [
            (negated_score, i) for negated_score, _, i in sorted(candidates)[:k]
        ]
        if callable(strategy):
            missing_mask = [value is None for value in values]
            selected = [
                (None, i)
                for i in apply_selection_rule(
                    strategy, merits, missing_mask, self.costs
                )
            ]

        picks = []
        initial_mean = mean_merit = total_merit / n_observed if n_observed else 0.0
        for negated_score, i in selected:
            if strategy == "k-max-mean" and -negated_score <= round(
                mean_merit * SCORE_SCALE
            ):
                break
            if values[i] is None:
                picks.append(i)
                total_merit += merits[i]
                mean_merit = total_merit / (n_observed + len(picks))
        return picks, (
            round((mean_merit - initial_mean) * SCORE_SCALE) / SCORE_SCALE
            if picks
            else None
        )


def _find_high_precision_features(features: Features, df: DataFrame) -> list[str]:
    dtypes = dict(features.shield(df).dtypes)
    return [
        name
        for name in features.numeric
        if dtypes[name].startswith(("bigint", "decimal"))
    ]


def _build_requests(rows: DataFrame, policy: Policy) -> DataFrame:
    if policy.prices is None:
        cost_multiplier = COST_SCHEDULES[policy.cost_strategy]
        base_cost = lit(to_micros(policy.base_cost)).cast("bigint")
        costs = transform(
            "gaps",
            lambda _, position: base_cost * cost_multiplier(position, size("gaps")),
        )
    else:
        costs = F.expr(cost_array(policy.prices))
    selections = with_picks(
        rows.withColumn("_costs", costs), policy.strategy, policy.k, "_costs"
    )
    requests = derive(
        with_request(selections, "_costs"),
        gain=f"{quantize_score('gain')} / {SCORE_SCALE}",
    )
    return requests.drop("_costs", "scores", "ranking", "n_scored", "known_merit")
