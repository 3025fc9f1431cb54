"""Which of a record's missing features to ask for.

Features that have a merit are ranked by it, ties going to the earlier feature. Then

* ``k-best`` takes the k best missing features;
* ``k-global-best`` takes the missing ones among the k best of all features;
* ``k-max-mean`` takes up to k, each only if it raises the mean merit of what the record has.

A `SelectionRule` of the caller's may stand in for these names.

Rows need the arrays ``merits`` and ``gaps``. Nothing here shuffles.
"""

from collections.abc import Callable, Iterable, Sequence
from decimal import Decimal
from itertools import chain, combinations
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, explode, expr

from gapwise.functions.money import Amount, from_micros, to_micros
from gapwise.functions.numbers import SCORE_SCALE, quantize_score, safe_divide
from gapwise.functions.sql import derive
from gapwise.operators.costs import total_cost

STRATEGIES = ("k-best", "k-global-best", "k-max-mean")
EMPTY_SELECTION = "cast(array() AS array<int>)"

# Positions of the features that have a merit, best first.
RANKING = f"""
    sort_array(filter(
        transform(merits, (m, i) -> named_struct('deficit', -{quantize_score("m")}, 'position', i)),
        rated -> rated.deficit IS NOT NULL)).position"""


class ScoredFeature(NamedTuple):
    """A feature that has a merit."""

    position: int
    merit: float
    price: Decimal


# Given a record's known and missing features in order, gives those of the missing to ask for.
SelectionRule = Callable[
    [Sequence[ScoredFeature], Sequence[ScoredFeature]], Iterable[ScoredFeature]
]


def best_set_within(
    limit: Amount, known: Sequence[ScoredFeature], missing: Sequence[ScoredFeature]
) -> Sequence[ScoredFeature]:
    """A rule to plug in: the set that raises the mean merit most for at most ``limit``.

    Ties go to the cheaper, smaller and earlier set. It tries every set, so it suits few features.
    """
    total = sum(feature.merit for feature in known)
    most = from_micros(to_micros(limit))
    before = total / max(len(known), 1)
    best = ()
    best_standing = (0, Decimal("Infinity"))
    for picks in chain.from_iterable(
        combinations(missing, n + 1) for n in range(len(missing))
    ):
        if (cost := sum(feature.price for feature in picks)) <= most:
            after = sum((feature.merit for feature in picks), total) / (
                len(known) + len(picks)
            )
            if (
                standing := (round((after - before) * SCORE_SCALE), -cost)
            ) > best_standing:
                best, best_standing = picks, standing
    return best


def apply_selection_rule(
    rule: SelectionRule,
    merits: Sequence[float | None],
    gaps: Sequence[bool],
    costs: Sequence[int],
) -> list[int]:
    """The positions that a rule picks for one record whose costs are in millionths."""
    known, missing = [], []
    for position, (merit, is_gap, cost) in enumerate(zip(merits, gaps, costs)):
        if merit is not None:
            (missing if is_gap else known).append(
                ScoredFeature(position, merit, from_micros(cost))
            )
    picks = list(rule(known, missing)) if missing else []
    if len(set(picks) & set(missing)) < len(picks):
        raise ValueError("a selection rule may pick only missing features, once each")
    return [feature.position for feature in picks]


def quality_sql(picks: str = EMPTY_SELECTION) -> str:
    """SQL for the mean merit of a `rated` record's known features and ``picks``; 0 without any."""
    total = f"aggregate({picks}, known_merit, (total, p) -> total + merits[p])"
    return safe_divide(total, f"n_scored + size({picks})")


def add_merit_ranking(rows: DataFrame) -> DataFrame:
    """Add the ``ranking``, and the count and summed merit of the known features that have one."""
    known = "filter(merits, (m, i) -> m IS NOT NULL AND NOT gaps[i])"
    total = f"aggregate({known}, 0D, (total, m) -> total + m)"
    # As a generator these are worked out once per row, however often they are used later.
    return rows.selectExpr(
        "*",
        f"inline(array(struct({RANKING}, size({known}), {total})))"
        " AS (ranking, n_scored, known_merit)",
    )


def selection_sql(strategy: str, k: int) -> str:
    """SQL for the positions that a strategy picks for a `rated` record, best first."""
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; use {', '.join(STRATEGIES)}")
    if strategy == "k-global-best":
        return f"filter(slice(ranking, 1, {k}), i -> gaps[i])"
    best = f"slice(filter(ranking, i -> gaps[i]), 1, {k})"
    if strategy == "k-best":
        return best
    raises_mean = (
        f"{quantize_score('merits[i]')} > {quantize_score(quality_sql('taken'))}"
    )
    take = f"(taken, i) -> if({raises_mean}, taken || array(i), taken)"
    return f"aggregate({best}, {EMPTY_SELECTION}, {take})"


def with_picks(
    rows: DataFrame,
    strategy: str | SelectionRule,
    k: int | None = None,
    costs: str | None = None,
) -> DataFrame:
    """Rate every record and add its ``picks``: ``k`` by name, or by a rule that sees ``costs``."""
    if not callable(strategy):
        return derive(add_merit_ranking(rows), picks=selection_sql(strategy, k))

    @arrow_udf("array<int>")
    def choose(merits: pa.Array, gaps: pa.Array, prices: pa.Array) -> pa.Array:
        records = zip(merits.to_pylist(), gaps.to_pylist(), prices.to_pylist())
        picks = [apply_selection_rule(strategy, *record) for record in records]
        return pa.array(picks, pa.list_(pa.int32()))

    # As a generator the rule runs once per row, however often its picks are used later.
    chosen = explode(array(choose("merits", "gaps", expr(costs))))
    return add_merit_ranking(rows).withColumn("picks", chosen)


def with_request(rows: DataFrame, costs: str) -> DataFrame:
    """Add the total ``cost`` and quality ``gain`` of the picks; both are null without any.

    ``costs`` is SQL for a `cost_array`.
    """
    return derive(
        rows,
        cost=f"if(size(picks) > 0, {total_cost('picks', costs)}, NULL)",
        gain=f"if(size(picks) > 0, {quality_sql('picks')} - {quality_sql()}, NULL)",
    )
