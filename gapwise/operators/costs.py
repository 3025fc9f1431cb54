"""Feature acquisition costs, from a position-based schedule or a price list."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from gapwise.functions.money import (
    DEFAULT_COST,
    Amount,
    micros_to_money_sql,
    money,
    score_per_cost,
    to_micros,
)
from gapwise.functions.sql import array, derive

# Each schedule maps a zero-based feature position and the feature count to a base cost multiplier.
COST_SCHEDULES = {
    "equal": lambda position, n_features: 1,
    "increasing": lambda position, n_features: position + 1,
    "decreasing": lambda position, n_features: n_features - position,
}


def scheduled_cost(
    schedule: str,
    position: Column,
    n_features: Column,
    base_cost: Amount = DEFAULT_COST,
) -> Column:
    """Return the cost of the feature at ``position`` under the given schedule."""
    if schedule not in COST_SCHEDULES:
        raise ValueError(
            f"unknown cost schedule {schedule!r}; use {', '.join(COST_SCHEDULES)}"
        )
    return expr(money(base_cost)) * COST_SCHEDULES[schedule](position, n_features)


def lookup_prices(
    prices: DataFrame, feature_names: Sequence[str]
) -> tuple[Decimal, ...]:
    """Look up each feature's price, falling back to the default cost if missing or null."""
    matched = prices.where(col("feature").isin(*feature_names)).where(
        "cost IS NOT NULL"
    )
    cost_by_feature = dict(matched.select("feature", "cost").collect())
    return tuple(cost_by_feature.get(name, DEFAULT_COST) for name in feature_names)


def cost_array(costs: Sequence[Amount]) -> str:
    """Return SQL for an array of feature costs in micros, which are faster to sum than decimals."""
    return array((f"{to_micros(cost)}L" for cost in costs), "bigint")


def total_cost(positions: str, costs: str) -> str:
    """Return SQL that sums the `cost_array` entries at ``positions`` into a money amount."""
    return micros_to_money_sql(
        f"aggregate({positions}, 0L, (total, p) -> total + {costs}[p])"
    )


def with_cost(df: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the ``cost`` of each row's ``feature``, with the same default as `lookup_prices`."""
    joined = df.join(prices.select("feature", "cost"), "feature", "left")
    return derive(joined, cost=f"coalesce(cost, {money(DEFAULT_COST)})")


def with_merit(
    scores: DataFrame, prices: DataFrame, score_col: str = "aed"
) -> DataFrame:
    """Add each feature's ``cost`` from the price list and its ``merit`` (score per unit cost)."""
    return derive(with_cost(scores, prices), merit=score_per_cost(score_col, "cost"))
