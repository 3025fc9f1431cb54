"""Exact monetary amounts: scale-6 decimals in Spark, integer micros (millionths) inside tasks."""

from decimal import Decimal

MONEY_TYPE = "decimal(38,6)"
MICROS_TYPE = "decimal(38,0)"
DEFAULT_COST = Decimal(1)

Amount = Decimal | int | float | str


def to_micros(amount: Amount) -> int:
    """Convert an amount to micros. Floats are parsed as strings, so 0.1 is exactly one tenth."""
    return round(Decimal(str(amount)).scaleb(6))


def from_micros(micros: int) -> Decimal:
    """Convert integer micros to a decimal amount."""
    return Decimal(micros).scaleb(-6)


def money(amount: Amount) -> str:
    """Format an amount as a SQL decimal literal."""
    return f"cast({from_micros(to_micros(amount)):f} AS decimal(18,6))"


def money_to_micros_sql(amount: str) -> str:
    """Return SQL that converts a decimal amount to integer micros."""
    return f"bigint(cast({amount} AS {MONEY_TYPE}) * 1000000)"


def micros_to_money_sql(micros: str) -> str:
    """Return SQL that converts integer micros to a decimal amount."""
    return f"cast({micros} * 0.000001 AS {MONEY_TYPE})"


def score_per_cost(score: str, cost: str) -> str:
    """Return SQL for the score per unit cost. A free or unpriced feature keeps its raw score."""
    return f"if({cost} > 0, {score} / double({cost}), {score})"
