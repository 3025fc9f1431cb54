"""Configuration of a stream's feature acquisition policy."""

from collections.abc import Callable
from dataclasses import dataclass, fields
from decimal import Decimal

from gapwise.functions.draws import DEFAULT_SEED
from gapwise.functions.money import DEFAULT_COST, Amount, from_micros, to_micros
from gapwise.operators.accounts import (
    OVERSPEND_PENALTY,
    Account,
    PercentileAccount,
    SimpleAccount,
)
from gapwise.operators.costs import COST_SCHEDULES
from gapwise.operators.scorers import Scorer, WindowSeparation
from gapwise.operators.selection import STRATEGIES, SelectionRule

BUDGET_POLICIES = ("simple", "ipf")
SCORERS = ("aed", "random")

# Validation constraints for the settings that can vary per stream.
CHOICES = {
    "strategy": STRATEGIES,
    "cost_strategy": tuple(COST_SCHEDULES),
    "budget_policy": BUDGET_POLICIES,
}
MINIMUMS = {"k": 1, "window_size": 1, "budget_rate": 0}


@dataclass(frozen=True)
class Policy:
    """A feature acquisition policy, validated on construction before any data is read.

    Attributes:
        strategy: A feature selection strategy name or rule; see `gapwise.operators.selection`.
        k: The maximum number of features per request for a named strategy.
        window_size: The number of preceding records used to compute merit scores.
        cost_strategy: The schedule that prices features by position, in units of ``base_cost``.
        prices: One price per feature, overriding the schedule.
        budget_policy: ``simple``, ``ipf``, or a factory that builds an `Account` from the rate.
        budget_rate: The budget accrued per record.
        budget_window: The number of recent gains and costs ``ipf`` tracks. Defaults to
            ``window_size``.
        penalty: The overspend penalty factor for ``ipf``.
        scorer: ``aed``, ``random``, or a factory that builds a `Scorer` from the numeric and
            categorical feature counts.
        feedback: Whether purchased values update the merit scores. If disabled, scores are
            computed in parallel within a stream, and the purchases differ.
        seed: The seed for the random scorer.
    """

    strategy: str | SelectionRule = "k-best"
    k: int = 2
    window_size: int = 200
    cost_strategy: str = "equal"
    base_cost: Amount = DEFAULT_COST
    prices: tuple[Amount, ...] | None = None
    budget_policy: str | Callable[[Amount], Account] = "ipf"
    budget_rate: Amount = 1
    budget_window: int | None = None
    penalty: Amount = OVERSPEND_PENALTY
    scorer: str | Callable[[int, int], Scorer] = "aed"
    feedback: bool = True
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        for name, choices in (CHOICES | {"scorer": SCORERS}).items():
            value = getattr(self, name)
            is_plugin = name != "cost_strategy" and callable(value)
            if value not in choices and not is_plugin:
                raise ValueError(f"unknown {name} {value!r}; use {', '.join(choices)}")
        for name, minimum in (MINIMUMS | {"budget_window": 1, "penalty": 0}).items():
            value = getattr(self, name)
            if value is not None and Decimal(str(value)) < minimum:
                raise ValueError(f"{name} must be at least {minimum}, not {value}")

    def costs(self, n_features: int) -> list[Decimal]:
        """Return the price of each feature."""
        if self.prices is None:
            get_multiplier = COST_SCHEDULES[self.cost_strategy]
            base_micros = to_micros(self.base_cost)
            return [
                from_micros(base_micros * get_multiplier(i, n_features))
                for i in range(n_features)
            ]
        if len(self.prices) != n_features:
            raise ValueError(
                f"{len(self.prices)} prices were given for {n_features} features"
            )
        return [from_micros(to_micros(price)) for price in self.prices]

    def open_account(self) -> Account:
        """Create a budget account for one stream."""
        if callable(self.budget_policy):
            return self.budget_policy(self.budget_rate)
        if self.budget_policy == "simple":
            return SimpleAccount(self.budget_rate)
        window_size = self.budget_window or self.window_size
        return PercentileAccount(self.budget_rate, window_size, self.penalty)

    def open_scorer(self, n_numeric: int, n_categorical: int) -> Scorer:
        """Create an online scorer for one stream."""
        if callable(self.scorer):
            return self.scorer(n_numeric, n_categorical)
        return WindowSeparation(n_numeric, n_categorical, self.window_size)

    def describe(self) -> dict[str, str]:
        """Return the settings as strings, to store as metadata with a result."""
        settings = {field.name: getattr(self, field.name) for field in fields(self)}
        return {
            name: getattr(value, "__name__", str(value))
            for name, value in settings.items()
        }
