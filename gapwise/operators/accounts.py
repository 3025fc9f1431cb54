"""Budget policies that approve or reject a stream's acquisition requests.

The budget increases by ``rate`` after each record is processed, and unspent budget carries over.
Amounts are integer micros (millionths), so floating-point error cannot affect decisions.
"""

from abc import ABC, abstractmethod
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

from gapwise.functions.money import Amount, from_micros, to_micros
from gapwise.plans.recurrence import Checkpointable

# Adaptive policy defaults: the fraction of requests to approve before the first purchase, and the
# penalty factor for overspending.
INITIAL_SHARE = Fraction(1, 5)
OVERSPEND_PENALTY = 16


class Account(Checkpointable, ABC):
    """Budget state for one stream. Subclass to implement a stateful approval policy."""

    remembers = ("spent",)
    threshold: float | None = None

    def __init__(self, rate: Amount):
        self.rate = to_micros(rate)
        self.spent = 0

    def request(self, seq: int, gain: float, cost: int) -> bool:
        """Evaluate the request for the record at ``seq`` and charge its cost if approved."""
        approved = self.approves(gain, cost, seq * self.rate)
        if approved:
            self.spent += cost
        return approved

    @abstractmethod
    def approves(self, gain: float, cost: int, received: int) -> bool: ...


class SimpleAccount(Account):
    """Approves any request that the remaining balance covers."""

    def approves(self, gain: float, cost: int, received: int) -> bool:
        return cost <= received - self.spent


class PercentileAccount(Account):
    """Incremental percentile filter that approves requests in the top fraction of recent gains.

    The fraction adapts to the budget rate. The budget is a soft limit because the highest recent
    gain is always approved.
    """

    remembers = ("spent", "gains", "costs")

    def __init__(
        self, rate: Amount, window_size: int = 100, penalty: Amount = OVERSPEND_PENALTY
    ):
        super().__init__(rate)
        self.window_size = window_size
        self.penalty = Fraction(str(penalty)).as_integer_ratio()
        self.gains, self.ranked_gains = [], []
        self.costs, self.recent_cost = [], 0

    def restore(self, state: dict) -> None:
        super().restore(state)
        self.ranked_gains, self.recent_cost = sorted(self.gains), sum(self.costs)

    def approves(self, gain: float, cost: int, received: int) -> bool:
        sorted_gains = self.ranked_gains
        if len(sorted_gains) == self.window_size:
            del sorted_gains[bisect_left(sorted_gains, self.gains.pop(0))]
        n_previous = len(sorted_gains)
        rank = bisect_right(sorted_gains, gain)
        sorted_gains.insert(rank, gain)
        self.gains.append(gain)

        numerator, denominator = self._share(received)
        self.threshold = numerator / denominator
        # A gain reaches the interpolated quantile if and only if the fraction of previous gains
        # that exceed it is at most the threshold.
        approved = (
            n_previous > 0
            and (n_previous - rank) * denominator <= n_previous * numerator
        )
        if approved:
            self.costs.append(cost)
            self.recent_cost += cost
            if len(self.costs) > self.window_size:
                self.recent_cost -= self.costs.pop(0)
        return approved

    def _share(self, received: int) -> tuple[int, int]:
        """Return the approval fraction (rate / mean recent cost / budget utilization) as a ratio."""
        if not (self.costs and received):
            return INITIAL_SHARE.as_integer_ratio()
        if self.recent_cost <= 0:
            return 0, 1
        numerator = self.rate * len(self.costs) * received
        denominator = self.recent_cost * (self.spent if self.spent > 0 else received)
        overspend = self.spent - received
        if overspend > 0:
            denominator *= (
                self.penalty[0] * overspend // (self.penalty[1] * received) + 2
            )
        return min(numerator, denominator), denominator


class Request(NamedTuple):
    """Input to an approval rule. ``received`` and ``spent`` are totals before this request."""

    gain: float
    cost: Decimal
    rate: Decimal
    received: Decimal
    spent: Decimal


class RuleAccount(Account):
    """Delegates approval to a predicate on the `Request`."""

    def __init__(self, rule: Callable[[Request], bool], rate: Amount):
        super().__init__(rate)
        self.rule = rule

    def approves(self, gain: float, cost: int, received: int) -> bool:
        amounts = map(from_micros, (cost, self.rate, received, self.spent))
        return bool(self.rule(Request(gain, *amounts)))


def overdraft_rule(request: Request, records: int = 10) -> bool:
    """Approve requests with positive gain, allowing an overdraft of up to ``records * rate``."""
    spend_limit = request.received + records * request.rate
    return request.gain > 0 and request.spent + request.cost <= spend_limit
