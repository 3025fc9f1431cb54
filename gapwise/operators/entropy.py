"""Information gain, an alternative measure for `separation.compute_table_merits`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gapwise.functions.sql import aggregate
from gapwise.plans.cluster import pin
from gapwise.plans.streams import RunningAggregate, order_streams


def information_gain(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute information gain in bits, splitting by categorical level or at the numeric median."""
    counts = pin(aggregate(cells, [*by, "num", "cat", "label"], n="count(*)"))
    levels = counts.where("cat IS NOT NULL").selectExpr(
        *by, "cat AS branch", "label", "n"
    )
    branches = levels.unionByName(_split_at_median(counts.where("num IS NOT NULL"), by))
    # H(label) - H(label | branch) is a signed sum of n * log2(n) over the contingency table and
    # its marginals, divided by the total count.
    marginals = branches.selectExpr(
        *by,
        "n",
        "stack(4, 1, branch, label, -1, branch, NULL, -1, NULL, label, 1, NULL, NULL)"
        " AS (sign, branch, label)",
    )
    totals = aggregate(marginals, [*by, "sign", "branch", "label"], n="sum(n)")
    return aggregate(totals, by, score="greatest(sum(sign * n * log2(n)) / max(n), 0D)")


def _split_at_median(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    ranked = order_streams(counts, by, ["num", "label"]).running(
        {"rank": RunningAggregate("sum", "n")}
    )
    with_median = ranked.overall(n_values="sum(n)").overall(
        median="min(if(2 * rank >= n_values, num, NULL))"
    )
    return with_median.frame.selectExpr(
        *by, "string(num > median) AS branch", "label", "n"
    )
