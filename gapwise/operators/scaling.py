"""Scaling and imputation from per-stream running statistics, with no lookahead."""

from collections.abc import Sequence

import numpy as np

from gapwise.features import Features, true_column
from gapwise.functions.numbers import min_max_scale
from gapwise.functions.sql import array, quoted
from gapwise.plans.recurrence import Checkpointable
from gapwise.plans.streams import RunningAggregate, Streams


def scale_running(
    streams: Streams, numeric_cols: Sequence[str], truth: bool = False
) -> Streams:
    """Min-max scale numeric columns by their running range, including the current record.

    Other columns pass through. With ``truth``, the provider's values are scaled by the same range
    but do not contribute to it.
    """
    bounds, scaled = {}, {}
    for i, name in enumerate(numeric_cols):
        min_col, max_col = f"_low_{i}", f"_high_{i}"
        bounds[min_col] = RunningAggregate("min", f"double({quoted(name)})")
        bounds[max_col] = RunningAggregate("max", f"double({quoted(name)})")
        for column in (name, true_column(name)) if truth else (name,):
            scaled[column] = min_max_scale(
                f"double({quoted(column)})", min_col, max_col
            )
    return (
        streams.running(bounds).derive(**scaled).drop(*bounds)
        if numeric_cols
        else streams
    )


def impute_running(streams: Streams, numeric_cols: Sequence[str]) -> Streams:
    """Impute missing values with the feature's running mean and count them in ``n_imputed``."""
    aggs, imputed, flags = {}, {}, []
    for i, name in enumerate(numeric_cols):
        value = f"double({quoted(name)})"
        sum_col = f"_total_{i}"
        count_col = f"_count_{i}"
        aggs[sum_col] = RunningAggregate("sum", value)
        aggs[count_col] = RunningAggregate("sum", f"int({value} IS NOT NULL)")
        imputed[name] = f"coalesce({value}, try_divide({sum_col}, {count_col}))"
        flags.append(f"int({value} IS NULL AND {count_col} > 0)")
    return (
        streams.running(aggs).derive(**imputed, n_imputed=" + ".join(flags)).drop(*aggs)
    )


def impute_mean_or_mode(records: Streams, features: Features) -> Streams:
    """Impute missing values in packed records with the running mean or mode.

    Ties resolve to the smallest level. Counts only increase, so the mode is the level with the
    highest running count on any earlier row, and no frequency table is needed.
    """
    aggs, numbers, levels = {}, [], []
    for i in range(len(features.numeric)):
        aggs[f"_total_{i}"] = RunningAggregate("sum", f"numbers[{i}]")
        aggs[f"_count_{i}"] = RunningAggregate("sum", f"int(numbers[{i}] IS NOT NULL)")
        numbers.append(f"nvl(numbers[{i}], try_divide(_total_{i}, _count_{i}))")
    for i in range(len(features.categorical)):
        level, mode_col = f"levels[{i}]", f"_leader_{i}"
        negated_count = {
            mode_col: RunningAggregate("sum", f"-int({level} IS NOT NULL)")
        }
        records = records.derive(_level=f"nvl({level}, '')").running(
            negated_count, by=["_level"]
        )
        sort_key = f"named_struct('lag', {mode_col}, 'level', {level})"
        aggs[mode_col] = RunningAggregate("min", f"nvl2({level}, {sort_key}, NULL)")
        levels.append(f"nvl({level}, {mode_col}.level)")
    imputed = {"numbers": array(numbers, "double"), "levels": array(levels, "string")}
    return records.running(aggs).derive(**imputed).drop("_level", *aggs)


class RunningMinMaxScaler(Checkpointable):
    """Stateful equivalent of `scale_running` that keeps its ranges across batches.

    Only the first ``n_scaled`` columns are scaled; the dummy variables after them are unchanged.
    """

    remembers = ("low", "high")

    def __init__(self, n_scaled: int):
        self.low = np.full(n_scaled, np.nan)
        self.high = np.full(n_scaled, np.nan)

    def scale(self, observed: np.ndarray, *others: np.ndarray) -> np.ndarray:
        """Update the ranges row by row from ``observed``, then scale both it and ``others``."""
        n_scaled = len(self.low)
        low = np.fmin.accumulate(np.vstack([self.low, observed[:, :n_scaled]]))[1:]
        high = np.fmax.accumulate(np.vstack([self.high, observed[:, :n_scaled]]))[1:]
        self.low, self.high = low[-1], high[-1]
        matrices = np.stack([observed, *others])
        values = matrices[..., :n_scaled]
        values[...] = np.divide(
            values - low, high - low, out=values * 0, where=high > low
        )
        return matrices
