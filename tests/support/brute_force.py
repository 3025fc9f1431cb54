"""Brute-force reference implementations that share no code with the library."""

import math
import re
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations
from tests.support.tables import FEATURE_NAMES, NUMERIC_FEATURES

UNIT_COSTS = dict.fromkeys(FEATURE_NAMES, 1)
LATE_RECORD_DEFAULTS = {"late": True, "seq": None, "bought": [], "spent": None}


def mean(values):
    values = list(values)
    return sum(values) / len(values) if values else 0.0


def scale(value, observed_values):
    if value is None:
        return None
    value_range = max(observed_values) - min(observed_values) if observed_values else 0
    return (value - min(observed_values)) / value_range if value_range else 0.0


def compute_class_separation(values_by_class, scaled=False):
    """Compute a feature's class separation, or return None if there are no classes."""
    groups = list(values_by_class.values())
    if not groups:
        return None
    if isinstance(groups[0][0], str):
        frequencies = [
            {level: n / len(g) for level, n in Counter(g).items()} for g in groups
        ]
        return math.fsum(
            mean(abs(a.get(level, 0) - b.get(level, 0)) for level in a | b)
            for a, b in combinations(frequencies, 2)
        )
    if scaled:
        bounds = [min(map(min, groups)), max(map(max, groups))]
        groups = [[scale(value, bounds) for value in group] for group in groups]
    return math.hypot(*(a - b for a, b in combinations(map(mean, groups), 2)))


def normalize_by_cost(score, cost):
    return score / cost if cost > 0 else score


def rank_features(merits):
    """Sort feature names by descending rounded merit, breaking ties by insertion order."""
    return sorted(merits, key=lambda name: -round(merits[name], 9))


def compute_quality(row, merits, selected=()):
    return mean(
        merit
        for name, merit in merits.items()
        if row[name] is not None or name in selected
    )


def pick(row, merits, strategy, k):
    candidates = (
        rank_features(merits)[:k]
        if strategy == "k-global-best"
        else rank_features(merits)
    )
    selected = [name for name in candidates if row[name] is None][:k]
    for index, name in enumerate(selected):
        improves_quality = round(merits[name], 9) > round(
            compute_quality(row, merits, selected[:index]), 9
        )
        if strategy == "k-max-mean" and not improves_quality:
            return selected[:index]
    return selected


def find_best_feature_set(row, merits, prices, max_cost):
    def sort_key(subset):
        gain = round(
            compute_quality(row, merits, subset) - compute_quality(row, merits), 9
        )
        return (
            -gain,
            sum(map(prices.get, subset)),
            len(subset),
            [FEATURE_NAMES.index(name) for name in subset],
        )

    missing = [name for name in merits if row[name] is None]
    subsets = [
        list(subset)
        for n in range(len(missing))
        for subset in combinations(missing, n + 1)
    ]
    candidates = [
        subset
        for subset in subsets
        if sort_key(subset)[0] < 0 and sort_key(subset)[1] <= max_cost
    ]
    return min(candidates, key=sort_key, default=[])


def compute_quantile(values, probability):
    """Compute the exact quantile using linear interpolation."""
    sorted_values = sorted(values)
    position = probability * (len(values) - 1)
    low = Fraction(sorted_values[math.floor(position)])
    high = Fraction(sorted_values[math.ceil(position)])
    return low + (high - low) * (position % 1)


class Budget:
    """Track a stream's ``simple``, ``ipf`` or ``overdraft`` budget using exact fractions."""

    def __init__(self, rule, rate, window=100):
        self.rule = rule
        self.rate = Fraction(rate)
        self.window = window
        self.spent = 0
        self.gains = []
        self.paid = []
        self.threshold = None

    def ask(self, seq, gain, cost):
        accrued_budget = seq * self.rate
        self.gains.append(gain)
        if self.rule == "simple":
            approved = self.spent + cost <= accrued_budget
        elif self.rule == "overdraft":
            approved = gain > 0 and self.spent + cost <= accrued_budget + 10 * self.rate
        else:
            self.threshold, recent_gains = (
                self._threshold(accrued_budget),
                self.gains[-self.window :],
            )
            approved = len(recent_gains) > 1 and gain >= compute_quantile(
                recent_gains, 1 - self.threshold
            )
        if approved:
            self.spent += cost
            self.paid.append(cost)
        return approved

    def _threshold(self, accrued_budget):
        costs = self.paid[-self.window :]
        if not costs or self.rate == 0:
            return Fraction(1, 5)
        if sum(costs) <= 0:
            return Fraction(0)
        utilization = self.spent / accrued_budget if self.spent > 0 else 1
        overspend_penalty = 16 * (utilization - 1) // 1 + 2 if utilization > 1 else 1
        return min(
            self.rate * len(costs) / sum(costs) / utilization / overspend_penalty,
            Fraction(1),
        )


def impute_missing_values(records):
    """Yield records with missing values imputed from the mean or mode of prior values."""
    for index, row in enumerate(records):
        imputed = {}
        for name in gaps(row):
            if prior_values := sorted(
                prior[name] for prior in records[:index] if prior[name] is not None
            ):
                imputed[name] = (
                    mean(prior_values)
                    if name in NUMERIC_FEATURES
                    else statistics.mode(prior_values)
                )
        yield row | imputed | {"n_imputed": len(imputed)}


def flat(records_by_stream):
    return [row for records in records_by_stream.values() for row in records]


def gaps(row):
    return [name for name in FEATURE_NAMES if row[name] is None]


def n_filled(row):
    return sum(row[name] is not None for name in row["bought"])


def predict_naive_bayes(records):
    """Add a ``predicted`` class to each record using naive Bayes trained on prior records."""
    class_counts = Counter()
    values = defaultdict(list)
    result = []
    for row in records:
        scores = {label: math.log(count) for label, count in class_counts.items()}
        for name in FEATURE_NAMES:
            groups = {label: values[label, name] for label in class_counts}
            if row[name] is None or not all(groups.values()):
                continue
            cardinality = (
                0 if name in NUMERIC_FEATURES else len(set().union(*groups.values()))
            )
            for label, group in groups.items():
                if name in NUMERIC_FEATURES:
                    class_mean = mean(group)
                    variance = max(
                        math.dist(group, [class_mean] * len(group)) ** 2 / len(group),
                        0.01,
                    )
                    neg_2_log_likelihood = (
                        math.log(math.tau * variance)
                        + (row[name] - class_mean) ** 2 / variance
                    )
                    scores[label] -= neg_2_log_likelihood / 2
                else:
                    scores[label] += math.log(
                        (group.count(row[name]) + 1) / (len(group) + cardinality)
                    )
        best_labels = [
            label for label in scores if scores[label] >= max(scores.values()) - 1e-6
        ]
        result.append(row | {"predicted": min(best_labels, default=None)})
        if row["label"] is None:
            continue
        class_counts[row["label"]] += 1
        for name in set(FEATURE_NAMES) - set(gaps(row)):
            values[row["label"], name].append(row[name])
    return result


def totals(records):
    return {
        "stream_id": records[0]["stream_id"],
        "n_records": len(records),
        "n_requests": sum(bool(row["picks"]) for row in records),
        "n_approved": sum(row["approved"] for row in records),
        "n_bought": sum(len(row["bought"]) for row in records),
        "n_filled": sum(map(n_filled, records)),
        "n_gaps": sum(len(gaps(row)) for row in records),
        "spent": records[-1]["spent"],
    }


def get_merit_snapshots(records):
    """Yield every tenth record with the merits of the latest incomplete record up to that step."""
    for step in range(0, len(records), 10):
        source = next((row for row in records[step::-1] if gaps(row["observed"])), None)
        merits = [
            source["merits"].get(name, 0) if source else 0 for name in FEATURE_NAMES
        ]
        yield records[step] | {
            "step": step,
            "source_seq": source and source["seq"],
            "merits": merits,
        }


def split_fields(line):
    """Parse a CSV line into fields character by character; return None for malformed quoting."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char * (char != '"')
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "bare":
            fields[-1], state = fields[-1] + char * (state == "closed"), "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + char, "bare"
    return None if state == "quoted" else fields


def is_number(field):
    match = re.fullmatch(r"[+-]?(\d+|\d+\.\d*|\.\d+)([eE][+-]?\d+)?", field, re.ASCII)
    return bool(match) and math.isfinite(float(field))


def build_merit_series(records_by_stream):
    return [
        row | {"feature": name, "merit": merit}
        for records in records_by_stream.values()
        for row in get_merit_snapshots(records)
        for name, merit in zip(FEATURE_NAMES, row["merits"])
    ]


def get_week_start(timestamp):
    return timestamp.date() - timedelta(timestamp.weekday())


def apply_budget_to_entries(entries, budget):
    for entry in entries:
        approved = entry["asks"] and budget.ask(
            entry["seq"], entry["gain"], entry["cost"]
        )
        yield entry | {
            "approved": approved,
            "spent": budget.spent,
            "threshold": budget.threshold,
            "received": entry["seq"] * budget.rate,
            "debt": budget.spent - (entry["seq"] + 1) * budget.rate,
        }
