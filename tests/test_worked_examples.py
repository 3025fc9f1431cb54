"""Small test cases with hand-calculated expected results."""

import numpy as np
import pytest
from pytest import approx

from gapwise.features import Features
from gapwise.operators.accounts import PercentileAccount, SimpleAccount
from gapwise.operators.acquisition import Buyer
from gapwise.operators.costs import cost_array
from gapwise.operators.drift import generate_drifting_records
from gapwise.operators.metrics import add_running_metrics
from gapwise.operators.selection import with_picks, with_request
from gapwise.operators.separation import (
    compute_categorical_separation,
    compute_class_statistics,
    compute_numeric_separation,
)
from gapwise.operators.sliding import random_merits, compute_sliding_merits
from gapwise.plans.streams import order_streams
from gapwise.policy import Policy
from tests.support.checks import collect_rows

UNIT = 10**6
RECORD_SCHEMA = "label string, num double, cat string"


def test_numeric_separation_of_three_classes(spark):
    values = [("A", 0.0), ("A", 0.2), ("B", 0.5), ("B", None), ("C", 0.9)]
    df = spark.createDataFrame([(*value, None) for value in values], RECORD_SCHEMA)
    (row,) = collect_rows(
        compute_numeric_separation(compute_class_statistics(df, []), [], scaled=False)
    )
    assert row == {"n_classes": 3, "n_values": 4, "aed": approx(0.96**0.5)}


def test_numeric_separation_does_not_overflow_on_extreme_value(spark):
    df = spark.createDataFrame(
        [("A", 0.0, None), ("B", 0.0, None), ("B", 1e300, None)], RECORD_SCHEMA
    )
    assert (
        compute_numeric_separation(compute_class_statistics(df, []), [], scaled=True)
        .first()
        .aed
        == 0.5
    )


def test_categorical_separation_includes_class_pairs_with_disjoint_levels(spark):
    values = [(label, None, level) for label, level in zip("AAABBC", "rrbrgg")]
    df = spark.createDataFrame(values, RECORD_SCHEMA)
    (row,) = collect_rows(
        compute_categorical_separation(compute_class_statistics(df, []), [])
    )
    assert row == {"n_classes": 3, "n_values": 6, "aed": approx(1.5)}


@pytest.mark.parametrize(
    ("strategy", "picks", "gain"),
    [
        ("k-best", [1, 2, 3], -0.01),
        ("k-global-best", [1, 2], 0.0625),
        ("k-max-mean", [1], 1 / 15),
    ],
)
def test_picks_and_gain_of_each_strategy(spark, strategy, picks, gain):
    record_df = spark.sql(
        "SELECT array(0.9D, 0.7D, 0.55D, 0.2D, 0.1D) AS merits,"
        " array(false, true, true, true, false) AS gaps"
    )
    (row,) = collect_rows(
        with_request(with_picks(record_df, strategy, 3), cost_array([1] * 5))
    )
    assert (row["picks"], row["cost"], row["gain"]) == (picks, len(picks), approx(gain))


def test_random_merits_exclude_known_features_from_all_rankings(spark):
    records_df = spark.range(50).selectExpr(
        "id", "array(true, false, true, true) AS gaps"
    )
    k_best, k_global_best, k_max_mean = (
        [
            row["picks"]
            for row in collect_rows(
                with_picks(random_merits(records_df, ["id"]), strategy, 2)
            )
        ]
        for strategy in ("k-best", "k-global-best", "k-max-mean")
    )
    assert k_global_best == k_best and k_max_mean == [picks[:1] for picks in k_best]


def test_rejected_request_does_not_block_later_requests():
    account = SimpleAccount(1)
    costs = [1, 2, 2, 1, 3, 2]
    decisions = [account.request(seq, 0, cost * UNIT) for seq, cost in enumerate(costs)]
    assert decisions == [False, False, True, True, False, True]
    assert account.spent == 5 * UNIT


def test_fractional_budget_accrues_without_rounding_error():
    assert SimpleAccount(0.1).request(10, 0, UNIT)


def test_adaptive_threshold_drops_sharply_after_overspending():
    account = PercentileAccount(0.5, window_size=4)
    decisions = []
    thresholds = []
    requests = [(0.1, 1), (0.3, 1), (0.25, 2), (0.2, 1), (0.4, 1), (0.05, 1)]
    for seq, (gain, cost) in enumerate(requests):
        decisions.append(account.request(seq, gain, cost * UNIT))
        thresholds.append(account.threshold)
    assert decisions == [False, True, True, False, True, False]
    assert thresholds == approx([0.2, 0.2, 0.5, 0.009259, 0.022222, 0.021307], abs=1e-6)


@pytest.mark.parametrize(("feedback", "third_purchase"), [(True, 0), (False, 1)])
def test_acquisition_affects_later_picks_only_with_feedback(feedback, third_purchase):
    true_values = np.array([[0, 0.5], [1, 0.75], [0.25, 0.5], [0.75, 1], [0, 0.25]])
    missing_mask = np.array([[0, 0], [1, 0], [1, 1], [0, 1], [1, 1]], bool)
    batch = {"label": np.array(list("01010"), object), "true_numbers": true_values}
    batch |= {"numbers": np.where(missing_mask, np.nan, true_values)}
    batch |= dict.fromkeys(["levels", "true_levels"], np.empty((5, 0), object))
    policy = Policy(k=1, window_size=3, budget_policy="simple", feedback=feedback)
    decisions = Buyer(policy, None, n_scaled=0, n_numeric=2, n_categorical=0).advance(
        batch
    )
    assert decisions["picks"] == ([], [0], [third_purchase], [1], [0])
    if feedback:
        assert decisions["gain"] == (None, 0, 1, -0.3125, 0.625)


def test_top_feature_changes_within_one_window_of_drift(spark):
    records_df = generate_drifting_records(spark, 2000, 1000).selectExpr(
        "*", "0 AS stream_id", "seq AS place"
    )
    features = Features(("x", "y"), ("color", "shape"))
    stream = order_streams(records_df, ["stream_id"], ["place"])
    scored = compute_sliding_merits(stream, features, 200, [1] * 4)
    rows = collect_rows(scored.frame.where("seq >= 200").orderBy("seq"))
    top_features = [features.names[np.argmax(row["merits"])] for row in rows]
    assert set(top_features[:800]) == {"x"} and set(top_features[1000:]) == {"color"}
