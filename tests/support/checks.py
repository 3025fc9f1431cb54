"""Assertion and comparison helpers for test results."""

import math
from decimal import Decimal
from fractions import Fraction

import pytest


def with_query_result(function, on="odd"):
    """Mark a test to receive a query's result as ``rows`` and its input as ``tables``."""
    return pytest.mark.query(function=function, on=on)


def is_close(got, wanted):
    if isinstance(got, list) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, (float, int, Fraction, Decimal)):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-10)
    return got == wanted


def assert_binomial_count(count, trials, probability):
    """Assert that a binomial count is within five standard deviations of its expected value."""
    tolerance = 5 * math.sqrt(trials * probability * (1 - probability))
    assert abs(count - trials * probability) <= tolerance, (count, trials, probability)


def collect_rows(df):
    return df.toArrow().to_pylist()


def assert_near_quantile(estimate, values, probability):
    assert any(is_close(estimate, value) for value in values)
    assert (
        sum(value < estimate - 1e-9 for value in values)
        <= (probability + 0.01) * len(values) + 1
    )
    assert (
        sum(value <= estimate + 1e-9 for value in values)
        >= (probability - 0.01) * len(values) - 1
    )
