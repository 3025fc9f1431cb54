"""Helpers for representing the input tables as plain Python rows."""

import math

import pyarrow.parquet as pq

NUMERIC_FEATURES = ["x", "y", "mass", "tilt", "pores"]
CATEGORICAL_FEATURES = ["color", "shape", "maker"]
FEATURE_NAMES = NUMERIC_FEATURES + CATEGORICAL_FEATURES


def nullify_non_finite(value):
    return None if isinstance(value, float) and not math.isfinite(value) else value
