"""Transformations for record preparation, feature scoring, value acquisition and evaluation."""
