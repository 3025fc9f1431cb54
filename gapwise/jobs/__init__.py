"""Batch entry points that chain the operators and store their results."""
