"""Distributed execution plans for ordered processing of streams with skewed sizes."""
