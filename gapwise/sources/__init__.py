"""Readers and writers for input tables, CSV, sparse records, streaming data and stored results."""
