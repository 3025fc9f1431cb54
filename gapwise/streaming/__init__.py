"""Structured Streaming jobs that keep their state across batches and restarts."""
