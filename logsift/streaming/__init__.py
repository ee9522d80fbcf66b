"""Structured Streaming jobs that keep results current as log lines arrive."""
