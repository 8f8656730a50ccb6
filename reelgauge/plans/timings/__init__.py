"""Logging, parsing and comparison of benchmark timings."""
