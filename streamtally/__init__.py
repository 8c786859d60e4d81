"""Counts, leaderboards and stall alerts over JSON and CSV event data, on Spark."""

__version__ = "0.1.0"
