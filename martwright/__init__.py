"""Incremental KPI marts and fraud-screening reports on Spark."""

__version__ = "0.1.0"
