"""Batch jobs that modify stored tables, each in a single atomic commit."""
