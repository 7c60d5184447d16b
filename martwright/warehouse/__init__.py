"""Parquet tables for job output, with atomic multi-table commits."""
