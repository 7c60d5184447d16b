"""Structured Streaming jobs that update stored tables with exactly-once semantics.

The jobs never drop late data, so they do not use watermarks. Late-arriving rows correct the stored results.
"""
