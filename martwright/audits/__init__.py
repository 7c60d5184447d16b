"""Data quality audits for the run log, event feed, lookup tables and mart."""
