"""Fraud investigation queries: customer behaviour over time and links between payments and accounts."""
