"""Filters and deduplication for the event store.

An event has three timestamps: the *occurred* time orders a payment's versions, the *received* time sets its
reporting date, and the *ingested* time determines which runs can read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.predicates import isin_ignore_case
from martwright.operators.latest import earliest_per_key, latest_per_key

INITIATION = "transfer_initiation"
CHALLENGE = "step_up_challenge"
REVIEW = "transfer_review"
SETTLEMENT = "transfer_settlement"
CANCELLATION = "transfer_cancellation"
RETURN = "transfer_return"
LOGIN = "login"
BENEFICIARY_ADDED = "beneficiary_added"

RECEIVED_AT = "event_received_at"
VERSION_ORDER = ("event_occurred_at", "event_id", "ingest_ts")
MAX_SCORE = 1000

# Maps report column names to screening decisions.
DECISIONS = {"approved": "approve", "reviewed": "review", "declined": "decline"}


def has_type(*event_types: str) -> Column:
    return isin_ignore_case("event_type", *event_types)


def has_outcome(*decisions: str) -> Column:
    return isin_ignore_case("outcome_decision", *decisions)


def has_valid_score() -> Column:
    return F.col("risk_score").between(0, MAX_SCORE)


def get_latest_versions(events: DataFrame) -> DataFrame:
    """Return the latest event for each lifecycle. Events with a null ``lifecycle_id`` form a single group.

    Apply filters first to get the latest matching event. Filtering afterwards drops any lifecycle whose latest
    event does not match.
    """
    return latest_per_key(events, ["lifecycle_id"], VERSION_ORDER)


def filter_initiations(events: DataFrame) -> DataFrame:
    """Return all payment versions: the initiation events with a non-null ``lifecycle_id``."""
    return events.where(has_type(INITIATION)).where("lifecycle_id IS NOT NULL")


def payments(events: DataFrame) -> DataFrame:
    """Return one row per payment: each lifecycle's latest initiation, since amendments resend the event."""
    return get_latest_versions(filter_initiations(events))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``, keeping the earliest ingested row."""
    return earliest_per_key(events, ["event_id"], ["ingest_ts"])
