"""Ingestion of raw messages into the event store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.joins import anti_join, semi_join
from martwright.operators.latest import earliest_per_key
from martwright.plans.events import RECEIVED_AT
from martwright.plans.messages import parse_messages
from martwright.sources.inputs import Inputs, Source
from martwright.sources.schemas import (
    EVENT_INBOX,
    EVENT_STORE,
    LONG,
    TEXT,
    build_schema,
)
from martwright.sources.scratch import MaterialisedResult, materialise
from martwright.warehouse.commits import Snapshot, Transaction, Warehouse
from martwright.warehouse.tables import AppendTable

REJECTED_MESSAGES = AppendTable(
    "Rejected_Messages", build_schema(EVENT_INBOX, fault=TEXT)
)
# Each event keeps the message with the lowest id. If it arrives late, the previously loaded one is tombstoned here.
WITHDRAWN_MESSAGES = AppendTable("Withdrawn_Messages", build_schema(message_id=LONG))


class LoadedEventsTable(AppendTable):
    """A table with one row per event. Duplicates are resolved at load time, so reads support predicate pushdown."""

    def read(self, snapshot: Snapshot) -> DataFrame:
        return (
            super()
            .read(snapshot)
            .join(WITHDRAWN_MESSAGES.read(snapshot), "message_id", "left_anti")
        )


LOADED_EVENTS = LoadedEventsTable(
    "Loaded_Events", build_schema(EVENT_STORE, message_id=LONG, replaces=LONG)
)


def load_messages(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Load the entire inbox in one commit and return each message's disposition. The load is idempotent."""
    with warehouse.transaction(LOADED_EVENTS.name) as transaction:
        outcomes_df = store_messages(inputs.read("event_inbox"), transaction, inputs)
        for table in (LOADED_EVENTS, REJECTED_MESSAGES, WITHDRAWN_MESSAGES):
            table.compact(transaction)
    return outcomes_df


def store_messages(
    inbox: DataFrame, transaction: Transaction, inputs: Inputs
) -> DataFrame:
    """Append new events to ``LOADED_EVENTS`` and invalid messages to ``REJECTED_MESSAGES``.

    Returns each message's ``disposition`` and, if it was loaded, the event's fields.
    """
    snapshot = transaction.snapshot
    messages = _materialize_parsed_messages(inbox)
    existing_events_df = inputs.read("event_store").unionByName(
        LOADED_EVENTS.read(snapshot), allowMissingColumns=True
    )
    append_result = LOADED_EVENTS.append(
        transaction,
        _get_new_events(messages, existing_events_df),
        replacements=F.count("replaces"),
    )
    if append_result.measures["replacements"]:
        WITHDRAWN_MESSAGES.append(
            transaction,
            append_result.rows.selectExpr("replaces AS message_id").dropna(),
        )
    rejected_df = anti_join(
        messages.rows.where("fault IS NOT NULL"),
        REJECTED_MESSAGES.read(snapshot),
        ["message_id"],
    )
    REJECTED_MESSAGES.append(transaction, rejected_df)

    disposition = F.expr("coalesce(fault, if(event_id IS NULL, 'repeat', 'loaded'))")
    outcomes_df = messages.rows.select("message_id", "fault").join(
        append_result.rows, "message_id", "left"
    )
    return outcomes_df.withColumn("disposition", disposition).drop("fault")


def event_store_load(spark: SparkSession, source: Source) -> DataFrame:
    """Return each raw message's disposition: loaded, skipped as a duplicate, or rejected with a reason."""
    return load_messages(Inputs.of(spark, source), Warehouse.temporary(spark)).select(
        "message_id",
        "disposition",
        "event_id",
        "lifecycle_id",
        "event_type",
        "event_occurred_at",
        RECEIVED_AT,
        "amount",
    )


def _materialize_parsed_messages(inbox: DataFrame) -> MaterialisedResult:
    """Parse and materialise the messages to avoid reparsing. The raw body is retained only for rejected messages."""
    parsed_df = parse_messages(inbox).withColumn(
        "body", F.expr("if(fault IS NULL, NULL, body)")
    )
    return materialise(
        parsed_df, least_id=F.min("event_id"), greatest_id=F.max("event_id")
    )


def _get_new_events(
    messages: MaterialisedResult, existing_events_df: DataFrame
) -> DataFrame:
    """Return each event's first valid message, unless the event already exists with a lower, equal or null message id.

    Event ids increase over time, so filtering on the batch's event id range lets Parquet skip most of the store.
    """
    valid_df = messages.rows.where("fault IS NULL")
    in_range = F.col("event_id").between(
        messages.measures["least_id"], messages.measures["greatest_id"]
    )
    existing_by_event = semi_join(
        existing_events_df.where(in_range), valid_df, ["event_id"]
    ).groupBy("event_id")
    # The struct stops min() from ignoring the null id of an event with no source message. Nulls sort first.
    min_message_ids_df = existing_by_event.agg(
        F.min(F.struct("message_id")).alias("origin")
    )
    joined_df = earliest_per_key(valid_df, ["event_id"], ["message_id"]).join(
        min_message_ids_df, "event_id", "left"
    )
    new_events_df = joined_df.where("origin IS NULL OR message_id < origin.message_id")
    return new_events_df.withColumn("replaces", F.col("origin.message_id"))
