"""Ingest the message stream into the event store, applying the batch loader's logic to each micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.jobs.inbox import (
    LOADED_EVENTS,
    REJECTED_MESSAGES,
    WITHDRAWN_MESSAGES,
    store_messages,
)
from martwright.plans.events import RECEIVED_AT
from martwright.sources.inputs import Inputs, Source
from martwright.streaming.job import StreamJob
from martwright.warehouse.commits import Warehouse


def _read_messages(inputs: Inputs) -> DataFrame:
    return inputs.stream("event_inbox")


EVENT_FEED_JOB = StreamJob(
    _read_messages,
    store_messages,
    LOADED_EVENTS,
    (REJECTED_MESSAGES, WITHDRAWN_MESSAGES),
)


def stream_event_store_load(spark: SparkSession, source: Source) -> DataFrame:
    """Return the events loaded from the message stream, deduplicated however late a redelivery arrives."""
    events_df = EVENT_FEED_JOB.catch_up(
        Inputs.of(spark, source), Warehouse.temporary(spark)
    )
    return events_df.select(
        "event_id", "message_id", "ingest_ts", "event_type", RECEIVED_AT, "amount"
    )
