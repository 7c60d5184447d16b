"""Maintain the current payments table with streaming upserts instead of a nightly rebuild.

The table itself resolves the latest version of each lifecycle, so the stream is stateless and each micro-batch
processes only its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.times import ms_to_timestamp
from martwright.plans.events import (
    INITIATION,
    RECEIVED_AT,
    VERSION_ORDER,
    has_type,
    payments,
)
from martwright.plans.steps import CURRENT_CHANNEL_LOOKUP, RunContext
from martwright.sources.inputs import Inputs, Source
from martwright.sources.schemas import AMOUNT, LONG, TEXT, TIME, build_schema
from martwright.streaming.job import StreamJob
from martwright.warehouse.commits import Transaction, Warehouse
from martwright.warehouse.tables import KeyedTable

CURRENT_PAYMENTS = KeyedTable(
    "Current_Payments",
    build_schema(
        lifecycle_id=LONG,
        event_id=LONG,
        create_timestamp=TIME,
        outcome_decision=TEXT,
        amount=AMOUNT,
        channel_subtype=TEXT,
        event_occurred_at=TIME,
        ingest_ts=TIME,
    ),
    keys=("lifecycle_id",),
    newest_by=VERSION_ORDER,
)


def _read_initiations(inputs: Inputs) -> DataFrame:
    required_columns = (
        "lifecycle_id",
        "event_type",
        *VERSION_ORDER,
        RECEIVED_AT,
        "office_id",
        "outcome_decision",
        "amount",
    )
    return (
        inputs.stream("event_store")
        .where(has_type(INITIATION))
        .select(*required_columns)
    )


def _upsert_payments(
    initiations: DataFrame, transaction: Transaction, inputs: Inputs
) -> None:
    payments_df = payments(initiations).withColumn(
        "create_timestamp", ms_to_timestamp(RECEIVED_AT)
    )
    CURRENT_PAYMENTS.upsert(
        transaction, CURRENT_CHANNEL_LOOKUP(payments_df, RunContext(inputs))
    )


PAYMENT_UPSERT_JOB = StreamJob(_read_initiations, _upsert_payments, CURRENT_PAYMENTS)


def stream_mart_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Process the event stream and return the latest version of each payment with its current sub-channel."""
    payments_df = PAYMENT_UPSERT_JOB.catch_up(
        Inputs.of(spark, source), Warehouse.temporary(spark)
    )
    return payments_df.drop("event_occurred_at", "ingest_ts")
