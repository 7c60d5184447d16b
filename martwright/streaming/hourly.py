"""Streaming hourly KPIs for payment initiations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.measures import MONEY
from martwright.functions.times import (
    MS_PER_DAY,
    MS_PER_HOUR,
    floor_div,
    timestamp_to_micros,
    ms_to_timestamp,
)
from martwright.plans.control import LOOKBACK_DAYS
from martwright.plans.events import INITIATION, RECEIVED_AT, has_type
from martwright.sources.inputs import Inputs, Source
from martwright.sources.schemas import AMOUNT, LONG, TEXT, TIME, build_schema
from martwright.streaming.increments import merge_increments, deduplicate_stream
from martwright.streaming.job import StreamJob
from martwright.warehouse.commits import Transaction, Warehouse
from martwright.warehouse.tables import KeyedTable

HOURLY_FIGURES = KeyedTable(
    "Hourly_Figures",
    build_schema(
        hour_start=TIME,
        outcome_decision=TEXT,
        sender_transaction_currency=TEXT,
        initiations=LONG,
        total_amount=MONEY,
        max_amount=AMOUNT,
    ),
    keys=("hour_start", "outcome_decision", "sender_transaction_currency"),
)


def _read_new_initiations(inputs: Inputs) -> DataFrame:
    """Drop late and duplicate initiations. Lateness is evaluated per row, regardless of what else has arrived."""
    ingest_ms_ceil = floor_div(timestamp_to_micros("ingest_ts") + 999, 1000)
    is_within_lookback = (
        F.col(RECEIVED_AT) >= ingest_ms_ceil - LOOKBACK_DAYS * MS_PER_DAY
    )
    on_time_df = inputs.stream("event_store").where(
        has_type(INITIATION) & is_within_lookback
    )
    outcome = F.lower("outcome_decision").alias("outcome_decision")
    return deduplicate_stream(
        on_time_df.select(
            "event_id", RECEIVED_AT, outcome, "sender_transaction_currency", "amount"
        )
    )


def _update_hourly_figures(
    initiations: DataFrame, transaction: Transaction, inputs: Inputs
) -> None:
    increments_df = initiations.withColumn(
        "hour_ms", floor_div(RECEIVED_AT, MS_PER_HOUR) * MS_PER_HOUR
    ).select(
        ms_to_timestamp("hour_ms").alias("hour_start"),
        "outcome_decision",
        "sender_transaction_currency",
        F.lit(1).alias("initiations"),
        F.col("amount").alias("total_amount"),
        F.col("amount").alias("max_amount"),
    )
    merge_increments(
        transaction,
        HOURLY_FIGURES,
        increments_df,
        initiations=F.sum,
        total_amount=F.sum,
        max_amount=F.max,
    )


HOURLY_KPIS_JOB = StreamJob(
    _read_new_initiations, _update_hourly_figures, HOURLY_FIGURES, has_state=True
)


def stream_hourly_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return initiation counts and amounts per hour, outcome and currency, including late data within the lookback."""
    return HOURLY_KPIS_JOB.catch_up(
        Inputs.of(spark, source), Warehouse.temporary(spark)
    )
