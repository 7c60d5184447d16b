"""Detect approved payments that are neither settled nor cancelled by their deadline."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import defaults
from martwright.functions.predicates import all_not_null, is_true
from martwright.functions.times import timestamp_literal
from martwright.plans.events import (
    CANCELLATION,
    INITIATION,
    REVIEW,
    SETTLEMENT,
    has_outcome,
    has_type,
)
from martwright.sources.inputs import Inputs, Source
from martwright.sources.schemas import LONG, TEXT, TIME, build_schema
from martwright.streaming.job import StreamJob
from martwright.warehouse.commits import Transaction, Warehouse
from martwright.warehouse.tables import KeyedTable

TIME_TO_SETTLE = timedelta(hours=48)

# Open payments are stored on approval, so they can be reported as overdue at read time without another event.
SETTLEMENT_FINDINGS = KeyedTable(
    "Settlement_Findings",
    build_schema(
        lifecycle_id=LONG, approved_at=TIME, ended_at=TIME, finding=TEXT, deadline=TIME
    ),
    keys=("lifecycle_id",),
)


def _read_milestones(inputs: Inputs) -> DataFrame:
    """Track each lifecycle's earliest approval and terminal event in streaming state, emitting them on each update."""
    is_approval = has_type(INITIATION, REVIEW) & has_outcome("approve")
    is_terminal = has_type(SETTLEMENT, CANCELLATION)
    event_time = F.col("event_occurred_at")
    return (
        inputs.stream("event_store")
        .where(
            all_not_null("lifecycle_id", "event_occurred_at")
            & (is_approval | is_terminal)
        )
        .groupBy("lifecycle_id")
        .agg(
            F.min(F.when(is_approval, event_time)).alias("approved_at"),
            F.min(F.when(is_terminal, event_time)).alias("ended_at"),
        )
    )


def _update_findings(
    milestones: DataFrame, transaction: Transaction, inputs: Inputs
) -> None:
    findings_df = (
        milestones.where("approved_at IS NOT NULL")
        .withColumn("deadline", F.col("approved_at") + TIME_TO_SETTLE)
        .where(~is_true(F.col("ended_at") <= F.col("deadline")))
        .withColumn(
            "finding",
            F.when(F.isnull("ended_at"), "still_open").otherwise("ended_late"),
        )
    )
    stale_df = SETTLEMENT_FINDINGS.read_keys(transaction.snapshot, milestones)
    SETTLEMENT_FINDINGS.upsert(transaction, findings_df, deleted=stale_df)


SETTLEMENT_MONITOR_JOB = StreamJob(
    _read_milestones, _update_findings, SETTLEMENT_FINDINGS, has_state=True
)


def filter_overdue(findings_df: DataFrame, clock: date | datetime) -> DataFrame:
    """Return the findings whose deadline is before ``clock``."""
    return findings_df.where(F.col("deadline") < timestamp_literal(clock)).drop(
        "deadline"
    )


def stream_overdue_settlements(
    spark: SparkSession, source: Source, clock: date = defaults.FEED_END
) -> DataFrame:
    """Return payments not settled or cancelled within 48 hours of approval, whether still open or ended late."""
    return filter_overdue(
        SETTLEMENT_MONITOR_JOB.catch_up(
            Inputs.of(spark, source), Warehouse.temporary(spark)
        ),
        clock,
    )
