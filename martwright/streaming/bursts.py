"""Detect bursts of payments per customer.

A *session* is a sequence of a customer's attempts at most ``MAX_GAP`` apart, and a burst is a session with at
least ``MIN_LIFECYCLES`` payments. Spark's session windows cannot be updated once emitted and shuffle all of a
customer's rows to one task. This job instead pre-aggregates attempts into time slots of length ``MAX_GAP``.
A slot never contains two sessions, so only the slots need sorting, and their count is bounded by the time range.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.predicates import all_not_null, is_true
from martwright.operators.joins import lookup_join, semi_join
from martwright.plans.events import INITIATION, has_type
from martwright.sources.inputs import Inputs, Source
from martwright.sources.schemas import FLAG, INT, LONG, TIME, build_schema
from martwright.streaming.job import StreamJob
from martwright.streaming.timeline import TimeSlotTable
from martwright.warehouse.commits import Transaction, Warehouse
from martwright.warehouse.tables import KeyedTable

MAX_GAP = timedelta(minutes=10)
MIN_LIFECYCLES = 3

ATTEMPTS = TimeSlotTable(
    "Burst_Attempts",
    build_schema(
        customer_id=LONG,
        event_occurred_at=TIME,
        lifecycle_id=LONG,
        beneficiary_id=LONG,
        risk_score=INT,
    ),
    key="customer_id",
    slot_length=MAX_GAP,
)
# Sessions spanning multiple slots are stored even if they are not bursts yet, so later batches know their bounds.
BURSTS = KeyedTable(
    "Bursts",
    build_schema(
        customer_id=LONG,
        burst_start=TIME,
        burst_end=TIME,
        lifecycles=LONG,
        beneficiaries=LONG,
        max_score=INT,
        is_burst=FLAG,
    ),
    keys=("customer_id", "burst_start"),
)


def _read_attempts(inputs: Inputs) -> DataFrame:
    is_complete = all_not_null("customer_id", "lifecycle_id", "event_occurred_at")
    return (
        inputs.stream("event_store")
        .where(has_type(INITIATION) & is_complete)
        .select(ATTEMPTS.schema.names)
    )


def _update_bursts(
    attempts: DataFrame, transaction: Transaction, inputs: Inputs
) -> None:
    """Recompute the sessions adjacent to new attempts without reading the rest of each customer's history."""
    snapshot = transaction.snapshot
    new_df = ATTEMPTS.record(transaction, attempts.distinct(), "event_occurred_at")
    adjacent_slots_df = ATTEMPTS.slots_around(new_df)
    candidates_df = BURSTS.read(
        snapshot, lambda changes_df: _find_adjacent_sessions(changes_df, new_df)
    )
    affected_df = (
        semi_join(
            _explode_slots(candidates_df), adjacent_slots_df, adjacent_slots_df.columns
        )
        .drop("slot")
        .distinct()
    )
    history_df = ATTEMPTS.read_slots(
        snapshot,
        adjacent_slots_df.unionByName(
            _explode_slots(affected_df).select(adjacent_slots_df.columns)
        ),
    )
    BURSTS.upsert(
        transaction,
        _sessionise_attempts(new_df.unionByName(history_df)),
        deleted=affected_df,
    )


def _find_adjacent_sessions(sessions_df: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the stored session changes that overlap or adjoin the slot range of each customer's attempts.

    Sessions only grow and tombstones have a null end, so if any change of a session matches, its latest does too.
    """
    slot_ranges_df = attempts.groupBy("customer_id").agg(
        F.min("slot").alias("first"), F.max("slot").alias("last")
    )
    ends_before_range = is_true(ATTEMPTS.slot_of("burst_end") < F.col("first") - 1)
    overlaps = (
        ATTEMPTS.slot_of("burst_start") <= F.col("last") + 1
    ) & ~ends_before_range
    return lookup_join(
        sessions_df, slot_ranges_df, ["customer_id"], "left_semi", condition=overlaps
    )


def _explode_slots(sessions_df: DataFrame) -> DataFrame:
    slots = F.sequence(ATTEMPTS.slot_of("burst_start"), ATTEMPTS.slot_of("burst_end"))
    return sessions_df.withColumn("slot", F.explode(slots))


def _sessionise_attempts(attempts: DataFrame) -> DataFrame:
    return (
        lookup_join(
            attempts,
            _assign_slots_to_sessions(attempts),
            ["customer_id", "slot"],
            "inner",
        )
        .groupBy("customer_id", "burst_start")
        .agg(
            F.max("event_occurred_at").alias("burst_end"),
            F.count_distinct("lifecycle_id").alias("lifecycles"),
            F.count_distinct("beneficiary_id").alias("beneficiaries"),
            F.max("risk_score").alias("max_score"),
        )
        .withColumn("is_burst", F.col("lifecycles") >= MIN_LIFECYCLES)
    )


def _assign_slots_to_sessions(attempts: DataFrame) -> DataFrame:
    """Label each slot with its session's ``burst_start``, dropping isolated slots with too few attempts for a burst."""
    slots_df = attempts.groupBy("customer_id", "slot").agg(
        F.min("event_occurred_at").alias("first"),
        F.max("event_occurred_at").alias("last"),
        F.count("*").alias("size"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    continues_previous = F.col("first") - F.lag("last").over(customer_window) <= MAX_GAP
    continues_into_next = (
        F.lead("first").over(customer_window) - F.col("last") <= MAX_GAP
    )
    return (
        slots_df.withColumns(
            {"continues": continues_previous, "is_continued": continues_into_next}
        )
        .withColumn(
            "burst_start",
            F.max(F.expr("if(continues, NULL, first)")).over(customer_window),
        )
        .where(f"continues OR is_continued OR size >= {MIN_LIFECYCLES}")
        .select("customer_id", "slot", "burst_start")
    )


BURST_DETECTION_JOB = StreamJob(_read_attempts, _update_bursts, BURSTS, (ATTEMPTS,))


def stream_payment_bursts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's sessions of three or more payments with gaps of at most ten minutes."""
    sessions_df = BURST_DETECTION_JOB.catch_up(
        Inputs.of(spark, source), Warehouse.temporary(spark)
    )
    return sessions_df.where("is_burst").drop("is_burst")
