"""Match held and declined initiations to their expected alerts.

Spark's stream-stream outer join requires a watermark, drops late rows and delays the most recent unmatched
rows. This job instead stores an initiation as unmatched immediately, then deletes that row when a matching
alert arrives.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.predicates import all_not_null
from martwright.operators.joins import lookup_join
from martwright.plans.events import INITIATION, has_outcome, has_type
from martwright.sources.inputs import Inputs, Source
from martwright.sources.schemas import LONG, TIME, build_schema
from martwright.streaming.increments import deduplicate_stream
from martwright.streaming.job import StreamJob
from martwright.streaming.timeline import TimeSlotTable
from martwright.warehouse.commits import Transaction, Warehouse
from martwright.warehouse.tables import KeyedTable

MIN_ALERT_DELAY = timedelta(minutes=-1)
MAX_ALERT_DELAY = timedelta(hours=1)

HELD_PAYMENT_COLUMNS = ("event_id", "lifecycle_id", "event_occurred_at")
ALERT_OPENING_COLUMNS = ("lifecycle_id", "update_id", "alert_id", "updated_at")
MATCH_SCHEMA = build_schema(
    event_id=LONG,
    lifecycle_id=LONG,
    event_occurred_at=TIME,
    update_id=LONG,
    alert_id=LONG,
    updated_at=TIME,
)

# History of both sides of the join: initiations have an event_id and alert openings have an update_id.
ARRIVALS = TimeSlotTable(
    "Alert_Match_Arrivals",
    MATCH_SCHEMA,
    key="lifecycle_id",
    slot_length=MAX_ALERT_DELAY - MIN_ALERT_DELAY,
)
ALERT_MATCHES = KeyedTable(
    "Alert_Matches", MATCH_SCHEMA, keys=(*HELD_PAYMENT_COLUMNS, "update_id")
)


def _read_new_arrivals(inputs: Inputs) -> DataFrame:
    is_held = has_type(INITIATION) & has_outcome("review", "decline")
    is_alert_open = F.col("alert_status") == "open"
    held_df = (
        inputs.stream("event_store")
        .where(is_held & all_not_null(*HELD_PAYMENT_COLUMNS))
        .select(*HELD_PAYMENT_COLUMNS)
    )
    alerts_df = (
        inputs.stream("alert_updates")
        .where(is_alert_open & all_not_null(*ALERT_OPENING_COLUMNS))
        .select(*ALERT_OPENING_COLUMNS)
    )
    return deduplicate_stream(held_df.unionByName(alerts_df, allowMissingColumns=True))


def _update_matches(
    arrivals: DataFrame, transaction: Transaction, inputs: Inputs
) -> None:
    new_df = ARRIVALS.record(
        transaction, arrivals, F.coalesce("event_occurred_at", "updated_at")
    )
    history_df = ARRIVALS.read_slots(
        transaction.snapshot, ARRIVALS.slots_around(new_df)
    )
    new_matches_df = _join_initiations_to_alerts(
        new_df, new_df.unionByName(history_df), "left"
    )
    history_matches_df = _join_initiations_to_alerts(history_df, new_df, "inner")
    ALERT_MATCHES.upsert(
        transaction,
        new_matches_df.unionByName(history_matches_df),
        deleted=history_matches_df.withColumn("update_id", F.lit(None)),
    )


def _join_initiations_to_alerts(
    initiation_source_df: DataFrame, alert_source_df: DataFrame, how: str
) -> DataFrame:
    """Join on lifecycle and time slot, so rows of a lifecycle that are far apart in time are never compared."""
    opened_at = F.col("updated_at")
    held_df = initiation_source_df.where("event_id IS NOT NULL").select(
        *HELD_PAYMENT_COLUMNS, "slot"
    )
    candidate_slots = F.sequence(
        ARRIVALS.slot_of(opened_at - MAX_ALERT_DELAY),
        ARRIVALS.slot_of(opened_at - MIN_ALERT_DELAY),
    )
    alerts_df = alert_source_df.where("update_id IS NOT NULL").select(
        *ALERT_OPENING_COLUMNS, F.explode(candidate_slots).alias("slot")
    )
    is_in_window = (opened_at - F.col("event_occurred_at")).between(
        MIN_ALERT_DELAY, MAX_ALERT_DELAY
    )
    return lookup_join(
        held_df, alerts_df, ["lifecycle_id", "slot"], how, condition=is_in_window
    ).drop("slot")


ALERT_MATCH_JOB = StreamJob(
    _read_new_arrivals, _update_matches, ALERT_MATCHES, (ARRIVALS,), has_state=True
)


def stream_payment_alert_match(spark: SparkSession, source: Source) -> DataFrame:
    """Return held and declined initiations, left joined to the alerts opened within the allowed delay."""
    return ALERT_MATCH_JOB.catch_up(
        Inputs.of(spark, source), Warehouse.temporary(spark)
    )
