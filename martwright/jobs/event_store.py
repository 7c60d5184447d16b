"""Deduplication and validation jobs for the event store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.predicates import all_not_null, is_true
from martwright.functions.times import MS_PER_MINUTE, timestamp_to_micros
from martwright.operators.joins import lookup_join
from martwright.plans.events import INITIATION, RECEIVED_AT, has_type, has_valid_score
from martwright.sources.inputs import Inputs, Source
from martwright.sources.schemas import EVENT_STORE, LONG, TEXT, TIME, build_schema
from martwright.warehouse.commits import Warehouse
from martwright.warehouse.tables import AppendTable, overwrite_split

CLOCK_SKEW_TOLERANCE_MS = MS_PER_MINUTE

UNIQUE_EVENTS = AppendTable(
    "Unique_Events", build_schema(EVENT_STORE, deliveries=LONG, last_ingest_ts=TIME)
)
CLEAN_EVENTS = AppendTable("Clean_Events", EVENT_STORE)
FAULTY_EVENTS = AppendTable("Faulty_Events", build_schema(EVENT_STORE, faults=TEXT))


def deduplicate_events(inputs: Inputs, warehouse: Warehouse) -> None:
    """Overwrite ``UNIQUE_EVENTS`` with each event's first delivery, delivery count and latest ingestion time."""
    events_df = inputs.read("event_store")
    deduplicated_df = events_df.groupBy("event_id").agg(
        F.min_by(F.struct(*events_df.columns), "ingest_ts").alias("first"),
        F.count("*").alias("deliveries"),
        F.max("ingest_ts").alias("last_ingest_ts"),
    )
    with warehouse.transaction(UNIQUE_EVENTS.name) as transaction:
        UNIQUE_EVENTS.overwrite(
            transaction,
            deduplicated_df.select("first.*", "deliveries", "last_ingest_ts"),
        )


def validate_events(inputs: Inputs, warehouse: Warehouse) -> None:
    """Validate the event store's schema, then split its rows into ``CLEAN_EVENTS`` and ``FAULTY_EVENTS``."""
    inputs.require_declared_schema("event_store")
    validated_df = add_validation_faults(
        inputs.read("event_store"),
        inputs.read("report_specs"),
        inputs.read("exchange_rates"),
    )
    target_table = F.when(F.col("faults") == "", CLEAN_EVENTS.name).otherwise(
        FAULTY_EVENTS.name
    )
    with warehouse.transaction(CLEAN_EVENTS.name) as transaction:
        overwrite_split(
            transaction, validated_df, target_table, CLEAN_EVENTS, FAULTY_EVENTS
        )


def add_validation_faults(
    events_df: DataFrame, specs_df: DataFrame, rates_df: DataFrame
) -> DataFrame:
    """Add ``faults``, a comma-separated list of the validation rules that each event fails."""
    event_types_df = specs_df.select(F.explode("event_types").alias("name")).selectExpr(
        "lower(name) AS _type", "1 AS _known_type"
    )
    currencies_df = rates_df.selectExpr(
        "currency AS sender_transaction_currency", "1 AS _known_currency"
    )
    with_type_df = lookup_join(
        events_df.withColumn("_type", F.lower("event_type")),
        event_types_df.distinct(),
        ["_type"],
    )
    enriched_df = lookup_join(
        with_type_df, currencies_df.distinct(), ["sender_transaction_currency"]
    )

    received_micros = F.col(RECEIVED_AT).cast("decimal(22)") * 1000
    clock_skew_micros = F.greatest(
        timestamp_to_micros("event_occurred_at") - received_micros,
        received_micros - timestamp_to_micros("ingest_ts"),
    )
    is_initiation = has_type(INITIATION)
    fault_conditions = {
        "no_lifecycle": F.isnull("lifecycle_id"),
        "unknown_type": F.isnull("_known_type"),
        "no_time": ~all_not_null("event_occurred_at", RECEIVED_AT),
        "clock_order": clock_skew_micros > CLOCK_SKEW_TOLERANCE_MS * 1000,
        "bad_amount": is_initiation & ~is_true(F.col("amount") > 0),
        "unknown_currency": is_initiation & F.isnull("_known_currency"),
        "bad_score": is_initiation & ~has_valid_score(),
    }
    faults = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in fault_conditions.items())
    )
    return enriched_df.select(*events_df.columns, faults.alias("faults"))


def event_store_deduplication(spark: SparkSession, source: Source) -> DataFrame:
    """Return the deduplicated event store, with one row per event and its delivery count."""
    warehouse = Warehouse.temporary(spark)
    deduplicate_events(Inputs.of(spark, source), warehouse)
    event_columns = (
        "event_id",
        "ingest_ts",
        "lifecycle_id",
        "event_type",
        "event_occurred_at",
        "amount",
        "payment_note",
    )
    return UNIQUE_EVENTS.read(warehouse.snapshot()).select(
        *event_columns, "deliveries", "last_ingest_ts"
    )


def event_store_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Return the quarantined events and the validation rules that each one failed."""
    warehouse = Warehouse.temporary(spark)
    validate_events(Inputs.of(spark, source), warehouse)
    return FAULTY_EVENTS.read(warehouse.snapshot()).select(
        "event_id", "ingest_ts", "faults"
    )
