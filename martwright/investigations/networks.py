"""Graph analysis of resubmission chains, shared-device rings and flows of fraudulent funds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.predicates import all_not_null
from martwright.functions.times import MS_PER_HOUR, ms_to_timestamp
from martwright.operators.ancestry import find_roots
from martwright.operators.components import connected_components
from martwright.operators.joins import lookup_join
from martwright.operators.trails import trace_transfer_chains
from martwright.plans.events import RECEIVED_AT, payments
from martwright.plans.outcomes import aggregate_confirmed_frauds, with_fraud
from martwright.sources.inputs import Inputs, Source
from martwright.sources.scratch import materialise


def resubmission_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Map each resubmitted payment to its original, so that all attempts can be counted as one payment."""
    roots_df = find_roots(
        payments(Inputs.of(spark, source).read("event_store")),
        "lifecycle_id",
        "parent_lifecycle_id",
    )
    return roots_df.selectExpr(
        "node AS lifecycle_id",
        "root AS root_lifecycle_id",
        "CAST(depth AS int) AS chain_depth",
        "state AS chain_state",
    )


def shared_device_rings(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers linked by shared devices, with their ring's size, device count and fraud count."""
    inputs = Inputs.of(spark, source)
    events_df = inputs.read("event_store").where(
        all_not_null("customer_id", "device_id")
    )
    labelled_df = lookup_join(
        events_df,
        aggregate_confirmed_frauds(inputs.read("fraud_claims")),
        ["lifecycle_id"],
    )
    device_usage_df = materialise(
        labelled_df.selectExpr(
            "customer_id", "device_id", "if(is_fraud, lifecycle_id, NULL) AS fraud"
        ).distinct()
    ).rows
    # Linking each user to the device's lowest customer id gives the same connected components as linking all pairs.
    min_customer_df = device_usage_df.groupBy("device_id").agg(
        F.min("customer_id").alias("first_user")
    )
    edges_df = lookup_join(device_usage_df, min_customer_df, ["device_id"], "inner")
    members_df = connected_components(edges_df, "customer_id", "first_user").toDF(
        "customer_id", "ring_id"
    )
    ring_stats_df = (
        lookup_join(device_usage_df, members_df, ["customer_id"], "inner")
        .groupBy("ring_id")
        .agg(
            F.count_distinct("customer_id").alias("ring_size"),
            F.count_distinct("device_id").alias("ring_devices"),
            F.count_distinct("fraud").alias("ring_frauds"),
        )
    )
    return lookup_join(members_df, ring_stats_df, ["ring_id"], "inner")


def fraud_money_hops(
    spark: SparkSession, source: Source, within_ms: int = 72 * MS_PER_HOUR
) -> DataFrame:
    """Trace fraudulent funds to every account they may have reached, with the earliest time and minimum hop count."""
    inputs = Inputs.of(spark, source)
    payments_df = payments(inputs.read("event_store")).where(
        all_not_null("customer_id", "beneficiary_id", RECEIVED_AT)
    )
    transfers_df = with_fraud(payments_df, inputs.read("fraud_claims")).selectExpr(
        "lifecycle_id AS id",
        "customer_id AS source",
        "beneficiary_id AS target",
        f"{RECEIVED_AT} AS time",
        "is_fraud AS is_start",
    )
    return (
        trace_transfer_chains(transfers_df, within_ms)
        .groupBy(F.col("target").alias("account_id"))
        .agg(
            F.min("hops").alias("hops"),
            F.min("time").alias("time"),
            F.count("*").alias("trail_payments"),
        )
        .select(
            "account_id",
            "hops",
            ms_to_timestamp("time").alias("first_reached_at"),
            "trail_payments",
        )
    )
