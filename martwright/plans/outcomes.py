"""Enrich payments with fraud claims, alerts and losses.

Each table is reduced to one row per lifecycle before the join, so payments never fan out.
Ranking already partitions the payments by lifecycle, and these joins preserve that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.measures import sum_money, sum_money_or_zero
from martwright.functions.predicates import is_true
from martwright.operators.latest import latest_per_key


def aggregate_confirmed_frauds(claims: DataFrame) -> DataFrame:
    """Aggregate confirmed claims per lifecycle into a total ``fraud_loss_usd`` and the last claim's ``fraud_type``."""
    confirmed = claims.where("fraud_indicator AND lifecycle_id IS NOT NULL")
    return confirmed.groupBy("lifecycle_id").agg(
        F.lit(True).alias("is_fraud"),
        sum_money_or_zero("loss_usd").alias("fraud_loss_usd"),
        F.max_by("fraud_type", "claim_id").alias("fraud_type"),
    )


def with_fraud(payments: DataFrame, claims: DataFrame) -> DataFrame:
    """Add ``is_fraud``, plus the loss and fraud type for fraudulent payments."""
    return payments.join(
        aggregate_confirmed_frauds(claims), "lifecycle_id", "left"
    ).withColumn("is_fraud", is_true("is_fraud"))


def with_alerts(payments: DataFrame, updates: DataFrame) -> DataFrame:
    """Add ``alert_indicator``, and the ``alert_status`` and ``final_decision`` of the lifecycle's latest update."""
    latest_updates = latest_per_key(
        updates.where("lifecycle_id IS NOT NULL"),
        ["lifecycle_id"],
        ["updated_at", "update_id"],
    )
    alert_states = latest_updates.selectExpr(
        "lifecycle_id", "true AS alert_indicator", "alert_status", "final_decision"
    )
    return payments.join(alert_states, "lifecycle_id", "left").withColumn(
        "alert_indicator", is_true("alert_indicator")
    )


def aggregate_lifecycle_losses(manual_auths: DataFrame) -> DataFrame:
    """Return the sum (``loss_amt``) and count (``loss_cnt``) of booked losses and recoveries per lifecycle."""
    losses = manual_auths.where("loss_usd IS NOT NULL AND lifecycle_id IS NOT NULL")
    return losses.groupBy("lifecycle_id").agg(
        sum_money("loss_usd").alias("loss_amt"), F.count("*").alias("loss_cnt")
    )
