"""Unsupervised anomaly detection for payments that deviate from a customer's usual behaviour.

Each feature value has a relative frequency among the customer's other payments. For customers with few payments,
this is smoothed towards the frequency in their peer group: all customers of the same type. A payment's score is
the surprisal (negative log frequency) summed over its features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.models.traits import PAYMENT_FEATURES, build_payment_features
from martwright.operators.joins import lookup_join
from martwright.operators.running import Sum, with_running_aggregates
from martwright.plans.events import RECEIVED_AT
from martwright.plans.profiles import ATTRIBUTES, with_profile
from martwright.sources.inputs import Inputs, Source
from martwright.sources.scratch import materialise

# Smoothing weight: the peer group prior counts as this many of the customer's own payments.
PEER_WEIGHT = 5
SCORE_SCALE = 10**6

PAYER_KEYS = ("customer_id", "customer_type")
FEATURE_VALUE_KEYS = ("trait", "value")


def unusual_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return each payment's anomaly score for its customer, its top contributing feature and its overall rank."""
    payments_df = materialise(_load_payment_features(Inputs.of(spark, source))).rows
    unpivoted_df = payments_df.unpivot(
        ["lifecycle_id", *PAYER_KEYS], list(PAYMENT_FEATURES), *FEATURE_VALUE_KEYS
    )
    surprisal_df = _compute_surprisal_scores(
        materialise(unpivoted_df.groupBy(*PAYER_KEYS, *FEATURE_VALUE_KEYS).count()).rows
    )
    scored_df = (
        lookup_join(
            unpivoted_df,
            surprisal_df,
            [*PAYER_KEYS, *FEATURE_VALUE_KEYS],
            nulls_match=True,
        )
        .groupBy("lifecycle_id", *PAYER_KEYS)
        .agg(
            F.sum("points").alias("points"),
            F.max(F.struct("points", "trait"))["trait"].alias("main_reason"),
        )
    )
    return with_running_aggregates(
        scored_df, [], [-F.col("points"), "lifecycle_id"], ahead=Sum(F.lit(1))
    ).select(
        "lifecycle_id",
        "customer_id",
        "customer_type",
        (F.col("points") / SCORE_SCALE).alias("unusual_score"),
        "main_reason",
        (F.col("ahead") + 1).alias("unusual_rank"),
    )


def _load_payment_features(inputs: Inputs) -> DataFrame:
    """Load each payment's features and the customer type as of the payment time."""
    features_df = build_payment_features(inputs.read("event_store"))
    projected_df = features_df.select(
        "lifecycle_id", "customer_id", RECEIVED_AT, *ATTRIBUTES, *PAYMENT_FEATURES
    )
    return with_profile(projected_df, inputs.read("customer_profiles")).select(
        "lifecycle_id", *PAYER_KEYS, *PAYMENT_FEATURES
    )


def _compute_surprisal_scores(counts_df: DataFrame) -> DataFrame:
    """Compute the scaled surprisal (``points``) of each payer's feature values from their payment counts.

    Customer frequencies exclude the payment being scored. Payments without a customer use only the peer frequency.
    """
    stats_df = counts_df.drop("count")
    for scope, key in (("own", "customer_id"), ("peer", "customer_type")):
        for name, keys in (
            (f"{scope}_alike", [key, *FEATURE_VALUE_KEYS]),
            (f"{scope}_payments", [key, "trait"]),
        ):
            totals_df = counts_df.groupBy(keys).agg(F.sum("count").alias(name))
            stats_df = lookup_join(stats_df, totals_df, keys, nulls_match=True)
    peer_frequency = F.col("peer_alike") / F.col("peer_payments")
    customer_frequency = (F.col("own_alike") - 1 + PEER_WEIGHT * peer_frequency) / (
        F.col("own_payments") - 1 + PEER_WEIGHT
    )
    surprisal = -F.ln(
        F.when(F.isnull("customer_id"), peer_frequency).otherwise(customer_frequency)
    )
    return stats_df.select(
        *PAYER_KEYS,
        *FEATURE_VALUE_KEYS,
        F.rint(surprisal * SCORE_SCALE).cast("bigint").alias("points"),
    )
