"""Effectiveness of post-screening checks: step-up challenges and manual authorisations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.measures import sum_money_or_zero, safe_divide
from martwright.functions.times import ms_to_month
from martwright.operators.joins import lookup_join
from martwright.plans.events import CHALLENGE, RECEIVED_AT, payments
from martwright.plans.outcomes import aggregate_confirmed_frauds, with_fraud
from martwright.plans.steps import LatestEventLookup
from martwright.sources.inputs import Inputs, Source

LATEST_CHALLENGE_LOOKUP = LatestEventLookup(
    {
        CHALLENGE: {
            "is_challenged": "true",
            "has_passed": "lower(outcome_decision) <=> 'pass'",
        }
    }
)


def challenge_effectiveness(spark: SparkSession, source: Source) -> DataFrame:
    """Report challenged payments, pass rates and frauds that passed a challenge, by month and channel.

    All payments are included, and the latest challenge determines each result. Challenges and claims are included
    no matter how late they arrived.
    """
    inputs = Inputs.of(spark, source)
    events = inputs.read("event_store")
    labelled_payments = with_fraud(
        LATEST_CHALLENGE_LOOKUP.added_to(payments(events), events),
        inputs.read("fraud_claims"),
    )
    challenged_count = F.count_if("is_challenged")
    passed_count = F.count_if("has_passed")
    return labelled_payments.groupBy(
        ms_to_month(RECEIVED_AT).alias("create_month"), "channel_type"
    ).agg(
        F.count("*").alias("payments"),
        challenged_count.alias("challenged"),
        passed_count.alias("passed"),
        safe_divide(passed_count, challenged_count).alias("pass_rate"),
        F.count_if(F.col("is_fraud") & F.col("is_challenged")).alias(
            "frauds_challenged"
        ),
        F.count_if(F.col("is_fraud") & F.col("has_passed")).alias("frauds_passed"),
    )


def analyst_auth_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Report each analyst's manually authorised payments, confirmed frauds among them, and net loss."""
    inputs = Inputs.of(spark, source)
    labelled_auths = lookup_join(
        inputs.read("manual_auths"),
        aggregate_confirmed_frauds(inputs.read("fraud_claims")),
        ["lifecycle_id"],
    )
    return (
        labelled_auths.groupBy("analyst_id")
        .agg(
            F.count("*").alias("auth_count"),
            F.count_distinct("lifecycle_id").alias("payments"),
            F.count_distinct(F.when(F.col("is_fraud"), F.col("lifecycle_id"))).alias(
                "frauds"
            ),
            sum_money_or_zero("loss_usd").alias("net_loss_usd"),
        )
        .withColumn("fraud_share", safe_divide("frauds", "payments"))
    )
