"""Payment-level reports with the mart's derived columns, and daily screening KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.measures import safe_divide
from martwright.functions.predicates import all_not_null, is_true
from martwright.functions.times import ms_to_date, ms_to_month
from martwright.operators.joins import lookup_join
from martwright.operators.latest import top_per_key
from martwright.operators.running import Last, Sum, with_running_aggregates
from martwright.plans.events import (
    BENEFICIARY_ADDED,
    DECISIONS,
    RECEIVED_AT,
    has_outcome,
    has_type,
    has_valid_score,
    payments,
)
from martwright.plans.profiles import with_profile
from martwright.plans.rates import with_usd
from martwright.sources.inputs import Inputs, Source


def payments_in_usd(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each payment to USD at the exchange rate in effect on its received date."""
    inputs = Inputs.of(spark, source)
    return with_usd(
        payments(inputs.read("event_store")), inputs.read("exchange_rates")
    ).select(
        "lifecycle_id",
        ms_to_date(RECEIVED_AT).alias("received_date"),
        "sender_transaction_currency",
        "amount",
        "rate_date",
        "usd_rate",
        "amount_usd",
    )


def payment_profile_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Look up each payment's portfolio, customer type and country in the customer profile as of the payment time."""
    inputs = Inputs.of(spark, source)
    payments_df = payments(inputs.read("event_store")).select(
        "lifecycle_id",
        "customer_id",
        RECEIVED_AT,
        "portfolio",
        "customer_type",
        "country_code",
    )
    return with_profile(payments_df, inputs.read("customer_profiles")).select(
        "lifecycle_id", "change_id", "final_portfolio", "customer_type", "country_code"
    )


def new_beneficiary_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Flag a customer's first payment to a beneficiary, with the prior payment count and time since it was added.

    All three columns are null if the payment has no customer, beneficiary or received time.
    """
    events = Inputs.of(spark, source).read("event_store")
    keys = ["customer_id", "beneficiary_id"]
    additions = (
        events.where(has_type(BENEFICIARY_ADDED)).select(*keys, RECEIVED_AT).distinct()
    )
    timeline = (
        payments(events)
        .select(*keys, RECEIVED_AT, "lifecycle_id")
        .unionByName(additions, allowMissingColumns=True)
    )
    # Beneficiary additions have a null lifecycle_id here, so they sort before payments in the same millisecond.
    is_payment = F.col("lifecycle_id").isNotNull()
    has_required_fields = all_not_null(*keys, RECEIVED_AT)
    history = with_running_aggregates(
        timeline,
        keys,
        [RECEIVED_AT, "lifecycle_id"],
        prior=Sum((is_payment & has_required_fields).cast("bigint")),
        added_at=Last(F.when(~is_payment, F.col(RECEIVED_AT))),
    )
    features = {
        "new_beneficiary_flag": F.when(F.col("prior") == 0, "Y").otherwise("N"),
        "prior_payments": F.col("prior"),
        "ms_since_added": F.col(RECEIVED_AT) - F.col("added_at"),
    }
    return history.where(is_payment).select(
        "lifecycle_id",
        *(
            F.when(has_required_fields, feature).alias(name)
            for name, feature in features.items()
        ),
    )


def daily_decision_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Compute payment, customer and decision counts and the review-or-decline rate per day, entity and channel."""
    return (
        payments(Inputs.of(spark, source).read("event_store"))
        .groupBy(ms_to_date(RECEIVED_AT).alias("create_date"), "entity", "channel_type")
        .agg(
            F.count("*").alias("payments"),
            F.count_distinct("customer_id").alias("customers"),
            *(
                F.count_if(has_outcome(decision)).alias(name)
                for name, decision in DECISIONS.items()
            ),
            F.count_if(~is_true(has_outcome(*DECISIONS.values()))).alias("undecided"),
            safe_divide(
                F.count_if(has_outcome("review", "decline")), F.count("*")
            ).alias("intervention_rate"),
            F.avg(F.when(has_valid_score(), F.col("risk_score"))).alias("mean_score"),
        )
    )


def approved_payment_sample(
    spark: SparkSession, source: Source, per_stratum: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a random sample of approved payments, stratified by month and channel, with weights for estimating totals.

    Payments are ordered by a seeded hash of ``lifecycle_id``, so the sample is deterministic for a given seed.
    """
    stratum_keys = ["create_month", "channel_type"]
    approved = (
        payments(Inputs.of(spark, source).read("event_store"))
        .where(has_outcome("approve"))
        .select(
            "lifecycle_id",
            ms_to_month(RECEIVED_AT).alias("create_month"),
            "channel_type",
        )
    )
    stratum_sizes = approved.groupBy(stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    sample_hash = F.xxhash64(F.lit(seed), "lifecycle_id")
    sampled = top_per_key(
        approved, stratum_keys, [sample_hash, "lifecycle_id"], per_stratum
    ).drop("rank")
    weight = safe_divide("stratum_size", F.least("stratum_size", F.lit(per_stratum)))
    return lookup_join(
        sampled, stratum_sizes, stratum_keys, nulls_match=True
    ).withColumn("weight", weight)
