"""Fraud loss and detection reports. A payment is labelled as fraud if it has a confirmed claim."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright import defaults
from martwright.functions.measures import MONEY, sum_money_or_zero, safe_divide, total
from martwright.functions.predicates import all_not_null
from martwright.functions.times import (
    Period,
    calendar_months_between,
    timestamp_to_month,
    ms_to_month,
)
from martwright.operators.latest import top_per_key
from martwright.plans.events import RECEIVED_AT, payments
from martwright.plans.outcomes import (
    aggregate_confirmed_frauds,
    with_alerts,
    with_fraud,
)
from martwright.plans.rates import with_usd
from martwright.sources.inputs import Inputs, Source

BASIS_POINTS = 10_000


def monthly_fraud_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the fraud rate in basis points of USD payment value per month, entity and payment source."""
    inputs = Inputs.of(spark, source)
    labelled = with_fraud(
        payments(inputs.read("event_store")), inputs.read("fraud_claims")
    )
    return (
        with_usd(labelled, inputs.read("exchange_rates"))
        .groupBy(
            ms_to_month(RECEIVED_AT).alias("create_month"), "entity", "payment_source"
        )
        .agg(
            F.count("*").alias("payments"),
            F.count_if("is_fraud").alias("frauds"),
            F.count_if(F.isnull("amount_usd")).alias("unvalued"),
            sum_money_or_zero("amount_usd").alias("total_usd"),
            sum_money_or_zero(F.when(F.col("is_fraud"), F.col("amount_usd"))).alias(
                "fraud_usd"
            ),
        )
        .withColumn(
            "fraud_bps",
            F.when(
                F.col("total_usd") > 0,
                safe_divide(F.col("fraud_usd") * BASIS_POINTS, "total_usd"),
            ),
        )
    )


def detection_effectiveness(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the alert confusion matrix, detection rate and undetected fraud loss per month and channel."""
    inputs = Inputs.of(spark, source)
    labelled = with_fraud(
        payments(inputs.read("event_store")), inputs.read("fraud_claims")
    )
    is_fraud = F.col("is_fraud")
    is_alerted = F.col("alert_indicator")
    true_positives = F.count_if(is_alerted & is_fraud)
    false_positives = F.count_if(is_alerted & ~is_fraud)
    return (
        with_alerts(labelled, inputs.read("alert_updates"))
        .groupBy(ms_to_month(RECEIVED_AT).alias("create_month"), "channel_type")
        .agg(
            true_positives.alias("true_alerts"),
            false_positives.alias("false_alerts"),
            F.count_if(~is_alerted & is_fraud).alias("missed_frauds"),
            F.count_if(~is_alerted & ~is_fraud).alias("quiet"),
            safe_divide(true_positives, F.count_if(is_fraud)).alias("detection_rate"),
            safe_divide(false_positives, true_positives).alias("false_per_true"),
            sum_money_or_zero(F.when(~is_alerted, F.col("fraud_loss_usd"))).alias(
                "missed_loss_usd"
            ),
        )
    )


def fraud_claim_development(
    spark: SparkSession, source: Source, months: Period = defaults.COMPLETE_MONTHS
) -> DataFrame:
    """Build a loss development triangle of confirmed claims and losses by payment month and months since payment."""
    inputs = Inputs.of(spark, source)
    claims = (
        inputs.read("fraud_claims")
        .where(F.col("fraud_indicator") & Period(end=months.end).holds("reported_at"))
        .groupBy("lifecycle_id", timestamp_to_month("reported_at").alias("claim_month"))
        .agg(F.count("*").alias("claims"), F.sum("loss_usd").alias("loss_usd"))
    )
    period_payments = payments(inputs.read("event_store")).where(
        months.holds_ms(RECEIVED_AT)
    )
    payment_month = ms_to_month(RECEIVED_AT)
    aged_claims = claims.join(period_payments, "lifecycle_id").select(
        payment_month.alias("payment_month"),
        F.greatest(
            calendar_months_between(payment_month, "claim_month"), F.lit(0)
        ).alias("months_after"),
        "claims",
        "loss_usd",
        (
            F.row_number().over(
                Window.partitionBy("lifecycle_id").orderBy("claim_month")
            )
            == 1
        ).alias("is_first"),
    )
    incremental_triangle = (
        aged_claims.unionByName(
            _build_vintage_grid(spark, months), allowMissingColumns=True
        )
        .groupBy("payment_month", "months_after")
        .agg(
            total("claims").alias("new_claims"),
            sum_money_or_zero("loss_usd").alias("new_loss_usd"),
            F.count_if("is_first").alias("new_frauds"),
        )
    )
    cumulative_window = Window.partitionBy("payment_month").orderBy("months_after")
    running_totals = {
        "total_loss_usd": F.sum("new_loss_usd").over(cumulative_window).cast(MONEY),
        "total_frauds": F.sum("new_frauds").over(cumulative_window),
    }
    return incremental_triangle.withColumns(running_totals).drop("new_frauds")


def top_fraud_beneficiaries(
    spark: SparkSession, source: Source, per_month: int = 20
) -> DataFrame:
    """Return each month's top beneficiaries by fraud loss, with fraud and victim counts."""
    inputs = Inputs.of(spark, source)
    losses = (
        payments(inputs.read("event_store"))
        .where(all_not_null("beneficiary_id", RECEIVED_AT))
        .join(aggregate_confirmed_frauds(inputs.read("fraud_claims")), "lifecycle_id")
        .groupBy(ms_to_month(RECEIVED_AT).alias("create_month"), "beneficiary_id")
        .agg(
            F.count("*").alias("frauds"),
            F.count_distinct("customer_id").alias("victims"),
            sum_money_or_zero("fraud_loss_usd").alias("loss_usd"),
        )
    )
    rank_order = [F.desc("loss_usd"), F.desc("frauds"), "beneficiary_id"]
    ranked = top_per_key(
        losses, ["create_month"], rank_order, per_month, rank="loss_rank"
    )
    return ranked.select(
        "create_month", "loss_rank", "beneficiary_id", "frauds", "victims", "loss_usd"
    )


def manual_auth_losses(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate losses and recoveries on manually authorised payments by month, entity, channel and reason."""
    inputs = Inputs.of(spark, source)
    loss = F.col("loss_usd")
    # Pre-aggregate so the join can reuse the partitioning of the ranked payments, even for lifecycles with many rows.
    auths = (
        inputs.read("manual_auths")
        .groupBy(
            "lifecycle_id",
            timestamp_to_month("authorised_at").alias("auth_month"),
            "reason_code",
        )
        .agg(
            F.count("*").alias("auth_count"),
            F.count(loss).alias("loss_cnt"),
            F.sum(loss).alias("net_loss_usd"),
            F.sum(F.when(loss < 0, -loss)).alias("recovered_usd"),
        )
    )
    return (
        auths.join(payments(inputs.read("event_store")), "lifecycle_id", "left")
        .groupBy("auth_month", "entity", "channel_type", "reason_code")
        .agg(
            F.sum("auth_count").alias("auth_count"),
            F.count("lifecycle_id").alias("lifecycle_count"),
            F.sum("loss_cnt").alias("loss_cnt"),
            sum_money_or_zero("net_loss_usd").alias("net_loss_usd"),
            sum_money_or_zero("recovered_usd").alias("recovered_usd"),
        )
    )


def _build_vintage_grid(spark: SparkSession, months: Period) -> DataFrame:
    """Generate every (``payment_month``, ``months_after``) pair up to the last month of the period."""
    last_month = timestamp_to_month(F.lit(months.last_day))
    month_sequence = F.sequence(
        timestamp_to_month(F.lit(months.start)), last_month, F.expr("INTERVAL 1 MONTH")
    )
    month_offsets = F.sequence(
        F.lit(0), calendar_months_between("payment_month", last_month)
    )
    month_spine = spark.range(1, numPartitions=1).select(
        F.explode(month_sequence).alias("payment_month")
    )
    return month_spine.withColumn("months_after", F.explode(month_offsets))
