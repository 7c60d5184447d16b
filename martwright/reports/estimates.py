"""Approximate metrics from fixed-size sketches, which merge across partitions without shuffling the raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright import defaults
from martwright.functions.predicates import all_not_null
from martwright.functions.times import Period, ms_to_date, timestamp_to_month
from martwright.operators.joins import lookup_join
from martwright.plans.control import DAILY_KPI, filter_by_report
from martwright.plans.events import INITIATION, RECEIVED_AT, has_type
from martwright.sources.inputs import Inputs, Source

# 2**14 registers give a standard error below 1%.
SKETCH_BITS = 14
TRAILING_DAYS = 30

QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}
QUANTILE_ACCURACY = 5000
# Dollar amounts below this limit keep cent precision as doubles.
EXACT_DOUBLE_LIMIT = 10**13


def approx_active_customers(
    spark: SparkSession, source: Source, days: Period = defaults.FEED_DAYS
) -> DataFrame:
    """Estimate each entity's distinct paying customers per day and over the trailing 30 days.

    The events are scanned once to build daily HyperLogLog sketches. Only the sketches are replicated across the
    30 trailing windows.
    """
    initiations = (
        Inputs.of(spark, source).read("event_store").where(has_type(INITIATION))
    )
    daily_sketches = (
        initiations.where(
            all_not_null("entity", "customer_id") & days.holds_ms(RECEIVED_AT)
        )
        .groupBy("entity", ms_to_date(RECEIVED_AT).alias("day"))
        .agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))
    )
    same_day_estimate = F.when(
        F.col("day") == F.col("create_date"), F.hll_sketch_estimate("customers")
    )
    return (
        daily_sketches.withColumn(
            "create_date",
            F.explode(F.sequence("day", F.date_add("day", TRAILING_DAYS - 1))),
        )
        .groupBy("entity", "create_date")
        .agg(
            F.max(same_day_estimate).alias("customers_1d"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                f"customers_{TRAILING_DAYS}d"
            ),
        )
        .where("customers_1d IS NOT NULL")
    )


def approx_amount_quantiles(
    spark: SparkSession, source: Source, report: str = DAILY_KPI
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile payment amounts per month and sub-channel."""
    group_keys = ["create_month", "channel_subtype"]
    amounts = (
        filter_by_report(Inputs.of(spark, source).read("rule_mart"), report)
        .where("count_of_payments = 1 AND transaction_amount_usd IS NOT NULL")
        .withColumns(
            {
                "create_month": timestamp_to_month("create_timestamp"),
                "amount": F.col("transaction_amount_usd"),
            }
        )
        .select(*group_keys, "amount")
    )
    amount = F.col("amount")
    approx_quantiles = F.percentile_approx(
        amount, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    estimates = amounts.groupBy(group_keys).agg(
        F.count("*").alias("payments"),
        *(approx_quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )
    # The sketch uses doubles, so very large estimates lose precision. Join back to recover the exact source amount.
    large_amounts = amounts.where(
        (amount >= EXACT_DOUBLE_LIMIT) | (amount <= -EXACT_DOUBLE_LIMIT)
    )
    exact_amounts = {
        name: F.min(F.when(amount.cast("double") == F.col(name).cast("double"), amount))
        for name in QUANTILES
    }
    return (
        lookup_join(estimates, large_amounts, group_keys, nulls_match=True)
        .groupBy(*group_keys, "payments")
        .agg(
            *(
                F.coalesce(exact_amount, F.min(name)).alias(name)
                for name, exact_amount in exact_amounts.items()
            )
        )
    )


def approx_heavy_beneficiaries(
    spark: SparkSession, source: Source, min_share: float = 0.003
) -> DataFrame:
    """Find beneficiaries that receive at least ``min_share`` of all initiations, as candidates for an allowlist.

    A frequent-items sketch returns at most ``2 / min_share`` candidates, with no false negatives. A second scan
    counts only those, so the long tail of beneficiaries is never shuffled and the unpartitioned window stays small.
    """
    initiations = (
        Inputs.of(spark, source).read("event_store").where(has_type(INITIATION))
    )
    beneficiaries = initiations.select("beneficiary_id").dropna()
    candidates = beneficiaries.freqItems(["beneficiary_id"], min_share / 2).first()[0]
    beneficiary_id = F.col("beneficiary_id")
    is_candidate = F.expr(
        f"beneficiary_id IN ({', '.join(map(str, candidates)) or 'NULL'})"
    )
    return (
        beneficiaries.groupBy(
            F.when(is_candidate, beneficiary_id).alias("beneficiary_id")
        )
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", F.sum("estimated_rows").over(Window.partitionBy()))
        .where(
            beneficiary_id.isNotNull()
            & (F.col("estimated_rows") >= F.col("total_rows") * min_share)
        )
    )
