"""Payment velocity metrics and detection of pass-through accounts and duplicate payments."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.measures import MONEY
from martwright.functions.predicates import all_not_null, is_true
from martwright.functions.times import MS_PER_DAY, MS_PER_HOUR
from martwright.operators.followers import find_shortest_waits
from martwright.operators.joins import semi_join
from martwright.operators.running import Last, with_running_aggregates
from martwright.operators.trailing import with_trailing_sums
from martwright.plans.events import RECEIVED_AT, has_outcome, payments
from martwright.sources.inputs import Inputs, Source
from martwright.sources.scratch import materialise

CURRENCY_COLUMN = "sender_transaction_currency"


def customer_velocity(spark: SparkSession, source: Source) -> DataFrame:
    """For each payment, return the customer's rolling 1h and 24h payment counts and 24h total in the same currency."""
    payments_df = (
        payments(Inputs.of(spark, source).read("event_store"))
        .where(all_not_null("customer_id", RECEIVED_AT))
        .select("lifecycle_id", "customer_id", RECEIVED_AT, CURRENCY_COLUMN, "amount")
    )
    amount_specs = {"amount_24h": (F.col("amount"), MS_PER_DAY)}
    amounts_df = with_trailing_sums(
        payments_df,
        ["customer_id", CURRENCY_COLUMN],
        RECEIVED_AT,
        "lifecycle_id",
        amount_specs,
    ).drop(CURRENCY_COLUMN, "amount")
    count_specs = {
        "payments_1h": (F.lit(1), MS_PER_HOUR),
        "payments_24h": (F.lit(1), MS_PER_DAY),
    }
    return with_trailing_sums(
        amounts_df,
        ["customer_id"],
        RECEIVED_AT,
        "lifecycle_id",
        count_specs,
        previous_time="previous",
    ).select(
        "lifecycle_id",
        "customer_id",
        *count_specs,
        F.col("amount_24h").cast(MONEY),
        (F.col(RECEIVED_AT) - F.col("previous")).alias("ms_since_previous"),
    )


def pass_through_accounts(
    spark: SparkSession,
    source: Source,
    within_ms: int = MS_PER_DAY,
    min_share: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Find possible mule accounts, which forward most of an inbound payment in its currency within ``within_ms``."""
    transfers_df = materialise(
        payments(Inputs.of(spark, source).read("event_store"))
        .where(
            F.expr("amount > 0 AND customer_id != beneficiary_id")
            & all_not_null(RECEIVED_AT)
        )
        .selectExpr(
            "lifecycle_id AS id",
            "customer_id AS payer",
            "beneficiary_id AS payee",
            f"{CURRENCY_COLUMN} AS currency",
            f"{RECEIVED_AT} AS time",
            "CAST(amount * 100 AS bigint) AS amount",
        )
    ).rows
    outbound_df = transfers_df.withColumnRenamed("payer", "account_id")
    # Most payees are not customers and have no outbound payments, so filter them out before matching payments.
    inbound_df = semi_join(
        transfers_df.withColumnRenamed("payee", "account_id"),
        outbound_df,
        ["account_id"],
    )
    pass_through_df = (
        find_shortest_waits(
            inbound_df, outbound_df, ["account_id", "currency"], within_ms, min_share
        )
        .groupBy("account_id")
        .agg(
            F.count("*").alias("passed_on"),
            F.count_distinct("payer").alias("payers"),
            F.min("wait").alias("fastest_ms"),
        )
    )
    return (
        inbound_df.groupBy("account_id")
        .agg(F.count("*").alias("inbound_payments"))
        .join(pass_through_df, "account_id")
    )


def duplicate_payments(
    spark: SparkSession, source: Source, within_ms: int = MS_PER_DAY
) -> DataFrame:
    """Find payments that repeat another's parties, currency and amount within ``within_ms``, e.g. from a re-sent file.

    Declined payments are excluded because a retry after a decline results in only one payment.
    """
    match_keys = ["customer_id", "beneficiary_id", CURRENCY_COLUMN, "amount"]
    accepted_df = (
        payments(Inputs.of(spark, source).read("event_store"))
        .where(
            all_not_null(*match_keys, RECEIVED_AT) & ~is_true(has_outcome("decline"))
        )
        .select("lifecycle_id", *match_keys, RECEIVED_AT)
    )
    order_by = [RECEIVED_AT, "lifecycle_id"]
    with_previous_df = with_running_aggregates(
        accepted_df, match_keys, order_by, earlier=Last(F.struct(*order_by))
    )
    gap_ms = F.col(RECEIVED_AT) - F.col("earlier")[RECEIVED_AT]
    previous_id = F.col("earlier.lifecycle_id").alias("earlier_lifecycle_id")
    return with_previous_df.where(gap_ms <= within_ms).select(
        "lifecycle_id", *match_keys, previous_id, gap_ms.alias("ms_since_earlier")
    )
