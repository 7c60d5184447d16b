"""Account takeover detection: payments preceded by a login from a new device and a newly added beneficiary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.predicates import all_not_null
from martwright.functions.times import MAX_MS, MS_PER_DAY, ms_to_timestamp
from martwright.operators.as_of import as_of_join
from martwright.operators.joins import lookup_join, semi_join
from martwright.operators.running import Last, Sum, with_running_aggregates
from martwright.plans.beneficiaries import PAIR_KEYS
from martwright.plans.events import (
    BENEFICIARY_ADDED,
    LOGIN,
    RECEIVED_AT,
    has_outcome,
    has_type,
    payments,
)
from martwright.plans.outcomes import with_fraud
from martwright.sources.inputs import Inputs, Source
from martwright.sources.scratch import materialise

DEVICE_KEYS = ("customer_id", "device_id")


def takeover_sequences(
    spark: SparkSession, source: Source, within_ms: int = MS_PER_DAY
) -> DataFrame:
    """Find payments made within ``within_ms`` after a device's first use, a login on it and adding the beneficiary.

    Each row includes the customer's failed login count in that window and a confirmed fraud flag.
    """
    inputs = Inputs.of(spark, source)
    events_df = inputs.read("event_store").withColumn(
        "time", F.expr(f"if({RECEIVED_AT} > {MAX_MS}, NULL, {RECEIVED_AT})")
    )
    first_use_df = events_df.groupBy(*DEVICE_KEYS).agg(F.min("time").alias("first_use"))
    payments_df = (
        payments(events_df)
        .select("lifecycle_id", *DEVICE_KEYS, "beneficiary_id", "time")
        .dropna()
    )
    new_device_payments_df = lookup_join(
        payments_df, first_use_df, DEVICE_KEYS, "inner"
    ).where(f"time <= first_use + {within_ms}")
    candidates_df = materialise(new_device_payments_df).rows

    steps_df = events_df.where(
        has_type(LOGIN, BENEFICIARY_ADDED) & all_not_null("time")
    )
    columns = (
        "event_id",
        "event_type",
        "outcome_decision",
        *DEVICE_KEYS,
        "beneficiary_id",
        "time",
    )
    steps_df = materialise(
        semi_join(steps_df.select(*columns), candidates_df, ["customer_id"])
    ).rows
    with_login_df = _join_preceding_step(
        candidates_df,
        steps_df.where(has_type(LOGIN) & has_outcome("pass")),
        DEVICE_KEYS,
        "login_at",
        within_ms,
    )
    matched_df = _join_preceding_step(
        with_login_df,
        steps_df.where(has_type(BENEFICIARY_ADDED)),
        PAIR_KEYS,
        "added_at",
        within_ms,
    )
    with_failures_df = _add_failed_login_count(
        matched_df, steps_df.where(has_type(LOGIN) & has_outcome("fail")), within_ms
    )
    return with_fraud(with_failures_df, inputs.read("fraud_claims")).select(
        *("lifecycle_id", *DEVICE_KEYS, "beneficiary_id"),
        ms_to_timestamp("time").alias("paid_at"),
        *("login_at", "added_at", "failed_logins", "is_fraud"),
    )


def _join_preceding_step(
    payments_df: DataFrame,
    steps_df: DataFrame,
    join_keys: tuple[str, ...],
    output_col: str,
    within_ms: int,
) -> DataFrame:
    """Add the time of each payment's latest preceding step, dropping payments with no match within ``within_ms``."""
    time = F.col("time")
    distinct_steps_df = steps_df.select(*join_keys, time).distinct()
    joined_df = as_of_join(
        payments_df,
        distinct_steps_df,
        join_keys,
        (time, F.col("lifecycle_id")),
        (time, F.lit(0)),
        into=output_col,
    )
    return joined_df.where(time <= F.col(output_col)["time"] + within_ms).withColumn(
        output_col, ms_to_timestamp(f"{output_col}.time")
    )


def _add_failed_login_count(
    payments_df: DataFrame, failed_logins_df: DataFrame, within_ms: int
) -> DataFrame:
    """Add a rolling failed login count, computed as a running sum of +1 on receipt and -1 on expiry.

    If an event is redelivered within the window, its +1 is deferred until the previous delivery expires,
    which avoids double counting.
    """
    event_keys = ["customer_id", "event_id"]
    deliveries_df = with_running_aggregates(
        failed_logins_df.select(*event_keys, "time").distinct(),
        event_keys,
        ["time"],
        earlier=Last(F.col("time")),
    )
    ttl_ms = within_ms + 1
    deltas_df = deliveries_df.selectExpr(
        *event_keys,
        f"stack(2, greatest(time, earlier + {ttl_ms}), 1, time + {ttl_ms}, -1) AS (time, change)",
    )
    timeline_df = payments_df.unionByName(deltas_df, allowMissingColumns=True)
    is_payment = F.isnull("change")
    order_by = ["time", is_payment, "change", F.coalesce("lifecycle_id", "event_id")]
    return with_running_aggregates(
        timeline_df, ["customer_id"], order_by, failed_logins=Sum(F.col("change"))
    ).where(is_payment)
