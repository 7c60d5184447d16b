"""Coarse categorical payment features, using only data available when the payment is received."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.times import MS_PER_DAY, MS_PER_HOUR, floor_div
from martwright.operators.joins import lookup_join
from martwright.plans.events import BENEFICIARY_ADDED, RECEIVED_AT, has_type, payments

RAW_FEATURES = ("channel_type", "payment_class", "payment_source", "transaction_type")
DERIVED_FEATURES = (
    "amount_size",
    "time_of_day",
    "payee_known_for",
    "payee_added_ago",
    "device_known_for",
)
PAYMENT_FEATURES = (*RAW_FEATURES, *DERIVED_FEATURES)


def build_payment_features(events_df: DataFrame) -> DataFrame:
    """Return payments with ``PAYMENT_FEATURES`` as strings. No feature uses the screening score, rules or decision."""
    payee_keys = ["customer_id", "beneficiary_id"]
    device_keys = ["customer_id", "device_id"]
    received_at = F.col(RECEIVED_AT)
    payees_df = events_df.groupBy(payee_keys).agg(
        F.min(received_at).alias("payee_seen"),
        F.min(F.when(has_type(BENEFICIARY_ADDED), received_at)).alias("payee_added"),
    )
    devices_df = events_df.groupBy(device_keys).agg(
        F.min(received_at).alias("device_seen")
    )
    derived_features = {
        "amount_size": F.floor(2 * F.log10("amount")),
        "time_of_day": floor_div(
            F.pmod(received_at, F.lit(MS_PER_DAY)), 3 * MS_PER_HOUR
        ),
        "payee_known_for": _age_bucket("payee_seen"),
        "payee_added_ago": _age_bucket("payee_added"),
        "device_known_for": _age_bucket("device_seen"),
    }
    enriched_df = lookup_join(
        lookup_join(payments(events_df), payees_df, payee_keys), devices_df, device_keys
    )
    return enriched_df.withColumns(
        {name: derived_features[name].cast("string") for name in DERIVED_FEATURES}
    )


def _age_bucket(first_seen_col: str) -> Column:
    """Return the log10 bucket of milliseconds since ``first_seen_col``, or null if that is after the payment."""
    age_ms = F.col(RECEIVED_AT).cast("double") - F.col(first_seen_col)
    return F.when(age_ms >= 0, F.floor(F.log10(age_ms + 1)))
