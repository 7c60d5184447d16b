"""Customer profile history, derived from the master data change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.predicates import all_not_null
from martwright.functions.times import timestamp_to_micros, ms_to_micros
from martwright.operators.as_of import as_of_join
from martwright.operators.latest import latest_per_key
from martwright.operators.running import Last, with_running_aggregates
from martwright.plans.events import RECEIVED_AT

ATTRIBUTES = ("customer_type", "portfolio", "country_code")


def with_profile(
    payments: DataFrame,
    changes: DataFrame,
    corrected: Sequence[str] = ("customer_type", "country_code"),
) -> DataFrame:
    """Correct the payer's attributes using the profile as of the payment's received time.

    Adds the profile's ``change_id`` and ``final_portfolio``, and overwrites the columns listed in ``corrected``.
    Falls back to the payment's own value if the profile attribute is null or the profile is deleted or missing.
    """
    joined = as_of_join(
        payments,
        changes.drop("ingest_ts"),
        on=["customer_id"],
        row_order=(ms_to_micros(RECEIVED_AT), F.col("lifecycle_id")),
        version_order=(timestamp_to_micros("valid_from"), F.col("change_id")),
        into="profile",
    )
    with_active_profile = joined.withColumn(
        "profile", F.when(~F.col("profile.is_deleted"), F.col("profile"))
    )
    columns = {
        "change_id": F.col("profile.change_id"),
        "final_portfolio": F.coalesce("profile.portfolio", "portfolio"),
        **{name: F.coalesce(f"profile.{name}", name) for name in corrected},
    }
    return with_active_profile.withColumns(columns).drop("profile")


def build_validity_periods(changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per period in which a customer existed with unchanged attributes."""
    valid_changes = changes.where(all_not_null("customer_id", "valid_from"))
    states = latest_per_key(
        valid_changes, ["customer_id", "valid_from"], ["change_id"]
    ).select(
        "customer_id",
        "valid_from",
        F.when(~F.col("is_deleted"), F.struct(*ATTRIBUTES)).alias("state"),
    )
    valid_from_micros = timestamp_to_micros("valid_from")
    # A deleted state is null, so wrap it in a struct to prevent Last from skipping it.
    with_previous = with_running_aggregates(
        states, ["customer_id"], [valid_from_micros], previous=Last(F.struct("state"))
    )
    period_starts = with_previous.where("NOT state <=> previous.state").drop("previous")
    periods = with_running_aggregates(
        period_starts,
        ["customer_id"],
        [-valid_from_micros],
        valid_to=Last(F.col("valid_from")),
    )
    return periods.where("state IS NOT NULL").selectExpr(
        "customer_id",
        "valid_from",
        "valid_to",
        "state.*",
        "valid_to IS NULL AS is_current",
    )
