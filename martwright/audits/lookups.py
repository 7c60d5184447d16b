"""Audits of the daily job's joins for fan-out and unmatched keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import defaults
from martwright.functions.predicates import is_true
from martwright.functions.times import Period, ms_to_date
from martwright.operators.joins import lookup_join
from martwright.operators.series import fill_missing_days
from martwright.plans.events import INITIATION, RECEIVED_AT, has_type, payments
from martwright.plans.rates import build_rate_calendar
from martwright.sources.inputs import Inputs, Source

STALE_AFTER_DAYS = 4

# Record ID column and loss expression for each auxiliary table.
AUXILIARY_TABLE_COLUMNS = {
    "manual_auths": ("auth_id", "loss_usd"),
    "alert_updates": ("update_id", "NULL"),
    "fraud_claims": ("claim_id", "loss_usd"),
}


def lookup_fanout_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find offices with zero or multiple sub-channel lookup matches and count the extra mart rows from fan-out."""
    inputs = Inputs.of(spark, source)
    offices_df = (
        payments(inputs.read("event_store"))
        .groupBy("office_id")
        .agg(F.count("*").alias("payments"))
    )
    lookup_counts_df = (
        inputs.read("office_channels")
        .groupBy(F.col("lookup_key").alias("office_id"))
        .agg(
            F.count("*").alias("lookup_rows"),
            F.count_distinct("channel").alias("channels"),
        )
    )
    joined_df = offices_df.join(lookup_counts_df, "office_id", "left").fillna(
        0, ["lookup_rows", "channels"]
    )
    lookup_rows = F.col("lookup_rows")
    finding = (
        F.when(lookup_rows == 0, "unmatched")
        .when(F.col("channels") > 1, "conflicting")
        .otherwise("repeated")
    )
    return joined_df.where(lookup_rows != 1).select(
        "office_id",
        finding.alias("finding"),
        "payments",
        "lookup_rows",
        "channels",
        F.expr("payments * greatest(lookup_rows - 1, 0) AS extra_rows"),
    )


def orphan_side_records(spark: SparkSession, source: Source) -> DataFrame:
    """Find losses, alert updates and claims that cannot reach the mart because they have no matching initiation."""
    inputs = Inputs.of(spark, source)
    auxiliary_dfs = (
        inputs.read(table).selectExpr(
            f"'{table}' AS source_table",
            f"{record_id} AS record_id",
            "lifecycle_id",
            f"{loss} AS loss_usd",
        )
        for table, (record_id, loss) in AUXILIARY_TABLE_COLUMNS.items()
    )
    records_df = reduce(DataFrame.unionByName, auxiliary_dfs)
    uninitiated_df = _find_uninitiated_lifecycles(
        records_df, inputs.read("event_store")
    )
    orphans_df = lookup_join(
        records_df, uninitiated_df, ["lifecycle_id"], "inner", nulls_match=True
    )
    finding = (
        F.when(F.isnull("lifecycle_id"), "no_key")
        .when(F.isnull("is_initiated"), "unknown_lifecycle")
        .otherwise("no_initiation")
    )
    return orphans_df.select(
        "source_table",
        "record_id",
        "lifecycle_id",
        finding.alias("finding"),
        "loss_usd",
    ).distinct()


def exchange_rate_coverage(
    spark: SparkSession, source: Source, days: Period = defaults.FEED_DAYS
) -> DataFrame:
    """Report the effective rate, its status (ok, stale or missing) and the initiation count per currency and day."""
    inputs = Inputs.of(spark, source)
    rates_df = inputs.read("exchange_rates")
    initiations_df = inputs.read("event_store").where(has_type(INITIATION))
    in_period = days.holds_ms(RECEIVED_AT)
    currency_usage_df = initiations_df.select(
        F.col("sender_transaction_currency").alias("currency"),
        F.when(in_period, ms_to_date(RECEIVED_AT)).alias("day"),
        F.when(in_period, F.col("event_id")).alias("event_id"),
    )
    # Currencies that appear only in the rates table or outside the period get a count of 0 on the first day.
    daily_counts_df = (
        currency_usage_df.unionByName(
            rates_df.select("currency"), allowMissingColumns=True
        )
        .where("currency IS NOT NULL")
        .groupBy(
            "currency", F.coalesce("day", F.lit(days.start)).alias("calendar_date")
        )
        .agg(F.count_distinct("event_id").alias("initiations"))
    )
    calendar_df = fill_missing_days(
        daily_counts_df, ["currency"], "calendar_date", days
    )
    age = F.datediff("calendar_date", "rate_date")
    status = (
        F.when(age.isNull(), "missing")
        .when(age > STALE_AFTER_DAYS, "stale")
        .otherwise("ok")
    )
    return calendar_df.join(
        build_rate_calendar(rates_df, F.lit(days.last_day)),
        ["currency", "calendar_date"],
        "left",
    ).select(
        "currency",
        "calendar_date",
        "usd_rate",
        age.alias("rate_age_days"),
        status.alias("rate_status"),
        "initiations",
    )


def _find_uninitiated_lifecycles(
    records_df: DataFrame, events_df: DataFrame
) -> DataFrame:
    """Return lifecycles in ``records_df`` with no initiation. ``is_initiated`` is null for those with no events."""
    keyed_events_df = events_df.where("lifecycle_id IS NOT NULL")
    flags_df = keyed_events_df.select(
        "lifecycle_id", is_true(has_type(INITIATION)).alias("is_initiated")
    ).unionByName(
        records_df.selectExpr("lifecycle_id", "true AS has_record"),
        allowMissingColumns=True,
    )
    flag_aggs = (F.bool_or(flag).alias(flag) for flag in ("is_initiated", "has_record"))
    return (
        flags_df.groupBy("lifecycle_id")
        .agg(*flag_aggs)
        .where("has_record AND is_initiated IS NOT TRUE")
    )
