"""Audits of current and upcoming discrepancies between published metrics and source events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import defaults
from martwright.functions.measures import MONEY, coalesce_zero, safe_divide, total
from martwright.functions.predicates import is_true
from martwright.functions.times import (
    Period,
    timestamp_to_date,
    ms_to_date,
    timestamp_to_month,
)
from martwright.plans.control import DAILY_KPI, filter_by_report
from martwright.plans.events import (
    INITIATION,
    RECEIVED_AT,
    VERSION_ORDER,
    has_outcome,
    filter_initiations,
    payments,
)
from martwright.plans.steps import RunContext
from martwright.sources.inputs import Inputs, Source


def mart_double_count_audit(
    spark: SparkSession, source: Source, report: str = DAILY_KPI
) -> DataFrame:
    """Find duplicate payments in the report, with the likely cause and the overstated USD amount."""
    last_amount = F.max(F.struct("create_timestamp", "transaction_amount_usd"))[
        "transaction_amount_usd"
    ]
    first_created = F.min("create_timestamp")
    last_created = F.max("create_timestamp")
    return (
        _read_reported_payments(Inputs.of(spark, source), report)
        .groupBy("lifecycle_id")
        .agg(
            F.count("*").alias("mart_rows"),
            first_created.alias("first_created"),
            last_created.alias("last_created"),
            F.when(first_created != last_created, "reported_again")
            .otherwise("fanned_out")
            .alias("cause"),
            (total("transaction_amount_usd") - coalesce_zero(last_amount))
            .cast(MONEY)
            .alias("excess_usd"),
        )
        .where("mart_rows > 1")
    )


def mart_source_reconciliation(
    spark: SparkSession,
    source: Source,
    report: str = DAILY_KPI,
    watermark: date = defaults.WATERMARK,
) -> DataFrame:
    """Reconcile the stored report with source events up to its watermark and classify each mismatched payment."""
    inputs = Inputs.of(spark, source)
    expected_df = payments(
        RunContext.of_window(inputs, Period(end=watermark)).events([INITIATION])
    ).select(
        "lifecycle_id",
        "event_id",
        ms_to_date(RECEIVED_AT).alias("source_date"),
        F.lower("outcome_decision").alias("source_outcome"),
    )
    mart_df = (
        _read_reported_payments(inputs, report)
        .groupBy("lifecycle_id")
        .agg(
            F.count("*").alias("mart_rows"),
            F.max(timestamp_to_date("create_timestamp")).alias("mart_date"),
            F.max(F.lower("outcome_decision")).alias("mart_outcome"),
        )
    )
    finding = (
        F.when(F.isnull("mart_rows"), "missing_in_mart")
        .when(F.isnull("event_id"), "missing_in_source")
        .when(F.col("mart_rows") > 1, "repeated_in_mart")
        .when(~is_true(F.col("mart_date") == F.col("source_date")), "day_differs")
        .when(
            ~F.col("mart_outcome").eqNullSafe(F.col("source_outcome")),
            "outcome_differs",
        )
    )
    return (
        expected_df.join(mart_df, "lifecycle_id", "full")
        .select(
            "lifecycle_id",
            finding.alias("finding"),
            "source_date",
            coalesce_zero("mart_rows").alias("mart_rows"),
        )
        .where("finding IS NOT NULL")
    )


def kpi_restatement(
    spark: SparkSession,
    source: Source,
    published: date = defaults.MONTH_AGO,
    today: date = defaults.TODAY,
) -> DataFrame:
    """Find the days and entities whose counts changed between the publication date and a later as-of date."""
    as_of_periods = {"before": Period(end=published), "after": Period(end=today)}
    metric_conditions = {
        "payments": F.lit(True),
        "declined": has_outcome("decline"),
        "frauds": F.col("is_fraud"),
    }
    return (
        _get_point_in_time_payments(Inputs.of(spark, source), as_of_periods)
        .where(as_of_periods["before"].holds_ms(RECEIVED_AT))
        .groupBy(ms_to_date(RECEIVED_AT).alias("create_date"), "entity")
        .agg(
            *(
                F.count_if(condition & (F.col("state") == state)).alias(
                    f"{name}_{state}"
                )
                for name, condition in metric_conditions.items()
                for state in as_of_periods
            )
        )
        .where(
            " OR ".join(f"{name}_before != {name}_after" for name in metric_conditions)
        )
    )


def mart_column_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each mart column's null or empty rate per report and month, to show when a loader stopped filling it."""
    mart_df = Inputs.of(spark, source).read("rule_mart")
    is_populated = {
        name: (
            is_true(F.col(name) != "")
            if data_type == "string"
            else F.col(name).isNotNull()
        )
        for name, data_type in mart_df.drop("report_name", "create_timestamp").dtypes
    }
    counts_df = mart_df.groupBy(
        "report_name", timestamp_to_month("create_timestamp").alias("create_month")
    ).agg(
        F.count("*").alias("mart_rows"),
        *(F.count_if(~check).alias(name) for name, check in is_populated.items()),
    )
    group_cols = ["report_name", "create_month"]
    share = safe_divide("missing_rows", "mart_rows")
    unpivoted_df = counts_df.unpivot(
        [*group_cols, "mart_rows"], list(is_populated), "column_name", "missing_rows"
    )
    return unpivoted_df.select(
        *group_cols,
        "column_name",
        "mart_rows",
        "missing_rows",
        share.alias("missing_share"),
    )


def _read_reported_payments(inputs: Inputs, report: str) -> DataFrame:
    return filter_by_report(inputs.read("rule_mart"), report).where(
        "lifecycle_id IS NOT NULL"
    )


def _get_point_in_time_payments(
    inputs: Inputs, as_of_periods: dict[str, Period]
) -> DataFrame:
    """Return one row per payment and ``state``, based on the rows ingested in that state's period, in a single scan."""
    version = F.struct(*VERSION_ORDER, RECEIVED_AT, "entity", "outcome_decision")
    latest_aggs = (
        F.max(F.when(period.holds("ingest_ts"), version)).alias(state)
        for state, period in as_of_periods.items()
    )
    latest_df = (
        filter_initiations(inputs.read("event_store"))
        .groupBy("lifecycle_id")
        .agg(*latest_aggs)
    )
    confirmed_claims_df = inputs.read("fraud_claims").where("fraud_indicator")
    confirmations_df = confirmed_claims_df.groupBy("lifecycle_id").agg(
        F.min("ingest_ts").alias("confirmed_at")
    )

    def build_snapshot(state: str) -> Column:
        is_fraud = as_of_periods[state].holds("confirmed_at")
        return (
            F.col(state)
            .withField("state", F.lit(state))
            .withField("is_fraud", is_fraud)
        )

    return latest_df.join(confirmations_df, "lifecycle_id", "left").select(
        F.inline(F.array(*map(build_snapshot, as_of_periods)))
    )
