"""Preview the output of each stage of the daily job, for debugging incorrect figures. Nothing is written."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import defaults
from martwright.functions.measures import sum_money_or_zero
from martwright.functions.times import Period, timestamp_to_date
from martwright.jobs.definitions import CORE_COLUMNS, DAILY_REPORT, PAYMENT_DIMENSIONS
from martwright.operators.replace import replace_report_period
from martwright.plans.control import filter_by_report
from martwright.plans.events import RECEIVED_AT, VERSION_ORDER, get_latest_versions
from martwright.plans.steps import (
    ALL_CHANNELS_LOOKUP,
    RollUp,
    RunContext,
    add_losses,
    add_usd_amount,
)
from martwright.sources.inputs import Inputs, Source

EVENT_COLUMNS = (
    "lifecycle_id",
    "event_type",
    *VERSION_ORDER,
    RECEIVED_AT,
    "office_id",
    "outcome_decision",
    "amount",
)
MEASURES = (
    "count_of_payments",
    "transaction_amount_usd",
    "mnly_auth_loss_amt",
    "mnly_auth_loss_cnt",
)
# The daily report with only the steps that affect a measure or the row count.
METRICS_ONLY_REPORT = replace(
    DAILY_REPORT, steps=(add_losses, add_usd_amount, ALL_CHANNELS_LOOKUP)
)


def window_events(
    spark: SparkSession, source: Source, clock: datetime = defaults.RUN_TIMESTAMP
) -> DataFrame:
    """Return the initiations that the next run extracts: those ingested and received within the run log's window."""
    return (
        _build_next_run(spark, source, clock)
        .events(DAILY_REPORT.event_types)
        .select(*EVENT_COLUMNS)
    )


def window_latest_events(
    spark: SparkSession, source: Source, clock: datetime = defaults.RUN_TIMESTAMP
) -> DataFrame:
    """Return the latest version of each payment in the next run."""
    return get_latest_versions(window_events(spark, source, clock))


def window_sub_channels(
    spark: SparkSession, source: Source, clock: datetime = defaults.RUN_TIMESTAMP
) -> DataFrame:
    """Return the next run's payments joined to their office's sub-channel, with one row per lookup match."""
    run = _build_next_run(spark, source, clock)
    return ALL_CHANNELS_LOOKUP(_get_latest_events(run), run).select(
        "lifecycle_id", "event_id", "office_id", "channel_subtype"
    )


def window_losses(
    spark: SparkSession, source: Source, clock: datetime = defaults.RUN_TIMESTAMP
) -> DataFrame:
    """Return the next run's payments with the sum and count of the losses booked on them within the window."""
    run = _build_next_run(spark, source, clock)
    return add_losses(_get_latest_events(run), run).select(
        "lifecycle_id", "event_id", "mnly_auth_loss_amt", "mnly_auth_loss_cnt"
    )


def window_usd_amounts(
    spark: SparkSession, source: Source, clock: datetime = defaults.RUN_TIMESTAMP
) -> DataFrame:
    """Return the next run's payments with their exchange rate and USD amount."""
    run = _build_next_run(spark, source, clock)
    return add_usd_amount(_get_latest_events(run), run).select(
        "lifecycle_id",
        "sender_transaction_currency",
        "amount",
        "usd_rate",
        "transaction_amount_usd",
    )


def window_mart_rows(
    spark: SparkSession, source: Source, clock: datetime = defaults.RUN_TIMESTAMP
) -> DataFrame:
    """Return the rows that the next run will insert, projected to the mart's columns."""
    return DAILY_REPORT.mart_rows(_build_next_run(spark, source, clock)).select(
        *CORE_COLUMNS
    )


def window_totals(
    spark: SparkSession, source: Source, clock: datetime = defaults.RUN_TIMESTAMP
) -> DataFrame:
    """Sum the measures that the next run will insert by day, payment dimensions and sub-channel."""
    run = _build_next_run(spark, source, clock)
    dated_df = METRICS_ONLY_REPORT.mart_rows(run).withColumn(
        "create_date", timestamp_to_date("create_timestamp")
    )
    return RollUp(("create_date", *PAYMENT_DIMENSIONS, "channel_subtype"), MEASURES)(
        dated_df, run
    )


def mart_after_next_run(
    spark: SparkSession, source: Source, clock: datetime = defaults.RUN_TIMESTAMP
) -> DataFrame:
    """Perform a dry run and return the full mart as it will be after the next run."""
    run = _build_next_run(spark, source, clock)
    new_df = DAILY_REPORT.mart_rows(run).select(*CORE_COLUMNS)
    return replace_report_period(
        run.inputs.read("rule_mart"),
        new_df,
        DAILY_REPORT.name,
        Period(run.received.start),
    )


def next_run_changes(
    spark: SparkSession, source: Source, clock: datetime = defaults.RUN_TIMESTAMP
) -> DataFrame:
    """Return the days whose published figures the next run will change, with row counts and USD totals before and after."""
    run = _build_next_run(spark, source, clock)
    published_df = filter_by_report(run.inputs.read("rule_mart"), DAILY_REPORT.name)
    replaced_df = published_df.where(
        Period(run.received.start).holds("create_timestamp")
    ).withColumn("is_fresh", F.lit(False))
    new_df = (
        METRICS_ONLY_REPORT.mart_rows(run)
        .select(*CORE_COLUMNS)
        .withColumn("is_fresh", F.lit(True))
    )
    is_new = F.col("is_fresh")
    amount = F.col("transaction_amount_usd")
    return (
        replaced_df.unionByName(new_df)
        .groupBy(timestamp_to_date("create_timestamp").alias("create_date"))
        .agg(
            F.count_if(~is_new).alias("rows_before"),
            F.count_if(is_new).alias("rows_after"),
            sum_money_or_zero(F.when(~is_new, amount)).alias("usd_before"),
            sum_money_or_zero(F.when(is_new, amount)).alias("usd_after"),
        )
        .where("rows_before != rows_after OR usd_before != usd_after")
    )


def _build_next_run(spark: SparkSession, source: Source, clock: datetime) -> RunContext:
    inputs = Inputs.of(spark, source)
    return RunContext.of_window(
        inputs, DAILY_REPORT.next_window(inputs.read("report_control"), clock)
    )


def _get_latest_events(run: RunContext) -> DataFrame:
    return get_latest_versions(run.events(DAILY_REPORT.event_types))
