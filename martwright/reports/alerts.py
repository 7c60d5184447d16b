"""Alert queue metrics, derived from the status change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright import defaults
from martwright.functions.predicates import all_not_null
from martwright.functions.times import Period, timestamp_to_date, timestamp_to_month
from martwright.operators.percentiles import exact_percentile, build_ranked_histogram
from martwright.sources.inputs import Inputs, Source

UPDATE_ORDER = ("updated_at", "update_id")


def alert_handling_times(spark: SparkSession, source: Source) -> DataFrame:
    """Report closed, blocked and reopened alert counts and time to close, by opening month and queue."""
    alerts = _compute_alert_outcomes(Inputs.of(spark, source).read("alert_updates"))
    group_keys = ["open_month", "queue_name"]
    count_exprs = (
        F.count("*").alias("alerts"),
        *(F.count_if(flag).alias(flag) for flag in ("blocked", "reopened")),
    )
    return (
        build_ranked_histogram(alerts, group_keys, "seconds", *count_exprs)
        .groupBy(group_keys)
        .agg(
            F.sum("alerts").alias("alerts"),
            F.sum("frequency").alias("closed_alerts"),
            F.sum("blocked").alias("blocked"),
            F.sum("reopened").alias("reopened"),
            exact_percentile("seconds", 50).alias("median_seconds"),
            exact_percentile("seconds", 90).alias("p90_seconds"),
        )
    )


def alert_backlog_daily(
    spark: SparkSession, source: Source, days: Period = defaults.FEED_DAYS
) -> DataFrame:
    """Report each queue's end-of-day count of unclosed alerts and the age of the oldest one."""
    intervals = _build_queue_intervals(
        Inputs.of(spark, source).read("alert_updates"), days
    )
    # Pre-aggregate identical intervals so the exploded row count is bounded by the date range, not the alert count.
    interval_counts = intervals.groupBy("queue_name", "since", "through").agg(
        F.count("*").alias("alerts"), F.min("opened_on").alias("opened_on")
    )
    return (
        interval_counts.withColumn(
            "backlog_date", F.explode(F.sequence("since", "through"))
        )
        .groupBy("backlog_date", "queue_name")
        .agg(
            F.sum("alerts").alias("open_alerts"),
            F.datediff("backlog_date", F.min("opened_on")).alias("oldest_age_days"),
        )
    )


def _compute_alert_outcomes(updates: DataFrame) -> DataFrame:
    """Return one row per alert. It opens at its first update, of any status, and closes at its first 'closed' one."""
    sort_key = F.struct(*UPDATE_ORDER)
    status = F.col("alert_status")
    closed_sort_key = F.when(status == "closed", sort_key)
    opened_at = F.min("updated_at")
    first_close = F.min(closed_sort_key)
    return (
        updates.where("updated_at IS NOT NULL")
        .groupBy("alert_id")
        .agg(
            timestamp_to_month(opened_at).alias("open_month"),
            F.min_by("queue_name", sort_key).alias("queue_name"),
            (first_close["updated_at"] - opened_at).cast("bigint").alias("seconds"),
            (F.min_by("final_decision", closed_sort_key) == "block").alias("blocked"),
            (F.max(F.when(status == "open", sort_key)) > first_close).alias("reopened"),
        )
    )


def _build_queue_intervals(updates: DataFrame, days: Period) -> DataFrame:
    """Return the inclusive date ranges (``since``, ``through``) in which an alert ended each day unclosed in a queue.

    Only each day's last update is kept, and updates before the period are assigned to its first day. Each alert's
    window partition therefore has at most one row per day.
    """
    end_of_day_states = (
        updates.where(
            all_not_null("alert_status") & Period(end=days.end).holds("updated_at")
        )
        .groupBy(
            "alert_id",
            F.greatest(timestamp_to_date("updated_at"), F.lit(days.start)).alias(
                "since"
            ),
        )
        .agg(
            F.max(F.struct(*UPDATE_ORDER, "alert_status", "queue_name")).alias("state"),
            F.min(timestamp_to_date("updated_at")).alias("first_update"),
        )
    )
    alert_window = Window.partitionBy("alert_id").orderBy("since")
    intervals = end_of_day_states.select(
        "state.alert_status",
        "state.queue_name",
        "since",
        F.date_sub(
            F.coalesce(F.lead("since").over(alert_window), F.lit(days.end)), 1
        ).alias("through"),
        F.min("first_update").over(alert_window).alias("opened_on"),
    )
    return intervals.where("alert_status != 'closed'")
