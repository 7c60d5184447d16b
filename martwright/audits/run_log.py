"""Audits of each report's next run and run history, based on the run log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright import defaults
from martwright.functions.measures import coalesce_zero
from martwright.functions.predicates import is_true
from martwright.functions.times import timestamp_to_date, timestamp_literal
from martwright.plans.control import ENVIRONMENT_TOKEN_INDEX, is_done
from martwright.sources.inputs import Inputs, Source


def report_run_plan(
    spark: SparkSession, source: Source, today: date = defaults.TODAY
) -> DataFrame:
    """Return each configured report's environment and the window that its next run will rebuild."""
    inputs = Inputs.of(spark, source)
    completed_runs_df = inputs.read("report_control").where(is_done())
    watermarks_df = completed_runs_df.groupBy("report_name").agg(
        F.max("end_time").alias("last_done_end")
    )
    env_token = F.get(F.split("project_id", "-"), ENVIRONMENT_TOKEN_INDEX)
    window_start = F.coalesce(
        F.date_sub(timestamp_to_date("last_done_end"), "lookback_days"), "first_day"
    )
    return (
        inputs.read("report_specs")
        .join(watermarks_df, "report_name", "left")
        .select(
            "report_name",
            F.when(env_token.isNull(), "invalid")
            .when(env_token == "dev", "dev")
            .otherwise("prod")
            .alias("environment"),
            "last_done_end",
            window_start.cast("timestamp_ntz").alias("start_dt"),
            timestamp_literal(today).alias("end_dt"),
            F.isnull("last_done_end").alias("is_first_run"),
        )
    )


def control_run_health(
    spark: SparkSession, source: Source, today: date = defaults.TODAY
) -> DataFrame:
    """Summarise each report's completed, failed and empty runs, longest gap between runs, and watermark lag."""
    inputs = Inputs.of(spark, source)
    run_log_df = inputs.read("report_control")
    run_stats_df = (
        run_log_df.distinct()
        .groupBy("report_name")
        .agg(
            F.count_if(is_done()).alias("done_runs"),
            F.count_if(~is_done()).alias("other_runs"),
            F.max(F.when(is_done(), F.col("end_time"))).alias("last_done_end"),
            F.count_if(is_done() & (F.col("row_count") == 0)).alias("empty_runs"),
        )
    )
    run_days_df = (
        run_log_df.where(is_done())
        .select("report_name", timestamp_to_date("end_time").alias("day"))
        .distinct()
    )
    gap_days = F.datediff(
        "day", F.lag("day").over(Window.partitionBy("report_name").orderBy("day"))
    )
    gaps_df = (
        run_days_df.withColumn("gap", gap_days)
        .groupBy("report_name")
        .agg(F.max("gap").alias("longest_gap_days"))
    )
    specs_df = inputs.read("report_specs").selectExpr("report_name", "true AS has_spec")
    return specs_df.join(
        run_stats_df.join(gaps_df, "report_name", "left"), "report_name", "full"
    ).select(
        "report_name",
        is_true("has_spec").alias("has_spec"),
        coalesce_zero("done_runs").alias("done_runs"),
        coalesce_zero("other_runs").alias("other_runs"),
        "last_done_end",
        F.datediff(F.lit(today), timestamp_to_date("last_done_end")).alias(
            "days_behind"
        ),
        "longest_gap_days",
        coalesce_zero("empty_runs").alias("empty_runs"),
    )
