"""Queries on the run log, the control table that also stores each report's watermark."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.times import timestamp_to_date

DAILY_KPI = "Daily_KPI_Report"
LOOKBACK_DAYS = 120
STATUS_DONE = "Done"

# Zero-based index of the environment name in a project id split on '-'.
ENVIRONMENT_TOKEN_INDEX = 3


class WatermarkTargetMismatch(ValueError):
    """Raised when the report's watermark belongs to another mart, which would miss data if the run advanced it."""


def filter_by_report(df: DataFrame, report: str) -> DataFrame:
    """Filter the mart or the run log to one report. The name must match exactly."""
    return df.where(F.col("report_name") == report)


def is_done() -> Column:
    """Match completed runs, the only ones that advance the watermark."""
    return F.col("status") == STATUS_DONE


def get_watermark_date(
    run_log: DataFrame, report: str, other_targets: Sequence[str] = ()
) -> date | None:
    """Return the latest window end date among the report's completed runs, regardless of when they were logged.

    A report has a single watermark, so raise ``WatermarkTargetMismatch`` if any of its completed runs wrote to a
    table in ``other_targets``.
    """
    conflicting_target = F.when(
        F.col("target_table").isin(*other_targets), F.col("target_table")
    ).alias("foreign")
    end_dates = (
        filter_by_report(run_log, report)
        .where(is_done())
        .select(conflicting_target, timestamp_to_date("end_time").alias("day"))
    )
    top_row = end_dates.orderBy(F.desc("foreign"), F.desc("day")).first()
    if top_row and top_row.foreign:
        raise WatermarkTargetMismatch(
            f"{report} has been written to {top_row.foreign}; another mart needs another name"
        )
    return top_row.day if top_row else None
