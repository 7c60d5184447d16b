"""Aggregate payment volumes from mart rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from martwright.functions.measures import sum_money_or_zero, total
from martwright.functions.times import Period, timestamp_to_date
from martwright.operators.series import fill_missing_days


def volume_aggregates() -> list[Column]:
    """Return the ``payments`` and ``amount_usd`` aggregate expressions, which are 0 if there are no values to sum."""
    return [
        total("count_of_payments").alias("payments"),
        sum_money_or_zero("transaction_amount_usd").alias("amount_usd"),
    ]


def compute_daily_volumes(
    mart_rows: DataFrame, series_keys: Sequence[str], days: Period
) -> DataFrame:
    """Compute volumes for every ``create_date`` in the period, for each series with at least one row in it."""
    in_period = mart_rows.where(days.holds("create_timestamp"))
    daily_volumes = in_period.groupBy(
        *series_keys, timestamp_to_date("create_timestamp").alias("create_date")
    ).agg(*volume_aggregates())
    return fill_missing_days(daily_volumes, series_keys, "create_date", days)
