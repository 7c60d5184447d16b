"""Dashboard KPIs computed from a single report's rows in the mart.

All window functions run on daily or monthly aggregates, so partition sizes are bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright import defaults
from martwright.functions.measures import MONEY, sum_money_or_zero, safe_divide, total
from martwright.functions.times import Period, timestamp_to_month
from martwright.plans.control import DAILY_KPI, filter_by_report
from martwright.plans.volumes import compute_daily_volumes, volume_aggregates
from martwright.sources.inputs import Inputs, Source

SUBTOTAL_DIMENSIONS = ("create_month", "entity", "final_portfolio", "channel_subtype")
HISTORY_WEEKS = 8


def kpi_subtotals(
    spark: SparkSession, source: Source, report: str = DAILY_KPI
) -> DataFrame:
    """Cube the mart's measures by month, entity, portfolio and sub-channel.

    ``summed_over`` is the grouping ID: its bits, from 8 down to 1, mark the dimensions that are rolled up.
    """
    aggregates = (
        total("count_of_payments").alias("count_of_payments"),
        sum_money_or_zero("transaction_amount_usd").alias("transaction_amount_usd"),
        sum_money_or_zero("mnly_auth_loss_amt").alias("mnly_auth_loss_amt"),
        total("mnly_auth_loss_cnt").alias("mnly_auth_loss_cnt"),
    )
    report_df = _read_report_rows(spark, source, report).withColumn(
        "create_month", timestamp_to_month("create_timestamp")
    )
    # Pre-aggregate to the finest grain because the cube expands each input row 16 times.
    pre_aggregated = report_df.groupBy(*SUBTOTAL_DIMENSIONS).agg(*aggregates)
    subtotals = pre_aggregated.cube(*SUBTOTAL_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("summed_over"), *aggregates
    )
    return subtotals.select("summed_over", *pre_aggregated.columns)


def kpi_rolling_trends(
    spark: SparkSession,
    source: Source,
    report: str = DAILY_KPI,
    days: Period = defaults.PUBLISHED_DAYS,
) -> DataFrame:
    """Compute daily rolling sums, month-to-date totals and week-over-week change per entity and channel."""
    series_keys = ["entity", "channel_type"]
    daily_window = Window.partitionBy(series_keys).orderBy("create_date")
    mtd_window = Window.partitionBy(
        *series_keys, timestamp_to_month("create_date")
    ).orderBy("create_date")
    return compute_daily_volumes(
        _read_report_rows(spark, source, report), series_keys, days
    ).withColumns(
        {
            "payments_7d": F.sum("payments").over(daily_window.rowsBetween(-6, 0)),
            "amount_usd_28d": F.sum("amount_usd")
            .over(daily_window.rowsBetween(-27, 0))
            .cast(MONEY),
            "amount_usd_mtd": F.sum("amount_usd").over(mtd_window).cast(MONEY),
            "week_change": safe_divide(
                "payments", F.lag("payments", 7).over(daily_window)
            )
            - 1,
        }
    )


def kpi_anomaly_days(
    spark: SparkSession,
    source: Source,
    report: str = DAILY_KPI,
    days: Period = defaults.PUBLISHED_DAYS,
    min_deviation: float = 5.0,
) -> DataFrame:
    """Find days when an entity's payment count is an outlier against the same weekday in the previous eight weeks.

    Deviation from the median is scaled by the median absolute deviation (MAD), so one outlier does not mask the next.
    """
    daily = compute_daily_volumes(
        _read_report_rows(spark, source, report).where("entity IS NOT NULL"),
        ["entity"],
        days,
    )
    daily_window = Window.partitionBy("entity").orderBy("create_date")
    history = F.array(
        *(
            F.lag("payments", 7 * weeks).over(daily_window)
            for weeks in range(1, HISTORY_WEEKS + 1)
        )
    )
    abs_deviations = F.transform(
        "history", lambda payment_count: F.abs(payment_count - F.col("expected"))
    )
    return (
        daily.select("entity", "create_date", "payments", history.alias("history"))
        .where(F.element_at("history", HISTORY_WEEKS).isNotNull())
        .withColumn("expected", _median_of_weeks(F.col("history")))
        .withColumn("spread", F.greatest(_median_of_weeks(abs_deviations), F.lit(1.0)))
        .withColumn("deviation", F.expr("(payments - expected) / spread"))
        .where(F.abs("deviation") >= min_deviation)
        .drop("history")
    )


def currency_corridors(
    spark: SparkSession, source: Source, report: str = DAILY_KPI
) -> DataFrame:
    """Rank each month's cross-currency flows by USD amount and compute their share of the monthly total."""
    flows = (
        _read_report_rows(spark, source, report)
        .groupBy(
            timestamp_to_month("create_timestamp").alias("create_month"),
            F.upper("sender_transaction_currency").alias("sender_currency"),
            F.upper("receiver_transaction_currency").alias("receiver_currency"),
        )
        .agg(*volume_aggregates())
        .where("create_month IS NOT NULL AND sender_currency != receiver_currency")
    )
    month_window = Window.partitionBy("create_month")
    return flows.withColumns(
        {
            "month_share": safe_divide(
                "amount_usd", F.sum("amount_usd").over(month_window)
            ),
            "corridor_rank": F.rank().over(month_window.orderBy(F.desc("amount_usd"))),
        }
    )


def _read_report_rows(spark: SparkSession, source: Source, report: str) -> DataFrame:
    return filter_by_report(Inputs.of(spark, source).read("rule_mart"), report)


def _median_of_weeks(values: Column) -> Column:
    sorted_values = F.sort_array(values)
    return (
        sorted_values[(HISTORY_WEEKS - 1) // 2] + sorted_values[HISTORY_WEEKS // 2]
    ) / 2
