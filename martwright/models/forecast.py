"""Forecast daily payment counts a few weeks ahead as a weekday level multiplied by a linear trend."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright import defaults
from martwright.functions.measures import safe_divide
from martwright.functions.times import Period
from martwright.plans.control import DAILY_KPI, filter_by_report
from martwright.plans.volumes import compute_daily_volumes
from martwright.sources.inputs import Inputs, Source

# A day is an outlier if it differs from its weekday median by more than this ratio plus this many Poisson standard deviations.
OUTLIER_THRESHOLD_RATIO = 0.25
OUTLIER_THRESHOLD_DEVIATIONS = 4


def daily_volume_forecast(
    spark: SparkSession,
    source: Source,
    report: str = DAILY_KPI,
    learning: Period = defaults.LEARNING_DAYS,
    days_ahead: int = 28,
) -> DataFrame:
    """Forecast each entity's daily payment count after the ``learning`` period, for queue staffing."""
    if learning.end - learning.start < timedelta(weeks=1):
        raise ValueError("the learning period must hold every weekday")
    report_df = filter_by_report(
        Inputs.of(spark, source).read("rule_mart"), report
    ).where("entity IS NOT NULL")
    models_df = _fit_level_and_trend(
        compute_daily_volumes(report_df, ["entity"], learning)
    )
    forecast_period = Period(learning.end, learning.end + timedelta(days=days_ahead))
    trend = F.coalesce(
        F.col("intercept") + F.col("slope") * F.unix_date("forecast_date"), F.lit(1.0)
    )
    return (
        models_df.withColumn("forecast_date", F.explode(forecast_period.days()))
        .where(F.dayofweek("forecast_date") == F.col("weekday"))
        .select(
            "entity",
            "forecast_date",
            F.greatest(F.col("level") * trend, F.lit(0.0)).alias("forecast_payments"),
        )
    )


def _fit_level_and_trend(daily_df: DataFrame) -> DataFrame:
    """Fit a ``level`` per entity and weekday and a trend per entity, excluding outliers such as spikes and outages."""
    entity_window = Window.partitionBy("entity")
    weekday_window = Window.partitionBy("entity", "weekday")
    payments = F.col("payments")
    median = F.col("usual")
    is_inlier = F.abs(
        payments - median
    ) <= OUTLIER_THRESHOLD_RATIO * median + OUTLIER_THRESHOLD_DEVIATIONS * F.sqrt(
        median + 1
    )
    relative_volume = safe_divide("ordinary", "level")
    epoch_day = F.unix_date("create_date")
    return (
        daily_df.withColumn("weekday", F.dayofweek("create_date"))
        .withColumn("usual", F.median(payments).over(weekday_window))
        .withColumn("ordinary", F.when(is_inlier, payments))
        .withColumn("level", F.coalesce(F.avg("ordinary").over(weekday_window), median))
        .select(
            "entity",
            "weekday",
            "level",
            F.regr_intercept(relative_volume, epoch_day)
            .over(entity_window)
            .alias("intercept"),
            F.regr_slope(relative_volume, epoch_day).over(entity_window).alias("slope"),
        )
        .distinct()
    )
