"""Gap filling for daily time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.times import Period


def fill_missing_days(
    daily_df: DataFrame, keys: Sequence[str], date_col: str, period: Period
) -> DataFrame:
    """Add a row for each day of ``period`` missing from a series, with all measure columns set to 0.

    ``daily_df`` must have at most one row per series and day, all within the period, which bounds each series' size.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    start_date = F.when(F.lag(date_col).over(window).isNull(), period.start).otherwise(
        F.col(date_col)
    )
    end_date = F.coalesce(F.lead(date_col).over(window), F.lit(period.end))
    exploded_df = daily_df.withColumn(
        "_days", F.sequence(start_date, F.date_sub(end_date, 1))
    ).withColumn("_day", F.explode("_days"))
    is_observed = F.col("_day") == F.col(date_col)
    measures = [
        column for column in daily_df.columns if column not in (*keys, date_col)
    ]
    filled_measures = [
        F.when(is_observed, F.col(column)).otherwise(0).alias(column)
        for column in measures
    ]
    return exploded_df.select(*keys, F.col("_day").alias(date_col), *filled_measures)
