"""Delete-and-insert for one report period, expressed as a DataFrame transformation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.times import Period


def replace_report_period(
    mart_df: DataFrame,
    replacement_df: DataFrame,
    report: str,
    period: Period,
    time_column: str = "create_timestamp",
) -> DataFrame:
    """Return the mart with the report's rows in ``period`` replaced by ``replacement_df``.

    As with SQL DELETE, rows with a null report name or time are retained. The filter uses simple
    comparisons so that Parquet predicate pushdown skips the row groups being replaced.
    """
    is_other_report = ~F.col("report_name").eqNullSafe(report)
    return mart_df.where(
        is_other_report | F.isnull(time_column) | ~period.holds(time_column)
    ).unionByName(replacement_df)
