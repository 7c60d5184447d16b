"""Exact integer percentiles that, unlike Spark's built-in version, avoid holding a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import lookup_join
from martwright.operators.running import Sum, with_running_aggregates


def build_ranked_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per group and value, with its ``frequency`` (0 for null) and any additional aggregates.

    Group the result by ``keys`` again to compute ``exact_percentile`` alongside other aggregates.
    """
    histogram_df = df.groupBy(*keys, value_col).agg(
        F.count(value_col).alias("frequency"), *aggregates
    )
    ranked_df = with_running_aggregates(
        histogram_df, keys, [value_col], _below=Sum(F.col("frequency"))
    )
    group_sizes_df = ranked_df.groupBy(*keys).agg(
        F.sum("frequency").alias("_group_size")
    )
    return lookup_join(ranked_df, group_sizes_df, keys, "inner", nulls_match=True)


def exact_percentile(value_col: str, percent: int) -> Column:
    """Return a nearest-rank percentile aggregate over the output of ``build_ranked_histogram``.

    The result is the smallest value with at least ``percent`` percent of the group at or below it.
    """
    reaches_percentile = (F.col("_below") + F.col("frequency")) * 100 >= F.col(
        "_group_size"
    ) * percent
    return F.min(F.when(reaches_percentile, F.col(value_col)))
