"""Select the top N, latest or earliest rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank``. Null keys are grouped together.

    Spark plans a filter on ``row_number`` as a group limit before and after the shuffle, so a hot
    key shuffles at most ``limit`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).where(F.col(rank) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, treating null as the oldest value."""
    return top_per_key(
        df, keys, [F.desc(column) for column in order_by], 1, "_rank"
    ).drop("_rank")


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the earliest row per key by ``order_by``, treating null as the oldest value."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")
