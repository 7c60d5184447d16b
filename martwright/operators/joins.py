"""Lookup, semi and anti joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.predicates import all_not_null


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table of any size on the shared columns ``on`` and an optional extra ``condition``.

    Spark broadcasts the lookup if its measured size is small. Otherwise adaptive query execution (AQE) splits
    skewed partitions, but only if the join reads both sides directly from a shuffle.
    AQE cannot split a shuffle shared with an upstream or downstream aggregation, so the join
    is forced to use its own shuffles.
    """
    key_aliases = {key: f"_lookup_{key}" for key in on}
    equality_op = "<=>" if nulls_match else "="
    keys_match = F.expr(
        " AND ".join(
            f"{_mask_partitioning(key)} {equality_op} {_mask_partitioning(alias)}"
            for key, alias in key_aliases.items()
        )
    )
    right_df = (
        lookup_df if nulls_match else lookup_df.where(all_not_null(*on))
    ).withColumnsRenamed(key_aliases)
    return df.join(
        right_df, keys_match if condition is None else keys_match & condition, how
    ).drop(*key_aliases.values())


def semi_join(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose join key exists in ``keys_df``."""
    return lookup_join(df, keys_df.select(*on).distinct(), on, "left_semi", nulls_match)


def anti_join(df: DataFrame, large_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose join key is missing from the much larger ``large_df``.

    An anti join cannot broadcast its left side and would shuffle every key of ``large_df``. To avoid this,
    ``large_df`` is first filtered to the keys in ``df``, which needs only a scan if there are few enough to broadcast.
    """
    matched_keys_df = semi_join(large_df.select(*on), df, on).distinct()
    return lookup_join(df, matched_keys_df, on, "left_anti")


def _mask_partitioning(column: str) -> str:
    """Wrap a column in a no-op SQL expression so the planner cannot reuse an existing partitioning on it."""
    return f"greatest(`{column}`, `{column}`)"
