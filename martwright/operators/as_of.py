"""As-of (point-in-time) joins against versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.predicates import all_not_null
from martwright.operators.joins import lookup_join
from martwright.operators.running import Last, with_running_aggregates
from martwright.sources.scratch import materialise

HOT_KEY_THRESHOLD = 100


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    row_order: tuple[Column, Column],
    version_order: tuple[Column, Column],
    into: str,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Add the latest version of each row's key at or before the row's time, as the struct column ``into``.

    Each ordering is an integer time and an integer id. Ties between versions are resolved by the highest id.
    Null keys and times never match. Keys with few versions use a lookup join. For hot keys, rows and versions are
    unioned and forward-filled, so the cost scales with the sum of their counts rather than the product.
    """
    left_df = rows.withColumns({"_time": row_order[0], "_id": row_order[1]})
    version_struct = F.struct(
        *(column for column in versions.columns if column not in on)
    ).alias("_version")
    right_df = versions.select(
        *on,
        version_order[0].alias("_time"),
        version_order[1].alias("_id"),
        version_struct,
    )
    valid_versions_df = right_df.where(all_not_null(*on, "_time"))
    hot_keys_df = (
        valid_versions_df.groupBy(*on)
        .count()
        .where(F.col("count") > hot_key_threshold)
        .drop("count")
    )
    if hot_keys_df.isEmpty():
        joined_df = _join_by_validity_period(left_df, valid_versions_df, on)
    else:
        sides = (materialise(left_df).rows, valid_versions_df)
        materialised_keys_df = materialise(hot_keys_df).rows
        regular_dfs, hot_dfs = (
            [lookup_join(side, materialised_keys_df, on, how) for side in sides]
            for how in ("left_anti", "left_semi")
        )
        joined_df = _join_by_validity_period(*regular_dfs, on).unionByName(
            _by_timeline(*hot_dfs, on)
        )
    return joined_df.withColumnRenamed("_in_force", into).drop("_time", "_id")


def _join_by_validity_period(
    rows: DataFrame, versions: DataFrame, on: Sequence[str]
) -> DataFrame:
    valid_to = F.lead("_time").over(Window.partitionBy(*on).orderBy("_time", "_id"))
    periods_df = versions.withColumn("_until", valid_to).selectExpr(
        *on, "_time AS _since", "_until", "_version AS _in_force"
    )
    in_period = F.expr("_time >= _since AND (_until IS NULL OR _time < _until)")
    return lookup_join(rows, periods_df, on, condition=in_period).drop(
        "_since", "_until"
    )


def _by_timeline(rows: DataFrame, versions: DataFrame, on: Sequence[str]) -> DataFrame:
    timeline_df = rows.unionByName(versions, allowMissingColumns=True)
    is_left_row = F.isnull("_version")
    filled_df = with_running_aggregates(
        timeline_df,
        on,
        ["_time", is_left_row, "_id"],
        _in_force=Last(F.col("_version")),
    )
    return filled_df.where(is_left_row).drop("_version")
