"""Frequent itemset mining and greedy set cover for weighted sets.

Both expect one row per distinct set, so a common set costs no more to process than a rare one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.constants import array_literal
from martwright.operators.joins import lookup_join
from martwright.sources.scratch import materialise, read_materialised_results

PICKS_TYPE = (
    "array<struct<pick int, item string, gain bigint, cost bigint, total_gain bigint>>"
)


def find_frequent_itemsets(
    sets_df: DataFrame, items_col: str, weight_cols: Sequence[str], min_support: int
) -> DataFrame:
    """Return each non-empty ``subset`` whose first weight, summed over the sets containing it, reaches ``min_support``.

    ``items_col`` must be a sorted array without duplicates. All ``weight_cols`` are summed. Each iteration extends
    only the frequent subsets by one item, which avoids enumerating the power set of a large set.
    """
    frontier_df = sets_df.select(
        F.slice(items_col, 1, 0).alias("subset"),
        F.col(items_col).alias("rest"),
        *weight_cols,
    )
    totals = F.struct(*(F.sum(column).alias(column) for column in weight_cols)).alias(
        "totals"
    )
    levels = []
    while not levels or levels[-1].measures["can_grow"]:
        candidates_df = frontier_df.select(
            "*", F.posexplode("rest").alias("index", "item")
        ).selectExpr(
            "array_append(subset, item) AS subset",
            "slice(rest, index + 2, size(rest)) AS rest",
            *weight_cols,
        )
        frequent_df = (
            candidates_df.groupBy("subset")
            .agg(totals)
            .where(F.col("totals")[weight_cols[0]] >= min_support)
        )
        pruned_df = lookup_join(candidates_df, frequent_df, ["subset"], "inner")
        levels.append(materialise(pruned_df, can_grow=F.count_if(F.size("rest") > 0)))
        frontier_df = levels[-1].rows
    return read_materialised_results(levels).select("subset", "totals.*").distinct()


def greedy_set_cover(
    sets_df: DataFrame, items_col: str, gain: str, cost: str
) -> DataFrame:
    """Greedily select string items until every set with a positive gain is covered.

    Each ``pick``, numbered from 1, is the ``item`` with the highest ``gain`` over uncovered sets. Ties are broken by
    lowest ``cost``, then lexicographically. ``total_gain`` is cumulative. Each pick runs one aggregation over
    ``sets_df`` and collects only the top row.
    """
    candidates_df = sets_df.withColumn("item", F.explode(items_col))
    totals = (F.sum(gain).alias("gain"), F.sum(cost).alias("cost"))
    sort_order = (F.desc("gain"), F.asc("cost"), F.asc("item"))
    picks: list[dict] = []
    uncovered_df = candidates_df
    while (
        best := uncovered_df.groupBy("item").agg(*totals).orderBy(*sort_order).first()
    ) and best.gain > 0:
        total_gain = best.gain + sum(pick["gain"] for pick in picks)
        picks.append(
            {"pick": len(picks) + 1, **best.asDict(), "total_gain": total_gain}
        )
        uncovered_df = candidates_df.where(
            ~F.arrays_overlap(
                items_col,
                array_literal([pick["item"] for pick in picks], "array<string>"),
            )
        )
    return sets_df.sparkSession.range(1, numPartitions=1).select(
        F.inline(array_literal(picks, PICKS_TYPE))
    )
