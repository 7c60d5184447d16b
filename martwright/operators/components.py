"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and each iteration roughly halves the length of a chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import lookup_join
from martwright.sources.scratch import materialise


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one row per ``node`` linked to another node, with its ``component`` identified by the minimum node id."""
    oriented_df = edges_df.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    current = materialise(
        oriented_df.where("high != low").distinct(), moved=F.count("*")
    )
    while current.measures["moved"]:
        updated_df = _small_star(_large_star(current.for_join))
        deduplicated_df = updated_df.groupBy("high", "low").agg(
            F.bool_or("moved").alias("moved")
        )
        previous = current
        current = materialise(deduplicated_df, moved=F.count_if("moved"))
        previous.folder.remove()
    members_df = current.rows.selectExpr("high AS node", "low AS component")
    return members_df.unionByName(
        current.rows.selectExpr("low AS node", "low AS component").distinct()
    )


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    joined_df = lookup_join(
        edges_df,
        _find_min_neighbours(edges_df).withColumnRenamed("high", "low"),
        ["low"],
    )
    return joined_df.selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other lower neighbours to that minimum."""
    joined_df = lookup_join(edges_df, _find_min_neighbours(edges_df), ["high"], "inner")
    return joined_df.selectExpr(
        "if(low = least, high, low) AS high",
        "least AS low",
        "moved OR low != least AS moved",
    )
