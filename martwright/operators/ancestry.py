"""Find the root of each node in a parent-child table using pointer doubling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import lookup_join
from martwright.sources.scratch import (
    MaterialisedResult,
    materialise,
    read_materialised_results,
)

COMPLETE = "complete"
BROKEN = "broken"
LOOP = "loop"


def find_roots(nodes_df: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return the ``root``, ``depth`` and ``state`` of each ``node`` with a non-null parent.

    The state is ``COMPLETE`` if the root has no parent and ``BROKEN`` if it references a missing parent. It is
    ``LOOP``, with null root and depth, if the path enters a cycle. ``nodes_df`` must have one row per node. Each
    iteration doubles the distance traversed and rewrites only unresolved paths.
    """
    iterations = [
        _materialise_paths(
            _initialise_paths(
                nodes_df.select(
                    F.col(node_col).alias("node"), F.col(parent_col).alias("root")
                )
            )
        )
    ]
    # Each iteration resolves the remaining path closest to its root, so if none is resolved, only cycles remain.
    while 0 < iterations[-1].measures["ended"] < iterations[-1].count:
        iterations.append(
            _materialise_paths(
                _double_paths(
                    iterations[-1].rows.where("state IS NULL"), _union_paths(iterations)
                )
            )
        )
    is_resolved = F.col("state").isNotNull()
    return _union_paths(iterations).select(
        "node",
        F.when(is_resolved, F.col("root")).alias("root"),
        F.when(is_resolved, F.col("depth")).alias("depth"),
        F.coalesce("state", F.lit(LOOP)).alias("state"),
    )


def _materialise_paths(paths_df: DataFrame) -> MaterialisedResult:
    return materialise(paths_df, ended=F.count("state"))


def _union_paths(iterations: list[MaterialisedResult]) -> DataFrame:
    return (
        read_materialised_results(iterations)
        .where("state IS NOT NULL")
        .unionByName(iterations[-1].rows.where("state IS NULL"))
    )


def _initialise_paths(edges_df: DataFrame) -> DataFrame:
    parents_df = edges_df.selectExpr("node AS root", "root IS NULL AS is_original")
    is_orphan = F.isnull("is_original")
    return lookup_join(edges_df.where("root IS NOT NULL"), parents_df, ["root"]).select(
        "node",
        F.when(is_orphan, F.col("node")).otherwise(F.col("root")).alias("root"),
        (~is_orphan).cast("bigint").alias("depth"),
        F.when(is_orphan, BROKEN).when(F.col("is_original"), COMPLETE).alias("state"),
    )


def _double_paths(unresolved_df: DataFrame, paths_df: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path of the ancestor it has reached."""
    ancestor_paths_df = paths_df.select(
        F.col("node").alias("root"), F.struct("root", "depth", "state").alias("onward")
    )
    joined_df = lookup_join(unresolved_df, ancestor_paths_df, ["root"], "inner")
    return joined_df.selectExpr(
        "node", "onward.root", "depth + onward.depth AS depth", "onward.state"
    )
