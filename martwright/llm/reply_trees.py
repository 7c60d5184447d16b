"""Find the highest-scoring root-to-leaf paths in reply trees using pointer jumping with self-joins.

A tree of depth d takes about log2(d) iterations, regardless of width. Iterations carry only ids and sums, and paths are
expanded only after ranking, which avoids O(leaves * depth) work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import lookup_join
from martwright.operators.latest import latest_per_key, top_per_key
from martwright.sources.scratch import (
    MaterialisedResult,
    materialise,
    read_materialised_results,
)


def node_key(id_col: str = "message_id") -> Column:
    """Build a composite key of tree id and message id. The struct makes joins on these ids null-safe."""
    return F.struct("tree_id", F.col(id_col).alias("message_id"))


def score() -> Column:
    return F.nanvl(F.coalesce(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))


def find_best_paths(replies: DataFrame, max_paths: int = 1) -> DataFrame:
    """Return each tree's top ``max_paths`` paths, given ``tree_id``, ``message_id``, ``parent_id`` and ``score``.

    Each output row is a message on a path: its ``node``, its 0-based ``position``, the path's 1-based rank ``branch``,
    and ``path_score``, the path's mean message score. Ties are broken by longer path, then by lower leaf id.

    Null and NaN scores are treated as 0. Messages with a null or missing parent are roots. Rows are deduplicated by
    id, keeping the highest score. Messages in or descended from a cycle have no root and are excluded.
    """
    parent_key = F.when(F.col("parent_id").isNotNull(), node_key("parent_id"))
    edges_df = replies.select(
        node_key().alias("node"),
        parent_key.alias("above"),
        F.lit(1).alias("depth"),
        score().alias("total"),
    )
    jump_tables = _build_ancestor_jump_tables(
        latest_per_key(edges_df, ["node"], ["total", "above"])
    )
    parents_df = jump_tables[0].rows.select(F.col("above").alias("node")).distinct()
    leaves_df = (
        read_materialised_results(jump_tables)
        .where("above IS NULL")
        .join(parents_df, "node", "left_anti")
    )
    scored_df = leaves_df.withColumn("path_score", F.col("total") / F.col("depth"))
    top_leaves_df = top_per_key(
        scored_df,
        ["node.tree_id"],
        [F.desc("path_score"), F.desc("depth"), "node"],
        max_paths,
        "branch",
    )
    return _expand_ancestors(
        top_leaves_df.select(
            "branch", "path_score", "node", (F.col("depth") - 1).alias("position")
        ),
        jump_tables,
    )


def _build_ancestor_jump_tables(edges_df: DataFrame) -> list[MaterialisedResult]:
    """Build jump tables, where table k holds each node's 2**k-th ancestor and the ``depth`` and ``total`` up to it.

    The ancestor is stored in ``above``. Once it is null, the path includes the root and later tables omit the node.
    """
    jump_tables = [materialise(edges_df, climbing=F.count("above"))]
    while n_unresolved := jump_tables[-1].measures["climbing"]:
        unresolved_df = jump_tables[-1].rows.where("above IS NOT NULL")
        nodes_df = (
            read_materialised_results(jump_tables)
            .where("above IS NULL")
            .unionByName(unresolved_df)
        )
        ancestors_df = nodes_df.select(
            F.struct("above", "depth", "total").alias("ahead"),
            F.col("node").alias("above"),
        )
        next_jumps_df = lookup_join(unresolved_df, ancestors_df, ["above"]).selectExpr(
            "node",
            "ahead.above AS above",
            "depth + coalesce(ahead.depth, 0) AS depth",
            "total + coalesce(ahead.total, 0) AS total",
        )
        next_table = materialise(next_jumps_df, climbing=F.count("above"))
        if next_table.measures["climbing"] == n_unresolved:
            break
        jump_tables.append(next_table)
    return jump_tables


def _expand_ancestors(
    leaves_df: DataFrame, jump_tables: list[MaterialisedResult]
) -> DataFrame:
    """Add all ancestors of the leaves by binary lifting. Each distance is a unique sum of distinct powers of two."""
    path_nodes_df = leaves_df
    for level, jump_table in reversed(list(enumerate(jump_tables[:-1]))):
        jumps_df = jump_table.rows.where("above IS NOT NULL").select("node", "above")
        current = F.struct("node", "position")
        ancestor = F.struct(
            F.col("above").alias("node"),
            (F.col("position") - 2**level).alias("position"),
        )
        expanded_df = lookup_join(path_nodes_df, jumps_df, ["node"]).select(
            "branch", "path_score", F.inline(F.array(current, ancestor))
        )
        path_nodes_df = expanded_df.where("position >= 0")
    return path_nodes_df
