"""Breadth-first search over time-ordered chains of transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.times import floor_div
from martwright.operators.joins import lookup_join
from martwright.sources.scratch import (
    MaterialisedResult,
    materialise,
    read_materialised_results,
)

MAX_HOPS_PER_PASS = 16


def trace_transfer_chains(transfers: DataFrame, max_wait: int) -> DataFrame:
    """Return every transfer in a chain, with ``hops`` set to the length of the shortest chain that ends with it.

    ``transfers`` has a unique ``id``, a ``source``, a ``target``, an integer ``time`` and ``is_start``. A chain
    begins at an ``is_start`` transfer and continues with any strictly later transfer from the previous target
    within ``max_wait``.

    While the frontier grows, each pass advances one hop and excludes visited transfers. Otherwise each pass covers
    twice as many hops as the last, up to ``MAX_HOPS_PER_PASS``. The transfers are materialised in time order, so a
    pass reads only the files in the time range it can reach.
    """
    edges = materialise(
        transfers.withColumn("slot", floor_div("time", max_wait)).orderBy("slot")
    ).rows
    hops, stride = 1, 1
    passes = [
        _materialise_pass(edges.where("is_start").withColumn("hops", F.lit(hops)), hops)
    ]
    while (frontier_stats := passes[-1].measures)["width"]:
        in_range = F.col("slot").between(
            frontier_stats["first_slot"], frontier_stats["last_slot"] + stride
        )
        unvisited = edges.where(in_range).join(
            read_materialised_results(passes).where(in_range).select("id"),
            "id",
            "left_anti",
        )
        reached = _expand_frontier(
            passes[-1].rows.where(F.col("hops") == hops),
            unvisited,
            hops,
            stride,
            max_wait,
        )
        hops += stride
        passes.append(_materialise_pass(reached, hops))
        stride = (
            min(2 * stride, MAX_HOPS_PER_PASS)
            if passes[-1].measures["width"] <= frontier_stats["width"]
            else 1
        )
    return read_materialised_results(passes).drop("slot")


def _materialise_pass(reached: DataFrame, hops: int) -> MaterialisedResult:
    """Materialise one pass and record the size and slot range of its frontier, the transfers at depth ``hops``."""
    frontier_slot = F.when(F.col("hops") == hops, F.col("slot"))
    df = reached.select("id", "target", "time", "slot", "hops")
    return materialise(
        df,
        width=F.count(frontier_slot),
        first_slot=F.min(frontier_slot),
        last_slot=F.max(frontier_slot),
    )


def _expand_frontier(
    frontier: DataFrame, transfers: DataFrame, hops: int, stride: int, max_wait: int
) -> DataFrame:
    """Return the transfers within ``stride`` hops of the frontier, each with its minimum ``hops``.

    For each account, slot and hop count, keep only the first arrival in the slot and the last in the previous slot.
    These two determine whether any arrival precedes a transfer within ``max_wait``, which avoids a many-to-many
    join between an account's incoming and outgoing transfers.
    """
    join_keys = ["source", "slot"]
    follows_arrival = F.expr(
        f"first_in_slot < time OR time - last_before_slot <= {max_wait}"
    )
    arrivals = _merged(frontier, *_arrival_expressions("hops"))
    for depth in range(hops, hops + stride - 1):
        joined = lookup_join(
            arrivals,
            transfers,
            join_keys,
            condition=follows_arrival & (F.col("hops") == depth),
        )
        arrivals = _merged(
            joined,
            "source, slot, hops, first_in_slot, last_before_slot",
            *_arrival_expressions("hops + 1"),
        )
    reached = lookup_join(
        transfers, arrivals, join_keys, "inner", condition=follows_arrival
    )
    return reached.groupBy("id", "target", "time", "slot").agg(
        (F.min("hops") + 1).alias("hops")
    )


def _arrival_expressions(hops_expr: str) -> tuple[str, str]:
    """Return SQL select lists that project a transfer as an arrival in its own slot and in the next slot."""
    return (
        f"target AS source, slot, {hops_expr} AS hops, time AS first_in_slot, NULL AS last_before_slot",
        f"target AS source, slot + 1 AS slot, {hops_expr} AS hops, NULL AS first_in_slot, time AS last_before_slot",
    )


def _merged(df: DataFrame, *arrival_exprs: str) -> DataFrame:
    exploded = df.select(
        F.inline(F.array(*(F.expr(f"struct({fields})") for fields in arrival_exprs)))
    )
    return (
        exploded.where("source IS NOT NULL")
        .groupBy("source", "slot", "hops")
        .agg(
            F.min("first_in_slot").alias("first_in_slot"),
            F.max("last_before_slot").alias("last_before_slot"),
        )
    )
