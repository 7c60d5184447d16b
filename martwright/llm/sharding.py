"""Shard documents using vector bin packing to balance bytes, tokens and rows together.

Groups are assigned, largest first, to the shard whose residual capacity has the highest dot product with the group's
load vector, as in Panigrahy et al., "Heuristics for Vector Bin Packing" (2011). The few groups heavy enough to cause
skew are assigned first. The rest are hash-partitioned into batches and packed in parallel, each batch into its own
fraction of the residual capacity.
"""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.frames import join_results, get_unused_column_name, text_or_empty
from martwright.llm.words import TokenizedTexts, chunks
from martwright.operators.joins import lookup_join
from martwright.operators.running import Sum, with_running_aggregates
from martwright.sources.scratch import MaterialisedResult, materialise

LOAD_COLUMNS = ("size", "n_tokens", "n_rows")
# Bytes take priority when the load dimensions cannot all be balanced.
LOAD_WEIGHTS = (4, 1, 1)
NUM_SWEEPS = 3
HEAVY_GROUP_FRACTION = 0.002
GROUPS_PER_BATCH = 1_000
ROWS_PER_CHUNK = 256
ROWS_PER_LANE = 500
MAX_LANES = 1 << 16


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Add load columns and shard assignments. See ``add_load_columns`` and ``pack_into_shards``."""
    return pack_into_shards(add_load_columns(documents), shards)


def add_load_columns(documents: DataFrame) -> DataFrame:
    """Add ``size`` (UTF-8 bytes) and ``n_tokens`` (words), each plus one for end-of-text, and ``group_key``.

    The key is a hash of the text, so identical texts form a group. Null texts are treated as empty.
    """

    @F.arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([TokenizedTexts(chunk).counts for chunk in chunks(texts)])
        )

    text = text_or_empty()
    size = F.octet_length(text).cast("long") + 1
    return documents.withColumns(
        {"size": size, "n_tokens": count_words(text) + 1, "group_key": F.xxhash64(text)}
    )


def pack_into_shards(df: DataFrame, shards: int = 8) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` in it, given ``doc_id``, ``size``, ``n_tokens`` and ``group_key``.

    A group stays in one shard unless its byte size exceeds the shard capacity, in which case it is split into chunks of
    about ``ROWS_PER_CHUNK`` rows. Slots are consecutive from 0, in a pseudorandom order that depends only on the input
    rows and scatters duplicates.

    Every row gets its own slot, including duplicates and rows with a null id. Null loads are treated as zero and null
    keys form one group. Shards are left empty if there are no rows or fewer groups than shards. Ties between shards are
    broken round-robin. Other columns are preserved; existing ``shard`` and ``slot`` columns are overwritten.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    row_id_col = get_unused_column_name(df, "row")
    assignment_col = get_unused_column_name(df, "place")
    indexed_df = materialise(
        df.withColumn(row_id_col, F.monotonically_increasing_id())
    ).rows
    members_df = _build_unit_members(indexed_df, row_id_col)
    units = _aggregate_units(members_df)
    capacity = (units.measures["size"] or 0) / shards
    if (units.measures["largest"] or 0) > capacity:
        members_df = _split_oversized_units(
            members_df, units.rows.where(F.col("size") > capacity)
        )
        units = _aggregate_units(members_df)
    assignments_df = lookup_join(
        members_df, _assign_shards(units, shards), ["unit"], "inner"
    ).select("row", "draw", "shard")
    joined_df = join_results(
        indexed_df,
        _with_slots(materialise(assignments_df), shards),
        {"row": F.col(row_id_col)},
        assignment_col,
    )
    return joined_df.withColumns(
        {name: F.col(assignment_col)[name] for name in ("shard", "slot")}
    ).drop(row_id_col, assignment_col)


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write rows to a new folder as Parquet partitioned by shard, with consecutive slots in each file."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)


def fill(loads: np.ndarray, residual_capacity: np.ndarray) -> np.ndarray:
    """Assign each row of ``loads`` to a bin, largest first, updating ``residual_capacity`` in place.

    The first sweep is greedy and cannot account for later items, so subsequent sweeps remove and reassign each item.
    """
    assignments = np.empty(len(loads), np.int32)
    weighted_loads = loads * LOAD_WEIGHTS
    for sweep, item in product(
        range(NUM_SWEEPS), np.argsort(-loads.sum(axis=1), kind="stable")
    ):
        if sweep:
            residual_capacity[assignments[item]] += loads[item]
        assignments[item] = best_bin = (
            residual_capacity @ weighted_loads[item]
        ).argmax()
        residual_capacity[best_bin] -= loads[item]
    return assignments


def _build_unit_members(indexed_df: DataFrame, row_id_col: str) -> DataFrame:
    """Return each ``row``'s loads, packing ``unit`` and pseudorandom sort key ``draw``, distinct even for duplicates."""
    projected_df = indexed_df.select(
        F.col(row_id_col).alias("row"),
        F.xxhash64("group_key").alias("unit"),
        F.xxhash64("doc_id", "group_key").alias("identity"),
        *(
            F.coalesce(load_col, F.lit(0)).alias(load_col)
            for load_col in ("size", "n_tokens")
        ),
    )
    numbered_df = with_running_aggregates(
        projected_df, ["identity"], ["row"], repeat=Sum(F.lit(1))
    )
    return numbered_df.withColumns(
        {"draw": F.xxhash64("identity", "repeat"), "n_rows": F.lit(1)}
    )


def _aggregate_units(members_df: DataFrame) -> MaterialisedResult:
    units_df = members_df.groupBy("unit").agg(
        *(F.sum(load_col).alias(load_col) for load_col in LOAD_COLUMNS)
    )
    return materialise(
        units_df,
        largest=F.max("size"),
        **{load_col: F.sum(load_col) for load_col in LOAD_COLUMNS},
    )


def _split_oversized_units(members_df: DataFrame, oversized_df: DataFrame) -> DataFrame:
    # Safe to broadcast: there are always fewer oversized groups than shards.
    chunk_counts_df = F.broadcast(
        oversized_df.select(
            "unit", F.ceil(F.col("n_rows") / ROWS_PER_CHUNK).alias("pieces")
        )
    )
    salted_unit = F.when(
        F.col("pieces") > 1, F.xxhash64("unit", F.pmod("draw", "pieces"))
    )
    return members_df.join(chunk_counts_df, "unit", "left").withColumn(
        "unit", F.coalesce(salted_unit, "unit")
    )


def _assign_shards(units: MaterialisedResult, shards: int) -> DataFrame:
    """Assign each ``unit`` a ``shard``. Loads are normalised so an empty shard has capacity 1 in each dimension."""
    capacity = np.array(
        [max(units.measures[load_col] or 0, 1) / shards for load_col in LOAD_COLUMNS]
    )

    def normalise_loads(table: pa.Table) -> np.ndarray:
        return (
            np.column_stack([table[load_col].to_numpy() for load_col in LOAD_COLUMNS])
            / capacity
        )

    # Safe to collect: at most len(LOAD_COLUMNS) * shards / HEAVY_GROUP_FRACTION units are heavy, for any input.
    is_heavy = (
        F.greatest(
            *(
                F.col(load_col) / float(limit)
                for load_col, limit in zip(LOAD_COLUMNS, capacity)
            )
        )
        > HEAVY_GROUP_FRACTION
    )
    heavy_units = units.rows.where(is_heavy).toArrow().sort_by("unit")
    residual_capacity = np.ones((shards, len(LOAD_COLUMNS)))
    heavy_assignments = pa.table(
        {
            "unit": heavy_units["unit"],
            "shard": fill(normalise_loads(heavy_units), residual_capacity),
        }
    )
    residual_capacity = np.maximum(residual_capacity, 1e-9)
    capacity_fractions = residual_capacity / residual_capacity.sum(axis=0)

    def pack_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("unit")
        loads = normalise_loads(batch)
        start_shard = batch["batch"][0].as_py() % shards
        assignments = fill(
            loads, np.roll(capacity_fractions, -start_shard, axis=0) * loads.sum(axis=0)
        )
        return pa.table(
            {"unit": batch["unit"], "shard": (assignments + start_shard) % shards}
        )

    batch_id = F.pmod("unit", F.lit(max(math.ceil(units.count / GROUPS_PER_BATCH), 1)))
    batches = units.rows.where(~is_heavy).withColumn("batch", batch_id).groupBy("batch")
    assignments_df = batches.applyInArrow(pack_batch, "unit long, shard int")
    return assignments_df.unionByName(
        assignments_df.sparkSession.createDataFrame(
            heavy_assignments, assignments_df.schema
        )
    )


def _with_slots(assignments: MaterialisedResult, shards: int) -> DataFrame:
    """Number each shard's rows by ``draw``: rank within range buckets (``lane``), then add each bucket's offset."""
    bucketed_df = assignments.rows.withColumn(
        "lane",
        _range_bucket(
            min(assignments.count // (shards * ROWS_PER_LANE) + 1, MAX_LANES)
        ),
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - F.col("count")
    offsets_df = (
        bucketed_df.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", bucket_offset.alias("offset"))
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("shard", "lane").orderBy("draw")) - 1
    )
    return bucketed_df.join(offsets_df, ["shard", "lane"]).select(
        "row", "shard", (F.col("offset") + index_in_bucket).alias("slot")
    )


def _range_bucket(n_buckets: int) -> Column:
    return F.shiftright((F.shiftright("draw", 32) + (1 << 31)) * n_buckets, 32)
