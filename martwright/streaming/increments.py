"""Stream deduplication and incremental aggregation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.warehouse.commits import Transaction
from martwright.warehouse.tables import KeyedTable


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would send all copies of a row to one task, whereas an aggregation combines them before the shuffle.
    In a stream ``current_timestamp`` is the batch timestamp, so a row is new if its min and max timestamps are equal.
    """
    grouped = stream_df.withColumn("_seen", F.current_timestamp()).groupBy(
        stream_df.columns
    )
    return (
        grouped.agg(F.expr("min(_seen) = max(_seen) AS _is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def merge_increments(
    transaction: Transaction,
    table: KeyedTable,
    increments_df: DataFrame,
    **aggregations: Callable[[str], Column],
) -> None:
    """Merge increments into the table by key, combining each column with an aggregate such as ``sum`` or ``max``."""
    existing_df = table.read_keys(transaction.snapshot, increments_df)
    grouped = existing_df.unionByName(increments_df).groupBy(*table.keys)
    table.upsert(
        transaction,
        grouped.agg(
            *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
        ),
    )
