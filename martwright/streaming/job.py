"""Run streaming jobs that commit each micro-batch to a warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martwright.sources.inputs import Inputs
from martwright.sources.scratch import materialise, scratch_scope
from martwright.warehouse.commits import Transaction, Warehouse
from martwright.warehouse.tables import AppendTable

QUERY_ID_PROPERTY = "sql.streaming.queryId"


class CheckpointMismatch(RuntimeError):
    """Raised when the stream's tables were built with a different checkpoint, so batch IDs are not comparable."""


@dataclass(frozen=True)
class StreamJob:
    """A streaming ``source`` and an ``apply`` function that writes each micro-batch to ``result`` and ``side_tables``.

    Writes are idempotent: the batch ID is committed atomically with the batch's changes, so a batch that Spark
    replays after a restart is detected and skipped.
    """

    source: Callable[[Inputs], DataFrame]
    apply: Callable[[DataFrame, Transaction, Inputs], object]
    result: AppendTable
    side_tables: tuple[AppendTable, ...] = ()
    has_state: bool = False

    def start(
        self, inputs: Inputs, warehouse: Warehouse, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as '1 minute'. Without one, process available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.source(inputs)
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation",
                warehouse.folder.path_of(f"checkpoints/{self.result.name}"),
            )
            .foreachBatch(partial(self._commit_batch, inputs, warehouse))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, inputs: Inputs, warehouse: Warehouse) -> DataFrame:
        """Process all input that has arrived since the last run and return the stored result."""
        self.start(inputs, warehouse).awaitTermination()
        return self.result.read(warehouse.snapshot())

    def _commit_batch(
        self, inputs: Inputs, warehouse: Warehouse, batch_df: DataFrame, batch_id: int
    ) -> None:
        spark = warehouse.spark
        query_id = spark.sparkContext.getLocalProperty(QUERY_ID_PROPERTY)
        with scratch_scope(spark), warehouse.transaction(
            self.result.name
        ) as transaction:
            if transaction.last_note.get("query", query_id) != query_id:
                raise CheckpointMismatch(
                    f"the checkpoint of {self.result.name} was lost or replaced"
                )
            if self.has_state:
                # Evaluating the batch updates the state store, so do it exactly once, even for a replayed batch.
                # Read the copy back in the main session, where adaptive query execution is still enabled.
                batch_df = spark.read.schema(batch_df.schema).parquet(
                    materialise(batch_df).folder.path
                )
            if batch_id <= transaction.last_note.get("batch", -1):
                return
            self.apply(batch_df, transaction, inputs)
            for table in (self.result, *self.side_tables):
                table.compact(transaction)
            transaction.note |= {"query": query_id, "batch": batch_id}
