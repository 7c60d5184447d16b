"""An index of selected payment columns, so micro-batches can look up payments without scanning the event store."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.times import Period, timestamp_literal
from martwright.operators.joins import semi_join
from martwright.plans.events import VERSION_ORDER, get_latest_versions, payments
from martwright.sources.inputs import Inputs
from martwright.sources.schemas import EVENT_STORE, INT, build_schema
from martwright.warehouse.commits import Transaction
from martwright.warehouse.tables import AppendTable

BUCKETS = 16_384


@dataclass(frozen=True)
class PaymentIndex(AppendTable):
    """Payments sorted by a hash ``bucket`` of their lifecycle ID, so Parquet predicate pushdown skips unneeded buckets."""

    @classmethod
    def of(cls, name: str, *columns: str) -> PaymentIndex:
        column_types = {
            column: EVENT_STORE[column].dataType
            for column in ("lifecycle_id", *VERSION_ORDER, *columns)
        }
        return cls(name, build_schema(bucket=INT, **column_types))

    def look_up(
        self, transaction: Transaction, inputs: Inputs, keys_df: DataFrame
    ) -> DataFrame:
        """Refresh the index and return the latest payment version for each ``lifecycle_id`` in ``keys_df``."""
        self._catch_up(transaction, inputs)
        buckets = ", ".join(
            str(bucket)
            for (bucket,) in keys_df.select(_lifecycle_bucket()).distinct().collect()
        )
        index_df = self.read(transaction.staged()).where(
            f"bucket IN ({buckets or 'NULL'})"
        )
        return get_latest_versions(semi_join(index_df, keys_df, ["lifecycle_id"]))

    def _catch_up(self, transaction: Transaction, inputs: Inputs) -> None:
        """Index events from the ``ingest_ts`` high-water mark onwards, unless the event store's file list is unchanged."""
        files = sorted(inputs.read("event_store").inputFiles())
        listing_hash = sha256("\n".join(files).encode()).hexdigest()
        existing_parts = transaction.snapshot.parts_of(self.name)
        previous_hash, high_water_mark = (
            transaction.last_note[self.name]
            if existing_parts
            else (None, datetime.min.isoformat())
        )
        if files and listing_hash == previous_hash:
            return
        start_ts = datetime.fromisoformat(high_water_mark)
        events_df = inputs.read("event_store", Period(start_ts.date())).where(
            F.col("ingest_ts") >= timestamp_literal(start_ts)
        )
        bucketed_df = (
            payments(events_df)
            .withColumn("bucket", _lifecycle_bucket())
            .repartition("bucket")
            .sortWithinPartitions("bucket")
        )
        write_result = self.append(transaction, bucketed_df, newest=F.max("ingest_ts"))
        transaction.note[self.name] = [
            listing_hash,
            (write_result.measures["newest"] or start_ts).isoformat(),
        ]


def _lifecycle_bucket() -> Column:
    return F.pmod(F.xxhash64("lifecycle_id"), BUCKETS).cast("int")
