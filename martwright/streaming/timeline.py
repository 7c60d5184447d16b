"""Stream history indexed by time slot, so a micro-batch reads only the rows in nearby slots."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.functions.times import floor_div, slot_of
from martwright.operators.joins import semi_join
from martwright.sources.schemas import LONG, build_schema
from martwright.warehouse.commits import Snapshot, Transaction
from martwright.warehouse.tables import AppendTable


@dataclass(frozen=True)
class TimeSlotTable(AppendTable):
    """An append-only table for lookups by ``key`` and fixed-length time ``slot``."""

    key: str
    slot_length: timedelta

    @property
    def file_schema(self) -> StructType:
        return build_schema(self.schema, slot=LONG, day=LONG)

    def slot_of(self, time_column: Column | str) -> Column:
        return slot_of(time_column, self.slot_length)

    def record(
        self, transaction: Transaction, df: DataFrame, time_column: Column | str
    ) -> DataFrame:
        """Append the rows and return them with their ``slot`` and ``day`` columns."""
        slotted_df = df.withColumn("slot", self.slot_of(time_column)).withColumn(
            "day", self._day()
        )
        return self.append(transaction, slotted_df).rows

    def slots_around(self, df: DataFrame) -> DataFrame:
        """Return each row's key paired with its own slot and the two adjacent slots."""
        return df.select(
            self.key, F.expr("explode(sequence(slot - 1, slot + 1)) AS slot")
        )

    def read_slots(self, snapshot: Snapshot, slots_df: DataFrame) -> DataFrame:
        """Return the rows matching the (key, slot) pairs in ``slots_df``.

        The distinct days, bounded by the date range, are collected into a literal filter for Parquet predicate pushdown.
        """
        stored_df = self.read(snapshot)
        if not snapshot.parts_of(self.name):
            return stored_df
        days = [day for (day,) in slots_df.select(self._day()).distinct().collect()]
        return semi_join(
            stored_df.where(F.col("day").isin(days)), slots_df, [self.key, "slot"]
        )

    def _day(self) -> Column:
        return floor_div("slot", timedelta(days=1) // self.slot_length)
