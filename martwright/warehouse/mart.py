"""A data mart shared by multiple reports, partitioned by report and month.

A run overwrites only the affected month partitions of its own report. Files in other partitions
are neither read nor written.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.constants import sql_string_literal
from martwright.functions.predicates import is_true
from martwright.functions.times import Period, timestamp_to_month
from martwright.operators.replace import replace_report_period
from martwright.sources.scratch import attach_observation
from martwright.warehouse.commits import (
    ADOPTED,
    SUPERSEDED,
    WRITTEN,
    Part,
    Snapshot,
    Transaction,
)
from martwright.warehouse.tables import (
    Table,
    conform_to_schema,
    read_parts,
    build_parts_query,
)

UNDATED = "undated"


@dataclass(frozen=True)
class MonthPartitions:
    """A report's month partitions that overlap ``period``, if set, and optionally its undated partition."""

    report: str
    period: Period | None = Period()
    undated: bool = False

    @classmethod
    def holding(cls, report: str, days: Iterable[date | None]) -> list[MonthPartitions]:
        """Return the partitions containing ``days``, merging adjacent months. None selects the undated partition."""
        periods, days = [], set(days)
        for day in sorted(days - {None}):
            month = Period(day, day + timedelta(days=1)).whole_months()
            start = (
                periods.pop().start
                if periods and periods[-1].end >= month.start
                else month.start
            )
            periods.append(Period(start, month.end))
        return [cls(report, period) for period in periods] + (
            [cls(report, None, True)] if None in days else []
        )

    def holds(self, time_column: str) -> str:
        """Return a SQL predicate matching the mart rows in these partitions.

        It is never null and uses only simple comparisons, so both it and its negation can be pushed down to Parquet.
        """
        time_predicates = [f"{time_column} IS NULL"] if self.undated else []
        if self.period:
            time_predicates.append(
                " AND ".join(
                    [
                        f"{time_column} IS NOT NULL",
                        *self.period.whole_months().bounds(time_column),
                    ]
                )
            )
        return f"report_name <=> {sql_string_literal(self.report)} AND ({' OR '.join(time_predicates)})"

    def has_folder(self, report: str, month: str) -> bool:
        """Return whether these partitions include the folder for ``report`` and ``month``."""
        return self.covers(
            *MonthPartitions.holding(
                report, [None if month == UNDATED else date.fromisoformat(month)]
            )
        )

    def covers(self, other: MonthPartitions) -> bool:
        covers_period = (
            not other.period
            or bool(self.period)
            and self.period.whole_months().covers(other.period)
        )
        return (
            self.report == other.report
            and covers_period
            and (self.undated or not other.undated)
        )

    def to_labels(self) -> tuple:
        """Serialise to the manifest labels that mark these partitions as superseded in adopted files."""
        bounds = (self.period.start, self.period.end) if self.period else ()
        return self.report, *(day and day.isoformat() for day in bounds), self.undated

    @classmethod
    def from_labels(cls, labels: tuple) -> MonthPartitions:
        report, *bounds, undated = labels
        return cls(
            report,
            (
                Period(*(day and date.fromisoformat(day) for day in bounds))
                if bounds
                else None
            ),
            undated,
        )


@dataclass(frozen=True)
class MartTable(Table):
    """A table partitioned by ``report_name`` and the month of ``time_column``."""

    time_column: str = "create_timestamp"

    def read(
        self, snapshot: Snapshot, partitions: Sequence[MonthPartitions] | None = None
    ) -> DataFrame:
        """Read the whole mart, or only the given partitions of one report."""
        written_df = read_parts(
            snapshot.spark, self.schema, self._folders(snapshot, partitions)
        )
        if not (adopted_parts := snapshot.parts_of(self.name, ADOPTED)):
            return written_df
        adopted_df = read_parts(snapshot.spark, self.schema, adopted_parts).where(
            self._is_current(snapshot)
        )
        return written_df.unionByName(
            adopted_df
            if partitions is None
            else adopted_df.where(self._is_in(partitions))
        )

    def read_report(self, snapshot: Snapshot, report: str) -> DataFrame:
        """Read all rows of one report, including undated rows."""
        return self.read(snapshot, [MonthPartitions(report, undated=True)])

    def sql(self, snapshot: Snapshot) -> str:
        """Return a SQL query that reads the whole mart without this library."""
        written_sql, adopted_sql = (
            build_parts_query(
                snapshot.spark, self.schema, snapshot.parts_of(self.name, kind)
            )
            for kind in (WRITTEN, ADOPTED)
        )
        return f"{written_sql} UNION ALL SELECT * FROM ({adopted_sql}) WHERE {self._is_current(snapshot)}"

    def replace(
        self, transaction: Transaction, report: str, period: Period, new_df: DataFrame
    ) -> int:
        """Replace a report's rows in ``period`` with ``new_df`` and return the number of rows inserted.

        Raises ``ValueError`` if any new rows fall outside the period, as every rerun would duplicate them.
        """
        partitions = [MonthPartitions(report, period)]
        existing_df = self.read(transaction.staged(), partitions).withColumn(
            "_fresh", F.lit(False)
        )
        incoming_df = conform_to_schema(new_df, self.schema).withColumn(
            "_fresh", F.lit(True)
        )
        merged_df = replace_report_period(
            existing_df, incoming_df, report, period, self.time_column
        )
        is_out_of_period = F.col("_fresh") & ~is_true(period.holds(self.time_column))
        measures = self.rewrite(
            transaction,
            partitions,
            merged_df,
            inserted=F.count_if("_fresh"),
            strays=F.count_if(is_out_of_period),
        )
        if measures["strays"]:
            raise ValueError(
                f"{measures['strays']} fresh rows of {report} are dated outside {period}"
            )
        return measures["inserted"]

    def rewrite(
        self,
        transaction: Transaction,
        partitions: Sequence[MonthPartitions],
        df: DataFrame,
        **measures: Column,
    ) -> dict[str, Any]:
        """Overwrite one report's ``partitions`` with ``df`` and return the ``measures`` observed during the write."""
        [report] = {partition.report for partition in partitions}
        folder = transaction.new_folder(self.name)
        observed_df, observation = attach_observation(df, **measures)
        (
            conform_to_schema(observed_df, self.schema)
            .withColumn(
                "month",
                F.coalesce(
                    timestamp_to_month(self.time_column).cast("string"), F.lit(UNDATED)
                ),
            )
            .sortWithinPartitions("month", self.time_column)
            .write.partitionBy("month")
            .parquet(folder.path)
        )
        previous_snapshot = transaction.staged()
        transaction.drop(self._folders(previous_snapshot, partitions))
        transaction.add(
            Part(
                self.name,
                folder.path_of(name),
                WRITTEN,
                (report, name.removeprefix("month=")),
            )
            for name in folder.names()
            if name.startswith("month=")
        )
        transaction.add(
            Part(self.name, part.path, SUPERSEDED, partition.to_labels())
            for partition in partitions
            if not any(
                superseded.covers(partition)
                for superseded in self._superseded(previous_snapshot)
            )
            for part in previous_snapshot.parts_of(self.name, ADOPTED)
        )
        return observation.get

    def _folders(
        self, snapshot: Snapshot, partitions: Sequence[MonthPartitions] | None
    ) -> list[Part]:
        written_parts = snapshot.parts_of(self.name, WRITTEN)
        return [
            part
            for part in written_parts
            if partitions is None
            or any(partition.has_folder(*part.labels) for partition in partitions)
        ]

    def _is_in(self, partitions: Sequence[MonthPartitions]) -> str:
        return (
            " OR ".join(partition.holds(self.time_column) for partition in partitions)
            or "false"
        )

    def _is_current(self, snapshot: Snapshot) -> str:
        """Return a SQL predicate matching adopted rows that have not been superseded."""
        return f"NOT ({self._is_in(self._superseded(snapshot))})"

    def _superseded(self, snapshot: Snapshot) -> list[MonthPartitions]:
        return [
            MonthPartitions.from_labels(part.labels)
            for part in snapshot.parts_of(self.name, SUPERSEDED)
        ]
