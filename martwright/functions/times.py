"""UTC time arithmetic that does not depend on the session time zone.

Times are ``timestamp_ntz`` values interpreted as UTC, or epoch milliseconds.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 60 * MS_PER_MINUTE
MS_PER_DAY = 24 * MS_PER_HOUR
# Timestamps span about 292,000 years on each side of the epoch. Reserve one year so date arithmetic cannot overflow.
MAX_MS = (2**63 // 1000 // MS_PER_DAY - 366) * MS_PER_DAY

EPOCH = datetime(1970, 1, 1)


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def as_datetime(moment: date | datetime) -> datetime:
    """Convert a date to a datetime at midnight. Datetimes are returned unchanged."""
    return (
        moment if isinstance(moment, datetime) else datetime.combine(moment, time.min)
    )


def epoch_ms(moment: date | datetime) -> int:
    return (as_datetime(moment) - EPOCH) // timedelta(milliseconds=1)


def _timestamp_sql(moment: date | datetime) -> str:
    return f"TIMESTAMP_NTZ '{moment.isoformat()}'"


def timestamp_literal(moment: date | datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.expr(_timestamp_sql(moment) if moment else "CAST(NULL AS timestamp_ntz)")


def floor_div(dividend: Column | str, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without casting to double."""
    dividend = as_column(dividend)
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def _null_if_out_of_range(ms_col: str) -> str:
    return f"if({ms_col} >= {-MAX_MS} AND {ms_col} <= {MAX_MS}, {ms_col}, NULL)"


def ms_to_timestamp(ms_col: str) -> Column:
    """Convert epoch milliseconds to a timestamp. Values outside the timestamp range become null."""
    return F.expr(
        f"timestampadd(MILLISECOND, {_null_if_out_of_range(ms_col)}, {_timestamp_sql(EPOCH)})"
    )


def ms_to_micros(ms_col: str) -> Column:
    """Convert epoch milliseconds to epoch microseconds. Values outside the timestamp range become null."""
    return F.expr(f"{_null_if_out_of_range(ms_col)} * 1000")


def ms_to_date(ms_col: str) -> Column:
    """Convert epoch milliseconds to a date. Values outside the timestamp range become null."""
    epoch_days = f"({_null_if_out_of_range(ms_col)} + {MAX_MS}) div {MS_PER_DAY} - {MAX_MS // MS_PER_DAY}"
    return F.expr(f"date_from_unix_date(CAST({epoch_days} AS int))")


def ms_to_month(ms_col: str) -> Column:
    return F.trunc(ms_to_date(ms_col), "month")


def timestamp_to_date(moment: Column | str) -> Column:
    return as_column(moment).cast("date")


def timestamp_to_month(moment: Column | str) -> Column:
    return F.trunc(timestamp_to_date(moment), "month")


def timestamp_to_micros(moment: Column | str) -> Column:
    """Convert to epoch microseconds. Avoids ``unix_micros`` and ``timestamp_diff``, which use the session time zone."""
    day = timestamp_to_date(moment)
    # Casting an interval truncates it to whole seconds, so multiply by 1,000,000 first to get microseconds.
    micros_of_day = ((as_column(moment) - day) * 1_000_000).cast("bigint")
    return F.unix_date(day) * (MS_PER_DAY * 1000) + micros_of_day


def micros_to_timestamp(micros: Column | str) -> Column:
    return F.timestamp_add("MICROSECOND", micros, timestamp_literal(EPOCH))


def timestamp_to_ms(moment: Column | str) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    return floor_div(timestamp_to_micros(moment), 1000)


def slot_of(moment: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size time bucket containing the timestamp, counted from the epoch."""
    return floor_div(
        timestamp_to_micros(moment), bucket_size // timedelta(microseconds=1)
    )


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    start = timestamp_to_date(start)
    end = timestamp_to_date(end)
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


@dataclass(frozen=True)
class Period:
    """A half-open date range ``[start, end)``. A bound of ``None`` means unbounded."""

    start: date | None = None
    end: date | None = None

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)

    def holds(self, moment: str) -> Column:
        """Return whether a timestamp or date column falls within the period, or null for null input."""
        return self._within(moment, _timestamp_sql)

    def holds_ms(self, ms_col: str) -> Column:
        """Return whether an epoch-millisecond column falls within the period, or null for null input.

        The bounds are converted rather than the column, which allows Parquet predicate pushdown.
        """
        return self._within(ms_col, epoch_ms)

    def __contains__(self, day: date) -> bool:
        return (self.start or date.min) <= day < (self.end or date.max)

    def covers(self, other: Period) -> bool:
        covers_start = (self.start or date.min) <= (other.start or date.min)
        return covers_start and (other.end or date.max) <= (self.end or date.max)

    def whole_months(self) -> Period:
        """Return the period expanded to calendar month boundaries."""
        start = self.start and self.start.replace(day=1)
        end = self.end and (self.last_day.replace(day=1) + timedelta(days=31)).replace(
            day=1
        )
        return Period(start, end)

    def days(self) -> Column:
        """Return an array of all dates in the period. Both bounds must be set."""
        return F.sequence(F.lit(self.start), F.lit(self.last_day))

    def bounds(
        self, column: str, to_literal: Callable[[date], str | int] = _timestamp_sql
    ) -> list[str]:
        """Return a SQL predicate on the column for each bound that is set."""
        return [
            f"{column} {op} {to_literal(day)}"
            for op, day in ((">=", self.start), ("<", self.end))
            if day
        ]

    def _within(self, column: str, to_literal: Callable[[date], str | int]) -> Column:
        return F.expr(
            " AND ".join(self.bounds(column, to_literal))
            or f"if({column} IS NULL, NULL, true)"
        )
