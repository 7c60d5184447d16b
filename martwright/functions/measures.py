"""Sum and ratio expressions with the data types and null handling used in published reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from martwright.functions.times import as_column

MONEY = DecimalType(28, 2)


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(as_column(value), F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(value))


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, returning null for empty or all-null input."""
    return F.sum(amount).cast(MONEY)


def sum_money_or_zero(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, returning 0 for empty or all-null input."""
    return total(amount).cast(MONEY)


def round_to_cents(amount: Column) -> Column:
    """Round to two decimals, half away from zero."""
    return F.round(amount, 2).cast(MONEY)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
