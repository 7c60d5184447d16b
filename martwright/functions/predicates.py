"""Shared predicates that keep null and case handling consistent across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.times import as_column


def isin_ignore_case(column: Column | str, *values: str) -> Column:
    """Check whether the column matches any of ``values``, ignoring case. Whitespace is not trimmed."""
    return F.lower(column).isin(sorted({value.lower() for value in values}))


def is_true(condition: Column | str) -> Column:
    """Coalesce a null condition to false, so that negating it keeps rows where the condition is null."""
    return F.coalesce(as_column(condition), F.lit(False))


def all_not_null(*columns: str) -> Column:
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))
