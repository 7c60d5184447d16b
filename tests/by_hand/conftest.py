"""These tests compare each report with expected rows calculated by hand from its definition."""

from datetime import date
from decimal import Decimal

import pytest


def plain(value):
    """Normalise a value for comparison: format dates without midnight or zero seconds, and round to four decimal places."""
    if isinstance(value, date):
        return str(value).removesuffix(" 00:00:00").removesuffix(":00")
    return round(float(value), 4) if isinstance(value, float | Decimal) else value


@pytest.fixture
def rows_of(spark, inputs_of):
    """Run a query on the given tables, assert that it has no duplicate rows, and return the normalised rows as a set."""

    def run_query(query, *args, **tables) -> set[tuple]:
        rows = [
            tuple(map(plain, row))
            for row in query(spark, inputs_of(**tables), *args).collect()
        ]
        assert len(set(rows)) == len(rows)
        return set(rows)

    return run_query
