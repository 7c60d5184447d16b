"""Check each query's result against its reference SQL, where one exists."""

import pytest

from martwright.catalog import QUERIES
from martwright.statements import sql_for
from tests.support.compare import assert_matches_sql

pytestmark = pytest.mark.parametrize(
    "query", list(filter(sql_for, QUERIES.values())), ids=lambda query: query.__name__
)


def test_query_matches_reference_sql_on_bank_tables(spark, data_root, query):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(query(spark, data_dir), query, data_dir)
