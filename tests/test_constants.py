from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from martwright.functions.constants import count_bounds_at_most


@pytest.mark.parametrize(
    "bounds", [[], [3], [5, 1, 5, 9], list(range(0, 14, 2)), list(range(8))], ids=len
)
def test_count_bounds_at_most_matches_bisect_right(spark, bounds):
    result = (
        spark.range(-1, 15)
        .select("id", count_bounds_at_most(F.col("id"), bounds, "bigint"))
        .collect()
    )
    assert dict(result) == {
        value: bisect_right(sorted(bounds), value) for value in range(-1, 15)
    }
