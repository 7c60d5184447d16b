from collections import defaultdict
from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F

from martwright.operators import as_of
from martwright.operators.as_of import as_of_join
from martwright.operators.percentiles import exact_percentile, build_ranked_histogram
from martwright.operators.running import Last, Min, Sum, with_running_aggregates
from martwright.operators.slices import MIN_SLICE_SETTING
from martwright.operators.trailing import with_trailing_sums
from tests.support.compare import assert_same_rows
from tests.support.settings import spark_settings
from tests.support.tables import frame

SCHEMA = "key string, time bigint, id bigint, value bigint"


@pytest.fixture(params=["1000000", "1"], ids=["whole groups", "sliced groups"])
def slicing(spark, request):
    with spark_settings(spark, {MIN_SLICE_SETTING: request.param}):
        yield


def make_random_rows(seed: int, times: list) -> list[tuple]:
    """Generate rows skewed towards one key and the null key. Most values are null, so some slices are all null."""
    rng = Random(seed)
    keys = ["hot"] * 6 + [None] * 3 + ["a", "b"]
    values = [None] * 30 + list(range(-5, 5))
    return [
        (rng.choice(keys), rng.choice(times), row_id, rng.choice(values))
        for row_id in range(300)
    ]


def test_running_aggregates_cover_preceding_rows(spark, slicing):
    rows = make_random_rows(1, [None, -(2**63), *range(-3, 9)])
    expected, values_by_key = [], defaultdict(list)
    for key, _, row_id, value in sorted(
        rows, key=lambda row: (row[1] is not None, row[1] or 0, row[2])
    ):
        values = values_by_key[key]
        expected.append(
            (
                row_id,
                sum(values),
                min(values, default=None),
                values[-1] if values else None,
            )
        )
        values.extend([] if value is None else [value])

    value = F.col("value")
    result = with_running_aggregates(
        frame(spark, SCHEMA, rows),
        ["key"],
        ["time", "id"],
        sum=Sum(value),
        min=Min(value),
        last=Last(value),
    )
    assert_same_rows(result.select("id", "sum", "min", "last").collect(), expected)


def test_running_aggregates_handle_empty_input(spark, slicing):
    assert (
        with_running_aggregates(
            frame(spark, SCHEMA, []), ["key"], ["id"], before=Sum(F.lit(1))
        ).collect()
        == []
    )


def test_single_group_with_tied_times_is_spread_across_partitions(spark):
    df = spark.range(40_000).withColumn("time", F.lit(7))
    with spark_settings(
        spark,
        {
            MIN_SLICE_SETTING: "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        numbered_df = with_running_aggregates(
            df, [], ["time", "id"], before=Sum(F.lit(1))
        )
        partition_counts = (
            numbered_df.where("before = id")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert sum(count for _, count in partition_counts) == 40_000
    assert max(count for _, count in partition_counts) < 40_000 / 3


@pytest.mark.parametrize("crowded_above", [1000, 5], ids=["lookup", "timeline"])
def test_as_of_join_matches_latest_version_at_or_before_row_time(
    spark, slicing, crowded_above
):
    rows = make_random_rows(2, [None, *range(40)])
    versions = make_random_rows(3, [None, *range(5, 40, 3)])[:60]

    def get_version_as_of(key, time):
        if key is None or time is None:
            return None
        candidates = [
            (ts, version_id)
            for k, ts, version_id, _ in versions
            if k == key and ts is not None and ts <= time
        ]
        return max(candidates)[1] if candidates else None

    order_by = (F.col("time"), F.col("id"))
    dfs = (frame(spark, SCHEMA, side) for side in (rows, versions))
    joined_df = as_of_join(*dfs, ["key"], order_by, order_by, "version", crowded_above)
    expected = [(row_id, get_version_as_of(key, time)) for key, time, row_id, _ in rows]
    assert_same_rows(joined_df.select("id", "version.id").collect(), expected)


def test_as_of_join_uses_timeline_path_only_for_skewed_keys(spark, monkeypatch):
    original_by_timeline = as_of._by_timeline
    timeline_keys = set()

    def timeline_spy(df, versions_df, on):
        timeline_keys.update(row.key for row in df.collect())
        return original_by_timeline(df, versions_df, on)

    monkeypatch.setattr(as_of, "_by_timeline", timeline_spy)
    df = frame(spark, SCHEMA, [("hot", 7, 1, 0), ("calm", 7, 2, 0), (None, 7, 3, 0)])
    versions_df = frame(
        spark,
        SCHEMA,
        [*(("hot", time, time, 0) for time in range(101)), ("calm", 1, 200, 0)],
    )
    order_by = (F.col("time"), F.col("id"))
    joined_df = as_of_join(df, versions_df, ["key"], order_by, order_by, "version")
    assert_same_rows(
        joined_df.select("id", "version.id").collect(), [(1, 7), (2, 200), (3, None)]
    )
    assert timeline_keys == {"hot"}


def test_trailing_sums_include_window_end_and_exclude_window_start(spark, slicing):
    rows = make_random_rows(4, list(range(0, 60, 2)) + [1, 3])
    expected = []
    for key, time, row_id, _ in rows:
        group = [
            (ts, value or 0) for other_key, ts, _, value in rows if other_key == key
        ]
        count = sum(ts == time for ts, _ in group)
        amount = sum(value for ts, value in group if time - 10 < ts <= time)
        expected.append(
            (
                row_id,
                count,
                amount,
                max((ts for ts, _ in group if ts < time), default=None),
            )
        )

    sums = {"count": (F.lit(1), 1), "amount": (F.col("value"), 10)}
    result = with_trailing_sums(
        frame(spark, SCHEMA, rows),
        ["key"],
        "time",
        "id",
        sums,
        previous_time="previous",
    )
    assert_same_rows(
        result.select("id", "count", "amount", "previous").collect(), expected
    )


def test_exact_percentiles_skip_nulls(spark, slicing):
    rows = [
        *make_random_rows(5, [None] * 20 + list(range(-50, 150))),
        ("only nulls", None, 999, None),
    ]
    percentiles = (1, 50, 99, 100)
    expected = []
    for key in {row[0] for row in rows}:
        values = sorted(
            time for row_key, time, _, _ in rows if row_key == key and time is not None
        )
        expected.append(
            (
                key,
                *(
                    values[ceil(len(values) * p / 100) - 1] if values else None
                    for p in percentiles
                ),
            )
        )

    histogram = build_ranked_histogram(frame(spark, SCHEMA, rows), ["key"], "time")
    result = histogram.groupBy("key").agg(
        *(exact_percentile("time", percentile) for percentile in percentiles)
    )
    assert_same_rows(result.collect(), expected)
