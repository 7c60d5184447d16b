from fractions import Fraction
from random import Random

import pytest

from martwright.operators import followers as operator
from martwright.operators.followers import find_shortest_waits
from tests.support.compare import assert_same_rows
from tests.support.tables import frame

SCHEMA = "id bigint, key string, time bigint, amount bigint"
MAX_AMOUNT = 10**18 - 1


def make_random_rows(rng: Random) -> list[tuple]:
    amounts = [
        *range(1, 12),
        *range(78, 128),
        MAX_AMOUNT,
        MAX_AMOUNT * 4 // 5,
        MAX_AMOUNT * 4 // 5 + 1,
    ]
    keys = ["hot"] * 5 + ["a", "b", None]
    return [
        (row_id, rng.choice(keys), rng.randint(-80, 120), rng.choice(amounts))
        for row_id in range(400)
    ]


@pytest.mark.parametrize(
    "crowded_above", [0, 4, 1000], ids=["all cells crowded", "some", "none"]
)
@pytest.mark.parametrize(
    ("max_wait", "share"), [(21, Fraction(4, 5)), (32, Fraction(1, 2))]
)
def test_shortest_waits_match_brute_force(
    spark, as_if_large, crowded_above, max_wait, share
):
    rng = Random(max_wait)
    leads = make_random_rows(rng)
    followers = make_random_rows(rng)
    expected = []
    for lead_id, key, time, amount in leads:
        waits = [
            f_time - time
            for _, f_key, f_time, f_amount in followers
            if key is not None
            and f_key == key
            and 0 < f_time - time <= max_wait
            and share * amount <= f_amount <= amount
        ]
        expected.extend([(lead_id, min(waits))] if waits else [])

    dfs = (frame(spark, SCHEMA, rows) for rows in (leads, followers))
    result = find_shortest_waits(*dfs, ["key"], max_wait, share, crowded_above)
    assert_same_rows(result.select("id", "wait").collect(), expected)


@pytest.mark.parametrize(
    "sizes", [(600, 40_000), (40_000, 600)], ids=["few leads", "few followers"]
)
def test_cell_skewed_on_one_side_skips_pairwise_join(spark, monkeypatch, sizes):
    original_join = operator._by_joining
    join_counts = []

    def join_spy(*args):
        join_counts.append(original_join(*args).count())
        return original_join(*args)

    def make_cell_df(size: int, start_time: int):
        return spark.range(size).selectExpr(
            "id", "'hot' AS key", f"{start_time} + id AS time", "100L AS amount"
        )

    monkeypatch.setattr(operator, "_by_joining", join_spy)
    result = find_shortest_waits(
        make_cell_df(sizes[0], 0),
        make_cell_df(sizes[1], 500),
        ["key"],
        60_000,
        Fraction(4, 5),
    )
    expected = [
        (lead_id, max(500 - lead_id, 1))
        for lead_id in range(min(sizes[0], 499 + sizes[1]))
    ]
    assert_same_rows(result.select("id", "wait").collect(), expected)
    assert join_counts == [0]


def test_rejects_min_share_of_one(spark):
    df = frame(spark, SCHEMA, [])
    with pytest.raises(ValueError, match="min_share"):
        find_shortest_waits(df, df, ["key"], 10, Fraction(1))
