from martwright.operators.itemsets import find_frequent_itemsets, greedy_set_cover
from tests.support.compare import assert_same_rows
from tests.support.tables import frame

SCHEMA = "items array<string>, weight bigint, other bigint"


def test_large_infrequent_itemset_is_not_expanded(spark):
    large_itemset = [f"item {i:02d}" for i in range(60)]
    df = frame(
        spark, SCHEMA, [(large_itemset, 1, 1), (large_itemset[:2], 2, 5), ([], 9, 9)]
    )
    expected = [
        (large_itemset[:1], 3, 6),
        (large_itemset[1:2], 3, 6),
        (large_itemset[:2], 3, 6),
    ]
    assert_same_rows(
        find_frequent_itemsets(df, "items", ["weight", "other"], 3).collect(), expected
    )


def test_set_cover_breaks_ties_by_cost_then_name_and_stops_at_zero_gain(spark):
    itemsets = [
        (["a", "b"], 5, 0),
        (["a"], 0, 2),
        (["c"], 1, 1),
        (["Z"], 1, 1),
        (["d"], 0, 7),
        ([], 4, 0),
    ]
    result = greedy_set_cover(
        frame(spark, SCHEMA, itemsets), "items", gain="weight", cost="other"
    )
    assert_same_rows(
        result.collect(), [(1, "b", 5, 0, 5), (2, "Z", 1, 1, 6), (3, "c", 1, 1, 7)]
    )


def test_set_cover_handles_empty_input(spark):
    assert (
        greedy_set_cover(
            frame(spark, SCHEMA, []), "items", gain="weight", cost="other"
        ).collect()
        == []
    )
