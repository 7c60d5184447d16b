from itertools import pairwise
from random import Random

from martwright.operators.ancestry import find_roots
from martwright.operators.components import connected_components
from martwright.operators.trails import trace_transfer_chains
from tests.support.compare import assert_same_rows
from tests.support.tables import frame


def test_connected_components_of_shuffled_chain_star_and_cycle(spark):
    nodes = Random(1).sample(range(-500, 500), 400)
    chain = nodes[:250]
    star = nodes[250:380]
    cycle = nodes[380:]
    ignored_edges = [(900, 900), (901, None)]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        *pairwise(cycle + cycle[:2]),
        *ignored_edges,
    ]
    result = connected_components(frame(spark, "a bigint, b bigint", edges), "a", "b")
    assert_same_rows(
        result.collect(),
        [(node, min(group)) for group in (chain, star, cycle) for node in group],
    )


def test_connected_components_of_empty_graph(spark):
    assert (
        connected_components(frame(spark, "a bigint, b bigint", []), "a", "b").collect()
        == []
    )


def test_finds_roots_of_deep_broken_and_cyclic_chains(spark):
    deep = [(0, None), *((node, node - 1) for node in range(1, 130))]
    broken = [(200, 999), (201, 200), (202, 201), (203, 201)]
    cyclic = [(300, 300), (310, 311), (311, 312), (312, 310), (313, 310), (314, 313)]
    result = find_roots(
        frame(spark, "id bigint, parent bigint", deep + broken + cyclic), "id", "parent"
    )
    expected = [
        *((node, 0, node, "complete") for node in range(1, 130)),
        *(
            (node, 200, depth, "broken")
            for node, depth in ((200, 0), (201, 1), (202, 2), (203, 2))
        ),
        *((node, None, None, "loop") for node, _ in cyclic),
    ]
    assert_same_rows(result.collect(), expected)


def test_transfer_chains_match_brute_force(spark):
    rng, max_wait = Random(2), 7
    transfers = [
        (i, rng.randrange(6), rng.randrange(6), rng.randint(-30, 30), i < 4)
        for i in range(150)
    ]
    hops = {}
    for transfer_id, source, _, time, is_start in sorted(
        transfers, key=lambda transfer: transfer[3]
    ):
        predecessors = [
            i
            for i, _, target, ts, _ in transfers
            if target == source and 0 < time - ts <= max_wait
        ]
        predecessor_hops = (
            [0] if is_start else [hops[i] for i in predecessors if i in hops]
        )
        if predecessor_hops:
            hops[transfer_id] = min(predecessor_hops) + 1

    df = frame(
        spark,
        "id bigint, source bigint, target bigint, time bigint, is_start boolean",
        transfers,
    )
    assert max(hops.values()) > 4
    assert_same_rows(
        trace_transfer_chains(df, max_wait).select("id", "hops").collect(), hops.items()
    )


def test_long_chain_needs_far_fewer_iterations_than_hops(spark, written_plans):
    chain = [(step, step, step + 1, step * 5, step == 0) for step in range(200)]
    shortcut = (999, 100, 102, 501, False)
    df = frame(
        spark,
        "id bigint, source bigint, target bigint, time bigint, is_start boolean",
        [*chain, shortcut],
    )
    expected = [*((step, step + 1 - (step >= 102)) for step in range(200)), (999, 101)]
    assert_same_rows(
        trace_transfer_chains(df, max_wait=9).select("id", "hops").collect(), expected
    )
    assert len(written_plans) < 25
