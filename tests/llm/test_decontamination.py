from itertools import product
from random import Random

from martwright.llm.decontamination import (
    TilingConfig,
    _find_shared_seeds,
    find_contamination,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose
from tests.support.tables import frame

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_greedy_tiling(
    item: list[str], document: list[str], min_match: int
) -> list[tuple[int, int, int]]:
    item, document, tiles = list(item), list(document), []

    def match_length(i: int, j: int) -> int:
        token_matches = [
            a is not None and a == b for a, b in zip(item[i:], document[j:])
        ]
        return [*token_matches, False].index(False)

    while True:
        i, j = max(
            product(range(len(item)), range(len(document))),
            key=lambda start: match_length(*start),
        )
        if (size := match_length(i, j)) < min_match:
            return sorted(tiles)
        item[i : i + size] = document[j : j + size] = [None] * size
        tiles.append((i, j, size))


def test_tiles_match_reference_implementation(spark, as_if_large):
    rng = Random(3)
    items, texts = (
        [rng.choices("aabc", k=rng.randint(2, max_length)) for _ in range(12)]
        for max_length in (20, 50)
    )
    benchmark_df = frame(
        spark,
        BENCHMARK_SCHEMA,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
    )
    actual = collect_by_id(
        find_contamination(
            documents(spark, map(" ".join, texts)), benchmark_df, TilingConfig(3, 0.6)
        )
    )
    for doc_id, text in enumerate(texts):
        tiles_by_item = {
            item_id: reference_greedy_tiling(item, text, 3)
            for item_id, item in enumerate(items)
        }
        expected = {
            n: tiles
            for n, tiles in tiles_by_item.items()
            if sum(tile[2] for tile in tiles) / len(items[n]) >= 0.6
        }
        assert {
            match.item_id: match.tiles for match in actual[doc_id].matches
        } == expected


def test_detects_reordered_and_reformatted_items_and_ignores_incidental_overlap(spark):
    lines = prose(1, 40).split("\n")
    contaminated_texts = [
        f"{prose(2, 30_000)} {' '.join(lines)}",
        f" {prose(3)} ".join(reversed(lines)),
        "“" + "!! ".join(" ".join(lines).upper().split()) + "”",
        " ".join(lines[:2]),
    ]
    clean_texts = [f"{lines[0]} " * 50, *EDGE_CASE_TEXTS]
    benchmark_df = frame(
        spark,
        BENCHMARK_SCHEMA,
        [*[(7, prose(1, 40))] * 2, (7, prose(8)), (8, None), (9, ""), (10, "one")],
    )
    actual = collect_by_id(
        find_contamination(
            documents(spark, contaminated_texts + clean_texts), benchmark_df
        )
    )
    matches = [
        (n, match.item_id, match.coverage, len(match.tiles))
        for n in actual
        for match in actual[n].matches
    ]
    assert sorted(matches) == [
        (0, 7, 1.0, 1),
        (1, 7, 1.0, 4),
        (2, 7, 1.0, 1),
        (3, 7, 0.5, 1),
    ]
    assert sorted(n for n, row in actual.items() if row.contaminated) == [0, 1, 2, 3]


def test_tiles_repeated_token_without_cross_joining_positions(spark):
    benchmark_df = frame(spark, BENCHMARK_SCHEMA, [(1, "la " * 5_000)])
    [row] = find_contamination(
        documents(spark, ["la " * 50_000]), benchmark_df
    ).collect()
    assert row.matches[0].tiles == [(0, 0, 5_000)]


def test_boilerplate_creates_no_candidate_pairs_but_counts_towards_coverage(spark):
    boilerplate = "which of the following statements is true"
    benchmark_df = frame(
        spark,
        BENCHMARK_SCHEMA,
        [(item_id, f"{boilerplate} {prose(item_id, 13)}") for item_id in range(100)],
    )
    contaminated_text = f"{' '.join(prose(7, 13).split()[5:9])} and {boilerplate}"
    documents_df = documents(
        spark, [contaminated_text, *(f"{boilerplate} {n}" for n in range(100))]
    )
    assert {
        (row.doc_id, row.item_id)
        for row in _find_shared_seeds(
            documents_df, benchmark_df, TilingConfig()
        ).collect()
    } == {(0, 7)}
    [row] = (
        find_contamination(documents_df, benchmark_df).where("contaminated").collect()
    )
    assert row.matches == [(0.55, 7, [(0, 5, 7), (12, 0, 4)])]


def test_empty_benchmark_flags_no_documents(spark):
    [row] = find_contamination(
        documents(spark, [prose(1)]), frame(spark, BENCHMARK_SCHEMA, [])
    ).collect()
    assert (row.contaminated, row.matches) == (False, [])
