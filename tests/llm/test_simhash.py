from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from martwright.llm.simhash import (
    SimHash,
    find_similar_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, lower_ascii, prose, split
from tests.support.compare import assert_same_rows
from tests.support.plans import find_join_types
from tests.support.tables import frame


def plain_fingerprint(text: str | None) -> int:
    words = split(lower_ascii(text))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


@pytest.mark.parametrize(
    ("distance", "segment_bits"), [(0, 2), (1, 4), (2, 2), (2, 8), (3, 4), (4, 16)]
)
def test_similar_pairs_match_brute_force(spark, distance, segment_bits):
    rng = Random(distance)
    fingerprints = [0, 2**64 - 1, 2**63, 3 << 62, 0x5A5A_F00F_1234_8765]
    for _ in range(300):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ 1 << rng.choice([0, 1, 2, 3, 17, 31, 32, 60, 61, 62, 63])
        )
    signed = sorted({value - (value >> 63 << 64) for value in fingerprints})
    expected = {
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }
    df = frame(spark, "fingerprint long", [(value,) for value in signed])
    assert (
        set(
            map(
                tuple,
                find_similar_pairs(df, SimHash(3, distance, segment_bits)).collect(),
            )
        )
        == expected
    )


def test_near_duplicate_groups_match_brute_force(spark):
    edited, words = [], split(prose(5, 500))
    for step in range(40):
        words[step * 12] = f"edit{step}"
        edited.append(" ".join(words))
    texts = [
        *edited[::-1],
        *EDGE_CASE_TEXTS,
        *[prose(6)] * 3,
        prose(6).replace("b", "B").replace(" ", "\t"),
        prose(7),
    ]
    hashes = list(map(plain_fingerprint, texts))
    labels = list(range(len(texts)))
    for _ in texts:
        labels = [
            min(label for label, b in zip(labels, hashes) if (a ^ b).bit_count() <= 2)
            for a in hashes
        ]
    assert any(
        (hashes[doc_id] ^ hashes[label]).bit_count() > 2
        for doc_id, label in enumerate(labels)
    )

    df = documents(spark, texts)
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", label) for doc_id, label in enumerate(labels)
    ]
    assert_same_rows(near_duplicate_groups(df).collect(), expected)
    assert sorted(row.doc_id for row in drop_near_duplicates(df).collect()) == sorted(
        set(labels)
    )


def test_cell_join_is_not_broadcast_for_small_input(spark, written_plans):
    near_duplicate_groups(documents(spark, map(prose, range(20))))
    assert find_join_types("cell", *written_plans) == {"SortMergeJoin"}


def test_rejects_invalid_segment_bits():
    with pytest.raises(ValueError, match="segment_bits=3"):
        SimHash(segment_bits=3)
