from collections import defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq

from martwright.llm.queries import read_table, shard_assignment
from martwright.llm.sharding import fill, shard_documents, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, split


def group_by_shard(rows) -> dict:
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


def compute_skew_ratio(shards: dict, load_fn) -> float:
    loads = [sum(map(load_fn, shard_rows)) for shard_rows in shards.values()]
    return max(loads) / min(loads)


def test_fill_assigns_items_by_highest_dot_product_with_remaining_capacity():
    capacity = np.array([[10, 2, 3], [8, 9, 3]])
    assert fill(np.array([[1, 6, 1], [5, 1, 1], [3, 0, 1]]), capacity).tolist() == [
        1,
        0,
        1,
    ]
    assert capacity.tolist() == [[5, 1, 2], [4, 3, 1]]


def test_balances_bytes_tokens_and_rows_and_colocates_duplicates(spark, as_if_large):
    rng = Random(1)
    texts = [
        f"{n} " + rng.choice(("a ", "b" * 30)) * int(rng.lognormvariate(3, 1))
        for n in range(9_000)
    ]
    texts += [text for text in texts[:20] for _ in range(rng.randint(2, 150))]
    result = shard_documents(documents(spark, texts)).collect()
    shards = group_by_shard(result)
    assert sorted(shards) == list(range(8))
    assert (
        max(
            compute_skew_ratio(shards, load_fn)
            for load_fn in (
                lambda row: row.size,
                lambda row: row.n_tokens,
                lambda row: 1,
            )
        )
        < 1.03
    )
    assert len({(row.text, row.shard) for row in result}) == len(set(texts))
    assert sorted(
        shard_documents(documents(spark, texts).repartition(5)).collect()
    ) == sorted(result)


def test_oversized_group_is_split_across_shards(spark):
    texts = ["the same text"] * 6_000 + [f"a text {i:06d}" for i in range(12_000)]
    assert (
        compute_skew_ratio(
            group_by_shard(shard_documents(documents(spark, texts)).collect()),
            lambda row: row.size,
        )
        < 1.03
    )


def test_edge_case_texts_are_sized_correctly_and_written_in_slot_order(spark, tmp_path):
    sharded_df = shard_documents(documents(spark, EDGE_CASE_TEXTS), shards=3)
    result = collect_by_id(sharded_df)
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert (result[doc_id].size, result[doc_id].n_tokens) == (
            len((text or "").encode()) + 1,
            len(split(text)) + 1,
        )
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, shard_rows in group_by_shard(result.values()).items():
        assert pq.read_table(tmp_path / "shards" / f"shard={shard}")[
            "slot"
        ].to_pylist() == list(range(len(shard_rows)))


def test_shard_assignment_covers_every_document(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    result = collect_by_id(shard_assignment(spark, data_dir))
    texts = {
        row.doc_id: row.text.encode()
        for row in read_table(spark, data_dir, "documents").collect()
    }
    assert {doc_id: row.text_crc32 for doc_id, row in result.items()} == {
        doc_id: crc32(text) for doc_id, text in texts.items()
    }
    assert (
        compute_skew_ratio(group_by_shard(result.values()), lambda row: row.size) < 1.1
    )
