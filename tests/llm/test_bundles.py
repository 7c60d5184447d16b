import pyarrow as pa
import pytest

from martwright.llm import bundles
from martwright.llm.bundles import LookupRequests
from tests.support.tables import frame

KEYS = [(n << 56) + abs(n) for n in range(-128, 128)]


def ask(spark, rows: list[tuple[int, list[int]]]) -> LookupRequests:
    def to_request_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.select(["asker", "keys"]).append_column("note", batch["asker"])

    return LookupRequests.ask(
        frame(spark, "asker long, keys array<long>", rows).coalesce(1),
        to_request_batch,
        "note long",
        len(KEYS),
    )


def test_deduplicates_lookup_keys_across_rows(spark):
    requests = ask(spark, [(requester_id, KEYS) for requester_id in range(50)])
    assert requests.written.measures["key_bytes"] == 8 * len(KEYS)
    assert requests.written.count == 50 + bundles.MIN_BLOCKS


@pytest.mark.parametrize("keys_per_bundle", [40, 10_000])
def test_returns_results_once_per_requester_in_request_order(
    spark, monkeypatch, keys_per_bundle
):
    monkeypatch.setattr(bundles, "KEYS_PER_BUNDLE", keys_per_bundle)
    monkeypatch.setattr(bundles, "ANSWERED_AT_ONCE", 2)
    names, rows = {key: f"#{key}" for key in KEYS[:200]}, [
        (step, KEYS[::-step]) for step in range(1, 20)
    ]

    def look_up_names(keys, entries: pa.Table) -> pa.RecordBatch:
        names_by_key = dict(
            zip(entries["key"].to_pylist(), entries["name"].to_pylist())
        )
        return pa.record_batch(
            {"name": pa.array([names_by_key.get(key) for key in keys], pa.string())}
        )

    lookup_df = frame(spark, "key long, name string", list(names.items()))
    result_df = ask(spark, [*rows, (0, []), *rows]).answers(
        lookup_df, look_up_names, {"name": "string"}
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (requester_id, [*map(names.get, keys)]) for requester_id, keys in rows
    ]
