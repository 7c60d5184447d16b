"""Look up each text's keys in a table of any size, in bundles, without shuffling one row per key.

Adjacent texts form a bundle, whose keys are deduplicated so that a hot key does not skew one task. The table is
partitioned into blocks by the leading bits of its keys, which must be hashes. Each bundle exchanges one request row
and one response row with each block it needs, and each text's ``picks`` are its indices into the bundle's results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.words import to_binary_array
from martwright.sources.scratch import MaterialisedResult, materialise

KEYS_PER_BUNDLE = 1 << 18
ENTRIES_PER_BLOCK = 1 << 16
ANSWERED_AT_ONCE = 1 << 18
MIN_BLOCKS = 128


@dataclass(frozen=True)
class LookupRequests:
    """Materialised requests. A ``written`` row holds a bundle's ``keys`` for a ``block``, or the ``picks`` of an ``asker``."""

    written: MaterialisedResult
    block_bits: int

    @classmethod
    def ask(
        cls,
        rows: DataFrame,
        extract_keys: Callable[[pa.RecordBatch], pa.RecordBatch],
        metadata_ddl: str,
        n_entries: int,
    ) -> LookupRequests:
        """Bundle the rows' lookup requests for a table of about ``n_entries`` entries.

        ``extract_keys`` returns each row's requester id (``asker``), its ``keys`` list and the columns in ``metadata_ddl``.
        """
        block_bits = compute_block_bits(n_entries // ENTRIES_PER_BLOCK)

        def build_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                requests = extract_keys(batch).append_column("number", batch["number"])
                lengths = requests["keys"].value_lengths().to_numpy()
                requests = requests.filter(lengths > 0)
                bundle_indices = np.cumsum(lengths[lengths > 0]) // KEYS_PER_BUNDLE
                for start, end in pairwise(_find_run_boundaries(bundle_indices)):
                    yield from _build_bundle(
                        requests[start:end], block_bits
                    ).to_batches()

        schema = f"asker long, {metadata_ddl}, picks binary, block long, keys binary, bundle long"
        bundled = rows.withColumn("number", F.monotonically_increasing_id()).mapInArrow(
            build_bundles, schema
        )
        return cls(
            materialise(bundled, key_bytes=F.sum(F.octet_length("keys"))), block_bits
        )

    @property
    def askers(self) -> DataFrame:
        """The requester rows that have at least one key, with their metadata columns."""
        return self.written.rows.where(F.col("block").isNull())

    def answers(
        self,
        table: DataFrame,
        lookup_fn: Callable[[np.ndarray, pa.Table], pa.RecordBatch],
        fields: dict[str, str],
        beside: str | None = None,
    ) -> DataFrame:
        """Return one row per distinct ``asker``, with an array aligned to its keys for each of ``fields`` (name to type).

        ``lookup_fn`` returns the fields for the given keys from the ``table`` rows whose ``key`` is in the same block.
        ``beside`` optionally names a metadata column with one packed int32 per key, which is returned as the first array.
        """

        def lookup_block(requests: pa.Table, entries: pa.Table) -> pa.Table:
            keys, offsets = _unpack_arrays(requests["keys"], np.int64)
            results = split_columns_at_offsets(lookup_fn(keys, entries), offsets)
            return pa.table(
                {
                    "bundle": requests["bundle"],
                    "first_key": keys[offsets[:-1]],
                    **results,
                }
            )

        def distribute_responses(requesters: pa.Table, responses: pa.Table) -> pa.Table:
            sorted_responses, (key_indices, offsets) = responses.sort_by(
                "first_key"
            ), _unpack_arrays(requesters["picks"], np.int32)
            columns = {
                name: _unpack_arrays(requesters[name], np.int32)[0]
                for name in metadata_fields
            }
            columns |= {
                name: sorted_responses[name]
                .combine_chunks()
                .flatten()
                .take(key_indices)
                for name in fields
            }
            return pa.table(
                {
                    "asker": requesters["asker"],
                    **split_columns_at_offsets(pa.record_batch(columns), offsets),
                }
            )

        metadata_fields = {beside: "int"} if beside else {}
        # When requested keys far outnumber table entries, replicate each block and salt by bundle to spread the load.
        n_replicas = (
            (self.written.measures["key_bytes"] or 0) // 8 >> self.block_bits
        ) // ANSWERED_AT_ONCE + 1
        requests = self.written.rows.where(F.col("block").isNotNull())
        requests = requests.select(
            "block",
            F.pmod(F.hash("bundle"), F.lit(n_replicas)).alias("copy"),
            "bundle",
            "keys",
        )
        replica_id = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(
            "copy"
        )
        entries = table.select(
            F.shiftright("key", 64 - self.block_bits).alias("block"), replica_id, "*"
        )
        by_block = requests.groupBy("block", "copy").cogroup(
            entries.groupBy("block", "copy")
        )
        responses = by_block.applyInArrow(
            lookup_block, f"bundle long, first_key long, {_format_array_ddl(fields)}"
        )
        # Deduplicate requesters by lowest bundle id, so that task retries are deterministic.
        deduplicated = self.askers.groupBy("asker").agg(
            F.min(F.struct("bundle", "picks", *metadata_fields)).alias("own")
        )
        by_bundle = (
            deduplicated.select("asker", "own.*")
            .groupBy("bundle")
            .cogroup(responses.groupBy("bundle"))
        )
        return by_bundle.applyInArrow(
            distribute_responses,
            f"asker long, {_format_array_ddl(metadata_fields | fields)}",
        )


def compute_block_bits(n_blocks: int) -> int:
    """Return the number of leading key bits needed for ``n_blocks`` blocks, or at least ``MIN_BLOCKS`` for parallelism."""
    return (max(n_blocks, MIN_BLOCKS) - 1).bit_length()


def find_block_boundaries(
    keys: np.ndarray, block_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct block ids of sorted keys, and their start offsets followed by the final end offset."""
    blocks = keys >> 64 - block_bits
    boundaries = _find_run_boundaries(blocks)
    return blocks[boundaries[:-1]], boundaries


def split_columns_at_offsets(
    rows: pa.RecordBatch, offsets: np.ndarray
) -> dict[str, pa.Array]:
    """Split each column into a list array at the given offsets."""
    return {
        name: pa.ListArray.from_arrays(offsets, rows[name])
        for name in rows.schema.names
    }


def _find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    return np.append(
        np.flatnonzero(np.diff(values, prepend=values[:1] - 1) != 0), len(values)
    )


def _build_bundle(requests: pa.RecordBatch, block_bits: int) -> pa.Table:
    """Build one bundle's requester and block request rows, using the first requester's row number as the bundle id."""
    keys, key_indices = np.unique(
        requests["keys"].flatten().to_numpy(), return_inverse=True
    )
    blocks, boundaries = find_block_boundaries(keys, block_bits)
    key_indices = to_binary_array(
        key_indices.astype(np.int32), 4 * requests["keys"].value_lengths().to_numpy()
    )
    requesters = pa.table(
        requests.drop_columns(["keys", "number"]).append_column("picks", key_indices)
    )
    block_requests = pa.table(
        {"block": blocks, "keys": to_binary_array(keys, 8 * np.diff(boundaries))}
    )
    rows = pa.concat_tables([requesters, block_requests], promote_options="default")
    return rows.append_column("bundle", pa.repeat(requests["number"][0], len(rows)))


def _unpack_arrays(
    packed: pa.ChunkedArray, kind: type[np.integer]
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat integer array, and their start offsets followed by the final end offset."""
    values = packed.to_pylist()
    return (
        np.frombuffer(b"".join(values), kind),
        np.cumsum([0, *map(len, values)]) // np.dtype(kind).itemsize,
    )


def _format_array_ddl(fields: dict[str, str]) -> str:
    return ", ".join(
        f"{name} array<{element_type}>" for name, element_type in fields.items()
    )
