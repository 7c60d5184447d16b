"""Distributed counts of (context, byte) cells, which grow with the corpus, and per-text lookup of their log odds.

Only the most frequent cells are broadcast, up to a size limit. The remaining cells are joined to their texts.
Lookup results identify a cell by ``spot``, its index among the text's cells, which is much smaller than its hash.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.bundles import (
    LookupRequests,
    compute_block_bits,
    find_block_boundaries,
)
from martwright.llm.context_mixing import (
    ContextConfig,
    ByteStream,
    CellCounts,
    merge_cell_counts,
    count_cells,
    derive_covered_counts,
    derive_covered_cells,
    compute_log_odds,
)
from martwright.llm.footprint import broadcast_packed
from martwright.llm.frames import (
    document_hash,
    get_unused_column_name,
    count_text_bytes,
    text_or_empty,
)
from martwright.llm.odds_table import ENTRY_BYTES, OddsTable, OddsCache
from martwright.llm.words import to_binary_array, chunks
from martwright.sources.scratch import materialise

MAX_CELLS_PER_BATCH = 3 << 20
# Each task aggregates one cell range at a time, so merging needs little memory beyond the partial counts.
RANGE_STARTS = np.arange(-7, 8) << 60
# A range's partial counts are merged at HELD_CELLS buffered cells, and flushed if at least SENT_CELLS remain.
HELD_CELLS, SENT_CELLS = 3 << 16, 2 << 16
TEXT_BYTES_PER_BLOCK = 1 << 20
MERGE_BATCH_SIZE = 1024
RUNS_AT_ONCE, PIECES_AT_ONCE = 4, 16
# With three predictors, the odds cache uses up to 32 MB per worker. Cache misses fall back to the table.
MAX_SHORTCUT_BITS, SLOTS_PER_ENTRY = 20, 8
PACKED_COUNTS_SCHEMA = "block long, size long, tally binary"
ENTRY_SCHEMA = "cell long, count long, odds long, left_out long"


@dataclass(frozen=True)
class FrequentOddsTable(OddsTable):
    """An odds table with a cache (``shortcuts``) that returns all predictors' odds in one lookup for most bytes."""

    shortcuts: OddsCache | None = None


class CellOddsLookup(NamedTuple):
    """Broadcast odds of ``frequent`` cells and per-document ``lists`` of rare ones, plus leave-one-out variants."""

    frequent: Broadcast
    lists: DataFrame
    frequent_left_out: Broadcast
    left_out_lists: DataFrame


@dataclass(frozen=True)
class ContextCounts:
    """Counts from ``n_bytes`` of training text. ``entries`` is ``cells`` plus leave-one-out odds (``left_out``)."""

    contexts: ContextConfig
    entries: DataFrame
    n_bytes: int
    n_entries: int

    @property
    def cells(self) -> DataFrame:
        """Each ``cell`` of the training texts, with its ``count`` and its packed ``odds``."""
        return self.entries.drop("left_out")

    @classmethod
    def train(cls, documents: DataFrame, contexts: ContextConfig) -> ContextCounts:
        """Count the cells in each full ``text``. Nulls are treated as empty and duplicates are counted each time.

        Partial counts are merged by block, in two stages to bound each merge's input. No context spans two blocks.
        """
        texts_df = documents.select(text_or_empty().alias("text"))
        n_bytes = count_text_bytes(texts_df)
        block_bits = compute_block_bits(n_bytes // TEXT_BYTES_PER_BLOCK)

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for cell_counts in _compute_partial_counts(batches, contexts):
                yield _pack_counts(cell_counts, block_bits)

        def merge_partial(packed_counts: pa.Table) -> pa.Table:
            return pa.table(
                _pack_counts(_unpack_and_merge_counts(packed_counts), block_bits)
            )

        def merge_final(packed_counts: pa.Table) -> pa.Table:
            cells, counts = _unpack_and_merge_counts(packed_counts)
            return pa.table(
                {"cell": cells, "count": counts, **_compute_odds_columns(cells, counts)}
            )

        partial_counts_df = texts_df.mapInArrow(count_partition, PACKED_COUNTS_SCHEMA)
        bucketed_df = partial_counts_df.withColumn(
            "tasks", F.floor(F.spark_partition_id() / MERGE_BATCH_SIZE)
        )
        by_block = (
            bucketed_df.groupBy("block", "tasks")
            .applyInArrow(merge_partial, PACKED_COUNTS_SCHEMA)
            .groupBy("block")
        )
        entries = materialise(by_block.applyInArrow(merge_final, ENTRY_SCHEMA))
        return cls(contexts, entries.rows, n_bytes, entries.count)

    def consult(self, documents: DataFrame, max_broadcast_bytes: int) -> CellOddsLookup:
        """Broadcast the frequent cells' odds and look up the documents' rare or unseen cells for ``add_rare_cells``."""
        spark = documents.sparkSession
        contexts = self.contexts
        frequent_df = self.entries.where(
            F.col("count") >= self._least_broadcast_count(max_broadcast_bytes)
        )
        unpack = partial(_build_frequent_odds_table, contexts)
        frequent_bc = broadcast_packed(
            spark, _collect_packed_entries(frequent_df, "odds"), unpack
        )
        left_out_bc = broadcast_packed(
            spark, _collect_packed_entries(frequent_df, "left_out"), unpack
        )

        def build_requests(batch: pa.RecordBatch) -> pa.RecordBatch:
            rare_cells = pa.concat_batches(
                [
                    _find_rare_cells(texts, frequent_bc.value, contexts)
                    for texts in chunks(batch["text"])
                ]
            )
            return rare_cells.add_column(0, "asker", batch["asker"])

        keyed_texts_df = documents.select(
            document_hash().alias("asker"), text_or_empty().alias("text")
        )
        requests = LookupRequests.ask(
            keyed_texts_df, build_requests, "spot binary", self.n_entries
        )
        counts_df = self.entries.select(F.col("cell").alias("key"), "count")
        fields = {"odds": "long", "left_out": "long"}
        results_df = materialise(
            requests.answers(
                counts_df, _compute_odds_from_counts, fields, beside="spot"
            )
        ).rows
        requests.written.folder.remove()

        def select_odds_lists(odds: str) -> DataFrame:
            return results_df.select("asker", F.struct("spot", odds).alias("entries"))

        return CellOddsLookup(
            frequent_bc,
            select_odds_lists("odds"),
            left_out_bc,
            select_odds_lists("left_out"),
        )

    def without(self, sample: pa.Array) -> OddsTable:
        """Return held-out odds for the cells of a bounded training sample, using the counts of all other texts."""
        spark = self.cells.sparkSession
        context_key = F.shiftright("cell", 8)
        cells, counts = count_cells(ByteStream(sample), self.contexts)
        negated_df = spark.createDataFrame(
            pa.table({"cell": cells, "count": -counts})
        ).withColumn("wanted", F.lit(True))
        contexts_df = spark.createDataFrame(
            pa.table({"context": np.unique(cells >> 8)})
        )
        matched_df = self.cells.join(
            F.broadcast(contexts_df), context_key == F.col("context"), "left_semi"
        )
        counts_df = matched_df.select(
            "cell", "count", F.lit(False).alias("wanted")
        ).union(negated_df)
        # Two Python operators in one stage would double the workers per executor, and each worker holds its own tables.
        return OddsTable.of(
            *_unpack_entries(
                _collect_packed_entries(
                    materialise(_compute_requested_odds(counts_df)).rows, "odds"
                )
            )
        )

    def _least_broadcast_count(self, max_bytes: int) -> int:
        """Return the lowest count threshold whose entries fit in ``max_bytes``. Collects at most 256 count buckets."""
        histogram_df = self.cells.groupBy(F.floor(4 * F.log2("count"))).agg(
            F.min("count"), F.count("*")
        )
        buckets = sorted(histogram_df.collect(), reverse=True)
        cumulative_bytes = accumulate(ENTRY_BYTES * size for _, _, size in buckets)
        thresholds = (
            min_count
            for (_, min_count, _), total in zip(buckets, cumulative_bytes)
            if total <= max_bytes
        )
        return min(thresholds, default=np.iinfo(np.int64).max)


def add_rare_cells(
    documents: DataFrame, rare_cells_df: DataFrame, into: str
) -> DataFrame:
    """Left join each document's entries from ``ContextCounts.consult``; null if all its cells are frequent."""
    join_key = get_unused_column_name(documents, "asker")
    return documents.join(
        rare_cells_df.toDF(join_key, into).hint("merge"),
        document_hash() == F.col(join_key),
        "left",
    ).drop(join_key)


def build_rare_odds_table(
    rare_entries: pa.Array, stream: ByteStream, contexts: ContextConfig
) -> OddsTable:
    """Build an odds table from the entries that ``add_rare_cells`` joined to the stream's texts."""
    cell_indices, odds = rare_entries.flatten()
    positions, predictors = np.divmod(cell_indices.flatten().to_numpy(), len(contexts))
    starts = np.repeat(
        stream.starts, cell_indices.value_lengths().fill_null(0).to_numpy()
    )
    cells = stream.cells(starts + positions, contexts)[
        predictors, np.arange(len(positions))
    ]
    return OddsTable.of(np.column_stack([cells, odds.flatten().to_numpy()]))


def _compute_odds_columns(
    cells: np.ndarray, counts: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        "odds": compute_log_odds(cells, counts),
        "left_out": compute_log_odds(cells, counts, left_out=1),
    }


def _compute_odds_from_counts(wanted: np.ndarray, counted: pa.Table) -> pa.RecordBatch:
    """Compute full and leave-one-out odds of ``wanted`` cells from the ``count`` of each ``key`` in their contexts."""
    cells, inverse = np.unique(
        np.concatenate([wanted, counted["key"].to_numpy()]), return_inverse=True
    )
    counts = np.zeros(len(cells), np.int64)
    counts[inverse[len(wanted) :]] = counted["count"].to_numpy()
    return pa.record_batch(_compute_odds_columns(cells, counts)).take(
        inverse[: len(wanted)]
    )


def _compute_partial_counts(
    batches: Iterator[pa.RecordBatch], contexts: ContextConfig
) -> Iterator[CellCounts]:
    """Yield partial counts of bounded size that together cover all texts.

    If there is a covering predictor, only its cells are counted per byte. The other counts are derived from its sums.
    """
    covering = contexts.covering
    chunk_bytes = MAX_CELLS_PER_BATCH // (len(contexts) if covering is None else 1)
    streams = (
        ByteStream(chunk)
        for batch in batches
        for chunk in chunks(batch["text"], chunk_bytes)
    )
    derived_counts = []
    for cell_counts in _merge_partial_counts(
        count_cells(stream, contexts, covering) for stream in streams
    ):
        yield cell_counts
        if covering is not None:
            derived_counts = [
                merge_cell_counts(
                    [*derived_counts, derive_covered_counts(cell_counts, contexts)]
                )
            ]
            if len(derived_counts[0].cells) >= SENT_CELLS:
                yield derived_counts.pop()
    yield from derived_counts


def _merge_partial_counts(partial_counts: Iterable[CellCounts]) -> Iterator[CellCounts]:
    """Pre-aggregate partial counts by cell, as far as bounded memory allows."""
    buffers = [[] for _ in range(len(RANGE_STARTS) + 1)]
    for cells, counts in partial_counts:
        for buffer, (start, end) in zip(
            buffers, pairwise([0, *np.searchsorted(cells, RANGE_STARTS), len(cells)])
        ):
            if start < end:
                buffer.append(
                    CellCounts(cells[start:end].copy(), counts[start:end].copy())
                )
            if sum(len(part.cells) for part in buffer) >= HELD_CELLS:
                buffer[:] = [merge_cell_counts(buffer)]
                if len(buffer[0].cells) >= SENT_CELLS:
                    yield buffer.pop()
    yield from (merge_cell_counts(buffer) for buffer in buffers if buffer)


def _pack_counts(tally: CellCounts, block_bits: int) -> pa.RecordBatch:
    """Pack counts into one compressed row per block. Cells are delta-encoded, as deltas within a context are small."""
    cells, counts = tally
    blocks, boundaries = find_block_boundaries(cells, block_bits)
    payloads = (
        np.append(np.diff(cells[start:end], prepend=0), counts[start:end])
        for start, end in pairwise(boundaries)
    )
    packed = [
        pa.compress(payload.tobytes(), "zstd", asbytes=True) for payload in payloads
    ]
    return pa.record_batch(
        {"block": blocks, "size": np.diff(boundaries), "tally": packed}
    )


def _unpack_and_merge_counts(packed_counts: pa.Table) -> CellCounts:
    """Decompress packed partial counts and sum them by cell."""

    def unpack(size: int, packed: bytes) -> CellCounts:
        deltas, counts = np.frombuffer(
            pa.decompress(packed, 16 * size, "zstd", asbytes=True), np.int64
        ).reshape(2, -1)
        return CellCounts(deltas.cumsum(), counts)

    return merge_cell_counts(
        [
            *map(
                unpack,
                packed_counts["size"].to_pylist(),
                packed_counts["tally"].to_pylist(),
            )
        ]
    )


def _compute_requested_odds(counts_df: DataFrame) -> DataFrame:
    """Sum ``count`` by ``cell`` and return full and leave-one-out odds for cells that any row flags as ``wanted``."""

    def process_complete_contexts(rows: pa.RecordBatch) -> pa.RecordBatch:
        row_cells = rows["cell"].to_numpy()
        cells, counts = merge_cell_counts(
            [CellCounts(row_cells, rows["count"].to_numpy())]
        )
        is_requested = np.zeros(len(cells), bool)
        is_requested[
            np.searchsorted(
                cells, row_cells[rows["wanted"].to_numpy(zero_copy_only=False)]
            )
        ] = True
        return pa.record_batch(
            {"cell": cells, "count": counts, **_compute_odds_columns(cells, counts)}
        ).filter(is_requested)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The last context of a batch may continue in the next batch.
        carryover = []
        for batch in batches:
            rows = pa.concat_batches([*carryover, batch])
            context_keys = rows["cell"].to_numpy() >> 8
            last_context_start = np.searchsorted(context_keys, context_keys[-1])
            carryover = [rows[last_context_start:]]
            if last_context_start:
                yield process_complete_contexts(rows[:last_context_start])
        yield from map(process_complete_contexts, carryover)

    sorted_df = counts_df.repartition(F.shiftright("cell", 8)).sortWithinPartitions(
        "cell"
    )
    return sorted_df.mapInArrow(process_partition, ENTRY_SCHEMA)


def _collect_packed_entries(entries_df: DataFrame, odds: str) -> list[bytes]:
    """Collect a bounded set of cells and the named odds column as compressed payloads, by ascending count bucket."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, counts, values = (column.to_numpy() for column in batch.columns)
            _, buckets = np.frexp(counts)
            distinct_buckets = np.unique(buckets)
            payloads = [
                pack(cells[buckets == bucket], values[buckets == bucket])
                for bucket in distinct_buckets
            ]
            yield pa.record_batch({"band": distinct_buckets, "piece": payloads})

    def pack(cells: np.ndarray, values: np.ndarray) -> bytes:
        rows = np.column_stack([np.diff(cells, prepend=0), values])
        # Bytes at the same offset in each row are similar, so transposing improves compression.
        return zlib.compress(rows.view(np.uint8).T.tobytes(), 1)

    packed_rows = (
        entries_df.select("cell", "count", odds)
        .mapInArrow(pack_partition, "band int, piece binary")
        .collect()
    )
    return [row.piece for row in sorted(packed_rows)]


def _unpack_entries(pieces: list[bytes]) -> list[np.ndarray]:
    def unpack(payload: bytes) -> np.ndarray:
        rows = (
            np.frombuffer(zlib.decompress(payload), np.uint8)
            .reshape(ENTRY_BYTES, -1)
            .T.copy()
            .view(np.int64)
        )
        rows[:, 0] = rows[:, 0].cumsum()
        return rows

    return [
        np.concatenate([*map(unpack, batch)])
        for batch in batched(pieces, PIECES_AT_ONCE)
    ]


def _build_frequent_odds_table(
    contexts: ContextConfig, pieces: list[bytes]
) -> FrequentOddsTable:
    entries = _unpack_entries(pieces)
    table = OddsTable.of(*entries)
    return FrequentOddsTable(
        table.levels,
        (
            None
            if contexts.covering is None
            else _build_odds_cache(entries, table, contexts)
        ),
    )


def _build_odds_cache(
    entries: list[np.ndarray], table: OddsTable, contexts: ContextConfig
) -> OddsCache | None:
    """Build a cache that maps the covering predictor's cells in the table to the odds of all predictors."""

    def build_cache_rows(cells: np.ndarray) -> np.ndarray:
        derived_cells = derive_covered_cells(cells, contexts, range(len(contexts)))
        valid_cells = derived_cells.T[derived_cells[contexts.covering] == cells]
        odds, missing = table.search(valid_cells.ravel())
        rows = np.column_stack(
            [valid_cells[:, contexts.covering], odds.reshape(valid_cells.shape)]
        )
        return np.delete(rows, missing // len(contexts), axis=0)

    slot_bits = min(
        (SLOTS_PER_ENTRY * sum(map(len, entries))).bit_length(), MAX_SHORTCUT_BITS
    )
    return OddsCache.of((build_cache_rows(batch[:, 0]) for batch in entries), slot_bits)


def _find_rare_cells(
    texts: pa.Array, frequent_table: OddsTable, contexts: ContextConfig
) -> pa.RecordBatch:
    """Return each text's distinct cells missing from the frequent table (``keys``) and their first index (``spot``)."""
    stream = ByteStream(texts)
    cell_indices = []
    rare_cells = []
    starts = np.append(0, stream.lengths.cumsum())
    for positions in _find_rare_cell_candidates(stream, frequent_table, contexts):
        text_ids = np.searchsorted(starts, positions, "right") - 1
        candidates = stream.cells(
            stream.starts[text_ids] + positions - starts[text_ids], contexts
        ).T.ravel()
        missing = frequent_table.lacking(candidates)
        cell_indices.append(
            positions[missing // len(contexts)] * len(contexts)
            + missing % len(contexts)
        )
        rare_cells.append(candidates[missing])
    return _deduplicate_cells_per_text(
        np.concatenate(rare_cells), np.concatenate(cell_indices), starts * len(contexts)
    )


def _find_rare_cell_candidates(
    stream: ByteStream, frequent_table: OddsTable, contexts: ContextConfig
) -> Iterator[np.ndarray]:
    """Yield byte positions that may have a rare cell. If the covering predictor's cell is frequent, so are the rest."""
    predictors = (
        range(len(contexts)) if contexts.covering is None else [contexts.covering]
    )
    offset = 0
    for cell_batches in batched(stream.all_cells(contexts, predictors), RUNS_AT_ONCE):
        cells = np.concatenate(cell_batches, axis=1)
        missing = frequent_table.lacking(cells.T.ravel()) // len(predictors)
        yield offset + missing[np.diff(missing, prepend=-1) > 0]
        offset += cells.shape[1]


def _deduplicate_cells_per_text(
    cells: np.ndarray, cell_indices: np.ndarray, starts: np.ndarray
) -> pa.RecordBatch:
    """Return each text's distinct cells and packed local indices. ``cell_indices`` must ascend across all texts."""
    text_ids = np.searchsorted(starts, cell_indices, "right") - 1
    order = np.argsort(cells, kind="stable")
    first_seen = np.sort(
        order[
            np.flatnonzero(
                np.diff(text_ids[order], prepend=-1) | np.diff(cells[order], prepend=0)
            )
        ]
    )
    offsets = np.searchsorted(cell_indices[first_seen], starts)
    local_indices = pa.array(
        (cell_indices - starts[text_ids])[first_seen], pa.int32()
    ).to_numpy()
    keys = pa.ListArray.from_arrays(offsets, cells[first_seen])
    return pa.record_batch(
        {"keys": keys, "spot": to_binary_array(local_indices, 4 * np.diff(offsets))}
    )
