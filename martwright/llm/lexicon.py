"""Build an uncapped table of corpus word counts and look up the entries for each text's words.

Only the most frequent words are broadcast, up to a size limit. All other words are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.bundles import (
    LookupRequests,
    compute_block_bits,
    find_block_boundaries,
    split_columns_at_offsets,
)
from martwright.llm.context_mixing import STEM_BYTES
from martwright.llm.footprint import broadcast_packed
from martwright.llm.frames import (
    document_hash,
    get_unused_column_name,
    count_text_bytes,
    text_or_empty,
)
from martwright.llm.odds_table import OddsTable
from martwright.llm.spelling import with_spelling_odds, hash_words
from martwright.llm.words import TokenizedTexts, chunks, concat_ranges
from martwright.sources.scratch import (
    materialise,
    create_scratch_folder,
    scratch_scope,
    write_parquet,
)

ENTRY_SCHEMA = pa.schema(
    {"key": pa.int64(), "count": pa.int64(), "odds": pa.large_binary()}
)
ENTRY_OVERHEAD_BYTES = 24
COUNT_BATCH_SIZE = 1 << 24
TEXT_BYTES_PER_BLOCK = 1 << 22


class IndexedEntries:
    """Lexicon entries with their size in ``nbytes`` and an ``index`` from word key to row number."""

    def __init__(self, entries: pa.RecordBatch):
        self.nbytes = entries.nbytes
        self.counts = entries["count"].to_numpy()
        self.index = _build_index([entries["key"]])
        (_, offsets_buffer, odds_buffer), array_offset = (
            entries["odds"].buffers(),
            entries["odds"].offset,
        )
        self.offsets = (
            np.frombuffer(offsets_buffer, np.int64, len(entries) + 1, 8 * array_offset)
            // 8
        )
        self.odds = np.frombuffer(odds_buffer, np.int64, self.offsets[-1])

    def spans(self, row_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and length in ``odds`` for each of the given rows."""
        starts = self.offsets.take(row_indices)
        return starts, self.offsets[1:].take(row_indices) - starts


@dataclass(frozen=True)
class LexiconLookup:
    """The result of a lexicon lookup. ``documents`` has an added column holding the ``lists`` of rare-word entries."""

    documents: DataFrame
    lists: DataFrame
    frequent: Broadcast


@dataclass(frozen=True)
class Lexicon:
    """The ``count`` of each ASCII-lowercased ``word``. The totals also count end-of-text as a token."""

    counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def train(cls, documents: DataFrame, n_bytes: int | None = None) -> Lexicon:
        """Count the words in each full ``text``. Nulls are treated as empty and duplicates are counted again.

        Counts are aggregated in blocks partitioned by word key. The number of blocks scales with ``n_bytes``, the
        total text size, which is computed if not provided.
        """
        n_bytes = count_text_bytes(documents) if n_bytes is None else n_bytes
        block_bits = compute_block_bits(n_bytes // TEXT_BYTES_PER_BLOCK)

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts in chunks(batch["text"], COUNT_BATCH_SIZE):
                    yield _count_words_by_block(texts, block_bits)

        def merge_counts(block: pa.Table) -> pa.Table:
            words, counts = (
                block[name].combine_chunks().flatten() for name in ("word", "count")
            )
            encoded = pc.dictionary_encode(words)
            return pa.table(
                {
                    "word": encoded.dictionary,
                    "count": np.bincount(encoded.indices, counts).astype(np.int64),
                }
            )

        texts = documents.select(text_or_empty().alias("text"))
        partial_counts = texts.mapInArrow(
            count_words, "block long, word array<string>, count array<long>"
        )
        merged_counts = partial_counts.groupBy("block").applyInArrow(
            merge_counts, "word string, count long"
        )
        word_counts = materialise(merged_counts, total=F.sum("count"))
        n_texts = documents.count()
        return cls(
            word_counts.rows,
            n_texts,
            (word_counts.measures["total"] or 0) + n_texts,
            word_counts.count + (n_texts > 0),
        )

    def consult(
        self,
        documents: DataFrame,
        output_col: str,
        max_broadcast_bytes: int,
        learned: Column | None = None,
    ) -> LexiconLookup:
        """Build entries for all words in the documents, including unseen ones, and add the rare ones as ``output_col``.

        ``learned`` optionally flags rows from the training set, which cannot contain out-of-vocabulary words.
        """
        spark = documents.sparkSession
        join_key_col = get_unused_column_name(documents, "asker")
        is_frequent = F.col("count") >= self._least_broadcast_count(max_broadcast_bytes)
        folder = create_scratch_folder(spark, "words")
        with scratch_scope(spark):
            entries, rare_entries = self._entries_and_lists(
                documents, is_frequent, learned
            )
            frequent_entries = broadcast_packed(
                spark,
                _collect_packed_entries(entries.where(is_frequent)),
                _unpack_entries,
            )
            entry_lists = write_parquet(rare_entries, folder).rows
        joined = documents.join(
            entry_lists.toDF(join_key_col, output_col).hint("merge"),
            document_hash() == F.col(join_key_col),
            "left",
        )
        return LexiconLookup(joined.drop(join_key_col), entry_lists, frequent_entries)

    def _entries_and_lists(
        self, documents: DataFrame, is_frequent: Column, learned: Column | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the entries for all known and unseen words, and each document's list of rare-word entries."""
        frequent_index = _broadcast_index(self.counts.where(is_frequent))

        def extract_rare_words(batch: pa.RecordBatch) -> pa.RecordBatch:
            chunk_bounds = pairwise(
                accumulate(map(len, chunks(batch["text"])), initial=0)
            )
            return pa.concat_batches(
                [
                    _find_rare_words(batch[start:end], frequent_index.value)
                    for start, end in chunk_bounds
                ]
            )

        is_learned = (
            F.lit(False) if learned is None else learned.eqNullSafe(True)
        ).alias("learned")
        keyed_texts = documents.select(
            document_hash().alias("asker"), text_or_empty().alias("text"), is_learned
        )
        requests = LookupRequests.ask(
            keyed_texts, extract_rare_words, "words array<string>", self.n_distinct
        )

        requested_words = requests.askers.select(
            F.explode("words").alias("word"), F.lit(0).alias("count")
        )
        vocabulary = (
            self.counts.unionByName(requested_words)
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
        )
        entries = materialise(with_spelling_odds(vocabulary)).rows

        entry_lists = requests.answers(
            entries,
            _look_up_entries,
            {"key": "long", "count": "long", "odds": "binary"},
        )
        return entries, entry_lists.select(
            "asker", F.struct(*ENTRY_SCHEMA.names).alias("entries")
        )

    def _least_broadcast_count(self, max_bytes: int) -> int:
        """Return the lowest count threshold whose entries fit in ``max_bytes``. Collects at most 256 count buckets."""
        entry_size = ENTRY_OVERHEAD_BYTES + 8 * F.greatest(
            F.octet_length("word") + 1 - STEM_BYTES, F.lit(0)
        ).cast("long")
        histogram = self.counts.groupBy(F.floor(4 * F.log2("count"))).agg(
            F.min("count"), F.sum(entry_size)
        )
        buckets = sorted(histogram.collect(), reverse=True)
        cumulative_sizes = accumulate(size for _, _, size in buckets)
        thresholds = (
            min_count
            for (_, min_count, _), total in zip(buckets, cumulative_sizes)
            if total <= max_bytes
        )
        return min(thresholds, default=self.n_tokens + 1)


def tokenize_with_keys(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Tokenize texts into ASCII-lowercased words, as stored in the lexicon, and return them with their hash keys."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    return words, words.hashes().view(np.int64)


def look_up(
    keys: np.ndarray, frequent: IndexedEntries, rare_lists: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words' counts and concatenated odds from ``frequent``, falling back to ``rare_lists``."""
    row_indices, missing = frequent.index.search(keys)
    if not len(missing):
        return frequent.counts.take(row_indices), frequent.odds.take(
            concat_ranges(*frequent.spans(row_indices))
        )
    if rare_lists is None:
        raise KeyError(f"{len(missing)} words have no entry")
    rare_entries = IndexedEntries(
        pa.record_batch(
            [field.flatten() for field in rare_lists.flatten()], ENTRY_SCHEMA.names
        ).cast(ENTRY_SCHEMA)
    )
    rare_indices = rare_entries.index.take(keys[missing])
    counts, starts, lengths = np.zeros((3, len(keys)), np.int64)
    if len(missing) < len(keys):
        counts, (starts, lengths) = frequent.counts.take(row_indices), frequent.spans(
            row_indices
        )
    counts[missing], (starts[missing], lengths[missing]) = rare_entries.counts[
        rare_indices
    ], rare_entries.spans(rare_indices)
    odds_indices = concat_ranges(starts, lengths)
    odds = (
        frequent.odds.take(odds_indices, mode="clip")
        if len(frequent.odds)
        else np.empty_like(odds_indices)
    )
    rare_positions = concat_ranges(
        (np.cumsum(lengths) - lengths)[missing], lengths[missing]
    )
    odds[rare_positions] = rare_entries.odds[odds_indices[rare_positions]]
    return counts, odds


def _count_words_by_block(texts: pa.Array, block_bits: int) -> pa.RecordBatch:
    """Count the words in the texts, returning one row per ``block`` with parallel ``word`` and ``count`` lists."""
    words, counts = pc.value_counts(
        pc.ascii_split_whitespace(pc.ascii_lower(texts)).flatten()
    ).flatten()
    word_counts = pa.record_batch({"word": words, "count": counts}).filter(
        pc.not_equal(words, "")
    )
    keys = hash_words(word_counts["word"])
    order = np.argsort(keys)
    blocks, offsets = find_block_boundaries(keys[order], block_bits)
    return pa.record_batch(
        {"block": blocks, **split_columns_at_offsets(word_counts.take(order), offsets)}
    )


def _look_up_entries(keys: np.ndarray, entries: pa.Table) -> pa.RecordBatch:
    row_indices = _build_index(entries["key"].chunks).take(keys)
    return pa.record_batch(
        {
            name: entries[name].combine_chunks().take(row_indices)
            for name in ENTRY_SCHEMA.names
        }
    )


def _build_index(pieces: Iterable[pa.Array | np.ndarray]) -> OddsTable:
    """Build a lookup table from each key to its position in the concatenated ``pieces``."""
    keys = np.concatenate([np.empty(0, np.int64), *pieces])
    return OddsTable.of(np.column_stack([keys, np.arange(len(keys))]))


def _collect_packed_entries(entries: DataFrame) -> list[bytes]:
    """Collect entries to the driver as compressed Arrow IPC streams. The input must be bounded in size."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
            with pa.ipc.new_stream(sink, ENTRY_SCHEMA, options=options) as stream:
                stream.write(batch.cast(ENTRY_SCHEMA))
            yield pa.record_batch({"piece": [sink.getvalue().to_pybytes()]})

    return [row.piece for row in entries.mapInArrow(pack, "piece binary").collect()]


def _unpack_entries(pieces: list[bytes]) -> IndexedEntries:
    """Unpack and index the entries. The most frequent words are sorted last, where lookups are fastest."""
    empty_batch = pa.RecordBatch.from_pylist([], ENTRY_SCHEMA)
    options = pa.ipc.IpcReadOptions(use_threads=False)
    batches = (
        batch
        for piece in pieces
        for batch in pa.ipc.open_stream(piece, options=options)
    )
    entries = pa.concat_batches([empty_batch, *batches]).sort_by("count")
    pa.default_memory_pool().release_unused()
    return IndexedEntries(entries)


def _broadcast_index(words: DataFrame) -> Broadcast:
    """Broadcast an index of word keys. The words are collected to the driver, so their number must be bounded."""
    pieces = [
        hash_words(batch).tobytes()
        for batch in words.select("word").toArrow()["word"].chunks
    ]
    return broadcast_packed(words.sparkSession, pieces, _unpack_index)


def _unpack_index(pieces: list[bytes]) -> OddsTable:
    return _build_index(np.frombuffer(piece, np.int64) for piece in pieces)


def _find_rare_words(
    batch: pa.RecordBatch, frequent_index: OddsTable
) -> pa.RecordBatch:
    """Return the distinct ``keys`` of each text's rare words, plus the ``words`` for texts not flagged ``learned``."""
    words, keys = tokenize_with_keys(batch["text"])
    rare_indices = frequent_index.lacking(keys)
    text_ids = words.texts()
    rare_indices = rare_indices[np.argsort(keys[rare_indices], kind="stable")]
    distinct_indices = np.sort(
        rare_indices[
            np.flatnonzero(
                np.diff(text_ids[rare_indices], prepend=-1)
                | np.diff(keys[rare_indices], prepend=0)
            )
        ]
    )
    unseen_candidates = distinct_indices[
        ~batch["learned"].to_numpy(zero_copy_only=False)[text_ids[distinct_indices]]
    ]
    columns = {
        "asker": batch["asker"],
        "keys": pa.ListArray.from_arrays(
            np.searchsorted(distinct_indices, words.offsets), keys[distinct_indices]
        ),
        "words": pa.ListArray.from_arrays(
            np.searchsorted(unseen_candidates, words.offsets),
            words.spelled(unseen_candidates),
        ),
    }
    return pa.record_batch(columns)
