"""Compute the log odds of each bit of a word given its prefix, for a vocabulary of any size.

Sorting makes words with a common prefix adjacent. The vocabulary is therefore split into contiguous blocks, and a block
needs counts from other blocks only for prefixes of its first and last word. This avoids skew: a prefix shared by
billions of words is spread over many blocks, each contributing at most 256 partial counts to its total.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.context_mixing import STEM_BYTES, compute_log_odds
from martwright.llm.words import (
    RollingHash,
    TokenizedTexts,
    to_binary_array,
    chunks,
    concat_text_bytes,
    concat_ranges,
    splitmix64_mix,
)
from martwright.operators.joins import lookup_join
from martwright.sources.scratch import materialise

# Discount single occurrences so that a training text does not predict its own misspellings.
DISCOUNT = 1

_BYTE_HASHES = splitmix64_mix(np.arange(1, 257, dtype=np.uint64))


def with_spelling_odds(vocabulary: DataFrame) -> DataFrame:
    """Return each word's hash ``key``, ``count`` and ``odds``, given distinct rows of ``word`` and ``count``.

    ``odds`` holds one byte per bit after the stem, through the terminating space: the log odds of the observed bit
    among all counted words with the same prefix. Words with count 0 receive odds without affecting other words.
    """
    sorted_df = vocabulary.orderBy("word").mapInArrow(
        _assign_blocks, "word string, count long, block long"
    )
    blocks = materialise(sorted_df).rows.groupBy("block")
    boundary_counts_df = materialise(
        blocks.applyInArrow(_count_boundary_cells, "block long, cell long, count long")
    ).rows
    context = F.shiftright("cell", 8).alias("context")
    totals_df = boundary_counts_df.groupBy("cell").agg(F.sum("count").alias("count"))
    context_cells_df = totals_df.groupBy(context).agg(
        F.collect_list(F.struct("cell", "count")).alias("cells")
    )
    shared_counts_df = lookup_join(
        boundary_counts_df.select("block", context).distinct(),
        context_cells_df,
        ["context"],
        "inner",
    )
    cogrouped = blocks.cogroup(
        shared_counts_df.select("block", F.inline("cells")).groupBy("block")
    )
    return cogrouped.applyInArrow(
        _compute_block_odds, "key long, count long, odds binary"
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the 64-bit hash key of each word."""
    return TokenizedTexts(words).hashes().view(np.int64)


def _assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a ``block`` id to sorted words, using the hash of each block's first word."""
    for batch in batches:
        block_ids = [
            np.repeat(hash_words(words[:1]), len(words))
            for words in chunks(batch["word"])
        ]
        yield batch.append_column("block", pa.array(np.concatenate(block_ids)))


def _compute_cell_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a cell key (prefix hash * 256 + byte) for each byte after the stem, and the number of keys per word."""
    data, offsets = concat_text_bytes(words, b"", b" ")
    lengths = np.maximum(np.diff(offsets) - STEM_BYTES, 0)
    starts = np.repeat(offsets[:-1], lengths)
    prefix_lengths = concat_ranges(np.full(len(lengths), STEM_BYTES), lengths)
    prefix_hashes = splitmix64_mix(
        RollingHash(_BYTE_HASHES[data]).at(starts, prefix_lengths)
    )
    return (prefix_hashes << 8 | data[starts + prefix_lengths]).view(np.int64), lengths


def _count_boundary_cells(block: pa.Table) -> pa.Table:
    """Return the block's partial counts for cells whose context may also appear in other blocks."""
    words = block["word"].combine_chunks()
    (cells, lengths), (boundary_cells, _) = _compute_cell_keys(
        words
    ), _compute_cell_keys(pa.array(pc.min_max(words).values()))
    is_boundary = np.isin(cells >> 8, boundary_cells >> 8)
    unique_cells, inverse_indices = np.unique(cells[is_boundary], return_inverse=True)
    counts = np.bincount(
        inverse_indices, np.repeat(block["count"].to_numpy(), lengths)[is_boundary]
    ).astype(np.int64)
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(unique_cells)),
            "cell": unique_cells,
            "count": counts,
        }
    )


def _compute_block_odds(block: pa.Table, shared: pa.Table) -> pa.Table:
    """Compute log odds for a block's words, using the global counts in ``shared`` for boundary cells."""
    words = block["word"].combine_chunks()
    shared_cells = shared["cell"].to_numpy()
    cells, lengths = _compute_cell_keys(words)
    local_counts = np.repeat(block["count"].to_numpy(), lengths) * ~np.isin(
        cells >> 8, shared_cells >> 8
    )
    unique_cells, inverse_indices = np.unique(
        np.concatenate([cells, shared_cells]), return_inverse=True
    )
    counts = np.bincount(
        inverse_indices, np.concatenate([local_counts, shared["count"].to_numpy()])
    )
    log_odds = compute_log_odds(unique_cells, counts, DISCOUNT)[
        inverse_indices[: len(cells)]
    ]
    return pa.table(
        {
            "key": hash_words(words),
            "count": block["count"],
            "odds": to_binary_array(log_odds, 8 * lengths),
        }
    )
