"""Detect benchmark contamination in documents using greedy string tiling, which also catches reordered passages.

The method is from Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching" (1993). A seed
is a token n-gram of the minimum match length. Documents and benchmark items are joined on their seeds, and each pair
with enough overlap is tiled by repeatedly marking the longest common run of unmarked tokens in both texts.

A fixed-size Bloom filter prunes most corpus n-grams before the join. There is no limit on the benchmark size.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.frames import (
    document_key,
    select_with_document_key,
    get_unused_column_name,
    text_or_empty,
    add_findings,
)
from martwright.llm.words import RollingHash, TokenizedTexts, chunks, splitmix64_mix
from martwright.operators.joins import lookup_join
from martwright.sources.scratch import materialise

BLOOM_FILTER_WORDS = 1 << 19

# Tokens are runs of ASCII alphanumerics and non-ASCII characters, excluding these punctuation and whitespace blocks.
IS_TOKEN_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
UNICODE_PUNCTUATION_PATTERN = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


@dataclass(frozen=True)
class TilingConfig:
    """A document matches an item if tiles of at least ``min_match`` tokens cover ``min_coverage`` of the item's tokens."""

    min_match: int = 4
    min_coverage: float = 0.5

    def __post_init__(self):
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(f"invalid settings: {self}")


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Add ``matches``, the ``benchmark`` items (``item_id``, ``text``) found in each document, and ``contaminated``.

    Each match contains ``coverage``, ``item_id`` and ``tiles``. A tile records its start token in the item and in the
    document, and its length. Matching ignores case and punctuation, and ties in length go to the earliest match.

    Texts are compared in full. Null or empty texts, and texts shorter than one tile, never match. IDs may be null or
    duplicated on either side: each row is evaluated on its own text, and duplicate items are reported once. An empty
    benchmark flags no documents. Existing columns with the output names are overwritten.
    """
    with_matches = add_findings(
        documents, _find_benchmark_matches(documents, benchmark, config), "matches"
    )
    return with_matches.withColumn("contaminated", F.size("matches") > 0)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Drop the documents that ``find_contamination`` would flag, preserving the input schema."""
    matches_col = get_unused_column_name(documents, "matches")
    flagged = _find_benchmark_matches(documents, benchmark, config).select(
        *document_key(), F.lit(True)
    )
    return (
        add_findings(documents, flagged, matches_col)
        .where(F.size(matches_col) == 0)
        .drop(matches_col)
    )


def _find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, config: TilingConfig
) -> DataFrame:
    key_cols = list(document_key())
    pairs = (
        _find_shared_seeds(documents, benchmark, config)
        .groupBy(*key_cols, "item_id", "item_hash", "n_tokens")
        .agg(F.collect_set(F.struct("seed", "item_places", "places")).alias("seeds"))
    )

    @F.arrow_udf("array<struct<item_start: int, doc_start: int, length: int>>")
    def tiles_udf(pair_seeds: pa.Array) -> pa.Array:
        tile_type = pa.struct(
            [(name, pa.int32()) for name in ("item_start", "doc_start", "length")]
        )
        return pa.array(
            [_compute_tiles(seeds.as_py(), config.min_match) for seeds in pair_seeds],
            pa.list_(tile_type),
        )

    # Shared-seed coverage is an upper bound on tile coverage, so pairs can be pruned before tiling.
    covered_positions = _get_covered_token_positions(
        F.flatten("seeds.item_places"), config
    )
    candidates = pairs.where(
        F.size(covered_positions) / F.col("n_tokens") >= config.min_coverage
    )
    tiled = candidates.withColumn("tiles", tiles_udf.asNondeterministic()("seeds"))
    coverage = F.aggregate(
        "tiles.length", F.lit(0), lambda acc, length: acc + length
    ) / F.col("n_tokens")
    with_coverage = tiled.select(
        *key_cols, coverage.alias("coverage"), "item_id", "tiles"
    )
    return materialise(
        with_coverage.where(F.col("coverage") >= config.min_coverage)
    ).rows


def _find_shared_seeds(
    documents: DataFrame, benchmark: DataFrame, config: TilingConfig
) -> DataFrame:
    """Return each document-item pair's shared seeds and positions, skipping pairs that share only stock phrases."""
    key_cols = list(document_key())
    text = text_or_empty().alias("text")
    items = (
        benchmark.select("item_id", text)
        .distinct()
        .withColumn("item_hash", F.xxhash64("item_id", "text"))
    )
    raw_item_seeds = materialise(
        _extract_seeds(items, config.min_match).withColumnRenamed(
            "places", "item_places"
        )
    ).rows
    item_seeds = materialise(_flag_stock_phrases(raw_item_seeds, config)).rows
    doc_seeds = materialise(
        _extract_seeds(
            select_with_document_key(documents, text),
            config.min_match,
            _build_bloom_filter(raw_item_seeds),
        ).drop("n_tokens")
    ).rows
    non_stock_matches = lookup_join(
        doc_seeds, item_seeds.where("NOT is_stock"), ["seed"], "inner"
    )
    candidates = non_stock_matches.select(*key_cols, "item_hash").distinct()
    candidate_stock_seeds = lookup_join(
        candidates, item_seeds.where("is_stock"), ["item_hash"], "inner"
    )
    return non_stock_matches.unionByName(
        lookup_join(
            doc_seeds,
            candidate_stock_seeds,
            [*key_cols, "seed"],
            "inner",
            nulls_match=True,
        )
    )


def _flag_stock_phrases(item_seeds: DataFrame, config: TilingConfig) -> DataFrame:
    """Flag each item's most widely shared seeds as ``is_stock``, keeping their total coverage below ``min_coverage``.

    Every match must therefore include a non-stock seed. This avoids a join explosion in which a common phrase pairs
    every item containing it with every document containing it.
    """
    with_counts = lookup_join(
        item_seeds,
        item_seeds.groupBy("seed").agg(F.count("*").alias("n_items")),
        ["seed"],
    )
    tokens = with_counts.withColumn(
        "token", F.explode(_get_covered_token_positions(F.col("item_places"), config))
    )
    token_frequencies = tokens.groupBy("item_hash", "n_tokens", "token").agg(
        F.max("n_items").alias("n_items")
    )
    cumulative_coverage = F.row_number().over(
        Window.partitionBy("item_hash").orderBy(F.desc("n_items"))
    ) / F.col("n_tokens")
    above_threshold = token_frequencies.withColumn(
        "covered", cumulative_coverage
    ).where(F.col("covered") >= config.min_coverage)
    limits = above_threshold.groupBy("item_hash").agg(F.max("n_items").alias("limit"))
    return (
        with_counts.join(limits, "item_hash")
        .withColumn("is_stock", F.expr("n_items > limit"))
        .drop("n_items", "limit")
    )


def _get_covered_token_positions(positions: Column, config: TilingConfig) -> Column:
    windows = F.transform(
        positions, lambda start: F.sequence(start, start + config.min_match - 1)
    )
    return F.array_distinct(F.flatten(windows))


def _extract_seeds(
    df: DataFrame, width: int, bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Return one row per distinct ``seed`` in each ``text``, with its positions (``places``) and the other columns."""
    passthrough_df = df.drop("text")

    def extract_partition_seeds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for chunk in chunks(batch["text"]):
                tokens = TokenizedTexts(
                    pc.replace_substring_regex(
                        pc.utf8_lower(chunk), UNICODE_PUNCTUATION_PATTERN, " "
                    ),
                    IS_TOKEN_BYTE,
                )
                text_ids, starts, hashes = tokens.windows(width)
                seeds = splitmix64_mix(hashes).view(np.int64)
                indices = (
                    np.flatnonzero(_bloom_might_contain(bloom_filter.value, seeds))
                    if bloom_filter
                    else np.arange(len(seeds))
                )
                indices = indices[np.lexsort((seeds[indices], text_ids[indices]))]
                text_ids, seeds, positions = (
                    text_ids[indices],
                    seeds[indices],
                    starts[indices] - tokens.offsets[text_ids[indices]],
                )
                group_starts = np.flatnonzero(
                    np.diff(text_ids, prepend=-1) | np.diff(seeds, prepend=0)
                )
                columns = {
                    name: batch[name].take(row_offset + text_ids[group_starts])
                    for name in batch.schema.names
                    if name != "text"
                }
                columns["n_tokens"], columns["seed"] = (
                    tokens.counts[text_ids[group_starts]],
                    seeds[group_starts],
                )
                columns["places"] = pa.ListArray.from_arrays(
                    np.append(group_starts, len(indices)), positions.astype(np.int32)
                )
                yield pa.record_batch(columns)
                row_offset += len(chunk)

    return df.mapInArrow(
        extract_partition_seeds,
        f"{passthrough_df.schema.toNullable().toDDL()}, n_tokens long, seed long, places array<int>",
    )


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter of ``BLOOM_FILTER_WORDS`` words. Each seed sets two bits in one word."""
    bits = F.expr(
        "bit_or(shiftleft(1L, int(seed >> 32 & 63)) | shiftleft(1L, int(seed >> 38 & 63)))"
    )
    nonzero_words = (
        seeds.groupBy(F.col("seed").bitwiseAND(BLOOM_FILTER_WORDS - 1))
        .agg(bits)
        .toArrow()
    )
    words = np.zeros(BLOOM_FILTER_WORDS, np.int64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(words)


def _bloom_might_contain(words: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    word = words[seeds & BLOOM_FILTER_WORDS - 1]
    return word >> (seeds >> 32 & 63) & word >> (seeds >> 38 & 63) & 1


class _TilingState:
    """Shared seeds for one side of a pair, sorted by position. A seed is free until a tile overlaps it."""

    def __init__(self, shared_seeds: list[dict], position_field: str, width: int):
        occurrences = np.array(
            sorted(
                (position, seed["seed"])
                for seed in shared_seeds
                for position in seed[position_field]
            ),
            np.int64,
        )
        self.places, self.seeds = occurrences.T.copy()
        self.free = np.ones(len(occurrences), bool)
        self._width = width
        self._hash = RollingHash(self.seeds.view(np.uint64))

    def runs(self, length: int) -> tuple[list[int], list[int]]:
        """Return the start indices and hashes of all runs of ``length`` free seeds at consecutive positions."""
        starts = np.arange(len(self.places) - length + 1)
        cumulative_free = np.cumulative_sum(self.free, include_initial=True)
        is_contiguous = (
            self.places[starts + length - 1] - self.places[starts] == length - 1
        )
        starts = starts[
            is_contiguous
            & (cumulative_free[starts + length] - cumulative_free[starts] == length)
        ]
        return starts.tolist(), self._hash.at(starts, length).tolist()

    def is_free(self, start: int, length: int) -> bool:
        """Check whether a run is unmarked. Tiles are placed longest first, so any overlap includes an endpoint."""
        return self.free[start] and self.free[start + length - 1]

    def mark(self, start: int, length: int) -> int:
        """Mark a run as tiled and return the position of the tile's first token."""
        tile_start = int(self.places[start])
        low, high = np.searchsorted(
            self.places,
            [tile_start - self._width + 1, tile_start + length + self._width - 1],
        )
        self.free[low:high] = False
        return tile_start


def _compute_tiles(shared_seeds: list[dict], width: int) -> list[tuple[int, int, int]]:
    """Tile an item and a document from their shared seed positions. Each run of seeds maps to a run of tokens."""
    item = _TilingState(shared_seeds, "item_places", width)
    document = _TilingState(shared_seeds, "places", width)

    def has_no_common_run(length: int) -> bool:
        return set(item.runs(length)[1]).isdisjoint(document.runs(length)[1])

    tiles, length = [], min(len(item.seeds), len(document.seeds)) + 1
    while length := bisect_left(range(1, length), True, key=has_no_common_run):
        doc_starts_by_hash = defaultdict(deque)
        for start, run_hash in zip(*document.runs(length)):
            doc_starts_by_hash[run_hash].append(start)
        for start, run_hash in zip(*item.runs(length)):
            while doc_starts_by_hash[run_hash] and item.is_free(start, length):
                if document.is_free(
                    doc_start := doc_starts_by_hash[run_hash].popleft(), length
                ):
                    tiles.append(
                        (
                            item.mark(start, length),
                            document.mark(doc_start, length),
                            length + width - 1,
                        )
                    )
    return sorted(tiles)
