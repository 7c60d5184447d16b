"""Near-duplicate detection with SimHash, using per-segment popcounts to generate candidate pairs.

The popcounts of its segments map a fingerprint to a grid point. Flipping a bit moves that point one step along one
axis, so the Manhattan distance between two points is a lower bound on the Hamming distance between their fingerprints.
A range join on the grid therefore finds every similar pair, and an exact Hamming check removes false positives.

Fingerprints are deduplicated before the search, so any number of exact duplicates contributes a single point.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from martwright.llm.frames import (
    document_key,
    join_results,
    select_with_document_key,
    get_unused_column_name,
    text_or_empty,
)
from martwright.operators.components import connected_components
from martwright.operators.joins import lookup_join
from martwright.sources.scratch import materialise

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class SimHash:
    """SimHash settings: ``shingle_words`` words per shingle and a Hamming distance threshold of ``max_distance``.

    ``segment_bits`` affects only performance. With 2, unrelated fingerprints collide on a grid point once in 2**45
    pairs and each is replicated to about 49 cells; with 4, once in 2**30 pairs and about 31 cells. The cell count
    multiplies with every two additional bits of distance.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segment_bits: int = 2

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or self.segment_bits not in (2, 4, 8, 16, 32)
        ):
            raise ValueError(f"invalid settings: {self}")


def near_duplicate_groups(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id`` (minimum id in its connected component).

    Texts are hashed in full after ASCII lowercasing. A text shorter than a shingle is treated as one shingle; a null or
    blank text has fingerprint zero and is matched like any other. Duplicate rows are preserved. Rows with a null id
    still connect other rows, and ``component_id`` is null only if every id in the component is null. Other columns are
    ignored, and empty input gives an empty result.
    """
    return _cluster_documents(documents, simhash).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), FINGERPRINT_BITS // 4, "0")).alias(
            "fingerprint"
        ),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Keep exactly one row with the minimum id from each ``near_duplicate_groups`` cluster, preserving its columns."""
    key = document_key()
    member_counts_df = (
        _cluster_documents(documents, simhash)
        .groupBy(*key, (F.col("leader") == _rank()).alias("leads"))
        .count()
    )
    duplicates = materialise(
        member_counts_df.where("NOT leads OR count > 1"),
        repeated_leaders=F.count_if("leads"),
    )
    duplicate_col = get_unused_column_name(documents, "surplus")
    flagged_df = join_results(
        documents, duplicates.for_join.drop("count"), key, duplicate_col
    )
    deduplicated_df = flagged_df.where(F.col(duplicate_col).isNull())
    if duplicates.measures["repeated_leaders"]:
        deduplicated_df = deduplicated_df.unionByName(
            flagged_df.where(F.col(duplicate_col)["leads"]).dropDuplicates(
                [duplicate_col]
            )
        )
    return deduplicated_df.drop(duplicate_col)


def compute_fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute a signed 64-bit SimHash by bitwise strict majority vote over the XXH64 hashes of the text's shingles."""

    @F.arrow_udf("long")
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprint_bytes = b"".join(
            _compute_fingerprint_bytes(text.as_py(), shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(fingerprint_bytes, np.int64))

    return fingerprint_batch(text.cast("binary"))


def find_similar_pairs(fingerprints_df: DataFrame, simhash: SimHash) -> DataFrame:
    """Return ``fingerprint`` pairs (``one`` < ``other``) within the Hamming threshold. May contain duplicate pairs.

    Two points within the threshold meet at a midpoint cell, so each is replicated only to cells within half that
    distance. Only paths between two points that traverse the axes in descending order are joined.
    """
    left_radius = (simhash.max_distance + 1) // 2
    right_radius = simhash.max_distance // 2
    left_df = _expand_neighbour_cells(
        fingerprints_df, left_radius, simhash.segment_bits
    ).alias("one")
    right_df = _expand_neighbour_cells(
        fingerprints_df, right_radius, simhash.segment_bits
    ).alias("other")
    left_hash = F.col("one.fingerprint")
    right_hash = F.col("other.fingerprint")
    is_ordered = (left_hash < right_hash) & (F.col("one.axis") >= F.col("other.axis"))
    is_redundant = (
        _segment_bit_counts(left_hash, simhash.segment_bits)
        == _segment_bit_counts(right_hash, simhash.segment_bits)
    ) & (F.col("one.axis") >= 0)
    # Force a sort-merge join: the planner estimates only one cell per fingerprint and would broadcast them all.
    candidates_df = left_df.join(
        right_df.hint("merge"),
        (F.col("one.cell") == F.col("other.cell")) & is_ordered & ~is_redundant,
    )
    verified_df = candidates_df.where(
        F.bit_count(left_hash.bitwiseXOR(right_hash)) <= simhash.max_distance
    )
    return verified_df.select(left_hash.alias("one"), right_hash.alias("other"))


def _compute_fingerprint_bytes(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _segment_bit_counts(bits: Column, segment_bits: int) -> Column:
    """Replace each segment of ``bits`` with its popcount."""
    low_bit_mask = sum(
        1 << bit_offset for bit_offset in range(0, FINGERPRINT_BITS, segment_bits)
    )
    planes = [
        F.shiftrightunsigned(bits, shift).bitwiseAND(low_bit_mask)
        for shift in range(segment_bits)
    ]
    # Add the first two bit planes with bitwise operations, because a count may overflow into the sign bit.
    return sum(
        planes[2:],
        planes[0]
        .bitwiseXOR(planes[1])
        .bitwiseOR(F.shiftleft(planes[0].bitwiseAND(planes[1]), 1)),
    )


def _expand_neighbour_cells(
    fingerprints_df: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Return every ``cell`` within ``radius`` of each fingerprint's point and the highest ``axis`` traversed (or -1)."""
    steps = [
        (-1, 0),
        *(
            (axis, step)
            for axis in range(FINGERPRINT_BITS // segment_bits)
            for step in (-1, 1)
        ),
    ]
    steps_array = F.expr(
        f"array({', '.join(f'struct({axis} AS along, {step} AS step)' for axis, step in steps)})"
    )
    offset_expr = f"greatest(along, 0) * {segment_bits}"
    count_expr = (
        f"(shiftrightunsigned(cell, {offset_expr}) & {(1 << segment_bits) - 1})"
    )
    grid_point = _segment_bit_counts(F.col("fingerprint"), segment_bits)
    cells_df = fingerprints_df.select(
        "fingerprint",
        grid_point.alias("cell"),
        F.lit(-1).alias("axis"),
        F.lit(0).alias("last"),
    )
    for _ in range(radius):
        next_steps_df = cells_df.select("*", F.inline(steps_array)).where(
            "along > axis OR along = axis AND step = last"
        )
        cells_df = next_steps_df.where(
            f"{count_expr} + step BETWEEN 0 AND {segment_bits}"
        ).selectExpr(
            "fingerprint",
            f"cell ^ shiftleft({count_expr} ^ ({count_expr} + step), {offset_expr}) AS cell",
            "along AS axis",
            "step AS last",
        )
    return cells_df.drop("last")


def _rank() -> Column:
    """Build a sort key that orders cluster members by id, with nulls last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), *document_key())


def _cluster_documents(documents: DataFrame, simhash: SimHash) -> DataFrame:
    """Return each row's key, ``fingerprint`` and cluster representative (``leader``, the minimum sort key)."""
    fingerprints = materialise(
        select_with_document_key(
            documents,
            compute_fingerprint(text_or_empty(), simhash.shingle_words).alias(
                "fingerprint"
            ),
        )
    )
    distinct_fingerprints = materialise(
        fingerprints.rows.groupBy("fingerprint").agg(F.min(_rank()).alias("first"))
    )
    components_df = connected_components(
        find_similar_pairs(distinct_fingerprints.rows.select("fingerprint"), simhash),
        "one",
        "other",
    )
    min_keys_df = distinct_fingerprints.for_join
    matched_df = lookup_join(
        min_keys_df,
        components_df.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "inner",
    )
    representatives_df = matched_df.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    assignments_df = lookup_join(
        matched_df, representatives_df, ["component"], "inner"
    ).select("fingerprint", "leader")
    clusters_df = min_keys_df.join(assignments_df, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(leader, first) AS leader"
    )
    return lookup_join(fingerprints.for_join, clusters_df, ["fingerprint"])
