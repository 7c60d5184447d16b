"""Detect personal data (PII) by bootstrapping, following Agichtein and Gravano, "Snowball" (2000).

Identifiers that can be validated by format alone are the seeds. The context words around each mention form patterns,
and patterns and identifiers form a bipartite graph over the corpus. A pattern's confidence reflects how consistently it
matches one kind of identifier. Unlabelled identifiers matched by high-confidence patterns are accepted and used to
score further patterns in the next iteration.

Edges are deduplicated, so a heavily duplicated text carries no more weight than any other.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from martwright.llm.frames import (
    document_key,
    select_with_document_key,
    text_or_empty,
    add_findings,
)
from martwright.llm.mentions import (
    BASE_KINDS,
    PREFILTER_PATTERN,
    REFUTED,
    find_mentions,
)
from martwright.llm.words import chunks
from martwright.operators.joins import lookup_join
from martwright.sources.scratch import materialise, read_materialised_results

MENTION_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
    | dict.fromkeys(("value", "second_before", "before", "after"), pa.string())
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for pattern scoring and label propagation.

    A pattern's confidence is the summed confidence of its top kind divided by the total weight of its identifiers.
    Unlabelled identifiers have weight ``unknown_weight`` and all others have weight 1. ``doubt`` is a smoothing term
    added to the denominator, so a few chance matches cannot produce a high confidence.

    A discovered identifier inherits the confidence of its best pattern, so confidence decays with each iteration.
    Iteration stops when no pattern that meets ``min_confidence`` finds a new identifier.
    """

    min_confidence: float = 0.7
    unknown_weight: float = 0.2
    doubt: float = 2.0


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add a ``personal_data`` column with the spans detected in each document's full ``text``.

    Spans are sorted by kind (email, ip, card, phone, others), then by start. Each has a ``kind``, ``start`` and ``end``
    (exclusive) offsets in code points, a ``confidence``, and a ``base`` flag that is true if it was detected by format.
    Spans of different kinds may overlap. ``seeds`` can supply additional known identifiers as ``kind`` and ``value``.
    Once an identifier is discovered, all its occurrences are reported.

    Null and empty texts have no spans. IDs may be null or duplicated, and duplicate rows get identical results.
    Confidence ties go to the alphabetically last kind. An existing ``personal_data`` column is overwritten.
    """
    mentions_df = materialise(_extract_mentions(documents)).rows
    labelled_df = mentions_df.where("kind IS NOT NULL").select("instance", "kind")
    if seeds is not None:
        labelled_df = labelled_df.unionByName(
            seeds.dropna(subset=["kind", "value"]).select(_hash_instance(), "kind")
        )
    identifiers_df = _propagate_labels(
        _build_pattern_edges(mentions_df), labelled_df, bootstrap
    ).where(F.col("kind") != REFUTED)
    base_df = mentions_df.where(F.col("kind").isin(*BASE_KINDS)).withColumns(
        {"base": F.lit(True), "confidence": F.lit(1.0)}
    )
    learned_df = lookup_join(
        mentions_df.where("kind IS NULL").drop("kind"),
        identifiers_df,
        ["instance"],
        "inner",
    )
    kind_rank = F.array_position(
        F.array(*map(F.lit, BASE_KINDS), "kind"), F.col("kind")
    )
    spans_df = base_df.unionByName(learned_df.withColumn("base", F.lit(False)))
    ranked_df = spans_df.select(
        *document_key(),
        kind_rank.alias("rank"),
        "kind",
        "start",
        "end",
        "base",
        "confidence",
    )
    return add_findings(documents, ranked_df, "personal_data")


def score_patterns(
    edges_df: DataFrame, labelled_df: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return the top ``kind`` and its ``confidence`` for each ``pattern``, based on the labelled instances."""
    per_kind_df = (
        lookup_join(edges_df, labelled_df, ["instance"])
        .groupBy("pattern", "kind")
        .agg(
            F.sum("confidence").alias("support"),
            (
                F.count("*")
                * F.when(F.isnull("kind"), bootstrap.unknown_weight).otherwise(1)
            ).alias("weight"),
        )
    )
    top_kind = F.max(F.struct("support", "kind"))
    confidence = F.round(top_kind["support"] / (F.sum("weight") + bootstrap.doubt), 6)
    return per_kind_df.groupBy("pattern").agg(
        top_kind["kind"].alias("kind"), confidence.alias("confidence")
    )


def _propagate_labels(
    edges_df: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return the ``kind`` and ``confidence`` of every ``instance`` that is a seed or is reachable from the seeds."""
    seed_confidence = (F.col("kind") != REFUTED).cast("double")
    iterations = [
        materialise(
            seeds.groupBy("instance")
            .agg(F.min("kind").alias("kind"))
            .withColumn("confidence", seed_confidence)
        )
    ]
    while iterations[-1].count:
        labelled_df = read_materialised_results(iterations)
        trusted_df = score_patterns(edges_df, labelled_df, bootstrap).where(
            F.col("confidence") >= bootstrap.min_confidence
        )
        candidates_df = lookup_join(edges_df, trusted_df, ["pattern"], "inner")
        best_df = candidates_df.groupBy("instance").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        new_labels_df = best_df.join(labelled_df, "instance", "left_anti")
        iterations.append(
            materialise(
                new_labels_df.select("instance", "best.kind", "best.confidence")
            )
        )
    return read_materialised_results(iterations)


def _build_pattern_edges(mentions_df: DataFrame) -> DataFrame:
    placeholder = F.lit("_")
    templates = (
        ("before", placeholder),
        ("second_before", "before", placeholder),
        ("before", placeholder, "after"),
    )
    patterns = F.explode(
        F.array(*(F.concat_ws(" ", *template) for template in templates))
    )
    return materialise(
        mentions_df.where("before != ''")
        .select(patterns.alias("pattern"), "instance")
        .distinct()
    ).rows


def _extract_mentions(documents: DataFrame) -> DataFrame:
    @F.arrow_udf(from_arrow_type(pa.list_(MENTION_TYPE)))
    def scan_texts(texts: pa.Array) -> pa.Array:
        prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
        mentions = (
            [*find_mentions(text.as_py())] if is_match else []
            for text, is_match in zip(texts, prefilter_mask)
        )
        return pa.concat_arrays(
            [
                pa.array(islice(mentions, len(chunk)), pa.list_(MENTION_TYPE))
                for chunk in chunks(texts)
            ]
        )

    scanned_df = select_with_document_key(
        documents, scan_texts.asNondeterministic()(text_or_empty()).alias("mentions")
    )
    return (
        scanned_df.select(*document_key(), F.inline("mentions"))
        .select("*", _hash_instance())
        .drop("value")
    )


def _hash_instance() -> Column:
    return F.xxhash64(F.lower("value")).alias("instance")
