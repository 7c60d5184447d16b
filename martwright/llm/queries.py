"""Queries that run each operator with default settings on a full table at ``<folder>/<table>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import (
    chat,
    credentials,
    decontamination,
    mentions,
    mixing,
    quality,
    sharding,
    simhash,
)
from martwright.llm.footprint import lean_execution
from martwright.llm.frames import text_or_empty
from martwright.llm.language_model import ContextMixingModel, is_held_out
from martwright.llm.pages.extraction import MainTextExtractor, generate_synthetic_pages
from martwright.llm.personal_data import find_personal_data
from martwright.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    write_parquet,
)

NUM_SHARDS = 8


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return a shuffled corpus of the same size, weighting each source by the square root of its byte count."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return secret spans and verdict counts per document, using ``doc_id`` as repository and ``source`` as owner."""
    ownership = credentials.OwnershipConfig(repository="doc_id", owner="source")
    scanned_df = credentials.scan_secrets(
        read_table(spark, folder, "documents"), ownership
    )
    verdict_counts = [
        _count_spans("secrets", "verdict", verdict)
        for verdict in ("live", "example", "placeholder")
    ]
    return scanned_df.select(
        "doc_id",
        *_summarize_spans(
            "secrets", (pattern.name for pattern in credentials.BASE_SECRET_PATTERNS)
        ),
        *verdict_counts,
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes, tokens and rows across eight shards."""
    loads_df = sharding.add_load_columns(read_table(spark, folder, "documents"))
    index_df = loads_df.select(
        "doc_id",
        "size",
        "n_tokens",
        "group_key",
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharding.pack_into_shards(index_df, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        balance_metric,
        "shard",
        "slot",
        grown_shard,
        "n_tokens",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under a context-mixing model and a word model, both trained on a 90% split."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "text", is_held_out().alias("held_out")
    )
    is_train = ~F.col("held_out")
    output_path = create_scratch_folder(spark, "scores")
    with lean_execution(spark), scratch_scope(spark):
        model = ContextMixingModel.train(documents.where(is_train))
        scores_df = model.score(documents, learned=is_train).select(
            *("doc_id", "held_out", "n_tokens", "n_known"),
            F.lit(model.lexicon.n_tokens).cast("long").alias("train_tokens"),
            *("base_score", "score", "bits_per_byte"),
        )
        return write_parquet(scores_df, output_path).rows


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and highest-coverage match."""
    documents = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    best_match = F.array_max("matches")
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        F.coalesce(best_match["coverage"], F.lit(0.0)).alias("coverage"),
        best_match["item_id"].alias("item_id"),
        best_match["tiles"].alias("tiles"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, number of lines removed per rule and ``kept`` flag."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality.assess_quality(documents).drop("text", "clean_text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint, and the least id among its near duplicates."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted_df = MainTextExtractor.train(generate_synthetic_pages(spark)).extract(
        read_table(spark, folder, "pages")
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return PII spans per document: emails, IP addresses, card and phone numbers, and identifiers learned from them."""
    pii_df = find_personal_data(read_table(spark, folder, "documents"))
    n_learned = F.size(F.filter("personal_data", lambda span: ~span["base"])).cast(
        "long"
    )
    return pii_df.select(
        "doc_id",
        *_summarize_spans("personal_data", mentions.BASE_KINDS),
        n_learned.alias("n_learned"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse conversations, then return SHA-256 digests of their turns and loss-span text."""
    parsed_df = chat.format_conversations(turns).withColumns(
        {
            "turns": chat.parse_turns("formatted"),
            "loss": F.array_join(
                chat.extract_loss_span_texts("formatted", "loss_spans"), ""
            ),
        }
    )
    turn_texts = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turn_texts, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def _count_spans(spans: Column | str, field: str, value: str) -> Column:
    return (
        F.size(F.filter(spans, lambda span: span[field] == value))
        .cast("long")
        .alias(f"n_{value}")
    )


def _summarize_spans(spans_col: str, kinds: Iterable[str]) -> list[Column]:
    """Build columns for the base span count per kind, a digest of the base spans, and all spans as a string."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    base_spans = F.filter(spans_col, lambda span: span["base"])
    counts = [_count_spans(base_spans, "kind", kind) for kind in kinds]
    return [
        *counts,
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans_col).alias("spans"),
    ]
