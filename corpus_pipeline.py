"""Build training shards from raw documents: clean, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import decontamination, mixing, quality, sharding, simhash
from martwright.llm.queries import NUM_SHARDS, read_table
from martwright.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    write_parquet,
)


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and remove failing lines from the rest."""
    return quality.keep_clean(docs).withColumn("n_chars", F.length("text").cast("long"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the least id, of each group of near duplicates."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHash(shingle_words=3, max_distance=2)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights and shuffle them. Upsampled copies keep their original ID."""
    return mixing.resample(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a unique slot."""
    return sharding.shard_documents(docs, NUM_SHARDS)


STAGES = [
    ("quality_rules", clean),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to shared storage for the next stage to read.

    The first stage drops null, empty and very short texts, and the second drops duplicate rows. Extra columns and nulls
    in other columns pass through, and empty input returns no rows. At most two stage outputs are stored at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        with scratch_scope(spark):
            docs = write_parquet(stage(spark, docs, sf_dir), folder).rows
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
