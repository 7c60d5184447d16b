"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions.

A source's rate is its share of the target size divided by its actual size. Each document's copy count is drawn from a
Poisson distribution with that mean, so every source meets its weight in expectation without ranking its documents.
Sampling is hash-based, so the mixture is deterministic across task retries, repartitioning and reruns.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.frames import (
    join_results,
    get_unused_column_name,
    text_or_empty,
    expand_struct,
)
from martwright.operators.joins import lookup_join
from martwright.sources.scratch import materialise

# Counts further from the mean than this many standard deviations, plus the margin, are too improbable to be sampled.
TAIL_DEVIATIONS, TAIL_MARGIN = 9, 12
COPIES_PER_CHUNK = 64


@dataclass(frozen=True)
class MixtureConfig:
    """Target mixture: ``epochs`` times the corpus size in ``unit`` (text ``bytes`` or ``documents``), split by weight.

    ``weights`` maps sources to relative weights, and unlisted sources are excluded. If omitted, each source's weight
    is its size raised to ``exponent``: 1 preserves the corpus proportions and 0 weights all sources equally.
    """

    weights: Mapping[str | None, float] | None = None
    exponent: float = 0.5
    epochs: float = 1.0
    unit: str = "bytes"
    seed: int = 0

    def __post_init__(self):
        if (
            self.unit not in ("bytes", "documents")
            or min([self.epochs, *(self.weights or {}).values()]) < 0
        ):
            raise ValueError(f"invalid settings: {self}")


def mix_sources(
    documents: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return one row per sampled copy of each document, globally sorted by ``shuffle_key``.

    Also adds the source's ``target_weight`` and ``rate`` and a zero-based ``copy`` index, overwriting any input columns
    with those names. A null ``source`` is treated as its own source. Null and empty texts count as zero bytes, but all
    texts in a source are sampled at the same rate regardless of length. Sources of size zero are excluded.
    Sampling depends on ``doc_id``, ``source`` and ``text``, all of which are nullable; rows that match on all three get
    the same number of copies. Empty input produces empty output.
    """
    sample_col = get_unused_column_name(documents, "drawn")
    return expand_struct(
        _sample_documents(documents, mixture, sample_col), F.col(sample_col)
    ).drop(sample_col)


def resample(
    documents: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the same rows as ``mix_sources`` in the same order, with only the input columns."""
    sample_col = get_unused_column_name(documents, "drawn")
    return _sample_documents(documents, mixture, sample_col).drop(sample_col)


def compute_repetition_rates(
    documents: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Compute ``size``, ``target_weight`` and mean repetition ``rate`` per ``source`` with positive size and weight.

    Target weights sum to 1, so the weight of an empty source is redistributed to the others.
    """
    size = (
        F.sum(F.octet_length(text_or_empty()))
        if mixture.unit == "bytes"
        else F.count("*")
    )
    sources = documents.groupBy("source").agg(size.alias("size"))
    if mixture.weights is None:
        sources = sources.withColumn("weight", F.pow("size", F.lit(mixture.exponent)))
    else:
        weight_rows = [
            (name, float(weight)) for name, weight in mixture.weights.items()
        ]
        weights = documents.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        sources = lookup_join(sources, weights, ["source"], nulls_match=True)
    is_eligible = (F.col("size") > 0) & (F.col("weight") > 0)
    source_stats = materialise(
        sources, size=F.sum("size"), weight=F.sum(F.when(is_eligible, F.col("weight")))
    )
    # Round to single precision to mask floating-point differences caused by summation order.
    target_weight = (
        (F.col("weight") / F.lit(source_stats.measures["weight"]))
        .cast("float")
        .cast("double")
    )
    rate = (
        target_weight
        * mixture.epochs
        * F.lit(source_stats.measures["size"])
        / F.col("size")
    )
    return source_stats.rows.where(is_eligible).select(
        "source", "size", target_weight.alias("target_weight"), rate.alias("rate")
    )


def _sample_documents(
    documents: DataFrame, mixture: MixtureConfig, output_col: str
) -> DataFrame:
    source_col, hash_col, n_copies_col, copy_col = (
        get_unused_column_name(documents, name)
        for name in ("source", "identity", "copies", "copy")
    )
    rates = materialise(
        _add_poisson_cdf(compute_repetition_rates(documents, mixture)),
        highest=F.max("rate"),
    )
    with_rates = join_results(
        documents, rates.rows, {"source": F.col("source")}, source_col
    )
    with_rates = with_rates.withColumn(
        hash_col, F.xxhash64(F.lit(mixture.seed), "doc_id", "source", "text")
    )
    source = F.col(source_col)
    # Bind the draw to a lambda variable so the text is hashed once rather than once per CDF entry.
    cdf_index = F.transform(
        F.array(_hash_to_uniform(F.col(hash_col))),
        lambda draw: F.size(F.filter(source["cumulative"], lambda p: p <= draw)),
    )
    with_counts = with_rates.withColumn(n_copies_col, source["least"] + cdf_index[0])
    replicated = _explode_range(
        with_counts.where(source["rate"] <= COPIES_PER_CHUNK),
        copy_col,
        F.lit(0),
        F.col(n_copies_col),
    )
    if (rates.measures["highest"] or 0) > COPIES_PER_CHUNK:
        replicated = replicated.unionByName(
            _explode_copies_in_chunks(
                with_counts.where(source["rate"] > COPIES_PER_CHUNK),
                copy_col,
                n_copies_col,
            )
        )
    sample_metadata = F.struct(
        source["target_weight"].alias("target_weight"),
        source["rate"].alias("rate"),
        F.col(copy_col).alias("copy"),
        _hash_to_uniform(F.xxhash64(hash_col, copy_col)).alias("shuffle_key"),
    )
    return _sort_by_uniform_key(
        replicated.withColumn(output_col, sample_metadata).drop(
            source_col, hash_col, n_copies_col, copy_col
        ),
        F.col(output_col)["shuffle_key"],
    )


def _explode_range(
    df: DataFrame, output_col: str, start: Column, end: Column, step: int = 1
) -> DataFrame:
    """Explode each row into one row per value from ``start`` to ``end`` (exclusive), in increments of ``step``."""
    return df.withColumn(
        output_col,
        F.explode(F.when(start < end, F.sequence(start, end - 1, F.lit(step)))),
    )


def _explode_copies_in_chunks(
    df: DataFrame, copy_col: str, n_copies_col: str
) -> DataFrame:
    """Explode copies in chunks spread across tasks, to avoid skew when a tiny source has a large weight."""
    chunk_start_col = get_unused_column_name(df, "first")
    chunks = _explode_range(
        df, chunk_start_col, F.lit(0), F.col(n_copies_col), COPIES_PER_CHUNK
    )
    repartitioned = chunks.repartition(
        _get_shuffle_partitions(df), "doc_id", chunk_start_col
    )
    return _explode_range(
        repartitioned,
        copy_col,
        F.col(chunk_start_col),
        F.least(F.col(chunk_start_col) + COPIES_PER_CHUNK, F.col(n_copies_col)),
    ).drop(chunk_start_col)


def _add_poisson_cdf(rates: DataFrame) -> DataFrame:
    """Add ``cumulative``, the Poisson CDF for counts starting at ``least``.

    It is computed from the ratios of consecutive terms, because the term for zero underflows at high rates.
    """
    rate, count = F.col("rate"), F.col("count")
    half_width = TAIL_DEVIATIONS * F.sqrt(rate) + TAIL_MARGIN
    min_count = F.greatest(F.floor(rate - half_width), F.lit(0))
    counts = rates.where(rate > 0).withColumn(
        "count", F.explode(F.sequence(min_count, F.ceil(rate + half_width)))
    )
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy(count)
    terms = counts.withColumn(
        "term",
        F.product(F.when(count > min_count, rate / count).otherwise(1.0)).over(
            cumulative_window
        ),
    )
    cdf = terms.withColumn(
        "step",
        F.sum("term").over(cumulative_window) / F.sum("term").over(source_window),
    )
    return cdf.groupBy("source", "target_weight", "rate").agg(
        F.min(count).alias("least"),
        F.sort_array(F.collect_list("step")).alias("cumulative"),
    )


def _hash_to_uniform(hash_value: Column) -> Column:
    return F.shiftrightunsigned(hash_value, 11) / float(1 << 53)


def _sort_by_uniform_key(df: DataFrame, key: Column) -> DataFrame:
    """Sort globally by a uniform key. Equal-width ranges give balanced partitions, so no sampling pass is needed."""
    n_partitions = _get_shuffle_partitions(df)
    return df.repartitionById(
        n_partitions, (key * n_partitions).cast("int")
    ).sortWithinPartitions(key)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
