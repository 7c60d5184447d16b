"""Pretrain the mixer that provides each text's initial weights, using every byte of the training corpus.

Texts are hash-partitioned into batches. A separate mixer is fitted on each batch, and the mixers are averaged, weighted
by byte count, as in Zinkevich et al., "Parallelized Stochastic Gradient Descent" (2010). The result is independent of
input row order and partitioning.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.context_counts import CellOddsLookup, build_rare_odds_table
from martwright.llm.context_mixing import ContextConfig, Mixer, ByteStream, fit
from martwright.llm.frames import document_hash
from martwright.llm.lexicon import LexiconLookup, look_up, tokenize_with_keys


class PretrainedMixer(NamedTuple):
    """A ``mixer`` and the number of bytes it was fitted on, as counted by ``ByteStream``."""

    mixer: Mixer
    n_bytes: int


def pretrain_mixer(
    texts_df: DataFrame,
    config: ContextConfig,
    words: LexiconLookup,
    cells: CellOddsLookup,
    n_batches: int,
) -> PretrainedMixer:
    """Fit a mixer on all ``doc_id`` and ``text`` rows. The ``words`` and ``cells`` lookups must cover these rows.

    Each byte is predicted from leave-one-out counts so that the mixer does not overfit to long contexts. Rows are
    deduplicated by ID and text. If there are no texts, an untrained mixer is returned.
    """
    frequent_words = words.frequent
    frequent_cells = cells.frequent_left_out
    untrained = Mixer.untrained(config)

    def fit_batch(batch: pa.Table) -> pa.Table:
        sorted_texts = (
            batch["text"].take(pc.sort_indices(batch["asker"])).combine_chunks()
        )
        stream = ByteStream(sorted_texts)
        odds = frequent_cells.value | build_rare_odds_table(
            batch["cells"].combine_chunks(), stream, config
        )
        _, spelling = look_up(
            tokenize_with_keys(sorted_texts)[1],
            frequent_words.value,
            batch["words"].combine_chunks(),
        )
        params = fit(
            stream, spelling, config, odds, untrained, frequent_cells.value.shortcuts
        ).values()
        indices = np.arange(len(params))
        return pa.table(
            {
                "place": indices,
                "value": params,
                "n_bytes": np.full_like(indices, stream.lengths.sum()),
            }
        )

    batches = _add_rare_entries(texts_df, words, cells, n_batches).groupBy("batch")
    fitted_df = batches.applyInArrow(fit_batch, "place long, value float, n_bytes long")
    # Sum as decimals so the result does not depend on aggregation order.
    weighted_sum = F.sum(F.col("value").cast("decimal(14, 8)") * F.col("n_bytes"))
    sums = sorted(
        fitted_df.groupBy("place")
        .agg(weighted_sum, F.sum("n_bytes").alias("n_bytes"))
        .collect()
    )
    if not sums:
        return PretrainedMixer(untrained, 0)
    return PretrainedMixer(
        untrained.with_values([total / n_bytes for _, total, n_bytes in sums]),
        sums[0].n_bytes,
    )


def _add_rare_entries(
    texts_df: DataFrame, words: LexiconLookup, cells: CellOddsLookup, n_batches: int
) -> DataFrame:
    """Assign each text a ``batch`` and attach its rare ``words`` and ``cells``.

    Uses a union and an aggregation because joins would shuffle the texts a second time.
    """
    combined_df = texts_df.select(document_hash().alias("asker"), "text")
    for entries_df in (
        words.lists.toDF("asker", "words"),
        cells.left_out_lists.toDF("asker", "cells"),
    ):
        combined_df = combined_df.unionByName(entries_df, allowMissingColumns=True)
    partitioned_df = combined_df.withColumn(
        "batch", F.pmod("asker", F.lit(n_batches))
    ).repartition("batch")
    agg_exprs = (
        F.first(column, ignorenulls=True).alias(column)
        for column in ("text", "words", "cells")
    )
    return (
        partitioned_df.groupBy("batch", "asker")
        .agg(*agg_exprs)
        .where(F.col("text").isNotNull())
    )
