"""Score texts with a context-mixing language model and a unigram baseline.

Spark counts short contexts and whole words across all training texts. Neither table is capped, so a larger corpus
yields more contexts and a larger vocabulary. The mixer that weights them is also fitted on all training texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.context_counts import (
    CellOddsLookup,
    ContextCounts,
    build_rare_odds_table,
    add_rare_cells,
)
from martwright.llm.context_mixing import (
    ContextConfig,
    Mixer,
    LearningSchedule,
    ByteStream,
    read,
)
from martwright.llm.frames import get_unused_column_name, text_or_empty, expand_struct
from martwright.llm.lexicon import LexiconLookup, Lexicon, look_up, tokenize_with_keys
from martwright.llm.priming import PretrainedMixer, pretrain_mixer
from martwright.llm.words import sum_segments
from martwright.sources.scratch import scratch_scope

TEXTS_AT_ONCE, BYTES_AT_ONCE = 256, 1 << 21
DEFAULT_LEARNING_SCHEDULE = LearningSchedule(512, 0.001)
MAX_BROADCAST_BYTES = 1 << 25
SMOOTHING = 0.1


@dataclass(frozen=True)
class ContextMixingModel:
    """A language model made up of short-context ``counts``, a ``lexicon`` and the training ``texts``."""

    contexts: ContextConfig
    counts: ContextCounts
    lexicon: Lexicon
    texts: DataFrame
    priming_texts: int

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        context_config: ContextConfig = ContextConfig(),
        priming_texts: int = 200,
    ) -> ContextMixingModel:
        """Count contexts and words in each full ``text``. Nulls are treated as empty and duplicates are counted again.

        The mixer is pretrained on all texts in batches of about ``priming_texts``, or fewer for long texts. This
        rereads ``documents`` at scoring time. With no training texts, all bytes are equally likely.
        """
        if priming_texts < 1:
            raise ValueError("a batch must have at least one text")
        doc_id = (
            F.col("doc_id")
            if "doc_id" in map(str.lower, documents.columns)
            else F.lit(0)
        )
        texts = _select_texts(documents, doc_id)
        counts = ContextCounts.train(texts, context_config)
        return cls(
            context_config,
            counts,
            Lexicon.train(texts, counts.n_bytes),
            texts,
            priming_texts,
        )

    def score(
        self,
        documents: DataFrame,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
        learned: Column | None = None,
    ) -> DataFrame:
        """Add ``score``, the log10 probability of each full ``text`` including end-of-text, and ``bits_per_byte``.

        These follow the unigram baseline columns: ``n_tokens``, ``n_known`` (tokens seen in training) and the log10
        probability ``base_score``. Up to ``max_broadcast_bytes`` each of the lexicon and the context odds are
        broadcast. That limit only affects performance, as does ``learned``, which must be true only for texts in the
        training set.

        A null or blank text is scored as end-of-text alone. Identical texts get identical scores regardless of row
        position, and ``doc_id`` may be null or duplicated. No other columns are read, existing columns with the output
        names are overwritten, and empty input produces empty output.
        """
        words_col = get_unused_column_name(documents, "rare_words")
        cells_col = get_unused_column_name(documents, "rare_cells")
        odds_lookup = self.counts.consult(documents, max_broadcast_bytes)
        lexicon_lookup = self.lexicon.consult(
            documents, words_col, max_broadcast_bytes, learned
        )
        can_reuse_lookups = learned is not None and self._are_mostly_the_training_texts(
            documents, learned
        )
        mixer, _ = (
            self._primed(lexicon_lookup, odds_lookup)
            if can_reuse_lookups
            else self.primed(max_broadcast_bytes)
        )
        scores = self._scores(
            lexicon_lookup.frequent,
            F.col(words_col),
            odds_lookup.frequent,
            F.col(cells_col),
            mixer,
        )
        return expand_struct(
            add_rare_cells(lexicon_lookup.documents, odds_lookup.lists, cells_col),
            scores,
        ).drop(words_col, cells_col)

    def primed(self, max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> PretrainedMixer:
        """Return the mixer pretrained on all training texts, which is the initial state for scoring each text."""
        with scratch_scope(self.texts.sparkSession):
            odds_lookup = self.counts.consult(self.texts, max_broadcast_bytes)
            return self._primed(
                self.lexicon.consult(
                    self.texts, "words", max_broadcast_bytes, F.lit(True)
                ),
                odds_lookup,
            )

    def _primed(
        self, lexicon_lookup: LexiconLookup, odds_lookup: CellOddsLookup
    ) -> PretrainedMixer:
        n_batches = max(
            self.lexicon.n_texts // self.priming_texts,
            self.counts.n_bytes // BYTES_AT_ONCE,
            1,
        )
        return pretrain_mixer(
            self.texts, self.contexts, lexicon_lookup, odds_lookup, n_batches
        )

    def _are_mostly_the_training_texts(
        self, documents: DataFrame, learned: Column
    ) -> bool:
        """Check whether the documents include all training texts and too few others to inflate a batch."""
        learned_texts = _select_texts(documents.where(learned), F.col("doc_id"))
        return (
            learned_texts.sameSemantics(self.texts)
            and documents.count() <= 2 * self.lexicon.n_texts
        )

    def _scores(
        self,
        frequent_words: Broadcast,
        rare_words_col: Column,
        frequent_odds: Broadcast,
        rare_cells_col: Column,
        mixer: Mixer,
    ) -> Column:
        context_config = self.contexts
        n_texts = self.lexicon.n_texts
        smoothed_total = self.lexicon.n_tokens + SMOOTHING * (
            self.lexicon.n_distinct + 1
        )

        def score_chunk(
            texts: pa.Array, rare_words: pa.Array, rare_cells: pa.Array
        ) -> pa.RecordBatch:
            (words, keys), stream = tokenize_with_keys(texts), ByteStream(texts)
            counts, spelling_odds = look_up(keys, frequent_words.value, rare_words)
            odds_table = frequent_odds.value | build_rare_odds_table(
                rare_cells, stream, context_config
            )
            bits, _ = read(
                stream,
                spelling_odds,
                context_config,
                odds_table,
                mixer,
                DEFAULT_LEARNING_SCHEDULE,
                frequent_odds.value.shortcuts,
            )
            unigram_log_probs = np.bincount(
                words.texts(),
                np.log10((counts + SMOOTHING) / smoothed_total),
                len(texts),
            )
            columns = {
                "n_tokens": words.counts + 1,
                "n_known": sum_segments(counts > 0, words.offsets) + (n_texts > 0),
                "base_score": unigram_log_probs
                + math.log10((n_texts + SMOOTHING) / smoothed_total),
                "score": -bits * math.log10(2),
                "bits_per_byte": bits / stream.lengths,
            }
            return pa.record_batch(columns)

        @F.arrow_udf(
            "n_tokens long, n_known long, base_score double, score double, bits_per_byte double"
        )
        def scores_udf(
            texts: pa.Array, rare_words: pa.Array, rare_cells: pa.Array
        ) -> pa.Array:
            batch_indices = list(_batch_by_length(texts))
            columns = (texts, rare_words, rare_cells)
            scored = pa.concat_batches(
                [
                    score_chunk(*(column.take(indices) for column in columns))
                    for indices in batch_indices
                ]
            )
            return scored.take(
                np.argsort(np.concatenate(batch_indices))
            ).to_struct_array()

        return scores_udf(text_or_empty(), rare_words_col, rare_cells_col)


def is_held_out(folds: int = 10) -> Column:
    """Flag about one in ``folds`` documents as held out by the CRC32 of ``doc_id``. Null IDs are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(True))


def _batch_by_length(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield small batches of text indices. Texts are processed in lockstep, which is fastest for similar lengths."""
    lengths = pc.binary_length(texts).to_numpy()
    remaining = np.argsort(-lengths)
    while len(remaining):
        batch_size = np.clip(
            BYTES_AT_ONCE // (lengths[remaining[0]] + 1), 1, TEXTS_AT_ONCE
        )
        batch, remaining = np.split(remaining, [batch_size])
        yield batch


def _select_texts(documents: DataFrame, doc_id: Column) -> DataFrame:
    """Select the full texts with an ID that distributes duplicate texts across batches."""
    return documents.select(doc_id.alias("doc_id"), text_or_empty().alias("text"))
