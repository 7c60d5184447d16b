"""Logistic context mixing, vectorized over batches of texts.

The method is from Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression" (2005). A text is
predicted bit by bit. Each predictor uses the last few bytes as its context and counts the bytes that followed them.
An additional word predictor looks up the current word prefix in a lexicon, falling back to its last two bytes. A mixer
computes a weighted sum of the predictors' log odds, with weights gated by position in the word, and a final stage
scales the sum by a gain selected by the previous byte. If no predictor has seen its context, the next bit is predicted
from the byte's earlier bits alone. All three sets of parameters are updated online while a text is processed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.odds_table import OddsTable, OddsCache
from martwright.llm.words import (
    ODD_MULTIPLIER,
    sliding_uint64_view,
    concat_text_bytes,
    concat_ranges,
    sum_segments,
)

HISTORY_BYTES = 8
# The first bytes of words have so few contexts that they need no lexicon.
STEM_BYTES = 3
SPACE, END, TAB, RETURN = b" \n\t\r"
NUM_GATES = 2 * (HISTORY_BYTES + 1)
PRIOR_COUNT = 0.3
# Quantization step for storing log odds in one byte.
ODDS_UNIT = 1 / 12
MAX_LOG_ODDS = 11
MAX_WEIGHT_UPDATE = 0.1
LOOKED_UP_AT_ONCE = 1 << 15
MIXED_AT_ONCE = 1 << 14
# Minimum steps per fit, maximum bytes per step, and length of the contiguous runs sampled from across the texts.
FIT_STEPS = 48
FIT_STEP_BYTES = 1 << 14
FIT_RUN_BYTES = 32
# The learning rate of a step is min(FIT_RATE, FIT_RATE_OF_MEAN / bytes in the step).
FIT_RATE, FIT_RATE_OF_MEAN = 0.002, 4


@dataclass(frozen=True)
class ContextConfig:
    """One predictor per context length in ``orders`` (in bytes), plus one for the current word prefix."""

    orders: tuple[int, ...] = (3, 6)

    def __post_init__(self):
        if not all(0 <= order <= HISTORY_BYTES for order in self.orders):
            raise ValueError(f"invalid settings: {self}")

    def __len__(self) -> int:
        return len(self.orders) + 1

    @property
    def covering(self) -> int | None:
        """The predictor whose cells determine all others, if any: its context contains theirs and hashes losslessly."""
        max_order = max(self.orders, default=0)
        return (
            self.orders.index(max_order)
            if STEM_BYTES <= max_order < HISTORY_BYTES
            else None
        )


class CellCounts(NamedTuple):
    """Sorted ``cells`` and their ``counts``."""

    cells: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Mixer:
    """``weights[predictor, text, gate]``, ``gains[text, previous byte]``, 1-bit bias ``leanings[text, bit prefix]``."""

    weights: np.ndarray
    gains: np.ndarray
    leanings: np.ndarray

    @classmethod
    def untrained(cls, contexts: ContextConfig) -> Mixer:
        weights = np.full((len(contexts), 1, NUM_GATES), 1 / len(contexts), np.float32)
        return cls(
            weights, np.ones((1, 256), np.float32), np.zeros((1, 256), np.float32)
        )

    def values(self) -> np.ndarray:
        """Return the weights, gains and biases as one flat array."""
        return np.concatenate([self.weights, self.gains, self.leanings], axis=None)

    def with_values(self, values: Sequence[float]) -> Mixer:
        """Return a mixer of the same shape with parameters taken from the flat ``values``."""
        params = (self.weights, self.gains, self.leanings)
        segments = np.split(
            np.array(values, np.float32), np.cumsum([param.size for param in params])
        )
        return Mixer(
            *(segment.reshape(param.shape) for segment, param in zip(segments, params))
        )


class LearningSchedule(NamedTuple):
    """The mixer takes a gradient step of size ``rate`` after 1, 2, 4... bytes of a text, then every ``step_bytes``."""

    step_bytes: int
    rate: float

    def steps(self, length: int) -> Iterator[tuple[int, int]]:
        """Yield the offset and size of each step. Early steps are small so the mixer also adapts to short texts."""
        offset = 0
        while offset < length:
            size = min(max(offset, 1), self.step_bytes)
            yield offset, size
            offset += size


class ByteStream:
    """Texts normalized for the model: ASCII lowercased, one space after each word, and a trailing line feed."""

    def __init__(self, texts: pa.Array):
        data, offsets = concat_text_bytes(
            pc.ascii_lower(texts), b" " * HISTORY_BYTES, b"  "
        )
        in_word = (data != SPACE) & ((data < TAB) | (data > RETURN))
        keep_mask = in_word | np.roll(in_word, 1)
        keep_mask[offsets[:-1, None] + np.arange(-1, HISTORY_BYTES)] = True
        data = (data - SPACE) * in_word + SPACE
        data[offsets[1:] - 1] = END
        self.data = data[keep_mask]
        ends = np.flatnonzero(self.data == END) + 1
        self.lengths = np.diff(ends, prepend=0) - HISTORY_BYTES
        self.starts = ends - self.lengths
        # Number of bytes of the current word that precede each byte, capped at HISTORY_BYTES.
        self.depths = np.zeros(len(self.data), np.uint8)
        in_word = in_word[keep_mask]
        in_same_word = np.ones(len(self.data), bool)
        in_same_word[:1] = False
        for lag in range(1, HISTORY_BYTES + 1):
            in_same_word[lag:] &= in_word[:-lag]
            self.depths += in_same_word.view(np.uint8)

    def cells(self, positions: np.ndarray, contexts: ContextConfig) -> np.ndarray:
        """Return cells indexed ``[predictor, position]``: a 56-bit context hash times 256, plus the byte value."""
        history = sliding_uint64_view(self.data)[positions - HISTORY_BYTES]
        return _hash_cells(
            history,
            self.data.take(positions),
            self.depths.take(positions),
            contexts,
            range(len(contexts)),
        )

    def in_texts(self) -> np.ndarray:
        """Return a mask of the text bytes, excluding the history padding before each text."""
        text_mask = np.ones(len(self.data), bool)
        text_mask[self.starts[:, None] - np.arange(1, HISTORY_BYTES + 1)] = False
        return text_mask

    def runs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the history, value and word depth of every text byte, in order and in small batches."""
        text_mask = self.in_texts()
        histories = sliding_uint64_view(self.data)
        for start, end in pairwise(
            [*range(HISTORY_BYTES, len(self.data), LOOKED_UP_AT_ONCE), len(self.data)]
        ):
            arrays = (
                histories[start - HISTORY_BYTES : end - HISTORY_BYTES],
                self.data[start:end],
                self.depths[start:end],
            )
            yield tuple(array[text_mask[start:end]] for array in arrays)

    def all_cells(
        self, contexts: ContextConfig, predictors: Sequence[int]
    ) -> Iterator[np.ndarray]:
        """Yield the given predictors' ``cells`` for each batch from ``runs``."""
        return (_hash_cells(*batch, contexts, predictors) for batch in self.runs())


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[..., indices]`` without the cost of bounds checks. The indices must be in range."""
    return values.take(indices, axis=-1, mode="clip")


def _hash_cells(
    history: np.ndarray,
    byte_values: np.ndarray,
    depths: np.ndarray,
    contexts: ContextConfig,
    predictors: Sequence[int],
) -> np.ndarray:
    """Hash (context, byte) pairs into cells. The hash is invertible for contexts of up to seven bytes."""
    cells = np.empty((len(predictors), len(byte_values)), np.uint64)
    for predictor, key in zip(predictors, cells):
        if predictor == len(contexts.orders):
            stem = (history >> 32).astype(np.uint32) >> 8 * (
                4 - np.minimum(depths, STEM_BYTES - 1)
            )
            key[:] = stem | (depths >= STEM_BYTES).astype(np.uint32) << 8 * STEM_BYTES
        elif contexts.orders[predictor] == HISTORY_BYTES:
            np.right_shift(history * ODD_MULTIPLIER, 8, out=key)
        else:
            np.right_shift(
                history, 8 * (HISTORY_BYTES - contexts.orders[predictor]), out=key
            )
        key += _get_predictor_offset(predictor)
    cells *= (ODD_MULTIPLIER << 8) % (1 << 64)
    cells |= byte_values.astype(np.uint64)
    return cells.view(np.int64)


def _get_predictor_offset(predictor: int) -> int:
    """Return the hash salt that separates a predictor's contexts from those of the others."""
    return (predictor + 1) * ODD_MULTIPLIER % (1 << 56)


def count_cells(
    stream: ByteStream, contexts: ContextConfig, predictor: int | None = None
) -> CellCounts:
    """Count the occurrences of each cell in the stream, for one ``predictor`` or, by default, all of them."""
    predictors = range(len(contexts)) if predictor is None else [predictor]
    cells = np.empty(len(predictors) * stream.lengths.sum(), np.int64)
    offset = 0
    for batch in stream.all_cells(contexts, predictors):
        cells[offset : offset + batch.size] = batch.ravel()
        offset += batch.size
    cells.sort()
    run_starts = _find_run_starts(cells)
    return CellCounts(cells.take(run_starts), np.diff(run_starts, append=len(cells)))


def derive_covered_cells(
    cells: np.ndarray, contexts: ContextConfig, predictors: Sequence[int]
) -> np.ndarray:
    """Derive the given predictors' cells, indexed ``[predictor, position]``, from the ``covering`` predictor's."""
    covering = contexts.covering
    cells = cells.view(np.uint64)
    keys = (cells >> 8) * pow(ODD_MULTIPLIER, -1, 1 << 56) - _get_predictor_offset(
        covering
    )
    history = keys << 8 * (HISTORY_BYTES - contexts.orders[covering])
    depths = np.zeros(len(cells), np.uint8)
    in_same_word = np.ones(len(cells), bool)
    for lag in range(1, STEM_BYTES + 1):
        in_same_word &= (history >> 8 * (HISTORY_BYTES - lag)).astype(np.uint8) != SPACE
        depths += in_same_word.view(np.uint8)
    return _hash_cells(history, cells.astype(np.uint8), depths, contexts, predictors)


def derive_covered_counts(tally: CellCounts, contexts: ContextConfig) -> CellCounts:
    """Derive the cell counts of all other predictors from those of the ``covering`` predictor."""
    other_predictors = [
        predictor
        for predictor in range(len(contexts))
        if predictor != contexts.covering
    ]
    encoded = map(
        pc.dictionary_encode,
        derive_covered_cells(tally.cells, contexts, other_predictors),
    )
    sums = (
        (
            array.dictionary.to_numpy(),
            np.bincount(array.indices.to_numpy(), tally.counts),
        )
        for array in encoded
    )
    return merge_cell_counts(
        [
            CellCounts(distinct_cells, counts.astype(np.int64))
            for distinct_cells, counts in sums
        ]
    )


def merge_cell_counts(partial_counts: Sequence[CellCounts]) -> CellCounts:
    """Merge partial counts, summing them by cell."""
    cells = np.concatenate([part.cells for part in partial_counts])
    order = np.argsort(cells, kind="stable")
    cells = cells.take(order)
    counts = np.concatenate([part.counts for part in partial_counts]).take(order)
    run_starts = _find_run_starts(cells)
    return CellCounts(
        cells.take(run_starts), sum_segments(counts, np.append(run_starts, len(cells)))
    )


def _find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return np.flatnonzero(is_first)


def quantize_log_odds(odds: np.ndarray) -> np.ndarray:
    """Quantize log odds to int8 in steps of ``ODDS_UNIT``."""
    return np.rint(odds / ODDS_UNIT).clip(-127, 127).astype(np.int8)


def compute_log_odds(
    cells: np.ndarray, counts: np.ndarray, discount: int = 0, left_out: int = 0
) -> np.ndarray:
    """Compute the log odds of each bit given the preceding bits, packed into eight bytes per cell.

    ``cells`` must be sorted and cover complete contexts. Each cell's odds exclude ``left_out`` of its own occurrences.
    """

    def sum_by_prefix(n_bits: int) -> np.ndarray:
        prefixes = cells >> 8 - n_bits
        groups = np.cumsum(np.diff(prefixes, prepend=prefixes[:1]) != 0)
        return np.bincount(groups, counts)[groups]

    def smooth(count: np.ndarray) -> np.ndarray:
        return np.maximum(count - discount, 0) + PRIOR_COUNT

    count_pairs = pairwise(map(sum_by_prefix, range(9)))
    odds = np.column_stack(
        [
            quantize_log_odds(
                np.log(smooth(matching - left_out) / smooth(total - matching))
            )
            for total, matching in count_pairs
        ]
    )
    return odds.view(np.int64).ravel()


def read(
    stream: ByteStream,
    lexicon_odds: np.ndarray,
    contexts: ContextConfig,
    odds: OddsTable,
    mixer: Mixer,
    schedule: LearningSchedule,
    cache: OddsCache | None = None,
) -> tuple[np.ndarray, Mixer]:
    """Return each text's code length in bits and its final mixer state.

    ``lexicon_odds`` holds the eight packed odds of every byte after a word's stem. Every text starts from the given
    mixer, so a prediction depends only on earlier bytes of the same text, and all texts are processed in lockstep.
    The optional ``cache`` maps the covering predictor's cells to all predictors' ``odds`` and affects only performance.
    """
    longest_first = np.argsort(-stream.lengths, kind="stable")
    predictions = _predict(stream, lexicon_odds, contexts, odds, cache)
    text_lengths = stream.lengths[longest_first]
    starts = predictions.starts[longest_first]

    def generate_steps() -> Iterator[_TrainingStep]:
        for offset, step_bytes in schedule.steps(text_lengths[0]):
            n_active = np.count_nonzero(text_lengths > offset)
            batch_size = max(MIXED_AT_ONCE // step_bytes, 1)
            for active in starmap(
                slice, pairwise([*range(0, n_active, batch_size), n_active])
            ):
                lengths = np.minimum(text_lengths[active] - offset, step_bytes)
                yield _TrainingStep(
                    active,
                    lengths,
                    concat_ranges(starts[active] + offset, lengths),
                    schedule.rate,
                )

    code_lengths = np.zeros(len(text_lengths))
    inverse_order = np.argsort(longest_first)
    trained = _train_mixer(
        predictions, mixer, len(text_lengths), generate_steps(), code_lengths
    )
    return code_lengths[inverse_order], Mixer(
        trained.weights[:, inverse_order],
        trained.gains[inverse_order],
        trained.leanings[inverse_order],
    )


def fit(
    stream: ByteStream,
    lexicon_odds: np.ndarray,
    contexts: ContextConfig,
    odds: OddsTable,
    mixer: Mixer,
    cache: OddsCache | None = None,
) -> Mixer:
    """Train the mixer for one epoch over all text bytes and return the result. See ``read`` for the arguments."""
    n_bytes = int(stream.lengths.sum())
    run_starts = np.arange(0, n_bytes, FIT_RUN_BYTES)
    n_steps = min(max(FIT_STEPS, n_bytes // FIT_STEP_BYTES + 1), len(run_starts))

    def generate_steps() -> Iterator[_TrainingStep]:
        for starts in (
            run_starts[step_index::n_steps] for step_index in range(n_steps)
        ):
            run_positions = (starts[:, None] + np.arange(FIT_RUN_BYTES)).ravel()
            positions = run_positions[: np.searchsorted(run_positions, n_bytes)]
            yield _TrainingStep(
                slice(1),
                np.array([len(positions)]),
                positions,
                min(FIT_RATE, FIT_RATE_OF_MEAN / len(positions)),
            )

    return _train_mixer(
        _predict(stream, lexicon_odds, contexts, odds, cache),
        mixer,
        1,
        generate_steps(),
    )


class _Predictions(NamedTuple):
    """Per-byte predictions for the concatenated texts, with each text's offset in ``starts``.

    ``rows`` has one row per byte: a scratch slot needed for cache lookups, then the packed odds of each predictor.
    """

    rows: np.ndarray
    values: np.ndarray
    previous: np.ndarray
    depths: np.ndarray
    starts: np.ndarray


def _predict(
    stream: ByteStream,
    lexicon_odds: np.ndarray,
    contexts: ContextConfig,
    odds: OddsTable,
    cache: OddsCache | None,
) -> _Predictions:
    """Look up the odds of all bytes up front. They do not depend on the mixer, so no per-step lookup is needed."""
    text_mask = stream.in_texts()
    width = 1 + len(contexts)
    values = stream.data[text_mask]
    depths = stream.depths[text_mask]
    rows = np.empty((len(values), width), np.int64)
    offset = 0
    for history, byte_values, batch_depths in stream.runs():
        batch_rows = rows[offset : offset + len(byte_values)]
        if cache is None:
            missing = np.arange(len(batch_rows))
        else:
            missing = cache.fill(
                batch_rows,
                _hash_cells(
                    history, byte_values, batch_depths, contexts, [contexts.covering]
                )[0],
            )
        cells = _hash_cells(
            *(
                _take_unchecked(array, missing)
                for array in (history, byte_values, batch_depths)
            ),
            contexts,
            range(len(contexts)),
        )
        for column, predictor_odds in zip(batch_rows.T[1:], odds.take(cells)):
            column[missing] = predictor_odds
        word_odds = batch_rows[:, -1]
        suffix_positions = np.flatnonzero(batch_depths >= STEM_BYTES)
        suffix_odds = lexicon_odds[: len(suffix_positions)].view(np.int8)
        fallback_odds = word_odds[suffix_positions].view(np.int8)
        word_odds[suffix_positions] = (
            suffix_odds | fallback_odds & -(suffix_odds == 0).view(np.int8)
        ).view(np.int64)
        offset = offset + len(batch_rows)
        lexicon_odds = lexicon_odds[len(suffix_positions) :]
    previous = np.roll(values, 1)
    starts = np.cumsum(stream.lengths) - stream.lengths
    previous[starts] = SPACE
    return _Predictions(rows, values, previous, depths, starts)


class _TrainingStep(NamedTuple):
    """An update at learning ``rate``. ``lengths`` splits the positions (``places``) among ``active`` mixer copies."""

    active: slice
    lengths: np.ndarray
    places: np.ndarray
    rate: float


def _train_mixer(
    predictions: _Predictions,
    mixer: Mixer,
    n_copies: int,
    steps: Iterable[_TrainingStep],
    code_lengths: np.ndarray | None = None,
) -> Mixer:
    """Train and return copies of the mixer. Each copy's loss in bits is added to ``code_lengths``, if given."""
    n_predictors = len(mixer.weights)
    n_depths = NUM_GATES // 2
    weights = np.repeat(
        mixer.weights.reshape(n_predictors, 1, n_depths, 2).transpose(0, 3, 1, 2),
        n_copies,
        axis=2,
    )
    gains = np.repeat(mixer.gains, n_copies, axis=0)
    biases = np.repeat(mixer.leanings, n_copies, axis=0)

    def train_step(
        active: slice, lengths: np.ndarray, positions: np.ndarray, rate: float
    ) -> None:
        active_weights = weights[:, :, active]
        active_gains = gains[active]
        active_biases = biases[active]
        gate_indices = _offset_by_text(
            _take_unchecked(predictions.depths, positions), lengths, n_depths
        )
        gain_indices = _offset_by_text(
            _take_unchecked(predictions.previous, positions), lengths, 256
        )

        inputs = _unpack_bit_odds(predictions.rows.take(positions, axis=0, mode="clip"))
        gated_weights = _take_unchecked(
            active_weights.reshape(n_predictors, 2, -1), gate_indices
        ).reshape(n_predictors, -1)
        mixed_odds = np.einsum("pbn,pn->bn", inputs, gated_weights).reshape(8, -1)
        error_logits = mixed_odds * _take_unchecked(
            (active_gains * -ODDS_UNIT).ravel(), gain_indices
        )
        zero_rows, zero_cols = _find_zero_indices(mixed_odds)
        bit_contexts, signs = _get_bit_contexts_and_signs(
            zero_rows,
            predictions.values[positions[zero_cols]],
            gain_indices[zero_cols] >> 8,
        )
        error_logits[zero_rows, zero_cols] = -signs * active_biases.take(bit_contexts)
        error_odds = np.exp(
            error_logits.clip(-MAX_LOG_ODDS, MAX_LOG_ODDS, out=error_logits),
            out=error_logits,
        )
        normalizer = error_odds + 1
        if code_lengths is not None:
            code_lengths[active] += np.add.reduceat(
                np.log2(normalizer.prod(axis=0)),
                np.cumsum(lengths) - lengths,
                dtype=np.float64,
            )

        error = np.divide(error_odds, normalizer, out=error_odds)
        _apply_clipped_update(
            active_weights,
            gate_indices,
            np.einsum("pbn,bn->pn", inputs, error.reshape(4, -1)).reshape(
                -1, len(positions)
            ),
            rate,
        )
        _apply_clipped_update(
            active_gains, gain_indices, [np.einsum("bn,bn->n", mixed_odds, error)], rate
        )
        np.maximum(active_gains, MAX_WEIGHT_UPDATE, out=active_gains)
        _apply_clipped_update(
            active_biases,
            bit_contexts,
            [signs * error[zero_rows, zero_cols] / ODDS_UNIT],
            rate,
        )

    # Each step's arrays are freed before the next step, which can then reuse memory that is still in the CPU cache.
    for step in steps:
        train_step(*step)
    return Mixer(
        weights.transpose(0, 2, 3, 1).reshape(n_predictors, n_copies, NUM_GATES),
        gains,
        biases,
    )


def _offset_by_text(values: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """Add ``width`` times the text index to each value. ``lengths`` gives the number of values per text."""
    indices = values.astype(np.intp)
    if len(lengths) > 1:
        indices += np.repeat(np.arange(len(lengths)) * width, lengths)
    return indices


def _unpack_bit_odds(rows: np.ndarray) -> np.ndarray:
    """Unpack the odds in prediction rows to floats indexed ``[predictor, bit in nibble, nibble and position]``."""
    odds = rows.view(np.int8).reshape(len(rows), -1, 2, 4)[:, 1:].transpose(1, 3, 2, 0)
    return odds.copy().astype(np.float32).reshape(len(odds), 4, -1)


def _find_zero_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of zeros. Few columns contain a zero, so columns are filtered first."""
    is_zero = values == 0
    columns = np.flatnonzero(is_zero.any(axis=0))
    rows, subset_indices = np.nonzero(is_zero.take(columns, axis=1))
    return rows, columns[subset_indices]


def _get_bit_contexts_and_signs(
    row: np.ndarray, byte_values: np.ndarray, text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``text * 256`` plus the bit prefix, and the bit as +1 or -1, for rows in ``[bit in nibble, nibble]``."""
    prefix_with_bit = (byte_values.astype(np.int64) | 256) >> 7 - 4 * (row & 1) - (
        row >> 1
    )
    return text * 256 + (prefix_with_bit >> 1), ((prefix_with_bit & 1) * 2 - 1).astype(
        np.float32
    )


def _apply_clipped_update(
    weights: np.ndarray,
    indices: np.ndarray,
    gradient_terms: Sequence[np.ndarray],
    rate: float,
) -> None:
    """Update the weights in place, clipping the update so out-of-distribution texts do not make them oscillate."""
    gradient = np.zeros(weights.shape, np.float32)
    for gradient_row, terms in zip(
        gradient.reshape(len(gradient_terms), -1), gradient_terms
    ):
        np.add.at(gradient_row, indices, terms)
    gradient *= rate * ODDS_UNIT
    weights += gradient.clip(-MAX_WEIGHT_UPDATE, MAX_WEIGHT_UPDATE, out=gradient)
