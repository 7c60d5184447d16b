"""Vectorized word tokenization and hashing on the byte buffers of Arrow arrays."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
ODD_MULTIPLIER = 0x9E3779B97F4A7C15

# Lookup table of word bytes: everything except ASCII whitespace.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_PREFIX_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield chunks of whole texts, about ``chunk_bytes`` each, to bound memory usage. Texts must be non-null."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // chunk_bytes
    )
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(texts)]
    ):
        yield texts[start:end]


def concat_text_bytes(
    texts: pa.Array, prefix: bytes, suffix: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in ``prefix`` and ``suffix`` and return the concatenated UTF-8 bytes and their n + 1 offsets."""
    prefix, suffix, separator = (
        pa.scalar(part, pa.large_binary()) for part in (prefix, suffix, b"")
    )
    wrapped = pc.binary_join_element_wise(
        prefix, texts.cast(pa.large_binary()), suffix, separator
    )
    _, offsets, data = wrapped.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting the bytes of ``data`` into values of the given lengths."""
    offsets = np.cumulative_sum(lengths, include_initial=True, dtype=np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(lengths),
        [None, pa.py_buffer(offsets), pa.py_buffer(data.ravel())],
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element i is the little-endian uint64 starting at byte i."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values between each pair of consecutive offsets."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values with full avalanche."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


class RollingHash:
    """Rabin-Karp rolling hash, modulo 2**64, over a sequence of hashes. Hashing a window of any width is O(1)."""

    def __init__(self, hashes: np.ndarray):
        powers = np.cumprod(np.full(len(hashes), ODD_MULTIPLIER, np.uint64))
        self._sums = np.cumulative_sum(hashes * powers, include_initial=True)
        self._inverse_powers = np.cumprod(
            np.full(len(hashes), pow(ODD_MULTIPLIER, -1, 1 << 64), np.uint64)
        )

    def at(self, starts: np.ndarray, width: int) -> np.ndarray:
        return (self._sums[starts + width] - self._sums[starts]) * self._inverse_powers[
            starts
        ]


class TokenizedTexts:
    """A flat index of the words in a batch of texts. Text i spans word indices ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: pa.Array, is_word_byte: np.ndarray = NOT_SPACE):
        self._data, text_offsets = concat_text_bytes(texts, b" ", b" " * 8)
        boundaries = np.flatnonzero(np.diff(is_word_byte.take(self._data))) + 1
        self._starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - self._starts
        self.offsets = np.searchsorted(self._starts, text_offsets)
        self.counts = np.diff(self.offsets)

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spelled(self, word_indices: np.ndarray) -> pa.Array:
        """Return the selected words as an Arrow string array."""
        lengths = self.lengths[word_indices]
        return to_binary_array(
            self._data[concat_ranges(self._starts[word_indices], lengths)], lengths
        ).view(pa.string())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = sliding_uint64_view(self._data)
        hashes = splitmix64_mix(
            uint64_view[self._starts] & _PREFIX_MASKS[np.minimum(self.lengths, 8)]
        )
        long_word_indices = np.flatnonzero(self.lengths > 8)
        n_tail_blocks = (self.lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, n_tail_blocks)
        byte_offsets = 8 * concat_ranges(np.ones_like(n_tail_blocks), n_tail_blocks)
        tail_blocks = (
            uint64_view[self._starts[word_indices] + byte_offsets]
            & _PREFIX_MASKS[np.minimum(self.lengths[word_indices] - byte_offsets, 8)]
        )
        np.add.at(
            hashes,
            word_indices,
            splitmix64_mix(splitmix64_mix(tail_blocks) + byte_offsets.view(np.uint64)),
        )
        return hashes + self.lengths.view(np.uint64) * ODD_MULTIPLIER

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and hash of every ``width``-word n-gram within each text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        window_starts = concat_ranges(self.offsets[:-1], window_counts)
        return (
            np.repeat(np.arange(len(window_counts)), window_counts),
            window_starts,
            RollingHash(self.hashes()).at(window_starts, width),
        )
