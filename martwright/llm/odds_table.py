"""Vectorized lookup of cell odds, using hash tables that store full keys so collisions never cause false matches."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from martwright.llm.words import ODD_MULTIPLIER

ENTRY_BYTES = 16


@dataclass(frozen=True)
class OddsTable:
    """A multi-level hash table that maps cells to odds.

    Each level has a hash multiplier and an array of (cell, odds) slots. Colliding entries overflow to the next level.
    """

    levels: tuple[tuple[int, np.ndarray], ...]

    @classmethod
    def of(cls, *chunks: np.ndarray) -> OddsTable:
        """Build a table from chunks of (cell, odds) rows. The last rows are the fastest to look up."""
        levels = []
        while chunks := [chunk for chunk in chunks if len(chunk)]:
            multiplier = pow(ODD_MULTIPLIER, len(levels) + 1, 1 << 64)
            n_slots = 1 << sum(map(len, chunks)).bit_length() + len(levels) // 2
            # Fill unused slots with a real entry to avoid reserving a sentinel value for empty slots.
            slots = np.repeat(chunks[0][:1], n_slots, axis=0)
            for chunk in chunks:
                slots[_hash_to_slots(chunk[:, 0], multiplier, n_slots)] = chunk
            chunks = [
                chunk[
                    slots[_hash_to_slots(chunk[:, 0], multiplier, n_slots), 0]
                    != chunk[:, 0]
                ]
                for chunk in chunks
            ]
            levels.append((multiplier, slots))
        return cls(tuple(levels))

    def __or__(self, other: OddsTable) -> OddsTable:
        return OddsTable(self.levels + other.levels)

    def take(self, cells: np.ndarray) -> np.ndarray:
        """Return the odds for each cell, raising ``KeyError`` if any cell is missing."""
        odds, missing_indices = self.search(cells.ravel())
        if len(missing_indices):
            raise KeyError(f"{len(missing_indices)} cells have no odds")
        return odds.reshape(cells.shape)

    def lacking(self, cells: np.ndarray) -> np.ndarray:
        """Return the indices of the cells that are not in the table."""
        return self.search(cells)[1]

    def search(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the odds for each cell and the indices of missing cells, whose odds are undefined."""
        odds = np.zeros(0, np.int64)
        missing_indices = None
        for multiplier, slots in self.levels:
            entries = slots.take(
                _hash_to_slots(cells, multiplier, len(slots)), axis=0, mode="clip"
            )
            level_misses = np.flatnonzero(entries[:, 0] != cells)
            if missing_indices is None:
                odds = entries[:, 1]
                missing_indices = level_misses
            else:
                odds[missing_indices], missing_indices = entries[
                    :, 1
                ], missing_indices.take(level_misses)
            if not len(level_misses):
                break
            cells = cells.take(level_misses)
        return (
            (odds, missing_indices)
            if self.levels
            else (np.zeros_like(cells), np.arange(len(cells)))
        )


@dataclass(frozen=True)
class OddsCache:
    """A direct-mapped cache with one cell and several odds per slot. Cache misses must be looked up elsewhere."""

    slots: np.ndarray

    @classmethod
    def of(cls, chunks: Iterable[np.ndarray], slot_bits: int) -> OddsCache | None:
        """Build a cache from chunks of (cell, odds...) rows, or return None if there are no rows.

        On a collision, later rows evict earlier ones.
        """
        slots = None
        for chunk in filter(len, chunks):
            if slots is None:
                slots = np.repeat(chunk[:1], 1 << slot_bits, axis=0)
            slots[_hash_to_slots(chunk[:, 0], ODD_MULTIPLIER, len(slots))] = chunk
        return None if slots is None else cls(slots)

    def fill(self, out: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Write each cell's row to ``out`` and return the indices of cache misses, whose rows are undefined."""
        self.slots.take(
            _hash_to_slots(cells, ODD_MULTIPLIER, len(self.slots)),
            axis=0,
            mode="clip",
            out=out,
        )
        return np.flatnonzero(out[:, 0] != cells)


def _hash_to_slots(cells: np.ndarray, multiplier: int, n_slots: int) -> np.ndarray:
    slot_indices = cells.view(np.uint64) * multiplier
    slot_indices >>= 65 - n_slots.bit_length()
    return slot_indices.view(np.int64)
