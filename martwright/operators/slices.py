"""Range-partition hot groups into slices of consecutive rows, so that no task processes a whole hot group."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.constants import count_bounds_at_most
from martwright.functions.times import as_column
from martwright.sources.scratch import MaterialisedResult

MIN_SLICE_SETTING = "spark.martwright.minSliceRows"
MIN_SLICE_ROWS = 25_000
SLICES_PER_PARTITION = 16
MAX_SLICES = 20_000
HOT_GROUP_SAMPLES = 3

# Integer columns that order the rows within a group, nulls first.
SortOrder = Sequence[Column | str]


@dataclass(frozen=True)
class Slicing:
    """Slice boundaries for hot groups. Each entry in ``cuts`` is a hash of the ``keys`` followed by sort values."""

    keys: Sequence[str]
    cuts: list[list[int]]

    @classmethod
    def sampled(
        cls,
        materialised: MaterialisedResult,
        keys: Sequence[str],
        *sort_orders: SortOrder,
    ) -> Slicing:
        """Choose slice boundaries from a random sample of at most roughly ``MAX_SLICES`` rows.

        The boundaries affect only how work is distributed, not the result.
        """
        conf = materialised.rows.sparkSession.conf
        num_slices = min(
            SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")),
            MAX_SLICES,
        )
        rows_per_slice = max(
            int(conf.get(MIN_SLICE_SETTING, str(MIN_SLICE_ROWS))),
            materialised.count / num_slices,
        )
        if materialised.count < HOT_GROUP_SAMPLES * rows_per_slice:
            return cls(keys, [])
        samples = (
            materialised.rows.sample(1 / rows_per_slice, seed=0)
            .select(*(_sort_key(keys, order_by) for order_by in sort_orders))
            .collect()
        )
        samples_per_group = Counter(row[0][0] for row in samples)
        return cls(
            keys,
            [
                boundary
                for row in samples
                for boundary in row
                if samples_per_group[boundary[0]] >= HOT_GROUP_SAMPLES
            ],
        )

    def is_hot(self) -> Column:
        return _group_hash(self.keys).isin(
            sorted({boundary[0] for boundary in self.cuts})
        )

    def slice_at(self, order_by: SortOrder) -> Column:
        """Return the slice index for the ``order_by`` values in the row's group, or null if the group is not split."""
        return F.when(
            self.is_hot(),
            count_bounds_at_most(
                _sort_key(self.keys, order_by), self.cuts, "array<bigint>"
            ),
        )


def _group_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *keys)


def _sort_key(keys: Sequence[str], order_by: SortOrder) -> Column:
    return F.array(
        _group_hash(keys), *(as_column(column).cast("bigint") for column in order_by)
    )
