"""Running sums, minimums and previous values within groups of any size.

A window function processes each group in a single task. To avoid skew, hot groups are split into slices of
consecutive rows. The window is evaluated per slice and then combined with the aggregates of earlier slices.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martwright.functions.measures import coalesce_zero
from martwright.operators.joins import lookup_join
from martwright.operators.slices import SortOrder, Slicing
from martwright.sources.scratch import materialise

SLICE_COLUMN = "_slice"


@dataclass(frozen=True, eq=False)
class Measure(ABC):
    """An aggregate of ``value`` whose partial results can be merged across slices. Nulls are ignored.

    It covers all preceding rows or, if ``min_age`` is set, rows whose time is at least ``min_age`` earlier.
    """

    value: Column
    min_age: int | None = None

    def where(self, condition: Column) -> Measure:
        return replace(self, value=F.when(condition, self.value))

    def frame(self, window: WindowSpec) -> WindowSpec:
        if self.min_age is None:
            return window.rowsBetween(Window.unboundedPreceding, -1)
        return window.rangeBetween(Window.unboundedPreceding, -self.min_age)

    @abstractmethod
    def over(self, window: WindowSpec) -> Column:
        """Evaluate the measure over a window frame."""

    @abstractmethod
    def of_slice(self, sort_key: Column) -> Column:
        """Return the aggregate expression for a whole slice."""

    @abstractmethod
    def continued(self, earlier: Column, current: Column) -> Column:
        """Merge the result from earlier slices with the running result in the current slice."""


class Sum(Measure):
    """Running sum, or 0 if there are no values."""

    def over(self, window: WindowSpec) -> Column:
        return coalesce_zero(F.sum(self.value).over(window))

    def of_slice(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def continued(self, earlier: Column, current: Column) -> Column:
        return coalesce_zero(earlier) + current


class Min(Measure):
    """Running minimum."""

    def over(self, window: WindowSpec) -> Column:
        return F.min(self.value).over(window)

    def of_slice(self, sort_key: Column) -> Column:
        return F.min(self.value)

    def continued(self, earlier: Column, current: Column) -> Column:
        return F.least(earlier, current)


class Last(Measure):
    """Last non-null value among the preceding rows."""

    def over(self, window: WindowSpec) -> Column:
        return F.last(self.value, ignorenulls=True).over(window)

    def of_slice(self, sort_key: Column) -> Column:
        return F.max_by(self.value, F.when(self.value.isNotNull(), sort_key))

    def continued(self, earlier: Column, current: Column) -> Column:
        return F.coalesce(current, earlier)


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, /, **measures: Measure
) -> DataFrame:
    """Add a column for each measure, computed over the preceding rows in each row's group.

    ``order_by`` must be unique within a group. Null keys are grouped together; with no keys, all rows form one group.
    """
    materialised = materialise(df)
    slicing = Slicing.sampled(materialised, keys, order_by)
    sliced_df = materialised.rows.withColumn(SLICE_COLUMN, slicing.slice_at(order_by))
    return aggregate_across_slices(sliced_df, slicing, order_by, measures).drop(
        SLICE_COLUMN
    )


def aggregate_across_slices(
    sliced_df: DataFrame,
    slicing: Slicing,
    order_by: SortOrder,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Add running measures to rows tagged with ``SLICE_COLUMN``, as if their groups had not been split."""
    slice_keys = [*slicing.keys, SLICE_COLUMN]
    partial_df = _with_window_aggregates(sliced_df, slice_keys, order_by, measures)
    if not slicing.cuts:
        return partial_df
    # Safe to broadcast: with one row per hot group slice, the number of boundaries limits the size for any input.
    earlier_df = F.broadcast(
        _aggregate_earlier_slices(
            sliced_df.where(slicing.is_hot()), slicing.keys, order_by, measures
        )
    )
    joined_df = lookup_join(partial_df, earlier_df, slice_keys, nulls_match=True)
    merged_columns = {
        name: measure.continued(F.col("_earlier")[name], F.col(name))
        for name, measure in measures.items()
    }
    return joined_df.withColumns(merged_columns).drop("_earlier")


def _with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    measures: Mapping[str, Measure],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {
            name: measure.over(measure.frame(window))
            for name, measure in measures.items()
        }
    )


def _aggregate_earlier_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """For each slice, aggregate all earlier slices of its group into the ``_earlier`` struct."""
    per_slice_df = sliced_df.groupBy(*keys, SLICE_COLUMN).agg(
        *(
            measure.of_slice(F.struct(*order_by)).alias(name)
            for name, measure in measures.items()
        )
    )
    slice_measures = {
        name: type(measure)(F.col(name)) for name, measure in measures.items()
    }
    earlier_df = _with_window_aggregates(
        per_slice_df, keys, [SLICE_COLUMN], slice_measures
    )
    return earlier_df.select(*keys, SLICE_COLUMN, F.struct(*measures).alias("_earlier"))
