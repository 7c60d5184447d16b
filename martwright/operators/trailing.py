"""Trailing time-window sums whose cost does not depend on the number of rows in the window.

A sliding window frame re-aggregates its rows for every row. Here a trailing sum is the difference of two running
sums: one over all rows so far, and one over the rows that have expired from the window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.running import (
    SLICE_COLUMN,
    Last,
    Measure,
    Sum,
    aggregate_across_slices,
)
from martwright.operators.slices import Slicing
from martwright.sources.scratch import materialise


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    sums: Mapping[str, tuple[Column, int]],
    previous_time: str | None = None,
) -> DataFrame:
    """For each (value, span) in ``sums``, add the group's sum over the interval ``(time - span, time]``.

    Rows with the same time are included in each other's sums. If given, ``previous_time`` names an output column
    for the group's latest strictly earlier time.
    """
    running_sums = {name: Sum(value, min_age=0) for name, (value, _) in sums.items()}
    expired_sums = {
        f"_expired_{name}": Sum(value, min_age=span)
        for name, (value, span) in sums.items()
    }
    previous_measure = (
        {previous_time: Last(F.col(time_col), min_age=1)} if previous_time else {}
    )
    aggregated = _with_lagged_aggregates(
        df, keys, time_col, id_col, running_sums | expired_sums | previous_measure
    )
    return aggregated.withColumns(
        {name: F.col(name) - F.col(f"_expired_{name}") for name in sums}
    ).drop(*expired_sums)


def _with_lagged_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Add each measure, aggregated over the group's rows that are at least ``min_age`` older than the current row.

    A row has one sort position for each ``min_age``, where it starts to contribute, and one where its own aggregates
    are read. It is replicated to every slice containing one of these positions, so only rows near a slice boundary
    are duplicated.
    """
    min_ages = sorted({measure.min_age for measure in measures.values()})
    positions = {
        f"_at_age_{age}": [F.col(time_col) + age, F.lit(0), id_col] for age in min_ages
    }
    positions["_at_reading"] = [time_col, F.lit(1), id_col]
    materialised = materialise(df)
    slicing = Slicing.sampled(materialised, keys, *positions.values())
    with_slices = materialised.rows.withColumns(
        {name: slicing.slice_at(order) for name, order in positions.items()}
    )
    replicated = with_slices.withColumn(
        SLICE_COLUMN, F.explode(F.array_distinct(F.array(*positions)))
    )

    def in_slice(position_col: str) -> Column:
        return F.col(position_col).eqNullSafe(F.col(SLICE_COLUMN))

    slice_measures = {
        name: measure.where(in_slice(f"_at_age_{measure.min_age}"))
        for name, measure in measures.items()
    }
    return (
        aggregate_across_slices(replicated, slicing, [time_col], slice_measures)
        .where(in_slice("_at_reading"))
        .drop(SLICE_COLUMN, *positions)
    )
