"""Range join on time and amount to find how soon each row is followed by one with an equal or slightly smaller amount.

Rows are bucketed into cells by key, amount band and time block. A band spans the allowed amount range and
a block spans at least the maximum wait, so a row's followers fall within four cells. Cells with few
candidate pairs are joined directly. Hot cells, whichever side is skewed, are searched with running
minimums, which gives the same result without generating the pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.constants import count_bounds_at_most
from martwright.operators.joins import lookup_join, semi_join
from martwright.operators.running import Min, with_running_aggregates
from martwright.sources.scratch import materialise

HOT_CELL_THRESHOLD = 1000
SAMPLES_PER_HOT_CELL = 20
AMOUNT_LIMIT = 10**18


def find_shortest_waits(
    leads: DataFrame,
    followers: DataFrame,
    keys: Sequence[str],
    max_wait: int,
    min_share: Fraction,
    hot_cell_threshold: int = HOT_CELL_THRESHOLD,
) -> DataFrame:
    """Return the leads that have a follower, each with the ``wait`` until its earliest follower.

    Both sides need the ``keys``, an integer ``time`` and a positive integer ``amount``; leads also need a
    unique ``id``. A follower has the same keys, occurs later by at most ``max_wait`` and has between
    ``min_share`` and 100% of the lead's amount. A cell is hot if it has over ``hot_cell_threshold ** 2`` pairs.
    """
    block_bits = max_wait.bit_length()
    bucket_columns = {
        "band": count_bounds_at_most(
            F.col("amount"), _compute_band_starts(min_share), "bigint"
        ),
        "block": F.shiftright("time", block_bits),
    }
    cell = [*keys, *bucket_columns]
    bucketed_followers = followers.select(*keys, "time", "amount").withColumns(
        bucket_columns
    )
    probes = _build_probes(leads.withColumns(bucket_columns), min_share)
    hot_cells = materialise(
        _find_hot_cells(probes, bucketed_followers, cell, hot_cell_threshold)
    )

    if hot_cells.count:
        matches_df = _by_joining(
            probes,
            lookup_join(bucketed_followers, hot_cells.rows, cell, "left_anti"),
            cell,
        )
        hot_dfs = [
            lookup_join(side, hot_cells.rows, cell, "left_semi")
            for side in (probes, bucketed_followers)
        ]
        matches_df = matches_df.unionByName(
            _match_by_dyadic_intervals(*hot_dfs, keys, block_bits),
            allowMissingColumns=True,
        )
    else:
        matches_df = _by_joining(probes, bucketed_followers, cell)
    wait = F.col("follower_time") - F.col("time")
    return (
        matches_df.where(wait.between(1, max_wait))
        .groupBy(*leads.columns)
        .agg(F.min(wait).alias("wait"))
    )


def _compute_band_starts(min_share: Fraction) -> list[int]:
    """Compute band lower bounds so each lead's amount range is a prefix of its band plus a suffix of the previous one."""
    if not 0 < min_share < 1:
        raise ValueError(f"min_share must lie between 0 and 1, not {min_share}")
    starts = [1]
    while (start := starts[-1] // min_share + 1) <= AMOUNT_LIMIT:
        starts.append(start)
    return starts


def _build_probes(leads: DataFrame, min_share: Fraction) -> DataFrame:
    """Explode each lead into its four candidate cells. A follower's amount is in range if ``sign * amount <= bound``."""
    numerator, denominator = min_share.as_integer_ratio()
    min_amount = F.expr(
        f"(CAST(amount AS decimal(28)) * {numerator} + {denominator - 1}) div {denominator}"
    )
    in_own_band = F.col("sign") == 1
    exploded_df = leads.withColumn("sign", F.explode(F.lit([1, -1]))).withColumn(
        "ahead", F.explode(F.lit([0, 1]))
    )
    return exploded_df.withColumns(
        {
            "bound": F.when(in_own_band, F.col("amount")).otherwise(-min_amount),
            "band": F.when(in_own_band, F.col("band")).otherwise(F.col("band") - 1),
            "block": F.col("block") + F.col("ahead"),
        }
    )


def _find_hot_cells(
    probes: DataFrame, followers: DataFrame, cell: Sequence[str], threshold: int
) -> DataFrame:
    """Find cells with more than ``threshold ** 2`` candidate pairs.

    At least one side of such a cell exceeds ``threshold`` rows, so only cells estimated to be that large are counted.
    """
    candidates_df = _estimate_large_cells(probes, cell, threshold).union(
        _estimate_large_cells(followers, cell, threshold)
    )
    combined_df = probes.select(*cell, F.lit(True).alias("is_probe")).union(
        followers.select(*cell, F.lit(False))
    )
    pair_count = F.count_if("is_probe").cast("double") * F.count_if(~F.col("is_probe"))
    counts_df = (
        semi_join(combined_df, candidates_df, cell)
        .groupBy(*cell)
        .agg(pair_count.alias("pairs"))
    )
    return counts_df.where(F.col("pairs") > threshold**2).drop("pairs")


def _estimate_large_cells(
    rows: DataFrame, cell: Sequence[str], threshold: int
) -> DataFrame:
    """Estimate which cells exceed ``threshold`` rows. Sampling is safe because it only affects the join strategy."""
    fraction = SAMPLES_PER_HOT_CELL / max(threshold, SAMPLES_PER_HOT_CELL)
    return (
        rows.sample(fraction, seed=0)
        .groupBy(*cell)
        .count()
        .where(F.col("count") > threshold * fraction)
        .drop("count")
    )


def _by_joining(
    probes: DataFrame, followers: DataFrame, cell: Sequence[str]
) -> DataFrame:
    renamed_df = followers.withColumnsRenamed(
        {"time": "follower_time", "amount": "follower_amount"}
    )
    return lookup_join(probes, renamed_df, cell, "inner").where(
        "sign * follower_amount <= bound"
    )


def _match_by_dyadic_intervals(
    probes: DataFrame, followers: DataFrame, keys: Sequence[str], block_bits: int
) -> DataFrame:
    """Split the time after each probe into intervals of length 1, 2, 4, ... and find the earliest follower in each.

    Every follower in an interval is later than the probe, so only the amount needs checking. With rows sorted by
    signed amount, the earliest match is the running minimum of the follower times preceding the probe.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(block_bits)))
    is_whole_block = F.col("level") == block_bits
    in_later_half = F.expr("getbit(time, level) = 1")
    probe_intervals_df = (
        probes.withColumn("level", levels)
        .where(
            F.when(F.col("ahead") == 1, is_whole_block).otherwise(
                ~is_whole_block & ~in_later_half
            )
        )
        .withColumn("stretch", F.expr("shiftright(time, level) + 1"))
    )
    follower_intervals_df = (
        followers.distinct()
        .withColumn("level", levels)
        .where(is_whole_block | in_later_half)
        .withColumn("sign", F.explode(F.lit([1, -1])))
        .selectExpr(
            "*",
            "shiftright(time, level) AS stretch",
            "sign * amount AS bound",
            "time AS offered_time",
        )
    )
    is_probe = F.isnull("offered_time")
    running_min_df = with_running_aggregates(
        probe_intervals_df.unionByName(follower_intervals_df, allowMissingColumns=True),
        [*keys, "band", "sign", "level", "stretch"],
        ["bound", is_probe, F.coalesce("offered_time", "id")],
        follower_time=Min(F.col("offered_time")),
    )
    return running_min_df.where(is_probe)
