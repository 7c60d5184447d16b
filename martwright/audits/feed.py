"""Audits of event ingestion completeness and latency, and their impact on the daily window."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright import defaults
from martwright.functions.measures import safe_divide, total
from martwright.functions.predicates import is_true
from martwright.functions.times import (
    MS_PER_DAY,
    MS_PER_HOUR,
    Period,
    timestamp_to_date,
    ms_to_date,
    timestamp_to_month,
    timestamp_to_ms,
    slot_of,
    ms_to_timestamp,
)
from martwright.operators.joins import lookup_join
from martwright.operators.percentiles import exact_percentile, build_ranked_histogram
from martwright.plans.control import LOOKBACK_DAYS
from martwright.plans.events import (
    INITIATION,
    RECEIVED_AT,
    deduplicate_events,
    has_type,
    get_latest_versions,
    payments,
)
from martwright.plans.steps import RunContext
from martwright.sources.inputs import Inputs, Source
from martwright.sources.scratch import materialise

LATE_ARRIVING_TABLES = ("event_store", "manual_auths", "alert_updates", "fraud_claims")
CANDIDATE_LOOKBACK_DAYS = (7, 30, 60, 90, 120, 180)


def extract_drop_reasons(
    spark: SparkSession, source: Source, window: Period = defaults.REBUILD_WINDOW
) -> DataFrame:
    """Count event rows per ingest date by daily extract outcome: kept, or the first filter that drops them.

    All rows that pass the filters are initially counted as dropped by deduplication. The rows returned by the actual
    extract are then reclassified as 'kept', which avoids computing row numbers within each lifecycle.
    """
    inputs = Inputs.of(spark, source)
    before_window = Period(end=window.start)
    after_window = Period(start=window.end)
    dedup_reason = F.when(F.isnull("lifecycle_id"), "null_lifecycle").otherwise(
        "superseded"
    )
    reason = (
        F.when(~is_true(has_type(INITIATION)), "other_type")
        .when(before_window.holds("ingest_ts"), "ingested_before")
        .when(after_window.holds("ingest_ts"), "ingested_after")
        .when(F.isnull(RECEIVED_AT), "received_missing")
        .when(before_window.holds_ms(RECEIVED_AT), "received_before")
        .when(after_window.holds_ms(RECEIVED_AT), "received_after")
        .otherwise(dedup_reason)
    )
    classified_df = inputs.read("event_store").select(
        "ingest_ts", reason.alias("reason"), F.lit(1).alias("change")
    )
    deltas = F.explode(
        F.create_map(dedup_reason, F.lit(-1), F.lit("kept"), F.lit(1))
    ).alias("reason", "change")
    deltas_df = get_latest_versions(
        RunContext.of_window(inputs, window).events([INITIATION])
    ).select("ingest_ts", deltas)
    return (
        classified_df.unionByName(deltas_df)
        .groupBy(timestamp_to_date("ingest_ts").alias("ingest_date"), "reason")
        .agg(F.sum("change").alias("row_count"))
        .where("row_count > 0")
    )


def late_arrival_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise receipt-to-ingestion lag per ingest month and event type, with exact percentiles."""
    events_df = deduplicate_events(Inputs.of(spark, source).read("event_store"))
    lags_df = events_df.where(F.col(RECEIVED_AT).isNotNull()).select(
        timestamp_to_month("ingest_ts").alias("ingest_month"),
        F.lower("event_type").alias("event_type"),
        (timestamp_to_ms("ingest_ts") - F.col(RECEIVED_AT)).alias("lag"),
    )
    group_cols = ["ingest_month", "event_type"]
    lag = F.col("lag")
    lag_conditions = {
        "early": lag < 0,
        "over_1h": lag > MS_PER_HOUR,
        "over_1d": lag > MS_PER_DAY,
        f"over_{LOOKBACK_DAYS}d": lag > LOOKBACK_DAYS * MS_PER_DAY,
    }
    return (
        build_ranked_histogram(lags_df, group_cols, "lag")
        .groupBy(group_cols)
        .agg(
            F.sum("frequency").alias("event_count"),
            *(
                total(F.when(condition, F.col("frequency"))).alias(name)
                for name, condition in lag_conditions.items()
            ),
            exact_percentile("lag", 50).alias("p50_ms"),
            exact_percentile("lag", 99).alias("p99_ms"),
            F.max(lag).alias("max_ms"),
        )
    )


def lookback_coverage(
    spark: SparkSession,
    source: Source,
    lookbacks: Sequence[int] = CANDIDATE_LOOKBACK_DAYS,
) -> DataFrame:
    """Count the late-arriving rows that each candidate lookback would miss, and the payments affected, per table."""
    inputs = Inputs.of(spark, source)
    arrival_dfs = (
        inputs.read(table).select(
            F.lit(table).alias("source_table"),
            "lifecycle_id",
            timestamp_to_date("ingest_ts").alias("day"),
        )
        for table in LATE_ARRIVING_TABLES
    )
    per_day_df = (
        reduce(DataFrame.unionByName, arrival_dfs)
        .groupBy("source_table", "lifecycle_id", "day")
        .count()
    )
    payments_df = (
        payments(inputs.read("event_store"))
        .where(F.col(RECEIVED_AT).isNotNull())
        .select("lifecycle_id", RECEIVED_AT)
    )
    lag_days = F.datediff("day", ms_to_date(RECEIVED_AT))
    per_payment_df = (
        per_day_df.join(payments_df, "lifecycle_id")
        .groupBy("source_table", "lifecycle_id")
        .agg(
            F.sum("count").alias("rows"),
            *(
                F.sum(F.when(lag_days > days, F.col("count"))).alias(f"after_{days}")
                for days in lookbacks
            ),
        )
    )
    lookback_stats = (
        F.struct(
            F.lit(days).alias("lookback_days"),
            F.sum("rows").alias("total_rows"),
            total(f"after_{days}").alias("missed_rows"),
            F.count(f"after_{days}").alias("missed_payments"),
        )
        for days in lookbacks
    )
    per_table_df = per_payment_df.groupBy("source_table").agg(
        F.array(*lookback_stats).alias("misses")
    )
    coverage_df = per_table_df.select("source_table", F.inline("misses"))
    return coverage_df.withColumn(
        "missed_share", safe_divide("missed_rows", "total_rows")
    )


def ingest_outages(
    spark: SparkSession, source: Source, longer_than: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Find ingestion gaps per entity and count the events received during each gap."""
    events_df = Inputs.of(spark, source).read("event_store").where("entity IS NOT NULL")
    gaps_df = materialise(_find_ingestion_gaps(events_df, longer_than)).rows
    gap_days_df = gaps_df.withColumn(
        "day",
        F.explode(
            F.sequence(timestamp_to_date("gap_start"), timestamp_to_date("gap_end"))
        ),
    )
    received_ts = ms_to_timestamp(RECEIVED_AT)
    delayed_counts_df = (
        lookup_join(
            events_df.withColumn("day", ms_to_date(RECEIVED_AT)),
            gap_days_df,
            ["entity", "day"],
            "inner",
        )
        .where((received_ts > F.col("gap_start")) & (received_ts < F.col("gap_end")))
        .groupBy(gaps_df.columns)
        .agg(F.count_distinct("event_id").alias("held_events"))
    )
    return gaps_df.join(delayed_counts_df, gaps_df.columns, "left").fillna(
        {"held_events": 0}
    )


def _find_ingestion_gaps(events_df: DataFrame, longer_than: timedelta) -> DataFrame:
    """Find gaps exceeding ``longer_than`` by comparing the first and last ingest times of buckets of that duration.

    Such a gap cannot fit inside one bucket, so the other timestamps can be skipped.
    """
    buckets_df = events_df.groupBy("entity", slot_of("ingest_ts", longer_than)).agg(
        F.min("ingest_ts").alias("first"), F.max("ingest_ts").alias("last")
    )
    previous_ts = F.lag("last").over(Window.partitionBy("entity").orderBy("first"))
    gaps_df = buckets_df.select(
        "entity", previous_ts.alias("gap_start"), F.col("first").alias("gap_end")
    )
    return gaps_df.where(F.col("gap_end") - F.col("gap_start") > longer_than)
