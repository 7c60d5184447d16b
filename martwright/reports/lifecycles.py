"""Reports on payment lifecycle states, transitions, amendments and settlement times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright import defaults
from martwright.functions.measures import safe_divide
from martwright.functions.predicates import all_not_null
from martwright.functions.times import (
    Period,
    ms_to_date,
    timestamp_to_micros,
    ms_to_month,
)
from martwright.operators.percentiles import exact_percentile, build_ranked_histogram
from martwright.operators.running import Last, with_running_aggregates
from martwright.plans.events import (
    INITIATION,
    RECEIVED_AT,
    SETTLEMENT,
    VERSION_ORDER,
    deduplicate_events,
    filter_initiations,
    payments,
)
from martwright.plans.steps import (
    SCREENING_DECISION,
    SCREENING_STAGES,
    LatestEventLookup,
    RunContext,
)
from martwright.sources.inputs import Inputs, Source


def lifecycle_current_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest event for each lifecycle, with the last non-null outcome and amount."""
    events = Inputs.of(spark, source).read("event_store")
    latest = F.max(F.struct(*VERSION_ORDER, "event_type"))

    def last_non_null(column: str) -> Column:
        return F.max(
            F.when(F.col(column).isNotNull(), F.struct(*VERSION_ORDER, column))
        )[column]

    return events.groupBy("lifecycle_id").agg(
        latest["event_id"].alias("event_id"),
        F.lower(latest["event_type"]).alias("event_type"),
        latest["event_occurred_at"].alias("event_occurred_at"),
        last_non_null("outcome_decision").alias("last_outcome"),
        last_non_null("amount").alias("last_amount"),
        F.count_distinct("event_id").alias("event_count"),
        F.min("event_occurred_at").alias("first_occurred_at"),
    )


def lifecycle_stage_extracts(
    spark: SparkSession, source: Source, window: Period = defaults.REBUILD_WINDOW
) -> DataFrame:
    """Return one row per payment in the window with its challenge, review, final decision and settlement."""
    context = RunContext.of_window(Inputs.of(spark, source), window)
    return context.apply(
        [LatestEventLookup(SCREENING_STAGES), SCREENING_DECISION],
        payments(context.events([INITIATION])),
    ).selectExpr(
        "lifecycle_id",
        "event_id",
        "lower(outcome_decision) AS initial_decision",
        "challenge_result",
        "review_result",
        "screening_decision AS final_decision",
        "settled_at",
        "coalesce(screening_decision = 'decline' AND is_settled, false) AS settled_despite_decline",
    )


def lifecycle_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the frequency and mean duration of event type transitions. ``to_type`` is null for a final event."""
    events = (
        deduplicate_events(Inputs.of(spark, source).read("event_store"))
        .where(all_not_null("lifecycle_id", "event_type", "event_occurred_at"))
        .withColumns(
            {
                "type": F.lower("event_type"),
                "time": timestamp_to_micros("event_occurred_at"),
            }
        )
        .select("lifecycle_id", "event_id", "type", "time")
    )
    descending_order = [F.bitwise_not("time"), F.bitwise_not("event_id")]
    transitions = with_running_aggregates(
        events,
        ["lifecycle_id"],
        descending_order,
        following=Last(F.struct("type", "time")),
    )
    stats = transitions.groupBy(
        F.col("type").alias("from_type"), F.col("following.type").alias("to_type")
    ).agg(
        F.count("*").alias("step_count"),
        F.count_distinct("lifecycle_id").alias("lifecycles"),
        (F.avg(F.col("following.time") - F.col("time")) / 1e6).alias("mean_seconds"),
    )
    share = safe_divide(
        "step_count", F.sum("step_count").over(Window.partitionBy("from_type"))
    )
    return stats.select(
        "from_type",
        "to_type",
        "step_count",
        "lifecycles",
        share.alias("step_share"),
        "mean_seconds",
    )


def payment_amendments(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the first and latest versions of each payment that was resubmitted as a new event.

    If ``first_date`` and ``last_date`` differ, the payment has moved to another reporting date.
    """
    version = F.struct(
        *VERSION_ORDER, RECEIVED_AT, "amount", "beneficiary_id", "outcome_decision"
    )
    return (
        filter_initiations(Inputs.of(spark, source).read("event_store"))
        .groupBy("lifecycle_id")
        .agg(F.min(version).alias("original"), F.max(version).alias("latest"))
        .where("original.event_id != latest.event_id")
        .select(
            "lifecycle_id",
            ms_to_date(f"original.{RECEIVED_AT}").alias("first_date"),
            ms_to_date(f"latest.{RECEIVED_AT}").alias("last_date"),
            F.expr("original.amount IS DISTINCT FROM latest.amount AS amount_changed"),
            F.expr(
                "original.beneficiary_id IS DISTINCT FROM latest.beneficiary_id AS beneficiary_changed"
            ),
            F.lower("original.outcome_decision").alias("first_decision"),
            F.lower("latest.outcome_decision").alias("last_decision"),
        )
    )


def settlement_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact percentiles of settlement latency, in whole seconds, per month and payment source.

    All payments are counted. A payment counts as settled if its initiation and latest settlement both have timestamps.
    """
    events = Inputs.of(spark, source).read("event_store")
    settlement_lookup = LatestEventLookup(
        {SETTLEMENT: {"settled_at": "event_occurred_at"}}
    )
    latencies = settlement_lookup.added_to(payments(events), events).select(
        ms_to_month(RECEIVED_AT).alias("create_month"),
        "payment_source",
        (F.col("settled_at") - F.col("event_occurred_at"))
        .cast("bigint")
        .alias("seconds"),
    )
    group_keys = ["create_month", "payment_source"]
    return (
        build_ranked_histogram(
            latencies, group_keys, "seconds", F.count("*").alias("payments")
        )
        .groupBy(group_keys)
        .agg(
            F.sum("payments").alias("payments"),
            F.sum("frequency").alias("settled"),
            exact_percentile("seconds", 50).alias("median_seconds"),
            exact_percentile("seconds", 95).alias("p95_seconds"),
        )
    )
