"""Reports on risk score classification performance and drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright import defaults
from martwright.functions.measures import coalesce_zero, safe_divide
from martwright.functions.times import Period, floor_div, ms_to_month
from martwright.plans.events import MAX_SCORE, RECEIVED_AT, has_valid_score, payments
from martwright.plans.outcomes import with_fraud
from martwright.sources.inputs import Inputs, Source

BINS = 10
BIN_SMOOTHING = 0.5


def score_threshold_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute flagged payment and fraud counts, precision, recall and false positive rate at each score threshold."""
    inputs = Inputs.of(spark, source)
    scored = with_fraud(
        payments(inputs.read("event_store")).where(has_valid_score()),
        inputs.read("fraud_claims"),
    )
    score_counts = scored.groupBy(F.col("risk_score").alias("threshold")).agg(
        F.count("*").alias("payments"), F.count_if("is_fraud").alias("frauds")
    )
    # These unpartitioned windows process one row per score, so their size is bounded by MAX_SCORE.
    cumulative_window = Window.orderBy(F.desc("threshold"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = F.sum("payments").over(cumulative_window)
    frauds_flagged = F.sum("frauds").over(cumulative_window)
    total_payments = F.sum("payments").over(total_window)
    total_frauds = F.sum("frauds").over(total_window)
    return score_counts.select(
        "threshold",
        flagged.alias("flagged"),
        frauds_flagged.alias("frauds_flagged"),
        safe_divide(frauds_flagged, flagged).alias("flag_precision"),
        safe_divide(frauds_flagged, total_frauds).alias("fraud_recall"),
        safe_divide(flagged - frauds_flagged, total_payments - total_frauds).alias(
            "false_positive_rate"
        ),
    )


def score_drift(
    spark: SparkSession, source: Source, baseline: Period = defaults.BASELINE_QUARTER
) -> DataFrame:
    """Compute the population stability index (PSI) of each channel's scores for each month after the baseline."""
    scored = payments(Inputs.of(spark, source).read("event_store")).where(
        has_valid_score()
        & F.col("channel_type").isNotNull()
        & Period(baseline.start).holds_ms(RECEIVED_AT)
    )
    month_or_baseline = F.when(
        ~baseline.holds_ms(RECEIVED_AT), ms_to_month(RECEIVED_AT)
    )
    bin_counts = F.array(
        *(F.count_if(F.col("bin") == bin_index) for bin_index in range(BINS))
    )
    distributions = (
        scored.withColumn(
            "bin", F.least(floor_div("risk_score", MAX_SCORE // BINS), F.lit(BINS - 1))
        )
        .groupBy("channel_type", month_or_baseline.alias("create_month"))
        .agg(F.count("*").alias("payments"), bin_counts.alias("counts"))
        .withColumn("shares", F.transform("counts", _smoothed_share))
    )
    is_baseline = F.isnull("create_month")
    baseline_stats = F.max(F.when(is_baseline, F.struct("payments", "shares"))).over(
        Window.partitionBy("channel_type")
    )
    psi_terms = F.zip_with(
        "shares",
        "baseline.shares",
        lambda actual, expected: (actual - expected) * F.ln(actual / expected),
    )
    return (
        distributions.withColumn("baseline", baseline_stats)
        .where(~is_baseline)
        .select(
            "channel_type",
            "create_month",
            "payments",
            coalesce_zero("baseline.payments").alias("baseline_payments"),
            F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term).alias(
                "psi"
            ),
        )
    )


def _smoothed_share(count: Column) -> Column:
    return (count + BIN_SMOOTHING) / (F.col("payments") + BINS * BIN_SMOOTHING)
