"""Drivers of month-over-month change in the intervention rate, the share of payments held for review or declined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.measures import safe_divide, total
from martwright.functions.times import timestamp_to_month
from martwright.operators.joins import lookup_join
from martwright.plans.control import DAILY_KPI, filter_by_report
from martwright.plans.events import has_outcome
from martwright.sources.inputs import Inputs, Source

DIMENSIONS = (
    "entity",
    "final_portfolio",
    "channel_subtype",
    "payment_source",
    "customer_type",
    "new_beneficiary_flag",
)


def kpi_change_drivers(
    spark: SparkSession, source: Source, report: str = DAILY_KPI
) -> DataFrame:
    """Decompose each month's change in the intervention rate into mix and rate effects per dimension value.

    The mix effect is the change in a value's share of payments times its mean rate. The rate effect is the change in
    its rate times its mean share. Within each dimension, the effects sum to the change in the overall rate.
    """
    mart_rows = filter_by_report(
        Inputs.of(spark, source).read("rule_mart"), report
    ).where("count_of_payments > 0")
    base_counts = mart_rows.groupBy(
        timestamp_to_month("create_timestamp").alias("month"), *DIMENSIONS
    ).agg(
        F.sum("count_of_payments").alias("payments"),
        total(
            F.when(has_outcome("review", "decline"), F.col("count_of_payments"))
        ).alias("held"),
    )
    segment_keys = ("dimension", "dimension_value")
    segments = _with_previous_month(
        base_counts.unpivot(
            ["month", "payments", "held"], list(DIMENSIONS), *segment_keys
        ),
        *segment_keys,
    )
    comparable_months = _with_previous_month(base_counts).where(
        "payments > 0 AND previous_payments > 0"
    )
    monthly_totals = comparable_months.selectExpr(
        "create_month", "payments AS size", "previous_payments AS previous_size"
    )

    share = safe_divide("payments", "size")
    previous_share = safe_divide("previous_payments", "previous_size")
    rates = safe_divide("held", "payments"), safe_divide(
        "previous_held", "previous_payments"
    )
    # A value missing from one month uses its rate from the other month, so it has only a mix effect.
    rate = F.coalesce(*rates)
    previous_rate = F.coalesce(*reversed(rates))
    return lookup_join(segments, monthly_totals, ["create_month"], "inner").select(
        *("create_month", *segment_keys, "payments", "previous_payments"),
        ((share - previous_share) * (rate + previous_rate) / 2).alias("mix_effect"),
        ((rate - previous_rate) * (share + previous_share) / 2).alias("rate_effect"),
    )


def _with_previous_month(monthly_counts: DataFrame, *keys: str) -> DataFrame:
    """Return the current and previous month's totals, grouped by ``create_month`` and ``keys``."""
    exploded = monthly_counts.selectExpr(
        "*", "posexplode(array(month, add_months(month, 1))) AS (age, create_month)"
    )
    return exploded.groupBy("create_month", *keys).agg(
        *(
            total(F.when(F.col("age") == lag, F.col(name))).alias(prefix + name)
            for lag, prefix in enumerate(("", "previous_"))
            for name in ("payments", "held")
        )
    )
