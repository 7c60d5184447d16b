"""CSV export of monthly metrics for each legal entity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.measures import MONEY, sum_money_or_zero, total
from martwright.functions.predicates import is_true
from martwright.functions.times import timestamp_to_month
from martwright.plans.control import DAILY_KPI, filter_by_report
from martwright.plans.events import DECISIONS, has_outcome
from martwright.sources.inputs import Inputs, Source
from martwright.sources.schemas import DAY, LONG, TEXT, build_schema
from martwright.warehouse.commits import Warehouse
from martwright.warehouse.exports import CsvExport

OUTCOMES = (*DECISIONS, "other")

MONTHLY_EXPORT = CsvExport(
    "Monthly_Export",
    build_schema(
        entity=TEXT,
        create_month=DAY,
        customer_type=TEXT,
        **{f"{outcome}_cnt": LONG for outcome in OUTCOMES},
        **{f"{outcome}_usd": MONEY for outcome in OUTCOMES},
    ),
    split_by="entity",
)


def export_monthly_metrics(report_df: DataFrame, warehouse: Warehouse) -> str:
    """Publish a report's monthly metrics, pivoted by screening outcome, and return the export directory."""
    outcome_conditions = {
        outcome: has_outcome(decision) for outcome, decision in DECISIONS.items()
    }
    outcome_conditions["other"] = ~is_true(has_outcome(*DECISIONS.values()))
    count = F.col("count_of_payments")
    amount = F.col("transaction_amount_usd")
    metrics_df = (
        report_df.where("create_timestamp IS NOT NULL")
        .groupBy(
            _label_null_and_empty("entity"),
            timestamp_to_month("create_timestamp").alias("create_month"),
            _label_null_and_empty("customer_type"),
        )
        .agg(
            *(
                total(F.when(outcome_conditions[outcome], count)).alias(
                    f"{outcome}_cnt"
                )
                for outcome in OUTCOMES
            ),
            *(
                sum_money_or_zero(F.when(outcome_conditions[outcome], amount)).alias(
                    f"{outcome}_usd"
                )
                for outcome in OUTCOMES
            ),
        )
    )
    with warehouse.transaction(MONTHLY_EXPORT.name) as transaction:
        return MONTHLY_EXPORT.publish(transaction, metrics_df)


def kpi_monthly_export(
    spark: SparkSession, source: Source, report: str = DAILY_KPI
) -> DataFrame:
    """Export each entity's monthly counts and USD amounts by screening outcome, then read the files back."""
    warehouse = Warehouse.temporary(spark)
    export_monthly_metrics(
        filter_by_report(Inputs.of(spark, source).read("rule_mart"), report), warehouse
    )
    return MONTHLY_EXPORT.read(warehouse.snapshot())


def _label_null_and_empty(column: str) -> Column:
    """Replace nulls and empty strings with 'unknown', since CSV cannot distinguish them."""
    return F.when(F.col(column) != "", F.col(column)).otherwise("unknown").alias(column)
