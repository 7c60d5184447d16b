"""Performance reports for individual screening rules and rule combinations."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.measures import safe_divide, total
from martwright.operators.itemsets import find_frequent_itemsets, greedy_set_cover
from martwright.plans.events import payments
from martwright.plans.outcomes import with_fraud
from martwright.sources.inputs import Inputs, Source
from martwright.sources.scratch import MaterialisedResult, materialise


def rule_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each rule's payment and fraud hits, sole hits (no other rule fired), precision and recall."""
    rule_sets = _aggregate_rule_sets(Inputs.of(spark, source))
    is_single_rule = F.size("rules") == 1
    return (
        rule_sets.rows.withColumn("rule_name", F.explode("rules"))
        .groupBy("rule_name")
        .agg(
            F.sum("hits").alias("hits"),
            F.sum("fraud_hits").alias("fraud_hits"),
            total(F.when(is_single_rule, F.col("hits"))).alias("sole_hits"),
            total(F.when(is_single_rule, F.col("fraud_hits"))).alias("sole_fraud_hits"),
        )
        .withColumn("hit_precision", safe_divide("fraud_hits", "hits"))
        .withColumn(
            "fraud_recall",
            safe_divide("fraud_hits", F.lit(rule_sets.measures["frauds"])),
        )
    )


def rule_combinations(
    spark: SparkSession, source: Source, one_in: int = 2000
) -> DataFrame:
    """Find frequent rule combinations and their fraud share. Minimum support is two payments and one in ``one_in``."""
    rule_sets = _aggregate_rule_sets(Inputs.of(spark, source))
    min_support = max(2, ceil(rule_sets.measures["payments"] / one_in))
    itemsets = find_frequent_itemsets(
        rule_sets.rows.where("size(rules) > 1"),
        "rules",
        ["hits", "fraud_hits"],
        min_support,
    )
    return itemsets.where("size(subset) > 1").select(
        F.array_join("subset", ",").alias("rule_set"),
        F.size("subset").alias("set_size"),
        "hits",
        "fraud_hits",
        safe_divide("fraud_hits", "hits").alias("fraud_share"),
    )


def rule_greedy_cover(spark: SparkSession, source: Source) -> DataFrame:
    """Rank rules by incremental frauds detected using greedy set cover, with cumulative fraud coverage."""
    rule_sets = _aggregate_rule_sets(Inputs.of(spark, source))
    weighted_sets = rule_sets.rows.withColumn("false_hits", F.expr("hits - fraud_hits"))
    return greedy_set_cover(
        weighted_sets, "rules", gain="fraud_hits", cost="false_hits"
    ).select(
        F.col("pick").alias("pick_number"),
        F.col("item").alias("rule_name"),
        F.col("gain").alias("new_frauds"),
        F.col("cost").alias("new_false_hits"),
        safe_divide("total_gain", F.lit(rule_sets.measures["frauds"])).alias(
            "fraud_coverage"
        ),
    )


def _aggregate_rule_sets(inputs: Inputs) -> MaterialisedResult:
    """Materialise payment (``hits``) and fraud counts for each distinct set of ``rules``, including the empty set."""
    rules = F.sort_array(
        F.array_distinct(F.array_compact(F.coalesce("triggered_rules", F.array())))
    )
    rule_sets = (
        with_fraud(payments(inputs.read("event_store")), inputs.read("fraud_claims"))
        .groupBy(rules.alias("rules"))
        .agg(F.count("*").alias("hits"), F.count_if("is_fraud").alias("fraud_hits"))
    )
    return materialise(rule_sets, payments=total("hits"), frauds=total("fraud_hits"))
