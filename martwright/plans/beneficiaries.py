"""Identify each customer's first payment to a beneficiary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.predicates import all_not_null
from martwright.operators.joins import lookup_join
from martwright.operators.latest import earliest_per_key
from martwright.plans.events import RECEIVED_AT

PAIR_KEYS = ("customer_id", "beneficiary_id")
NEW_BENEFICIARY_COLUMN = "new_beneficiary_flag"


def with_new_beneficiary_flag(payments: DataFrame) -> DataFrame:
    """Flag the earliest received payment of each customer-beneficiary pair 'Y' and the rest 'N'.

    The flag is null if either key or the received time is null.
    """
    eligible = payments.where(all_not_null(*PAIR_KEYS, RECEIVED_AT))
    first_payments = earliest_per_key(
        eligible, PAIR_KEYS, [RECEIVED_AT, "lifecycle_id"]
    ).selectExpr(*PAIR_KEYS, "lifecycle_id AS _first")
    flag = F.when(
        all_not_null("_first", RECEIVED_AT),
        F.expr("if(lifecycle_id = _first, 'Y', 'N')"),
    )
    return (
        lookup_join(payments, first_payments, PAIR_KEYS)
        .withColumn(NEW_BENEFICIARY_COLUMN, flag)
        .drop("_first")
    )
