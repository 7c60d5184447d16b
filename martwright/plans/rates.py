"""Convert amounts to USD at the latest exchange rate as of the payment date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.measures import round_to_cents
from martwright.functions.times import ms_to_date
from martwright.operators.joins import lookup_join
from martwright.plans.events import RECEIVED_AT


def build_rate_calendar(rates: DataFrame, end_date: Column) -> DataFrame:
    """Forward-fill each currency's rate for every ``calendar_date`` from its first rate through ``end_date``."""
    valid_rates = rates.where(
        F.col("usd_rate").isNotNull() & (F.col("rate_date") <= end_date)
    )
    next_date = F.lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    # If a date has duplicate rates, all but the last get an empty interval and are filtered out.
    intervals = valid_rates.withColumn(
        "_through", F.coalesce(F.date_sub(next_date, 1), end_date)
    ).where("_through >= rate_date")
    return intervals.withColumn(
        "calendar_date", F.explode(F.sequence("rate_date", "_through"))
    ).drop("_through")


def with_usd(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``amount_usd`` and the sender currency's ``rate_date`` and ``usd_rate`` as of the received date.

    The rates are forward-filled to one row per currency and day, so the lookup is a plain equi-join.
    Dates after the latest rate use the calendar's last day.
    """
    max_rate_date = rates.select(F.max("rate_date")).scalar()
    calendar_date = F.col("calendar_date")
    with_join_keys = events.withColumns(
        {
            "currency": F.col("sender_transaction_currency"),
            "calendar_date": ms_to_date(RECEIVED_AT),
        }
    )
    capped = with_join_keys.withColumn(
        "calendar_date",
        F.when(calendar_date.isNotNull(), F.least(calendar_date, max_rate_date)),
    )
    joined = lookup_join(
        capped, build_rate_calendar(rates, max_rate_date), ["currency", "calendar_date"]
    )
    return joined.drop("currency", "calendar_date").withColumn(
        "amount_usd", round_to_cents(F.expr("amount * usd_rate"))
    )
