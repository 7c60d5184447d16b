"""Incrementally maintain the customer lookup as validity periods (SCD Type 2)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright import defaults
from martwright.functions.times import Period
from martwright.operators.joins import semi_join
from martwright.plans.profiles import ATTRIBUTES, build_validity_periods
from martwright.sources.inputs import Inputs, Source
from martwright.sources.schemas import FLAG, LONG, TEXT, TIME, build_schema
from martwright.sources.scratch import scratch_scope
from martwright.warehouse.commits import Warehouse
from martwright.warehouse.tables import KeyedTable

PROFILE_HISTORY = KeyedTable(
    "Profile_History",
    build_schema(
        customer_id=LONG,
        valid_from=TIME,
        valid_to=TIME,
        **dict.fromkeys(ATTRIBUTES, TEXT),
        is_current=FLAG,
    ),
    keys=("customer_id", "valid_from"),
)


def merge_profile_changes(inputs: Inputs, warehouse: Warehouse, until: date) -> None:
    """Merge the changes ingested since the last merge and before ``until`` into ``PROFILE_HISTORY``.

    A backdated change can split, shorten or merge any of a customer's periods, and can make an earlier no-op
    change take effect. The periods of every customer in the batch are therefore rebuilt from the change
    log. Other customers are unaffected, and rerunning for an already merged date is a no-op.
    """
    with scratch_scope(inputs.spark), warehouse.transaction(
        PROFILE_HISTORY.name
    ) as transaction:
        existing_parts = transaction.snapshot.parts_of(PROFILE_HISTORY.name)
        watermark = (
            date.fromisoformat(transaction.last_note["merged_until"])
            if existing_parts
            else None
        )
        if watermark and until <= watermark:
            return
        change_log = inputs.read("customer_profiles", Period(end=until))
        batch = inputs.read("customer_profiles", Period(watermark, until))
        periods = build_validity_periods(
            semi_join(change_log, batch, ["customer_id"]) if watermark else change_log
        )
        stale_periods = PROFILE_HISTORY.read(
            transaction.snapshot,
            lambda changes: semi_join(changes, batch, ["customer_id"]),
        )
        PROFILE_HISTORY.upsert(transaction, periods, deleted=stale_periods)
        PROFILE_HISTORY.compact(transaction)
        transaction.note = {"merged_until": until.isoformat()}


def customer_profile_history(
    spark: SparkSession, source: Source, split: date = defaults.MONTH_AGO
) -> DataFrame:
    """Return each customer's validity periods after an initial load and a merge of changes ingested from ``split`` on."""
    inputs = Inputs.of(spark, source)
    warehouse = Warehouse.temporary(spark)
    for until in (split, date.max):
        merge_profile_changes(inputs, warehouse, until)
    return PROFILE_HISTORY.read(warehouse.snapshot())
