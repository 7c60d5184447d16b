"""PII erasure for deleted customers. Their payments are retained, so counts, amounts and losses are unchanged."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import defaults
from martwright.functions.predicates import all_not_null, is_true
from martwright.functions.times import Period
from martwright.jobs.environments import resolve_inputs_as_of
from martwright.jobs.inbox import LOADED_EVENTS
from martwright.jobs.payment_flags import PAYMENT_FLAGS
from martwright.jobs.profile_history import PROFILE_HISTORY
from martwright.jobs.stored_inputs import REWRITER_ID, rewrite_input
from martwright.operators.joins import lookup_join, semi_join
from martwright.operators.latest import latest_per_key
from martwright.plans.personal import read_pii_records
from martwright.sources.inputs import Inputs, Source
from martwright.sources.schemas import DAY, LONG, TEXT, build_schema
from martwright.sources.scratch import materialise, attach_observation, scratch_scope
from martwright.warehouse.commits import Warehouse
from martwright.warehouse.tables import AppendTable

ERASURE_LOG = AppendTable(
    "Erasure_Log",
    build_schema(deleted_before=DAY, source_table=TEXT, changed_rows=LONG),
)
# These tables also contain customer ids. They are dropped, and their jobs rebuild them from the anonymised tables.
DERIVED_TABLES = (PAYMENT_FLAGS, PROFILE_HISTORY)


def erase_deleted_customers(
    raw_inputs: Inputs, warehouse: Warehouse, before: date
) -> None:
    """Erase PII from events, claims and profiles for customers whose latest profile prior to ``before`` is a deletion.

    The three tables and ``ERASURE_LOG`` are committed atomically, so an interrupted run keeps the profiles that a
    retry needs to identify the customers. Superseded files still contain the data until an operator deletes them.
    """
    spark = raw_inputs.spark
    is_changed = F.col("changed")
    with scratch_scope(spark), warehouse.transaction(REWRITER_ID) as transaction:
        inputs = resolve_inputs_as_of(raw_inputs, transaction.snapshot)
        profiles_df = inputs.read("customer_profiles")
        deleted_customers_df = materialise(
            _find_deleted_customers(profiles_df, before)
        ).rows
        customer_events_df = semi_join(
            inputs.read("event_store"), deleted_customers_df, ["customer_id"]
        )
        lifecycle_ids_df = materialise(
            customer_events_df.select("lifecycle_id").distinct()
        ).rows

        events_df = _anonymize_events(
            replace(inputs, added={}).read("event_store"),
            deleted_customers_df,
            lifecycle_ids_df,
        )
        claims_df = _nullify_columns(
            _flag_matching_ids(
                inputs.read("fraud_claims"), "lifecycle_id", lifecycle_ids_df
            ),
            narrative=F.col("erased"),
        )
        profiles_df = _flag_matching_ids(
            profiles_df, "customer_id", deleted_customers_df, "changed"
        )
        changed_counts = {
            "event_store": rewrite_input(
                transaction, "event_store", events_df, F.lit(True), is_changed
            ),
            "fraud_claims": rewrite_input(
                transaction, "fraud_claims", claims_df, F.lit(True), is_changed
            ),
            "customer_profiles": rewrite_input(
                transaction, "customer_profiles", profiles_df, ~is_changed, is_changed
            ),
        }
        if transaction.snapshot.parts_of(LOADED_EVENTS.name):
            loaded_events_df = _anonymize_events(
                LOADED_EVENTS.read(transaction.snapshot),
                deleted_customers_df,
                lifecycle_ids_df,
            )
            observed_df, observation = attach_observation(
                loaded_events_df, changed=F.count_if(is_changed)
            )
            LOADED_EVENTS.overwrite(transaction, observed_df)
            changed_counts["event_store"] += observation.get["changed"]
        for table in DERIVED_TABLES:
            transaction.drop(transaction.snapshot.parts_of(table.name))
        log_entries = F.explode(
            F.map_from_arrays(
                F.lit(list(changed_counts)), F.lit(list(changed_counts.values()))
            )
        )
        log_df = (
            spark.range(1, numPartitions=1)
            .select(F.lit(before), log_entries)
            .toDF(*ERASURE_LOG.schema.names)
        )
        ERASURE_LOG.append(transaction, log_df)


def customer_erasure(
    spark: SparkSession, source: Source, before: date = defaults.TODAY
) -> DataFrame:
    """Return the ids and free text remaining in events, claims and profiles after erasing deleted customers."""
    raw_inputs = Inputs.of(spark, source)
    warehouse = Warehouse.temporary(spark)
    # The temporary warehouse starts empty, so treat events loaded elsewhere as part of the event store.
    merged_inputs = replace(
        raw_inputs,
        replaced={**raw_inputs.replaced, "event_store": raw_inputs.read("event_store")},
        added={},
    )
    erase_deleted_customers(merged_inputs, warehouse, before)
    tables = ("event_store", "fraud_claims", "customer_profiles")
    return read_pii_records(
        resolve_inputs_as_of(merged_inputs, warehouse.snapshot()), tables
    ).drop("analyst_id")


def _find_deleted_customers(profiles_df: DataFrame, before: date) -> DataFrame:
    before_cutoff_df = profiles_df.where(
        all_not_null("customer_id") & Period(end=before).holds("valid_from")
    )
    return (
        latest_per_key(before_cutoff_df, ["customer_id"], ["valid_from", "change_id"])
        .where("is_deleted")
        .select("customer_id")
    )


def _anonymize_events(
    events_df: DataFrame, deleted_customers_df: DataFrame, lifecycle_ids_df: DataFrame
) -> DataFrame:
    flagged_df = _flag_matching_ids(
        _flag_matching_ids(events_df, "customer_id", deleted_customers_df, "by_erased"),
        "beneficiary_id",
        deleted_customers_df,
        "to_erased",
    )
    needs_full_erasure = F.expr("erased OR by_erased")
    return _nullify_columns(
        _flag_matching_ids(flagged_df, "lifecycle_id", lifecycle_ids_df),
        **dict.fromkeys(
            ("customer_id", "device_id", "payment_note"), needs_full_erasure
        ),
        beneficiary_id=needs_full_erasure | F.col("to_erased"),
    )


def _flag_matching_ids(
    rows: DataFrame, id_col: str, ids_df: DataFrame, flag_col: str = "erased"
) -> DataFrame:
    """Add a flag indicating whether ``id_col`` appears in ``ids_df``, which must contain distinct ids."""
    return lookup_join(
        rows, ids_df.toDF(id_col).withColumn(flag_col, F.lit(True)), [id_col]
    ).withColumn(flag_col, is_true(flag_col))


def _nullify_columns(rows: DataFrame, **conditions: Column) -> DataFrame:
    """Set each column to null where its condition is true, and add a ``changed`` flag for modified rows."""
    change_flags = F.array(
        *(condition & F.col(name).isNotNull() for name, condition in conditions.items())
    )
    masked_columns = {
        name: F.when(~condition, F.col(name)) for name, condition in conditions.items()
    }
    return rows.withColumns({**masked_columns, "changed": F.array_max(change_flags)})
