"""Incrementally maintain each payment's new-beneficiary flag, so that a daily run need not scan the event history.

An amendment can move a payment to another pair or day, and a late-arriving event can precede a pair's first payment.
Each update therefore recomputes the flags for exactly the pairs affected by its new events.
"""

from __future__ import annotations

from contextlib import suppress
from dataclasses import dataclass, field
from datetime import date, timedelta
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.times import Period
from martwright.operators.joins import lookup_join, semi_join
from martwright.plans.beneficiaries import (
    NEW_BENEFICIARY_COLUMN,
    PAIR_KEYS,
    with_new_beneficiary_flag,
)
from martwright.plans.control import LOOKBACK_DAYS
from martwright.plans.events import RECEIVED_AT, VERSION_ORDER, filter_initiations
from martwright.sources.inputs import Inputs
from martwright.sources.schemas import EVENT_STORE, TEXT, TIME, build_schema
from martwright.sources.scratch import materialise, scratch_scope
from martwright.warehouse.commits import (
    CommitConflict,
    Snapshot,
    Transaction,
    Warehouse,
)
from martwright.warehouse.tables import KeyedTable

VERSION_COLUMNS = (*VERSION_ORDER, *PAIR_KEYS, RECEIVED_AT)
# Each payment's latest version. ``last_ingest_ts`` is the maximum ingestion time of its versions, so it never decreases.
PAYMENT_FLAGS = KeyedTable(
    "Payment_Flags",
    build_schema(
        **{
            name: EVENT_STORE[name].dataType
            for name in ("lifecycle_id", *VERSION_COLUMNS)
        },
        last_ingest_ts=TIME,
        new_beneficiary_flag=TEXT,
    ),
    keys=("lifecycle_id",),
)


@dataclass
class StoredFlags:
    """Flags for all events ingested before ``until``. They are updated lazily, once for all callers of an instance."""

    inputs: Inputs
    warehouse: Warehouse
    until: date
    _updated: Snapshot | None = field(default=None, init=False)
    _lock: Lock = field(default_factory=Lock, init=False)

    def __call__(self, ingest_period: Period) -> DataFrame:
        """Return the flags of all payments with a version ingested in the period. Other payments may be included."""
        with self._lock:
            while self._updated is None:
                with suppress(CommitConflict):
                    self._updated = update_flags(
                        self.inputs, self.warehouse, self.until
                    )
        is_recent = Period(ingest_period.start).holds("last_ingest_ts")
        return PAYMENT_FLAGS.read(
            self._updated, lambda changes: changes.where(is_recent)
        )


def update_flags(inputs: Inputs, warehouse: Warehouse, until: date) -> Snapshot:
    """Update ``PAYMENT_FLAGS`` with events ingested before ``until``. Only the first update reads the full history.

    Later updates use the daily job's lookback window, since a loaded message keeps its earlier ingestion time.
    """
    with scratch_scope(inputs.spark), warehouse.transaction(
        PAYMENT_FLAGS.name
    ) as transaction:
        if transaction.snapshot.parts_of(PAYMENT_FLAGS.name):
            watermark = date.fromisoformat(transaction.last_note["until"])
            until = max(until, watermark)
            _merge_flags(
                inputs,
                transaction,
                Period(watermark - timedelta(days=LOOKBACK_DAYS), until),
            )
        else:
            PAYMENT_FLAGS.upsert(
                transaction,
                with_new_beneficiary_flag(
                    _read_latest_payments(inputs, Period(end=until))
                ),
            )
        transaction.note = {"until": until.isoformat()}
    return warehouse.snapshot()


def _merge_flags(
    inputs: Inputs, transaction: Transaction, ingest_period: Period
) -> None:
    snapshot = transaction.snapshot
    changes = PAYMENT_FLAGS.changes(snapshot)
    updates = materialise(
        _filter_new_or_updated(
            _read_latest_payments(inputs, ingest_period),
            changes.where(ingest_period.holds("last_ingest_ts")),
        )
    )
    if not updates.count:
        return
    previous_pairs = semi_join(changes, updates.rows, ["lifecycle_id"]).select(
        *PAIR_KEYS
    )
    affected_pairs = materialise(
        previous_pairs.union(updates.rows.select(*PAIR_KEYS)).distinct()
    ).rows
    affected_ids = lookup_join(changes, affected_pairs, PAIR_KEYS, "left_semi").select(
        "lifecycle_id"
    )
    stored = PAYMENT_FLAGS.read_keys(
        snapshot, affected_ids.union(updates.rows.select("lifecycle_id"))
    )
    merged = _get_latest_per_lifecycle(
        stored.unionByName(
            updates.rows.withColumn("is_news", F.lit(True)), allowMissingColumns=True
        )
    )
    flagged = with_new_beneficiary_flag(
        merged.withColumnRenamed(NEW_BENEFICIARY_COLUMN, "stored_flag")
    )
    # A payment may have moved from an affected pair to an unaffected one, whose other payments were not loaded.
    marked = lookup_join(
        flagged, affected_pairs.withColumn("is_touched", F.lit(True)), PAIR_KEYS
    )
    PAYMENT_FLAGS.upsert(
        transaction,
        marked.where(
            f"is_news OR is_touched AND NOT stored_flag <=> {NEW_BENEFICIARY_COLUMN}"
        ),
    )
    PAYMENT_FLAGS.compact(transaction)


def _read_latest_payments(inputs: Inputs, ingest_period: Period) -> DataFrame:
    versions = filter_initiations(inputs.read("event_store", ingest_period))
    return _get_latest_per_lifecycle(
        versions.selectExpr(
            "lifecycle_id", *VERSION_COLUMNS, "ingest_ts AS last_ingest_ts"
        )
    )


def _get_latest_per_lifecycle(versions: DataFrame) -> DataFrame:
    """Return each lifecycle's latest version, with the maximum of every other column."""
    other_columns = [
        name
        for name in versions.columns
        if name not in ("lifecycle_id", *VERSION_COLUMNS)
    ]
    merged = versions.groupBy("lifecycle_id").agg(
        F.max(F.struct(*VERSION_COLUMNS)).alias("version"),
        *(F.max(name).alias(name) for name in other_columns),
    )
    return merged.select("lifecycle_id", "version.*", *other_columns)


def _filter_new_or_updated(payments: DataFrame, stored: DataFrame) -> DataFrame:
    """Return payments that are new, or have a later version or ingestion time than each of their stored records."""
    version = F.struct(*VERSION_COLUMNS)
    stored_versions = stored.select(
        F.struct("lifecycle_id", "last_ingest_ts", version.alias("version")).alias(
            "known"
        )
    )
    already_ingested = F.expr(
        "known.lifecycle_id = lifecycle_id AND known.last_ingest_ts >= last_ingest_ts"
    )
    return payments.join(
        stored_versions,
        already_ingested & (F.col("known.version") >= version),
        "left_anti",
    )
