"""Confirmed fraud totals by payment date, updated incrementally as claims arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.measures import MONEY, total
from martwright.functions.times import ms_to_date
from martwright.operators.joins import anti_join
from martwright.plans.events import RECEIVED_AT
from martwright.sources.inputs import Inputs, Source
from martwright.sources.schemas import DAY, LONG, TEXT, TIME, build_schema
from martwright.sources.scratch import materialise
from martwright.streaming.increments import merge_increments
from martwright.streaming.job import StreamJob
from martwright.streaming.payment_index import PaymentIndex
from martwright.warehouse.commits import Transaction, Warehouse
from martwright.warehouse.tables import AppendTable, KeyedTable

CLAIMED_LIFECYCLES = AppendTable("Claimed_Lifecycles", build_schema(lifecycle_id=LONG))
PAYMENT_INDEX = PaymentIndex.of("Claimable_Payments", RECEIVED_AT, "entity")
FRAUD_BY_DAY = KeyedTable(
    "Fraud_By_Day",
    build_schema(
        create_date=DAY,
        entity=TEXT,
        claims=LONG,
        frauds=LONG,
        loss_usd=MONEY,
        last_claim_ts=TIME,
    ),
    keys=("create_date", "entity"),
)


def _read_confirmed_claims(inputs: Inputs) -> DataFrame:
    return (
        inputs.stream("fraud_claims")
        .where("fraud_indicator")
        .select("lifecycle_id", "loss_usd", "ingest_ts")
    )


def _update_daily_fraud(
    claims: DataFrame, transaction: Transaction, inputs: Inputs
) -> None:
    """Merge claims into the daily totals, counting each lifecycle as a fraud only on its first claim."""
    claim_totals_df = materialise(
        claims.groupBy("lifecycle_id").agg(
            F.count("*").alias("claims"),
            F.sum("loss_usd").alias("loss_usd"),
            F.max("ingest_ts").alias("last_claim_ts"),
        )
    ).rows
    join_keys = ["lifecycle_id"]
    first_claims_df = anti_join(
        claim_totals_df.dropna(subset=join_keys),
        CLAIMED_LIFECYCLES.read(transaction.snapshot),
        join_keys,
    )
    new_frauds_df = CLAIMED_LIFECYCLES.append(
        transaction, first_claims_df
    ).rows.withColumn("frauds", F.lit(1))
    payments_df = PAYMENT_INDEX.look_up(transaction, inputs, claim_totals_df)
    enriched_df = claim_totals_df.join(
        payments_df.select(
            *join_keys, ms_to_date(RECEIVED_AT).alias("create_date"), "entity"
        ),
        join_keys,
        "left",
    )
    increments_df = enriched_df.join(new_frauds_df, join_keys, "left").drop(*join_keys)
    merge_increments(
        transaction,
        FRAUD_BY_DAY,
        increments_df,
        claims=total,
        frauds=total,
        loss_usd=total,
        last_claim_ts=F.max,
    )


FRAUD_LOSSES_JOB = StreamJob(
    _read_confirmed_claims,
    _update_daily_fraud,
    FRAUD_BY_DAY,
    (CLAIMED_LIFECYCLES, PAYMENT_INDEX),
)


def stream_fraud_loss_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Process the claim stream and return confirmed claims, frauds and losses per payment date and entity."""
    return FRAUD_LOSSES_JOB.catch_up(
        Inputs.of(spark, source), Warehouse.temporary(spark)
    )
