"""Refresh development from production, pseudonymizing all person and device ids and redacting free text.

Pseudonyms are deterministic per id kind across all tables, so the daily job gives the same totals in both environments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.jobs.definitions import INHERITED_TABLES
from martwright.jobs.environments import resolve_inputs_as_of
from martwright.jobs.publication import update_views
from martwright.jobs.stored_inputs import REWRITER_ID, replace_input
from martwright.plans.personal import FREE_TEXT_COLUMNS, ID_KINDS, read_pii_records
from martwright.sources.inputs import Inputs, Source
from martwright.sources.schemas import INPUT_SCHEMAS
from martwright.warehouse.commits import Warehouse

# Fifteen hexadecimal digits always fit a positive 64-bit id.
PSEUDONYM_DIGITS = 15


class PseudonymCollisionError(RuntimeError):
    """Two ids of the same kind map to the same pseudonym. Nothing was published; choose another secret."""


def refresh_development(
    prod_inputs: Inputs, dev_warehouse: Warehouse, secret: str
) -> None:
    """Replace everything in the development warehouse with a masked copy of all production tables, in one commit."""
    if not secret:
        raise ValueError("without a secret, anyone could compute the pseudonyms")
    _check_pseudonym_collisions(prod_inputs, secret)
    with dev_warehouse.transaction(REWRITER_ID) as transaction:
        transaction.drop(transaction.snapshot.parts)
        for name in INPUT_SCHEMAS:
            masked_df = mask_sensitive_columns(prod_inputs.read(name), secret)
            if name in INHERITED_TABLES:
                INHERITED_TABLES[name].adopt_copy(transaction, masked_df)
            else:
                replace_input(transaction, name, masked_df)
    update_views(dev_warehouse)


def mask_sensitive_columns(df: DataFrame, secret: str) -> DataFrame:
    """Pseudonymize id columns and replace free text with 'redacted'. Nulls are preserved."""
    masks = {
        name: _pseudonymize(secret, F.lit(kind), F.col(name))
        for name, kind in ID_KINDS.items()
    }
    masks |= {
        name: F.when(F.col(name).isNotNull(), "redacted") for name in FREE_TEXT_COLUMNS
    }
    return df.select(
        *(masks[name].alias(name) if name in masks else name for name in df.columns)
    )


def dev_masked_refresh(
    spark: SparkSession, source: Source, secret: str = "trial"
) -> DataFrame:
    """Refresh a temporary development warehouse from production and return its masked ids and free text."""
    prod_inputs = Inputs.of(spark, source)
    dev_warehouse = Warehouse.temporary(spark)
    refresh_development(prod_inputs, dev_warehouse, secret)
    return read_pii_records(
        resolve_inputs_as_of(
            Inputs(spark, dev_warehouse.folder.path_of("inputs")),
            dev_warehouse.snapshot(),
        )
    )


def _pseudonymize(secret: str, kind: Column, value: Column) -> Column:
    digest = F.sha2(
        F.concat(F.lit(f"{secret}:"), kind, F.lit(":"), value.cast("string")), 256
    )
    return F.conv(F.substring(digest, 1, PSEUDONYM_DIGITS), 16, 10).cast("bigint")


def _check_pseudonym_collisions(prod_inputs: Inputs, secret: str) -> None:
    id_structs = (
        F.struct(F.lit(kind).alias("kind"), F.col(name).alias("id"))
        for name, kind in ID_KINDS.items()
    )
    ids = (
        read_pii_records(prod_inputs)
        .select(F.inline(F.array(*id_structs)))
        .dropna()
        .distinct()
    )
    collisions = (
        ids.groupBy("kind", _pseudonymize(secret, F.col("kind"), F.col("id")))
        .count()
        .where("count > 1")
    )
    if collision := collisions.select("kind").first():
        raise PseudonymCollisionError(
            f"two ids of the kind {collision.kind} share a pseudonym"
        )
