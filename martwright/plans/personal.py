"""Input tables and columns that contain personally identifiable information (PII)."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.sources.inputs import Inputs

# Maps identifier columns to their kind. A beneficiary may also be a customer, so the two share a kind.
ID_KINDS = {
    "customer_id": "account",
    "beneficiary_id": "account",
    "device_id": "device",
    "analyst_id": "analyst",
}
FREE_TEXT_COLUMNS = ("payment_note", "narrative")
# Maps each table containing any of these columns to its record id column.
PII_TABLES = {
    "event_store": "event_id",
    "customer_profiles": "change_id",
    "fraud_claims": "claim_id",
    "manual_auths": "auth_id",
    "alert_updates": "update_id",
}


def read_pii_records(inputs: Inputs, tables: Iterable[str] = PII_TABLES) -> DataFrame:
    """Union the identifier and free-text columns of the tables, filling missing columns with null."""

    def read_table_pii(table: str) -> DataFrame:
        df = inputs.read(table)
        id_exprs = (
            name if name in df.columns else f"bigint(NULL) AS {name}"
            for name in ("lifecycle_id", *ID_KINDS)
        )
        text_expr = next(
            (name for name in FREE_TEXT_COLUMNS if name in df.columns), "string(NULL)"
        )
        projected = df.selectExpr(
            f"{PII_TABLES[table]} AS record_id", *id_exprs, f"{text_expr} AS free_text"
        )
        return projected.select(F.lit(table).alias("source_table"), "*")

    return reduce(DataFrame.unionByName, map(read_table_pii, tables))
