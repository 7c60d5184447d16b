"""Input tables rewritten by a job. The library never modifies source files, so rewrites are stored in the warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.times import timestamp_literal
from martwright.sources.inputs import Inputs
from martwright.sources.schemas import INPUT_SCHEMAS
from martwright.sources.scratch import attach_observation
from martwright.warehouse.commits import Snapshot, Transaction
from martwright.warehouse.tables import AppendTable

# Writer id for all stored inputs. Its commit note holds a watermark per table; source rows ingested later are still read.
REWRITER_ID = "stored_inputs"


def get_stored_input_table(name: str) -> AppendTable:
    return AppendTable(f"Stored_{name}", INPUT_SCHEMAS[name])


def replace_input(transaction: Transaction, name: str, df: DataFrame) -> None:
    """Replace the entire input with ``df``, ignoring all current and future rows in its source files."""
    get_stored_input_table(name).overwrite(transaction, df)
    transaction.note[name] = None


def rewrite_input(
    transaction: Transaction,
    name: str,
    df: DataFrame,
    keep_condition: Column,
    is_changed: Column,
) -> int:
    """Overwrite the stored input with rows matching ``keep_condition``, and count the rows of ``df`` matching ``is_changed``.

    Rows that are ingested later are still read from the source files.
    """
    observed_df, observation = attach_observation(
        df, changed=F.count_if(is_changed), newest=F.max("ingest_ts")
    )
    get_stored_input_table(name).overwrite(
        transaction, observed_df.where(keep_condition)
    )
    watermark = transaction.last_note.get(name, datetime.min.isoformat())
    transaction.note[name] = watermark and max(
        watermark, (observation.get["newest"] or datetime.min).isoformat()
    )
    return observation.get["changed"]


def read_stored_inputs(
    source_inputs: Inputs, snapshot: Snapshot
) -> dict[str, DataFrame]:
    """Return the current rows of every input that has been replaced or rewritten."""
    watermarks = snapshot.notes.get(REWRITER_ID, {})
    tables = {}
    for name in watermarks.keys() & INPUT_SCHEMAS.keys():
        tables[name] = get_stored_input_table(name).read(snapshot)
        if watermarks[name]:
            new_df = source_inputs.read(name).where(
                F.col("ingest_ts")
                > timestamp_literal(datetime.fromisoformat(watermarks[name]))
            )
            tables[name] = tables[name].unionByName(new_df)
    return tables
