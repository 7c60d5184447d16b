"""Helpers for building input tables from hand-written rows. All data is synthetic."""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.functions.times import epoch_ms
from martwright.plans.control import DAILY_KPI
from martwright.sources.schemas import INPUT_SCHEMAS

_id_counter = count(1)


def at(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def to_epoch_ms(text: str) -> int:
    return epoch_ms(at(text))


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write every input table as Parquet, empty unless rows are given. Missing columns default to null."""
    for table in INPUT_SCHEMAS:
        append_parquet_file(data_dir, table, tables.pop(table, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def append_parquet_file(data_dir: Path | str, table: str, rows: Sequence[dict]) -> None:
    path = Path(data_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(INPUT_SCHEMAS[table])
    )
    pq.write_table(arrow_table, path / f"part-{next(_id_counter):06d}.parquet")


def make_event(lifecycle_id: int | None, time: str, /, **columns) -> dict:
    """Build an event row, by default a 10 USD transfer initiation with all timestamps set to `time`."""
    return {
        "event_id": next(_id_counter),
        "lifecycle_id": lifecycle_id,
        "event_type": "transfer_initiation",
        "event_occurred_at": at(time),
        "event_received_at": to_epoch_ms(time),
        "ingest_ts": at(time),
        "sender_transaction_currency": "USD",
        "amount": Decimal(10),
        **columns,
    }


def claim(lifecycle_id: int | None, time: str = "2024-05-15", /, **columns) -> dict:
    """Build a claim row, by default a confirmed fraud with a 5 USD loss."""
    timestamps = dict.fromkeys(("reported_at", "ingest_ts"), at(time))
    defaults = {
        "claim_id": next(_id_counter),
        "fraud_indicator": True,
        "loss_usd": Decimal(5),
    }
    return {"lifecycle_id": lifecycle_id, **timestamps, **defaults, **columns}


def make_auth(lifecycle_id: int | None, loss_usd: int | None, /, **columns) -> dict:
    defaults = {"auth_id": next(_id_counter), "ingest_ts": at("2024-05-15")}
    return {"lifecycle_id": lifecycle_id, "loss_usd": loss_usd, **defaults, **columns}


def make_alert_update(alert_id: int, time: str, status: str, /, **columns) -> dict:
    timestamps = dict.fromkeys(("updated_at", "ingest_ts"), at(time))
    return {
        "update_id": next(_id_counter),
        "alert_id": alert_id,
        "alert_status": status,
        **timestamps,
        **columns,
    }


def make_profile(customer_id: int, valid_from: str | None, /, **columns) -> dict:
    defaults = {
        "change_id": next(_id_counter),
        "ingest_ts": at("2024-01-01"),
        "is_deleted": False,
    }
    return {
        "customer_id": customer_id,
        "valid_from": at(valid_from),
        **defaults,
        **columns,
    }


def rate(currency: str, rate_date: str, usd_rate: str | None) -> dict:
    return {
        "currency": currency,
        "rate_date": at(rate_date).date(),
        "usd_rate": usd_rate and Decimal(usd_rate),
    }


def make_mart_row(lifecycle_id: int | None, time: str | None, /, **columns) -> dict:
    return {
        "report_name": DAILY_KPI,
        "lifecycle_id": lifecycle_id,
        "create_timestamp": at(time),
        "count_of_payments": 1,
        "load_datetime": at("2024-06-28"),
        **columns,
    }


def make_control_row(end: str | None, /, **columns) -> dict:
    return {"report_name": DAILY_KPI, "status": "Done", "end_time": at(end), **columns}


def make_report_spec(report_name: str, /, **columns) -> dict:
    return {
        "report_name": report_name,
        "project_id": "org-1-marts-prod",
        "event_types": ["transfer_initiation"],
        "lookback_days": 120,
        "first_day": at("2023-10-01").date(),
        "frequency": "Daily",
        **columns,
    }


def frame(spark: SparkSession, schema_ddl: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with its rows spread across several partitions."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).repartition(3)
