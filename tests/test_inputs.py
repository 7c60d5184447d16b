from dataclasses import replace
from datetime import date

import pytest

from martwright.defaults import RUN_TIMESTAMP, REBUILD_WINDOW
from martwright.functions.times import timestamp_to_date
from martwright.jobs.definitions import RULE_MART
from martwright.sources.inputs import INGEST_PARTITION, Inputs
from martwright.sources.schemas import EVENT_STORE
from martwright.streaming.current_payments import PAYMENT_UPSERT_JOB
from tests.support.tables import make_event

EVENTS = [
    make_event(1, "2024-02-28 23:59:59"),
    make_event(2, "2024-02-29"),
    make_event(3, "2024-06-30 23:59"),
    make_event(4, "2024-07-01"),
]


@pytest.fixture
def partitioned(inputs_of, tmp_path) -> Inputs:
    inputs = inputs_of(event_store=EVENTS)
    path = str(tmp_path / "events")
    events_df = inputs.read("event_store").withColumn(
        INGEST_PARTITION, timestamp_to_date("ingest_ts")
    )
    events_df.write.partitionBy(INGEST_PARTITION).parquet(path)
    return replace(inputs, elsewhere={"event_store": path})


def test_read_prunes_partitions_outside_window(partitioned, tmp_path):
    for file in (tmp_path / "events" / f"{INGEST_PARTITION}=2024-02-28").glob(
        "*.parquet"
    ):
        file.write_text("corrupted on purpose")
    df = partitioned.read("event_store", REBUILD_WINDOW)
    assert df.schema == EVENT_STORE
    assert sorted(row.lifecycle_id for row in df.collect()) == [2, 3]
