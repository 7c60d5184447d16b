from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from martwright.functions.times import (
    MAX_MS,
    MS_PER_DAY,
    Period,
    ms_to_date,
    epoch_ms,
    timestamp_literal,
    timestamp_to_ms,
    ms_to_timestamp,
)
from tests.support.settings import spark_settings


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
@pytest.mark.parametrize(
    "text",
    ["2024-03-10 02:30:00.001", "1969-12-31 23:59:59.999", "9999-12-31 23:59:59"],
)
def test_conversions_ignore_session_time_zone(spark, zone, text):
    ts = datetime.fromisoformat(text)
    df = spark.range(1).withColumn("ms", F.lit(epoch_ms(ts)).cast("bigint"))
    with spark_settings(spark, {"spark.sql.session.timeZone": zone}):
        result = df.select(
            ms_to_timestamp("ms"),
            ms_to_date("ms"),
            timestamp_to_ms(timestamp_literal(ts)),
        ).first()
    assert tuple(result) == (ts, ts.date(), epoch_ms(ts))


@pytest.mark.parametrize("ms", [1_709_251_200_000_000, MAX_MS, -MAX_MS])
def test_timestamps_beyond_year_9999_round_trip(spark, ms):
    df = spark.range(1).withColumn("ms", F.lit(ms))
    assert tuple(
        df.select(
            timestamp_to_ms(ms_to_timestamp("ms")), F.unix_date(ms_to_date("ms"))
        ).first()
    ) == (ms, ms // MS_PER_DAY)


def test_out_of_range_epoch_ms_converts_to_null(spark):
    df = spark.range(1).withColumns(
        {"greatest": F.lit(2**63 - 1), "least": F.lit(-(2**63))}
    )
    result = df.select(ms_to_timestamp("greatest"), ms_to_date("least")).first()
    assert tuple(result) == (None, None)


@pytest.mark.parametrize(
    ("period", "months"),
    [
        (
            Period(date(2024, 2, 29), date(2024, 7, 1)),
            Period(date(2024, 2, 1), date(2024, 7, 1)),
        ),
        (
            Period(date(2023, 12, 1), date(2023, 12, 2)),
            Period(date(2023, 12, 1), date(2024, 1, 1)),
        ),
        (Period(end=date(2024, 2, 29)), Period(end=date(2024, 3, 1))),
        (Period(), Period()),
    ],
)
def test_whole_months_expands_period_to_month_boundaries(period, months):
    assert period.whole_months() == months
    assert months.covers(period)
    assert period.covers(months) == (period == months)
