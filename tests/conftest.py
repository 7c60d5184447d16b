import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from martwright.session import build_session
from martwright.sources.inputs import Inputs
from tests.support.plans import assert_scalable_plan, get_plan
from tests.support.settings import LARGE_DATA_CONF, spark_settings
from tests.support.tables import write_tables

TASK_ATTEMPTS = 2


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": f"local[*,{TASK_ATTEMPTS}]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample banking tables at several scales."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark):
    """Force the large-data code paths: disable broadcast joins and split even small groups."""
    with spark_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def scalable_writes(monkeypatch):
    """Assert that every written DataFrame has a scalable query plan, including intermediate results."""
    original_init = DataFrameWriter.__init__

    def validate_and_init(writer, df):
        assert_scalable_plan(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", validate_and_init)


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the query plan of every written DataFrame, in write order."""
    original_init = DataFrameWriter.__init__
    plans = []

    def record_and_init(writer, df):
        plans.append(get_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_and_init)
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield plans


@pytest.fixture
def inputs_of(spark, tmp_path_factory):
    """Write the given rows as input tables, leaving all other tables empty."""
    return lambda **tables: Inputs(
        spark, write_tables(tmp_path_factory.mktemp("inputs"), **tables)
    )
