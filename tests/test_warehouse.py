from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from martwright.sources.schemas import DAY, LONG, TEXT, build_schema
from martwright.sources.scratch import (
    CHECKPOINT_SETTING,
    materialise,
    scratch_scope,
    get_checkpoint_folder,
)
from martwright.warehouse.mart import MartTable
from martwright.warehouse.tables import AppendTable, KeyedTable
from tests.support.tables import frame

NUMBERS_TABLE = AppendTable("Numbers", build_schema(id=LONG))
OTHER_TABLE = AppendTable("Others", build_schema(id=LONG))
NAMES_TABLE = KeyedTable("Names", build_schema(id=LONG, name=TEXT), keys=("id",))
MART_TABLE = MartTable(
    "Mart", build_schema(report_name=TEXT, day=DAY, run=LONG), time_column="day"
)


def to_local_path(path: str) -> Path:
    return Path(urlparse(path).path)


def test_materialised_data_is_stored_in_checkpoint_folder_until_scope_exits(spark):
    with scratch_scope(spark):
        materialised = materialise(spark.range(3))
        assert to_local_path(materialised.folder.path).is_relative_to(
            to_local_path(get_checkpoint_folder(spark))
        )
        assert materialised.count == materialised.rows.count() == 3
    assert not to_local_path(materialised.folder.path).exists()


def test_cluster_requires_configured_checkpoint_folder():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_folder(
            SimpleNamespace(
                sparkContext=cluster_context, conf={CHECKPOINT_SETTING: "hdfs:/x"}
            )
        )
        == "hdfs:/x"
    )
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))
