import pytest

from martwright.llm.footprint import (
    LOW_FOOTPRINT_SPARK_CONF,
    broadcast_packed,
    lean_execution,
)
from tests.support.settings import spark_settings


def test_restores_session_conf_after_failure(spark):
    def get_conf() -> dict:
        return {key: spark.conf.get(key, None) for key in LOW_FOOTPRINT_SPARK_CONF}

    with spark_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}):
        original_conf = get_conf()
        with pytest.raises(RuntimeError), lean_execution(spark):
            assert get_conf() == LOW_FOOTPRINT_SPARK_CONF
            raise RuntimeError
        assert get_conf() == original_conf


def test_packed_broadcast_is_unpacked_on_load(spark):
    assert broadcast_packed(spark, [b"one", b"two"], b" ".join).value == b"one two"
