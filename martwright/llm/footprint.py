"""Utilities that reduce the memory and disk usage of large multi-step jobs without affecting their results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark import Broadcast
from pyspark.sql import SparkSession

LOW_FOOTPRINT_SPARK_CONF = {
    # Keep Arrow batches small: several copies of each are held off-heap and in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Each step reads the previous step's materialised output, so shuffle files are never reused across steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Stored odds have few distinct values, but the default codec compresses them poorly.
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def lean_execution(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``LOW_FOOTPRINT_SPARK_CONF`` to the session, restoring the original settings on exit."""
    original_conf = {
        name: spark.conf.get(name, None) for name in LOW_FOOTPRINT_SPARK_CONF
    }
    try:
        for name, value in LOW_FOOTPRINT_SPARK_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def broadcast_packed(
    spark: SparkSession, pieces: list[bytes], unpack: Callable[[list[bytes]], Any]
) -> Broadcast:
    """Broadcast ``unpack(pieces)``. Only the packed bytes are sent, and each worker unpacks them once on load."""
    return spark.sparkContext.broadcast(_PackedPayload(pieces, unpack))


@dataclass(frozen=True)
class _PackedPayload:
    pieces: list[bytes]
    unpack: Callable[[list[bytes]], Any]

    def __reduce__(self):
        return self.unpack, (self.pieces,)
