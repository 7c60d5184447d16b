"""SparkSession builder with the settings the jobs are tuned for.

Results do not depend on these settings, so the library also works with an externally created session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reports, iterations and micro-batches repeat plans, and one run exceeds the default cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The streams accept arbitrarily late data, so their state must be able to grow beyond the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Set the master, memory and ``spark.checkpoint.dir`` via ``settings`` or spark-submit."""
    return (
        SparkSession.builder.appName("martwright")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
