"""Materialise intermediate results as Parquet in the cluster's shared checkpoint folder.

A materialised result truncates the lineage, survives executor loss and gives the planner accurate size statistics.
"""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martwright.sources.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Broadcasting this many narrow rows takes about 15 MB.
MAX_BROADCAST_ROWS = 100_000

logger = logging.getLogger(__name__)

_scope: ContextVar[ManagedFolder | None] = ContextVar("scratch_scope", default=None)
_session_folders: dict[tuple[str, str], ManagedFolder] = {}
_session_folders_lock = Lock()


@dataclass(frozen=True)
class MaterialisedResult:
    """A DataFrame read back from ``folder``, with the row count and metrics observed during the write."""

    folder: ManagedFolder
    rows: DataFrame
    count: int
    measures: dict[str, Any]

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame with a sort-merge join hint, unless it is small enough to broadcast.

        The planner estimates from file size, but IDs or repeated values can be tens of times larger when broadcast.
        """
        return (
            self.rows if self.count <= MAX_BROADCAST_ROWS else self.rows.hint("merge")
        )


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local sessions may fall back to the system temp folder."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a new folder that is deleted when the enclosing ``scratch_scope`` exits, or else on Spark shutdown."""
    parent = _scope.get() or _get_session_folder(spark)
    return ManagedFolder(spark, parent.path, prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit so they do not accumulate in long-running jobs."""
    folder = create_scratch_folder(spark, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialise(rows: DataFrame, **measures: Column) -> MaterialisedResult:
    """Write the DataFrame to a scratch folder so it is computed only once."""
    return write_parquet(
        rows, create_scratch_folder(rows.sparkSession, "rows"), **measures
    )


def write_parquet(
    rows: DataFrame, folder: ManagedFolder, **measures: Column
) -> MaterialisedResult:
    """Write the DataFrame to a new folder as Parquet and return the result with its observed metrics."""
    observed_df, observation = attach_observation(rows, **measures)
    observed_df.write.parquet(folder.path)
    metrics = observation.get
    logger.info("wrote %d rows to %s", metrics["rows"], folder.path)
    return MaterialisedResult(
        folder,
        rows.sparkSession.read.schema(rows.schema).parquet(folder.path),
        metrics["rows"],
        metrics,
    )


def read_materialised_results(results: list[MaterialisedResult]) -> DataFrame:
    """Read results that share a schema in a single scan, keeping the plan small regardless of their number."""
    first_df = results[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(result.folder.path for result in results)
    )


def attach_observation(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, Observation]:
    """Attach an Observation that collects ``measures`` and a row count named ``rows`` during a write.

    Do not shuffle afterwards: only the final stage counts each partition exactly once when tasks are retried.
    """
    observation = Observation()
    metric_exprs = [measure.alias(name) for name, measure in measures.items()]
    return (
        rows.observe(observation, F.expr("count(*) AS rows"), *metric_exprs),
        observation,
    )


def _get_session_folder(spark: SparkSession) -> ManagedFolder:
    key = (spark.sparkContext.applicationId, get_checkpoint_folder(spark))
    with _session_folders_lock:
        if key not in _session_folders:
            _session_folders[key] = ManagedFolder(spark, key[1], "martwright")
            _session_folders[key].remove_when_spark_ends()
        return _session_folders[key]
