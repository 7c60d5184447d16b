"""Batch and streaming readers for the input tables, using their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.times import Period
from martwright.sources.files import Folder
from martwright.sources.schemas import INPUT_SCHEMAS

# Optional partition column holding the date of ingest_ts. When present, reads use it for partition pruning.
INGEST_PARTITION = "ingest_date"


class SchemaMismatch(ValueError):
    """Raised when a table's columns or types do not match its declared schema."""


@dataclass(frozen=True)
class Inputs:
    """Reader for tables at ``<folder>/<table>.parquet``, each a single file or a folder of files.

    ``elsewhere`` overrides the paths of tables stored outside the folder, such as shared exchange rates.
    ``catalog`` maps tables that are read from the Spark catalog to their catalog names.
    ``replaced`` and ``added`` hold DataFrames that batch reads substitute for a table or union with it, respectively.
    ``files_per_batch`` limits the number of files per streaming micro-batch.
    """

    spark: SparkSession
    folder: str
    elsewhere: Mapping[str, str] = field(default_factory=dict)
    catalog: Mapping[str, str] = field(default_factory=dict)
    replaced: Mapping[str, DataFrame] = field(default_factory=dict)
    added: Mapping[str, DataFrame] = field(default_factory=dict)
    files_per_batch: int | None = None

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Inputs:
        return source if isinstance(source, cls) else cls(spark, str(source))

    def path(self, table: str) -> str:
        return self.elsewhere.get(table, f"{self.folder}/{table}.parquet").rstrip("/")

    def is_plain_files(self, table: str) -> bool:
        """Return whether the table is read solely from the files at its ``path``."""
        return table not in {*self.catalog, *self.replaced, *self.added}

    def read(self, table: str, ingest_period: Period | None = None) -> DataFrame:
        """Read the table, optionally filtered to rows ingested during ``ingest_period``."""
        declared_columns = INPUT_SCHEMAS[table].names
        df = self._scan(table)
        if ingest_period and INGEST_PARTITION in df.columns:
            df = df.where(ingest_period.holds(INGEST_PARTITION))
        if df.columns != declared_columns:
            df = df.select(declared_columns)
        if table in self.added:
            df = df.unionByName(self.added[table].select(declared_columns))
        return df.where(ingest_period.holds("ingest_ts")) if ingest_period else df

    def stream(self, table: str) -> DataFrame:
        """Read the table as a stream, including existing files."""
        reader = self.spark.readStream
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if table in self.catalog:
            return reader.table(self.catalog[table])
        location = Folder(self.spark, self.path(table))
        parent, _, name = location.path.rpartition("/")
        # The streaming file source rejects a single-file path but accepts a glob that matches it.
        path = f"{parent}/{{{name}}}" if location.is_file() else location.path
        return reader.schema(INPUT_SCHEMAS[table]).parquet(path)

    def require_declared_schema(self, table: str) -> None:
        """Raise ``SchemaMismatch`` unless the stored table has exactly the declared columns and types, in any order."""
        reader = self.spark.read.option("mergeSchema", True)
        df = (
            reader.table(self.catalog[table])
            if table in self.catalog
            else reader.parquet(self.path(table))
        )
        actual = set(df.drop(INGEST_PARTITION).dtypes)
        expected = {
            (column.name, column.dataType.simpleString())
            for column in INPUT_SCHEMAS[table]
        }
        if actual != expected:
            missing = sorted(expected - actual)
            unexpected = sorted(actual - expected)
            raise SchemaMismatch(
                f"{table} lacks the columns {missing} and has the undeclared columns {unexpected}"
            )

    def _scan(self, table: str) -> DataFrame:
        if table in self.replaced:
            return self.replaced[table]
        if table in self.catalog:
            return self.spark.read.table(self.catalog[table])
        return self.spark.read.schema(INPUT_SCHEMAS[table]).parquet(self.path(table))


# A query's data source: the path of the input folder or an existing Inputs instance.
Source = str | Inputs
