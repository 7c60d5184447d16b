"""Warehouse table types: append tables, and keyed tables that support upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from martwright.operators.joins import semi_join
from martwright.operators.latest import latest_per_key
from martwright.sources.files import Folder
from martwright.sources.schemas import FLAG, LONG, build_schema
from martwright.sources.scratch import (
    MaterialisedResult,
    attach_observation,
    write_parquet,
)
from martwright.warehouse.commits import ADOPTED, WRITTEN, Part, Snapshot, Transaction

MAX_PARTS = 24
ROWS_PER_MERGED_FILE = 2_000_000


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select columns by name, ordered and cast to match ``schema``. Missing columns are filled with nulls."""
    return df.selectExpr(*_build_schema_projection(df.columns, schema))


def _build_schema_projection(
    source_columns: Sequence[str], schema: StructType
) -> list[str]:
    def build_cast_expr(field: StructField) -> str:
        value = f"`{field.name}`" if field.name in source_columns else "NULL"
        return f"CAST({value} AS {field.dataType.simpleString()}) AS `{field.name}`"

    return [build_cast_expr(field) for field in schema]


def build_parts_query(
    spark: SparkSession, schema: StructType, parts: Sequence[Part]
) -> str:
    """Build the SQL equivalent of ``read_parts``. All parts must have the same columns."""
    if not parts:
        return f"SELECT {', '.join(_build_schema_projection([], schema))} WHERE false"
    parent = commonprefix([part.path for part in parts]).rpartition("/")[0]
    path_glob = f"{parent}/{{{','.join(part.path.removeprefix(f'{parent}/') for part in parts)}}}".replace(
        "`", "``"
    )
    source_columns = (
        spark.read.parquet(parts[0].path).columns
        if parts[0].kind == ADOPTED
        else schema.names
    )
    return f"SELECT {', '.join(_build_schema_projection(source_columns, schema))} FROM parquet.`{path_glob}`"


def read_parts(
    spark: SparkSession, schema: StructType, parts: Sequence[Part]
) -> DataFrame:
    df = spark.read.schema(schema).parquet(*(part.path for part in parts))
    # limit(0) tells the optimiser that the table is empty, so it can eliminate joins against it.
    return df if parts else df.limit(0)


@dataclass(frozen=True)
class Table:
    """A named table with a declared schema."""

    name: str
    schema: StructType

    def adopt(self, transaction: Transaction, path: str) -> None:
        """Register existing Parquet files as the table's initial data. The files are never copied or modified."""
        if transaction.staged().parts_of(self.name):
            raise ValueError(f"{self.name} already has rows")
        transaction.add(
            [Part(self.name, Folder(transaction.spark, path).path, ADOPTED)]
        )

    def adopt_copy(self, transaction: Transaction, df: DataFrame) -> None:
        """Write ``df`` to Parquet and ``adopt`` the copy, for sources that are not plain files."""
        self.adopt(
            transaction,
            write_parquet(df, transaction.new_folder(self.name)).folder.path,
        )


@dataclass(frozen=True)
class AppendTable(Table):
    """A table without a key. An append writes only the new rows."""

    @property
    def file_schema(self) -> StructType:
        return self.schema

    def read(self, snapshot: Snapshot) -> DataFrame:
        return read_parts(
            snapshot.spark, self.file_schema, snapshot.parts_of(self.name)
        )

    def sql(self, snapshot: Snapshot) -> str:
        """Return a SQL query that reads the stored rows without this library."""
        part_groups = (
            snapshot.parts_of(self.name, kind) for kind in (WRITTEN, ADOPTED)
        )
        return " UNION ALL ".join(
            build_parts_query(snapshot.spark, self.file_schema, parts)
            for parts in part_groups
        )

    def append(
        self, transaction: Transaction, df: DataFrame, **measures: Column
    ) -> MaterialisedResult:
        """Append the rows, conformed to the file schema, and return them with the ``measures`` observed during the write."""
        write_result = write_parquet(
            conform_to_schema(df, self.file_schema),
            transaction.new_folder(self.name),
            **measures,
        )
        if write_result.count:
            transaction.add(
                [Part(self.name, write_result.folder.path, rows=write_result.count)]
            )
        return write_result

    def overwrite(self, transaction: Transaction, df: DataFrame) -> MaterialisedResult:
        transaction.drop(transaction.staged().parts_of(self.name))
        return self.append(transaction, df)

    def compact(self, transaction: Transaction, max_parts: int = MAX_PARTS) -> None:
        """Compact the most recent parts once there are more than ``max_parts``.

        Old parts are skipped while they have more rows than all newer parts combined, which limits write
        amplification. Files are coalesced because a shuffle would scatter rows that arrived together.
        """
        parts = transaction.staged().parts_of(self.name, WRITTEN)
        if len(parts) <= max_parts:
            return
        while len(parts) > 2 and parts[0].rows > sum(part.rows for part in parts[1:]):
            parts = parts[1:]
        transaction.drop(parts)
        is_full_compaction = not transaction.staged().parts_of(self.name)
        merged_df = self._merged(
            read_parts(transaction.spark, self.file_schema, parts), is_full_compaction
        )
        self.append(
            transaction,
            merged_df.coalesce(
                ceil(sum(part.rows for part in parts) / ROWS_PER_MERGED_FILE)
            ),
        )

    def _merged(self, df: DataFrame, is_full_compaction: bool) -> DataFrame:
        return df


@dataclass(frozen=True)
class KeyedTable(AppendTable):
    """A single-writer, merge-on-read table with one row per key. An upsert writes only the changed rows.

    Changes are appended and reads select the latest per key, ordered by the SQL expressions in
    ``newest_by`` and then by commit version.
    """

    keys: tuple[str, ...]
    newest_by: tuple[str, ...] = ()

    @property
    def file_schema(self) -> StructType:
        return build_schema(self.schema, _version=LONG, _live=FLAG)

    def changes(self, snapshot: Snapshot) -> DataFrame:
        """Return all stored changes, including superseded ones. In a tombstone, non-key data columns are null."""
        return super().read(snapshot)

    def read_keys(self, snapshot: Snapshot, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose keys appear in ``keys_df``, using null-safe equality."""
        return self.read(
            snapshot,
            lambda changes_df: semi_join(
                changes_df, keys_df, self.keys, nulls_match=True
            ),
        )

    def read(
        self,
        snapshot: Snapshot,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the current rows.

        ``prefilter`` filters changes before they are ranked. If it keeps any change for a key, it must keep the latest.
        """
        changes_df = (
            prefilter(self.changes(snapshot)) if prefilter else self.changes(snapshot)
        )
        latest_df = (
            self._newest(changes_df)
            if len(snapshot.parts_of(self.name)) > 1
            else changes_df
        )
        return latest_df.where("_live").drop("_version", "_live")

    def upsert(
        self, transaction: Transaction, df: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key, and delete the keys in ``deleted`` that are not in ``df``."""
        changes_df = df.withColumn("_live", F.lit(True))
        if deleted is not None and transaction.snapshot.parts_of(self.name):
            tombstones_df = deleted.select(*self.keys, F.lit(False).alias("_live"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.append(
            transaction,
            changes_df.withColumn("_version", F.lit(transaction.snapshot.version)),
        )

    def _merged(self, df: DataFrame, is_full_compaction: bool) -> DataFrame:
        """Keep the latest change per key, dropping tombstones only when no older part could still contain their keys."""
        return (
            self._newest(df).where("_live") if is_full_compaction else self._newest(df)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(
            df, self.keys, [*map(F.expr, self.newest_by), "_version", "_live"]
        )


def overwrite_split(
    transaction: Transaction, df: DataFrame, target: Column, *tables: AppendTable
) -> None:
    """Overwrite multiple tables in a single pass over ``df``, routing each row to the table named by ``target``."""
    folder = transaction.new_folder("+".join(table.name for table in tables))
    count_exprs = {
        table.name: F.count_if(F.col("target") == table.name) for table in tables
    }
    observed_df, observation = attach_observation(
        df.withColumn("target", target), **count_exprs
    )
    observed_df.write.partitionBy("target").parquet(folder.path)
    for table in tables:
        transaction.drop(transaction.staged().parts_of(table.name))
        if row_count := observation.get[table.name]:
            transaction.add(
                [
                    Part(
                        table.name,
                        folder.path_of(f"target={table.name}"),
                        rows=row_count,
                    )
                ]
            )
