"""File exports for consumers outside Spark."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.warehouse.commits import Part, Snapshot, Transaction
from martwright.warehouse.tables import conform_to_schema

# By default, Spark trims whitespace on write and cannot read back fields that contain line breaks.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvExport:
    """CSV files with a header, partitioned by ``split_by``. Each export fully replaces the previous one."""

    name: str
    schema: StructType
    split_by: str

    def publish(self, transaction: Transaction, df: DataFrame) -> str:
        """Write the rows and return the path of the export folder."""
        path = transaction.new_folder(self.name).path
        partition_column = f"for_{self.split_by}"
        export_df = conform_to_schema(df, self.schema).withColumn(
            partition_column, F.url_encode(self.split_by)
        )
        export_df.hint("rebalance", partition_column).write.partitionBy(
            partition_column
        ).options(**CSV_OPTIONS).csv(path)
        transaction.drop(transaction.staged().parts_of(self.name))
        transaction.add([Part(self.name, path)])
        return path

    def read(self, snapshot: Snapshot) -> DataFrame:
        reader = snapshot.spark.read.schema(self.schema).options(**CSV_OPTIONS)
        paths = [part.path for part in snapshot.parts_of(self.name)]
        return reader.csv(paths, mode="FAILFAST", recursiveFileLookup=True)
