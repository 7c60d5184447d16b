"""DataFrame helpers for adding result columns while preserving the caller's existing columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def count_text_bytes(documents: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def document_key() -> dict[str, Column]:
    """Return a composite key that tolerates null or duplicate IDs. Rows with the same key get the same result."""
    return {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64(text_or_empty())}


def document_hash() -> Column:
    """Hash a document's ID and text into a single join key. Joins on this key share one shuffle of the texts."""
    return F.xxhash64("doc_id", text_or_empty())


def select_with_document_key(documents: DataFrame, *columns: Column) -> DataFrame:
    """Select the ``document_key`` columns followed by the given columns."""
    return documents.select(
        *(key.alias(name) for name, key in document_key().items()), *columns
    )


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    struct_col = get_unused_column_name(df, "fields")
    with_struct = df.withColumn(struct_col, struct)
    fields = with_struct.schema[struct_col].dataType.names
    return with_struct.withColumns(
        {name: F.col(struct_col)[name] for name in fields}
    ).drop(struct_col)


def join_results(
    df: DataFrame, results: DataFrame, join_keys: dict[str, Column], output_col: str
) -> DataFrame:
    """Attach ``results`` as the struct ``output_col`` using a null-safe left join. Unmatched rows get null.

    ``join_keys`` maps each key column of ``results`` to an expression over ``df``. Spark broadcasts the results if
    their measured size is small; otherwise the join gets its own shuffles, where Spark splits skewed keys.
    """
    join_key_col = get_unused_column_name(df, "wanted")
    left = df.withColumn(
        join_key_col, F.struct(*(key.alias(name) for name, key in join_keys.items()))
    )
    join_conditions = [
        F.col(join_key_col)[name].eqNullSafe(F.col(output_col)[name])
        for name in join_keys
    ]
    return left.join(
        results.select(F.struct("*").alias(output_col)), join_conditions, "left"
    ).drop(join_key_col)


def add_findings(
    documents: DataFrame, findings: DataFrame, output_col: str
) -> DataFrame:
    """Add each document's findings as a sorted array. ``findings`` starts with the ``document_key`` columns."""
    join_keys = document_key()
    finding = F.struct(
        *(column for column in findings.columns if column not in join_keys)
    )
    grouped_findings = findings.groupBy(*join_keys).agg(
        F.sort_array(F.collect_set(finding)).alias("findings")
    )
    result_col = get_unused_column_name(documents, "found")
    joined = join_results(documents, grouped_findings, join_keys, result_col)
    return joined.withColumn(
        output_col, F.coalesce(F.col(result_col)["findings"], F.array())
    ).drop(result_col)
