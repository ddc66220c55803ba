"""Shared helpers for document operators. A document is a row with `doc_id` and `text` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Build a non-null key that identifies and orders documents, even with duplicate or null ids.

    Documents sort by `doc_id` (nulls last), then by text hash. Rows with the same id and text share
    a key and are treated as duplicates of one document.
    """
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def pack_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a `row` struct and add helper `columns` without name collisions."""
    helper_columns = (column.alias(name) for name, column in columns.items())
    return docs.select(struct("*").alias("row"), *helper_columns)


def unpack_rows(packed_docs: DataFrame, **columns: Column) -> DataFrame:
    """Reverse `pack_rows`, adding `columns` or replacing existing columns of the same name."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return packed_docs.select(row.alias("row")).select("row.*")


def resolve_quality_labels(labels: DataFrame) -> DataFrame:
    """Return one `quality` label (0 or 1) per `doc_id`. Nulls are ignored; conflicts resolve to 0."""
    valid_labels = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("quality")
    )
