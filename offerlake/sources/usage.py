"""Table storage metrics, computed from the data files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, substring_index

from offerlake.frames import create_empty_df, union_all
from offerlake.sources.stored_table import StoredTable, get_file_folder

TOTAL = "Total"
SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB")


def get_storage_sizes(tables: Mapping[tuple[str, str], StoredTable]) -> DataFrame:
    """Return active row, file and byte counts per (layer, table), per layer and in total."""
    metrics_df = union_all(
        _get_table_metrics(table).withColumns(
            {"layer": lit(layer), "table_name": lit(name)}
        )
        for (layer, name), table in tables.items()
    )
    sums = (
        F.sum(name).alias(name) for name in ("row_count", "data_files", "size_bytes")
    )
    totals_df = metrics_df.rollup("layer", "table_name").agg(*sums).fillna(TOTAL)
    return totals_df.selectExpr("*", size_text("size_bytes"))


def get_unused_sizes(tables: Mapping[tuple[str, str], StoredTable]) -> DataFrame:
    """Return the bytes in unreferenced folders per (layer, table), per layer and in total."""
    files_df = union_all(
        table.spark.read.load(table.paths(table.unused_folders()), "binaryFile").select(
            lit(layer).alias("layer"), lit(name).alias("table_name"), "length"
        )
        for (layer, name), table in tables.items()
    )
    totals_df = files_df.rollup("layer", "table_name").agg(
        F.sum("length").alias("unused_bytes")
    )
    return totals_df.fillna(TOTAL)


def get_period_sizes(table: StoredTable) -> DataFrame:
    """Count the `files` and `rows` in each `period` partition of a table."""
    folders = table.folders()
    if not folders:
        return create_empty_df(table.spark, "period string, files bigint, rows bigint")
    files_df = (
        table.read_folders(folders)
        .groupBy(col("_metadata.file_path").alias("path"))
        .count()
    )
    period = substring_index(get_file_folder(col("path")), "=", -1).alias("period")
    return files_df.groupBy(period).agg(
        count("*").alias("files"), F.sum("count").alias("rows")
    )


def size_text(size_col: str) -> str:
    """Build a SQL expression that formats a byte count in human-readable, base-1024 units."""
    when_clauses = [
        f"WHEN {size_col} >= {1024**power} THEN format_string('%.1f {unit}', {size_col} / {1024**power})"
        for power, unit in enumerate(SIZE_UNITS[1:], start=1)
    ]
    return f"CASE {' '.join(when_clauses[::-1])} ELSE {size_col} || ' {SIZE_UNITS[0]}' END AS size_text"


def _get_table_metrics(table: StoredTable) -> DataFrame:
    folders = table.folders()
    row_count_df = table.read_folders(folders).selectExpr(
        "count(*) AS row_count", "0L AS data_files", "0L AS size_bytes"
    )
    if not folders:
        return row_count_df
    files_df = table.spark.read.load(table.paths(folders), "binaryFile")
    return row_count_df.union(files_df.selectExpr("0L", "1L", "length"))
