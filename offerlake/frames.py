"""Helpers for working with DataFrames and running Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from datetime import date
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


def create_local_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side tuples or mappings."""
    struct_type = StructType.fromDDL(schema)
    records = [
        dict(zip(struct_type.names, row)) if isinstance(row, tuple) else row
        for row in rows
    ]
    if not records:
        return create_empty_df(spark, schema)
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)


def isin_ids(column: str, ids: Iterable[int]) -> Column:
    """Build an IN predicate for a small set of IDs that can be pushed down to Parquet scans."""
    ids_sql = ", ".join(f"{id_value}L" for id_value in ids)
    return expr(f"{column} IN ({ids_sql})" if ids_sql else "false")


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Return a column's sorted distinct dates. Their low cardinality makes collecting safe."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so straggler tasks do not leave the cluster idle.

    Waits for all jobs to finish before raising the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run zero-argument jobs concurrently using `map_concurrently`."""
    return map_concurrently(spark, lambda job: job(), jobs)
