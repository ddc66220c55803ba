"""Shared test helpers for sample data, crash simulation and result comparison."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame

from offerlake.sources.dataset import TABLE_SCHEMAS
from offerlake.sources.stored_table import StoredTable
from offerlake.sources.warehouse import Warehouse


class SimulatedCrash(Exception):
    """A failure deliberately injected by a test."""


@contextmanager
def crash_at_commit(path_suffix: str, *, after: bool = False) -> Iterator[None]:
    """Raise SimulatedCrash just before (or after) a commit to the table matching `path_suffix`."""
    original_commit = StoredTable._commit

    def crashing_commit(table: StoredTable, *args: Any) -> None:
        is_target = table.path.endswith(path_suffix)
        if after or not is_target:
            original_commit(table, *args)
        if is_target:
            raise SimulatedCrash(path_suffix)

    with mock.patch.object(StoredTable, "_commit", crashing_commit):
        yield


def get_sample_dir(scale_factor: str) -> str:
    """Return the directory of the sample tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Count the rows written by shuffles that include `column`. Collect `df` first."""

    def count_in_subtree(node: Any) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        children = node.children()
        count = sum(count_in_subtree(children.apply(i)) for i in range(children.size()))
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            count += node.metrics().apply("shuffleRecordsWritten").value()
        return count

    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def get_table_versions(warehouse: Warehouse, *layers: str) -> dict[str, str]:
    """Return table versions, optionally filtered by layer. Every write creates a new version."""
    tables = warehouse.tables.items()
    return {
        name: t.version_name()
        for (layer, name), t in tables
        if layer in (layers or [layer])
    }


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float values first, so floating-point error cannot reorder them."""

    def value_key(value: Any) -> tuple:
        return value is not None, (
            repr(value) if isinstance(value, (list, dict)) else value
        )

    def row_key(row: tuple) -> tuple:
        non_float_keys = [
            value_key(None if isinstance(value, float) else value) for value in row
        ]
        return non_float_keys, [value_key(value) for value in row]

    return sorted(records, key=row_key)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that `df` has the SQL result's columns, types and rows. Return the row count."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    for actual_item, expected_item in zip(actual.schema, expected.schema):
        assert (
            actual_item.type.id == expected_item.type.id
        ), f"{actual_item} is not {expected_item}"
    actual_rows, expected_rows = (
        sort_rows(tuple(row.values()) for row in table.to_pylist())
        for table in (actual, expected)
    )
    for actual_item, expected_item in zip(actual_rows, expected_rows):
        if actual_item != expected_item:
            approx_values = (
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_item
            )
            assert actual_item == tuple(
                approx_values
            ), f"{actual_item} is not {expected_item}"
    assert len(actual_rows) == len(expected_rows)
    return len(actual_rows)
