"""SQL queries that resolve a stored table's latest snapshot at query time.

A DataFrame lists its files once, whereas a SQL view is resolved again for every query. These
queries look up the table's latest version in a subquery and use it to filter the partition
columns, so unreferenced folders are listed but pruned before the scan.
"""

from __future__ import annotations

from contextlib import suppress

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql.pandas.types import to_arrow_schema

from offerlake.sources.folder import Folder
from offerlake.sources.stored_table import (
    PERIOD,
    SCHEMA_FOLDER,
    VERSIONS_FOLDER,
    WRITE,
    StoredTable,
)


def initialise_table(table: StoredTable) -> None:
    """Write an initial version and a schema-only file so that SQL can query an empty table."""
    folder = Folder(table.spark, f"{table.path}/{SCHEMA_FOLDER}")
    if folder.names():
        return
    buffer = pa.BufferOutputStream()
    parquet.write_table(to_arrow_schema(table.schema).empty_table(), buffer)
    # Another reader may be initialising the table concurrently.
    with suppress(FileExistsError):
        table.start_versions()
    with suppress(FileExistsError):
        folder.publish_bytes("columns.parquet", buffer.getvalue().to_pybytes())


def rows_sql(table: StoredTable) -> str:
    """Build a query for the current rows of an initialised table."""
    return _current_snapshot_sql(table, "parquet", ", ".join(table.schema.names))


def files_sql(table: StoredTable) -> str:
    """Build a query for the `length` of each active data file in an initialised table."""
    return _current_snapshot_sql(table, "binaryFile", "length")


def _current_snapshot_sql(table: StoredTable, file_format: str, columns: str) -> str:
    """Build a snapshot query. Manifests resolve first, so their folders are complete when listed."""
    path = table.path.replace("`", "``")
    return f"""
        WITH versions AS (
            SELECT from_json(value, 'number bigint, folders array<string>') AS version
            FROM text.`{path}/{VERSIONS_FOLDER}/{_min_version_pattern(table.version_name())}.json`)
        SELECT {columns} FROM {file_format}.`{path}`
        WHERE array_contains(
            (SELECT max_by(version.folders, version.number) FROM versions),
            concat('{WRITE}=', {WRITE}, '/{PERIOD}=', {PERIOD}))"""


def _min_version_pattern(version: str) -> str:
    """Build a glob for `version` and later versions of equal width, to skip older manifests."""
    later_globs = (
        f"{version[:i]}[{int(digit) + 1}-9]*"
        for i, digit in enumerate(version)
        if digit < "9"
    )
    return f"{{{','.join([version, *later_globs])}}}"
