"""Versioned Parquet tables with atomic commits.

An in-place partition overwrite can fail partway, cannot empty a partition and cannot read the
data it replaces. Instead, every change is a regular Parquet write to a new folder, followed by
a small manifest that lists the active folders:

    TABLE/stored_write=<id>/stored_period=2026-02/part-*.parquet
    TABLE/_versions/00000007.json

A write has no effect until its manifest is published. This module never deletes data;
`unused_folders` lists what a retention job may remove. Only one application may write to a table.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property
from threading import RLock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lit,
    spark_partition_id,
    substring_index,
)
from pyspark.sql.types import StructType

from offerlake.days import DateRanges, Grain
from offerlake.frames import create_empty_df
from offerlake.sources.folder import Folder
from offerlake.sources.scratch import WRITE_OPTIONS, materialize

WRITE, PERIOD = "stored_write", "stored_period"
UNDATED = "undated"
VERSIONS_FOLDER = "_versions"
# Holds a schema-only file for SQL views. It sorts first so that Spark infers the schema from it.
SCHEMA_FOLDER = f"{WRITE}=0-schema/{PERIOD}={UNDATED}"
_PERIOD_WIDTHS = {
    "year": len("YYYY"),
    "month": len("YYYY-MM"),
    "day": len("YYYY-MM-DD"),
}

# Skip the shuffle if writing as is would produce at most this many files per day.
_FILES_PER_DAY = 1.5
# Also skip it if the files would average at least this many rows.
_ROWS_PER_FILE = 10_000

RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _Version:
    number: int = 0
    folders: list[str] = field(default_factory=list)
    batch_id: int | None = None

    @property
    def name(self) -> str:
        return f"{self.number:08d}"


class StoredTable:
    """A table with a declared schema, partitioned by day, month or year.

    `date` is the date column or SQL expression to partition by; without it all rows are undated.
    `read` returns a snapshot that is unaffected by later commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        date: str | None = None,
        grain: Grain = "month",
    ) -> None:
        self.spark = spark
        self.path = path
        self._ddl = schema
        self._date = date
        self._grain = grain
        self._one_change_at_a_time = RLock()

    @cached_property
    def schema(self) -> StructType:
        """The declared schema."""
        return StructType.fromDDL(self._ddl)

    def read(self, days: DateRanges | None = None) -> DataFrame:
        """Read the table, optionally filtered to `days` with partition pruning."""
        df = self.read_folders(self.folders(days))
        return df if days is None else df.where(days.contain(self._date))

    def folders(self, days: DateRanges | None = None) -> list[str]:
        """List active folders relative to the table path, optionally only those overlapping `days`."""
        return [
            folder
            for folder in self._current().folders
            if days is None or days.touches(get_folder_period(folder))
        ]

    def folders_for(self, keys: DataFrame) -> list[str]:
        """Return the active folders that may contain rows matching `keys`."""
        return self.folders()

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given table folders."""
        if not folders:
            return create_empty_df(self.spark, self._ddl)
        return self.spark.read.schema(self.schema).parquet(*self.paths(folders))

    def paths(self, folders: Iterable[str]) -> list[str]:
        """Return the full paths of the given table folders."""
        return [f"{self.path}/{folder}" for folder in folders]

    def unused_folders(self) -> list[str]:
        """List folders that were superseded, or orphaned by an interrupted write."""
        write_dirs = Folder(self.spark, self.path).names()
        all_folders = {
            folder for write_dir in write_dirs for folder in self._folders_of(write_dir)
        }
        return sorted(all_folders - {SCHEMA_FOLDER, *self.folders()})

    def version_name(self) -> str:
        """Return the latest version's name, which sorts after all earlier ones."""
        return self._current().name

    def start_versions(self) -> None:
        """Publish an empty initial version if the table has no versions yet."""
        if not self._versions.names():
            self._publish(_Version())

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a streaming micro-batch has already been committed."""
        last_batch_id = self._current().batch_id
        return last_batch_id is not None and batch_id <= last_batch_id

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append `df` to the table."""
        self._commit(self._write(self._prepared(df)), [], batch_id)

    def adopt(self, write_dir: str) -> None:
        """Register the partition folders that an external program wrote under `write_dir`."""
        self._commit(self._folders_of(write_dir), [])

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows with `df`."""
        replaced_folders = self.folders()
        self._commit(self._write(self._prepared(df)), replaced_folders)

    def replace_days(self, df: DataFrame, days: DateRanges) -> None:
        """Overwrite `days` with the matching rows of `df`. Days with no new rows are emptied."""
        condition = days.contain(self._date)
        self.replace_where(df.where(condition), condition, days)

    def replace_where(self, df: DataFrame, condition: Column, days: DateRanges) -> None:
        """Delete rows matching `condition` from partitions overlapping `days`, and insert `df`."""
        self._replace(
            df,
            lambda: self.folders(days),
            stale=lambda target_df: target_df.where(condition),
            kept=lambda target_df: target_df.where(~condition.eqNullSafe(True)),
        )

    def merge(
        self,
        df: DataFrame,
        keys: DataFrame,
        days: DateRanges | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Delete rows that match `keys` on all of its columns, and insert `df`.

        `days` limits the partitions scanned for matches.
        """
        if self.folders(days):
            keys = materialize(keys.distinct())
        self._replace(
            df,
            lambda: sorted(set(self.folders(days)) & set(self.folders_for(keys))),
            stale=lambda target_df: target_df.join(keys, keys.columns, "left_semi"),
            kept=lambda target_df: target_df.join(keys, keys.columns, "left_anti"),
            batch_id=batch_id,
        )

    def remove(self, keys: DataFrame, days: DateRanges | None = None) -> None:
        """Delete rows that match `keys` on all of its columns."""
        self.merge(self.read_folders([]), keys, days)

    def rewrite(self, folders: Sequence[str], files: int) -> None:
        """Compact one partition's folders into at most `files` files, leaving the rows unchanged."""
        df = self.read_folders(folders).coalesce(files)
        self._commit(
            self._write(df.withColumn(PERIOD, lit(get_folder_period(folders[0])))),
            folders,
        )

    def consolidate(self, folders: Sequence[str]) -> None:
        """Compact the given folders by rewriting their rows in a single write."""
        self._commit(self._write(self._prepared(self._combined(folders))), folders)

    def _combined(self, folders: Sequence[str]) -> DataFrame:
        return self.read_folders(folders)

    def _replace(
        self,
        df: DataFrame,
        get_candidate_folders: Callable[[], Sequence[str]],
        stale: RowFilter,
        kept: RowFilter,
        batch_id: int | None = None,
    ) -> None:
        """Insert `df`, rewriting only the candidate folders that contain stale rows."""
        if not get_candidate_folders():
            self.append(df, batch_id)
            return
        with self._one_change_at_a_time:
            target_df = self.read_folders(get_candidate_folders())
            stale_df = stale(
                target_df.withColumn(
                    "_folder", get_file_folder(col("_metadata.file_path"))
                )
            )
            affected_folders = [
                row[0] for row in stale_df.select("_folder").distinct().collect()
            ]
            if affected_folders:
                df = kept(self.read_folders(affected_folders)).unionByName(
                    self._conformed(df)
                )
            self._commit(self._write(self._prepared(df)), affected_folders, batch_id)

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Cast and reorder `df` to match the table schema, filling missing columns with nulls."""
        input_columns = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({column.name if column.name in input_columns else 'NULL'} AS "
                f"{column.dataType.simpleString()}) AS {column.name}"
                for column in self.schema
            )
        )

    def _prepared(self, df: DataFrame) -> DataFrame:
        return self._laid_out(self._conformed(df))

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Add the partition column. Rebalance only at day grain, where a task may open many files."""
        df = self._with_period(df)
        return df.hint("rebalance", PERIOD) if self._grain == "day" else df

    def _with_period(self, df: DataFrame) -> DataFrame:
        period = f"left(string({self._date or 'NULL'}), {_PERIOD_WIDTHS[self._grain]})"
        return df.withColumn(PERIOD, expr(f"coalesce({period}, '{UNDATED}')"))

    def _write(self, df: DataFrame) -> list[str]:
        write_dir = f"{WRITE}={uuid4().hex}"
        df.write.options(**WRITE_OPTIONS).partitionBy(PERIOD).parquet(
            f"{self.path}/{write_dir}"
        )
        return self._folders_of(write_dir)

    def _folders_of(self, write_dir: str) -> list[str]:
        periods = Folder(self.spark, f"{self.path}/{write_dir}").names()
        return [f"{write_dir}/{period}" for period in periods]

    def _commit(
        self, added: Sequence[str], replaced: Sequence[str], batch_id: int | None = None
    ) -> None:
        with self._one_change_at_a_time:
            current = self._current()
            if not set(replaced) <= set(current.folders):
                raise RuntimeError(f"{self.path} was changed by another writer")
            version = _Version(
                current.number + 1,
                sorted(set(current.folders) - set(replaced) | set(added)),
                current.batch_id if batch_id is None else batch_id,
            )
            self._publish(version)

    def _publish(self, version: _Version) -> None:
        self._versions.publish_text(f"{version.name}.json", json.dumps(asdict(version)))

    def _current(self) -> _Version:
        names = self._versions.names()
        return (
            _Version(**json.loads(self._versions.read_text(names[-1])))
            if names
            else _Version()
        )

    @cached_property
    def _versions(self) -> Folder:
        return Folder(self.spark, f"{self.path}/{VERSIONS_FOLDER}")


class DailyTable(StoredTable):
    """A day-partitioned table of wide rows, shuffled only if days are spread across many tasks.

    Writes scan the input twice, the first time reading only the dates to check their distribution.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, date: str) -> None:
        super().__init__(spark, path, schema, date, "day")

    def _laid_out(self, df: DataFrame) -> DataFrame:
        counts_df = df.groupBy(
            spark_partition_id(), expr(self._date).alias("day")
        ).count()
        daily_df = counts_df.groupBy("day").agg(
            count("*").alias("files"), F.sum("count").alias("n")
        )
        avg_files, avg_rows = daily_df.agg(avg("files"), avg("n")).first()
        if avg_files and avg_files > max(_FILES_PER_DAY, avg_rows / _ROWS_PER_FILE):
            return super()._laid_out(df)
        return self._with_period(df)


class SummaryTable(StoredTable):
    """A merge-on-read table of partial aggregates, such as counts or latest values.

    An upsert appends only its own aggregates, so its cost scales with the change. Reads merge
    them per key with `fold`, which must be order-independent, and compaction persists the result.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, fold: RowFilter
    ) -> None:
        super().__init__(spark, path, schema)
        self._fold = fold

    def read(self, days: DateRanges | None = None) -> DataFrame:
        """Read the merged aggregates."""
        return self._combined(self.folders(days))

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Aggregate `df` and append the result, to be merged on read."""
        self.append(self._fold(df), batch_id)

    def _combined(self, folders: Sequence[str]) -> DataFrame:
        df = self.read_folders(folders)
        return self._conformed(self._fold(df)) if len(folders) > 1 else df


def get_folder_period(folder: str) -> str:
    """Return a folder's partition value: a day, month, year, id range or "undated"."""
    return folder.rpartition("=")[2]


def get_file_folder(file_path: Column) -> Column:
    """Extract a data file's table-relative folder, in the format returned by `folders`."""
    return substring_index(substring_index(file_path, "/", -3), "/", 2)
