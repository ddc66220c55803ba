"""Byte-for-byte file copying, which Spark's writers do not support."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

from offerlake.frames import create_local_df, map_concurrently
from offerlake.sources.folder import Folder

logger = logging.getLogger(__name__)


def copy_files(spark: SparkSession, copies: Iterable[tuple[str, str]]) -> None:
    """Atomically copy each file to its destination folder, skipping files already copied.

    A newer file never overwrites an older copy; its modification time is appended to its name.

    Executors copy a file when they can open both URIs directly. They cannot use mount tables or
    credentials defined only in the Spark config, so those files are streamed through the driver's
    Hadoop file systems instead.
    """
    pending_copies = {}
    for path, destination in copies:
        parent, _, name = path.rpartition("/")
        source, folder = Folder(spark, parent).file(name), Folder(spark, destination)
        if (existing := folder.file(name)) and existing.changed_at < source.changed_at:
            name = f"{name}.{source.changed_at:%Y%m%d_%H%M%S}"
        if not folder.file(name):
            pending_copies[f"_{uuid4().hex}"] = source, folder, name
    if not pending_copies:
        return

    task_rows = [
        (source.uri, folder.uri, temp_name)
        for temp_name, (source, folder, _) in pending_copies.items()
    ]
    tasks_df = create_local_df(
        spark, "source string, folder string, draft string", task_rows
    )
    tasks_df = tasks_df.repartition(spark.sparkContext.defaultParallelism)
    failures = dict(
        tasks_df.mapInArrow(_copy_partition, "draft string, reason string").collect()
    )

    def commit_copy(temp_name: str) -> None:
        source, folder, name = pending_copies[temp_name]
        if temp_name in failures:
            logger.info(
                "executors could not copy %s: %s", source.path, failures[temp_name]
            )
            folder.copy_in(source.path, temp_name)
        folder.publish(temp_name, name)

    map_concurrently(spark, commit_copy, pending_copies)


def _copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy each source to its temporary file and yield the failures."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        try:
            (source_fs, source), (target_fs, folder) = (
                arrow_fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", row[uri_column]))
                for uri_column in ("source", "folder")
            )
            target_fs.create_dir(folder)
            arrow_fs.copy_files(
                source, f"{folder}/{row['draft']}", source_fs, target_fs
            )
        except (OSError, pa.ArrowException) as error:
            yield pa.record_batch({"draft": [row["draft"]], "reason": [str(error)]})
